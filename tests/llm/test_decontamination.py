"""Test n-gram containment search against a brute-force comparison of all document-item pairs."""

import random

import pytest

from tests.llm import made_up
from tests.llm.made_up import sorted_rows, alphanumeric_words, random_text, word_ngrams
from tillwatch.llm import decontamination

BENCHMARK_SCHEMA = "item_id long, text string"


def expected_matches(pairs, items, threshold):
    for doc_id, text in pairs:
        words = alphanumeric_words(text)
        doc_ngrams = {n: set(word_ngrams(words, n)) for n in range(6)}
        for item_id, item in set(items):
            n = min(5, len(alphanumeric_words(item)))
            item_ngrams = set(word_ngrams(alphanumeric_words(item), n))
            overlap = len(item_ngrams & doc_ngrams[n])
            if n and overlap / len(item_ngrams) >= threshold:
                yield doc_id, item_id, len(item_ngrams), overlap, overlap / len(
                    item_ngrams
                )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    items = [
        random_text(rng, n_words) for n_words in (3, 5, 6, 12, 13, 20, 21, 40, 70, 300)
    ]
    texts = []
    for item in items:
        words = item.split()
        middle = len(item.split()) // 2
        reformatted = ", ".join(words).replace("ka", "KA")
        texts += [
            item,
            f"{random_text(rng, 3000)}\n({reformatted}) {random_text(rng, 3000)}",
            " ".join([*words[:middle], random_text(rng, 500), *words[middle:]]),
            " ".join([*words[:middle], random_text(rng, 50)]),
        ]
    benchmark_rows = [
        *enumerate(items),
        (1, items[1]),
        (None, items[3]),
        (50, None),
        (51, "?!"),
    ]
    return [
        *enumerate(texts),
        (None, items[4]),
        (0, texts[0]),
        *made_up.edge_case_pairs(),
    ], benchmark_rows


@pytest.mark.parametrize(
    ("threshold", "limit"), [(0.8, 10**6), (0.4, 10**6), (1.0, 2500)]
)
def test_find_contamination_matches_brute_force(spark, corpus, threshold, limit):
    pairs, items = corpus
    docs = made_up.with_conflicting_columns(made_up.documents(spark, pairs))
    benchmark = made_up.rows(spark, BENCHMARK_SCHEMA, items)
    matches_df = decontamination.find_contamination(
        docs, benchmark, 5, threshold, max_broadcast_bytes=limit
    )
    expected = sorted_rows(expected_matches(pairs, items, threshold))
    assert sorted_rows(matches_df.collect()) == expected and len(expected) >= 20


@pytest.mark.parametrize("limit", [10**6, 2500])
def test_drops_contaminated_rows_by_text_not_id(spark, corpus, limit):
    pairs, items = corpus
    pairs = [*pairs, (0, "a clean text under the id of a leak")]
    docs = made_up.with_conflicting_columns(made_up.documents(spark, pairs))
    benchmark = made_up.rows(spark, BENCHMARK_SCHEMA, items)
    clean_df = decontamination.drop_contaminated(
        docs, benchmark, max_broadcast_bytes=limit
    )
    expected = [pair for pair in pairs if not any(expected_matches([pair], items, 0.8))]
    assert pairs[-1] in expected and (None, items[4][1]) not in expected
    assert clean_df.columns == docs.columns
    assert sorted_rows(clean_df.select("doc_id", "text").collect()) == sorted_rows(
        expected
    )


def test_empty_tables_have_no_matches(spark):
    sample_rows = [(1, "one two three four five")]
    for pairs, items in (
        (sample_rows, []),
        ([], sample_rows),
        ([(1, None)], sample_rows),
    ):
        docs = made_up.documents(spark, pairs)
        benchmark = made_up.rows(spark, BENCHMARK_SCHEMA, items)
        assert decontamination.find_contamination(docs, benchmark).isEmpty()
        assert decontamination.drop_contaminated(docs, benchmark).count() == len(pairs)
