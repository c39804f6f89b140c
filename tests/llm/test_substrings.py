"""Test substring deduplication against a brute-force index of all word n-grams."""

import random

import pytest

from tests.llm import made_up
from tests.llm.made_up import sorted_rows, random_text, word_ngrams, split_words
from tillwatch.llm import buckets, substrings


def expected_rows(pairs, length):
    first_doc_ids = {}
    for doc_id, text in sorted(pair for pair in pairs if None not in pair):
        for ngram in word_ngrams(split_words(text), length):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in pairs:
        words, removed = split_words(text), set()
        for start, ngram in enumerate(word_ngrams(words, length)):
            if doc_id is not None and first_doc_ids[ngram] < doc_id:
                removed.update(range(start, start + length))
        yield doc_id, [
            word for position, word in enumerate(words) if position not in removed
        ], len(removed)


def assert_repeats_removed(docs, pairs, length, **options):
    result = substrings.remove_repeated_spans(docs, length, **options).collect()
    actual = [(row.doc_id, split_words(row.text), row.n_removed) for row in result]
    assert sorted_rows(actual) == sorted_rows(expected_rows(pairs, length))
    return result


def test_removes_passages_at_every_alignment_and_handles_edge_cases(spark):
    rng, texts = random.Random(2), []
    for offset in range(27):
        for length in (49, 50, 51):
            passage = random_text(rng, length)
            texts += [
                f"{random_text(rng, offset)} {passage} end{offset}",
                f"begin\n{passage}",
            ]
    pairs = [*enumerate([*texts, "again " * 60]), *made_up.edge_case_pairs()]
    docs = made_up.with_conflicting_columns(
        made_up.documents(spark, pairs)
    ).repartition(5)
    result = assert_repeats_removed(docs, pairs, 50, text_bytes_per_bucket=20_000)
    assert {row.n_removed for row in result} == {0, 50, 51, 400}
    assert {(row.found, row.row_key, row.spans) for row in result} == {("mine",) * 3}


@pytest.mark.parametrize(("length", "partitions"), [(1, 3), (9, 1), (12, 8), (13, 2)])
def test_small_vocabulary_with_many_contexts_per_block(spark, length, partitions):
    rng = random.Random(length)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(80)]
    pairs = list(enumerate(texts))
    docs = made_up.documents(spark, pairs).repartition(partitions)
    assert_repeats_removed(docs, pairs, length, text_bytes_per_bucket=1000)


def test_two_stage_shuffle_for_large_bucket_counts(spark, monkeypatch):
    monkeypatch.setattr(buckets, "MAX_DIRECT_BUCKETS", 4)
    rng = random.Random(19)
    pairs = [(n, " ".join(rng.choices("abc", k=50))) for n in range(100)]
    docs = made_up.documents(spark, pairs).repartition(4)
    assert_repeats_removed(docs, pairs, 8, text_bytes_per_bucket=200)


def test_frequent_passage_is_kept_only_in_first_document(spark):
    rng = random.Random(3)
    passage = random_text(rng, 80)
    pairs = [
        (
            n,
            f"{random_text(rng, n % 31)} {passage * (n % 3 == 1)} {random_text(rng, 9)}",
        )
        for n in range(600)
    ]
    result = assert_repeats_removed(
        made_up.documents(spark, pairs).repartition(3), pairs, 50
    )
    assert [row.doc_id for row in result if passage in row.text] == [1]


def test_spans_are_maximal_and_other_whitespace_is_preserved(spark):
    pairs = [
        (1, "a b c"),
        (2, "d e f"),
        (3, "x\n\ny  a b\tc d e f\nz a b c"),
        (4, None),
    ]
    docs = made_up.documents(spark, pairs)
    (actual,) = substrings.find_repeated_spans(docs, 3).collect()
    assert (actual.doc_id, actual.spans) == (3, [(2, 8), (9, 12)])
    texts = dict(
        substrings.remove_repeated_spans(docs, 3).select("doc_id", "text").collect()
    )
    assert texts == dict(pairs) | {3: "x\n\ny  z "}


def test_empty_input_returns_no_rows(spark):
    assert substrings.remove_repeated_spans(made_up.documents(spark, [])).isEmpty()
