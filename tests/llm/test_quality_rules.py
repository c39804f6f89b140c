"""Test boilerplate line removal and text statistics against a pure-Python reference."""

import random
import re
from collections import Counter

from tests.llm import made_up
from tests.llm.made_up import sorted_rows, random_text, word_ngrams, split_words
from tillwatch.llm import quality_rules
from tillwatch.llm.quality_rules import QualityThresholds

HOSTED_DOCS_SCHEMA = "doc_id long, text string, source string"


def expected_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(word_ngrams(words, 3))
    repeated_positions = {
        n + k
        for n, ngram in enumerate(word_ngrams(words, 3))
        if counts[ngram] > 1
        for k in range(3)
    }
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    repeated_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbols,
        repeated_lines,
        len(repeated_positions),
        failed,
    )


def test_statistics_match_reference_on_edge_cases(spark):
    passage = " ".join(f"w{n}" for n in range(15))
    boundary_text = f"{passage} {' '.join(f'v{n}' for n in range(30))} {passage}"
    texts = [
        boundary_text,
        f"{boundary_text} v0",
        "a a a",
        "a a a a",
        "<b>#1 | 5% & $2*</b>",
    ]
    pairs = [*enumerate(texts), *made_up.edge_case_pairs()]
    result_df = quality_rules.apply_quality_rules(
        made_up.with_conflicting_columns(made_up.documents(spark, pairs))
    )
    stat_columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    actual = result_df.select(
        "doc_id", "clean_text", *stat_columns, "kept", "found"
    ).collect()
    expected = [
        (*pair, *(stats := expected_statistics(pair[1])), not stats[-1], "mine")
        for pair in pairs
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_removes_boilerplate_lines_per_host(spark):
    rng = random.Random(16)
    body = {index: random_text(rng, 60) for index in range(20)}
    footer = random_text(rng, 70)
    texts_by_host = {
        "a": [f"Page {n} of 12\n{body[n]}\n\n  PAGE 7, of 3!" for n in range(3)],
        "b": [f"Page 1 of 12\n{body[n]}" for n in range(3, 5)],
        None: [f"{body[5]}\n{footer}", f"{body[6]} {body[7]}\n{footer}", footer],
        "large": [f"{body[n]}\n{'Menu' * (n < 11)}" for n in range(8, 20)],
    }
    text_host_pairs = [
        (text, host) for host, texts in texts_by_host.items() for text in texts
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(text_host_pairs)]
    docs = made_up.rows(
        spark,
        HOSTED_DOCS_SCHEMA,
        [*rows, rows[0], rows[3], rows[3], (None, *rows[0][1:])],
    )
    result_df = quality_rules.apply_quality_rules(
        docs, limits=QualityThresholds(max_documents=2, max_host_share=0.25)
    )
    columns = ("clean_text", "n_removed_lines", "n_removed_words", "kept")
    actual = {
        (row[0], row[1:]) for row in result_df.select("doc_id", *columns).collect()
    }
    expected = {doc_id: (text, 0, 0, True) for doc_id, text, _ in rows}
    expected |= {
        doc_id: (f"{body[doc_id or 0]}\n", 2, 8, True) for doc_id in (None, 0, 1, 2)
    }
    expected |= {5: (body[5], 1, 70, False), 6: (f"{body[6]} {body[7]}", 1, 70, True)}
    assert actual == set((expected | {7: ("", 1, 70, False)}).items())
    assert result_df.count() == docs.count()


def test_empty_input_returns_no_rows(spark):
    assert quality_rules.apply_quality_rules(made_up.documents(spark, [])).isEmpty()
