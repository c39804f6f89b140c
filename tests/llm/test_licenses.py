"""Test the filtered similarity join against a brute-force comparison of all block-template pairs."""

import random

import pytest

from tests.llm import made_up
from tests.llm.made_up import sorted_rows, alphanumeric_words
from tillwatch.llm import licenses


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = random.Random(17)

    def make_text(max_tokens):
        return " ".join(
            f"T{int(rng.expovariate(0.15))}" for _ in range(rng.randint(0, max_tokens))
        )

    templates = [(f"label{n}", make_text(14)) for n in range(12)]
    blocks_by_doc = [[make_text(40) for _ in range(4)] for _ in range(100)]
    expected = [
        (
            doc_id,
            block_idx,
            template_idx,
            len(template_tokens & block_tokens) / len(template_tokens),
        )
        for doc_id, blocks in enumerate(blocks_by_doc)
        for block_idx, block_tokens in enumerate(set(block.split()) for block in blocks)
        for template_idx, template_tokens in enumerate(
            set(text.split()) for _, text in templates
        )
        if template_tokens
        and len(template_tokens & block_tokens) / len(template_tokens) >= threshold
    ]
    docs = made_up.documents(
        spark, enumerate(".\n".join(blocks) for blocks in blocks_by_doc)
    )
    matches_df = licenses.find_matching_blocks(docs, templates, threshold)
    actual = matches_df.select("doc_id", "block", "template", "containment").collect()
    assert sorted_rows(actual) == expected and expected


def test_detects_line_wrapped_reworded_and_nested_notices(spark):
    multi_license = "Released UNDER the\nMIT-license. cc by nc"
    noncommercial = "Licensed under CC BY-NC"
    phrase_matches = {
        multi_license: (2, 1, 5, ["cc-by-nc", "mit"]),
        noncommercial: (1, 2, 2, ["cc-by-nc"]),
    }
    reworded = "This is free and unencumbered code released into the public domain"
    detected_licenses = {
        multi_license: (["cc-by-nc", "mit"], 1),
        noncommercial: (["cc-by-nc"], 1),
        reworded: (["unlicense"], 10 / 11),
        "Licensed under CC BY 4.0.\nAll rights reserved.": (
            ["all-rights-reserved", "cc-by"],
            1,
        ),
        "GNU Lesser General Public\nLicense, version 3": (["lgpl-3"], 1),
        "All is well.\nThe rights are reserved. thunder the mit license": ([], 0),
    }
    pairs = [
        *enumerate(detected_licenses),
        (None, multi_license),
        (0, multi_license),
        *made_up.edge_case_pairs(),
    ]
    expected = [
        (doc_id, len(alphanumeric_words(text)))
        + phrase_matches.get(text, (0, None, None, []))
        + detected_licenses.get(text, ([], 0))
        for doc_id, text in pairs
    ]
    result_df = licenses.scan_licenses(
        made_up.with_conflicting_columns(made_up.documents(spark, pairs))
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(expected)


def test_handles_empty_corpus_and_empty_notice_lists(spark):
    assert licenses.scan_licenses(made_up.documents(spark, [])).isEmpty()
    result_df = licenses.scan_licenses(
        made_up.documents(spark, [(1, "cc by nc")]), [], []
    )
    assert result_df.collect() == [(1, 3, 0, None, None, [], [], 0.0)]
