"""Test incremental token counts against a full re-encoding of the edited text."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tests.llm import made_up
from tests.llm.made_up import sorted_rows
from tillwatch.llm import token_counts
from tillwatch.llm.encoding import Encoder, resolve_tokenizer_path

EDITS_SCHEMA = "doc_id long, edit_no long, start long, length long, replacement string"
FRAGMENTS = [*"ab .,'\n1é́ 　Σ😀<", "'s", "'ll", "  ", "<|endoftext|>", " the", "ing"]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return Encoder(path)


def expected_edited_text(text, edits):
    for *_, start, length, replacement in edits:
        if start is not None:
            stop = max(start + (length or 0), start, 0)
            text = (
                (text or "")[: max(start, 0)]
                + (replacement or "")
                + (text or "")[stop:]
            )
    return text


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_segmented_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder.ids(pa.array(texts)).to_pylist() == list(map(ids_of, texts))


def test_counts_stay_exact_across_persisted_edit_rounds(spark, path, ids_of, tmp_path):
    rng = random.Random(8)

    def make_text(max_fragments):
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    def make_edit(edit_no):
        return (
            rng.randint(-3, 400),
            rng.choice([0, 1, 5, 90]),
            make_text(4 ** (edit_no % 4)),
        )

    texts = dict(
        enumerate([*(make_text(300) for _ in range(150)), *made_up.EDGE_CASE_TEXTS[:7]])
    )
    counts_df = token_counts.count_tokens(made_up.documents(spark, texts.items()), path)
    for round_no in range(2):
        edits = {
            doc_id: [(doc_id, n, *make_edit(n)) for n in range(doc_id % 12)]
            for doc_id in texts
        }
        texts = {
            doc_id: expected_edited_text(text, edits[doc_id])
            for doc_id, text in texts.items()
        }
        edits_df = made_up.rows(
            spark,
            EDITS_SCHEMA,
            [edit for doc_edits in edits.values() for edit in doc_edits],
        )
        updated_df = token_counts.apply_edits(
            token_counts.with_edits(counts_df, edits_df), path
        )
        updated_df.write.parquet(str(tmp_path / str(round_no)))
        counts_df = spark.read.parquet(str(tmp_path / str(round_no)))
        expected = [(doc_id, text, len(ids_of(text))) for doc_id, text in texts.items()]
        assert (
            sorted_rows(counts_df.select("doc_id", "text", "n_tokens").collect())
            == expected
        )


def test_edge_case_edits_give_exact_counts_with_bounded_reencoding(
    spark, path, ids_of, monkeypatch
):
    monkeypatch.setattr(token_counts, "CHUNK_BYTES", 1000)
    pairs = made_up.edge_case_pairs()
    edits = [
        (1000, 1, 0, None, "from nothing"),
        (1003, 1, None, 2, "no start"),
        (1004, 1, 0, 99, None),
        (1010, 1, 90_000, 3, " in the middle "),
        (1010, 2, 10**12, 0, " the end"),
        (-7, 1, 4, -2, "!"),
    ]
    edits_df = made_up.rows(
        spark, EDITS_SCHEMA, [*edits, edits[0], (None, 1, 0, 0, "x"), (5, 1, 0, 0, "x")]
    )
    docs = made_up.with_conflicting_columns(made_up.documents(spark, pairs))
    updated_df = token_counts.apply_edits(
        token_counts.with_edits(docs, edits_df).coalesce(1), path
    )
    texts = [
        (n, old, expected_edited_text(old, [edit for edit in edits if edit[0] == n]))
        for n, old in pairs
    ]
    expected = [
        (n, new, len(ids_of(old)), len(ids_of(new)), "mine") for n, old, new in texts
    ]
    actual = updated_df.select(
        "doc_id", "text", "n_tokens_before", "n_tokens", "edited"
    ).collect()
    assert sorted_rows(actual) == sorted_rows(expected)
    assert 0 < updated_df.agg(F.max("reencoded_chars")).first()[0] < 400


def test_empty_input_returns_no_counts(spark, path):
    counts_df = token_counts.count_tokens(made_up.documents(spark, []), path)
    with_edits_df = token_counts.with_edits(
        counts_df, made_up.rows(spark, EDITS_SCHEMA, [])
    )
    assert token_counts.apply_edits(with_edits_df, path).isEmpty()


def test_rejects_tokenizer_that_merges_across_spaces(tmp_path):
    Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).save(
        str(tmp_path / "whole.json")
    )
    with pytest.raises(ValueError, match="does not split"):
        Encoder(str(tmp_path / "whole.json"))
