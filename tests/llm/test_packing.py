"""Test that sequence packing preserves every document's token IDs exactly."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import made_up
from tests.llm.made_up import sorted_rows
from tillwatch.llm import packing
from tillwatch.llm.encoding import resolve_tokenizer_path

WINDOW, END, PAD = 256, 1, 49407


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def pairs():
    rng = random.Random(9)
    texts = (
        made_up.random_text(rng, int(rng.lognormvariate(3, 1))) for _ in range(900)
    )
    return [*enumerate(texts), *made_up.edge_case_pairs(), (5000, "a " * (WINDOW - 1))]


def pack_docs(docs, tokenizer_path):
    return packing.pack_documents(docs, tokenizer_path, END, WINDOW, docs_per_shard=400)


def test_every_token_is_packed_exactly_once(spark, path, pairs):
    tokenizer, expected = Tokenizer.from_file(path), []
    for doc_id, text in pairs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        expected += [
            (doc_id, n, ids[n : n + WINDOW], len(ids))
            for n in range(0, len(ids), WINDOW)
        ]
    pieces_df = pack_docs(
        made_up.with_conflicting_columns(made_up.documents(spark, pairs)), path
    )
    actual = [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist(), row.doc_tokens)
        for row in pieces_df.collect()
    ]
    assert sorted_rows(actual) == sorted_rows(expected)

    unpacked = []
    sequences = packing.assemble_sequences(pieces_df, PAD, WINDOW).collect()
    for sequence in sequences:
        n_tokens = 0
        for offset, length, doc_id, start in sequence.pieces:
            assert offset == n_tokens
            n_tokens += length
            unpacked.append((doc_id, start, sequence.input_ids[offset:n_tokens]))
        assert n_tokens == sequence.n_tokens <= WINDOW
        assert sequence.input_ids[n_tokens:] == [PAD] * (WINDOW - n_tokens) * (
            n_tokens.bit_count() > 1
        )
    assert sorted_rows(unpacked) == sorted_rows(row[:3] for row in expected)
    assert sum(sequence.n_tokens for sequence in sequences) > 0.97 * WINDOW * len(
        sequences
    )


def test_packing_is_independent_of_partitioning(spark, path, pairs):
    docs = made_up.documents(spark, pairs)
    single_partition_rows, multi_partition_rows = (
        sorted_rows(pack_docs(docs.repartition(n), path).collect()) for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(10)
    packer = packing.SumOfSquaresPacker(20)
    bin_loads = defaultdict(int)

    def sum_of_squares(loads):
        return sum(
            count**2 for load, count in Counter(loads.values()).items() if 0 < load < 20
        )

    for _ in range(400):
        length = rng.randint(1, 20)
        candidates = [*bin_loads.items(), (len(bin_loads), 0)]
        min_cost = min(
            sum_of_squares(bin_loads | {n: load + length})
            for n, load in candidates
            if load + length <= 20
        )
        bin_id, offset = packer.place(length)
        assert bin_loads[bin_id] == offset
        bin_loads[bin_id] += length
        assert bin_loads[bin_id] <= 20 and sum_of_squares(bin_loads) == min_cost


def test_empty_table_produces_no_sequences(spark, path):
    assert packing.assemble_sequences(
        pack_docs(made_up.documents(spark, []), path), PAD
    ).isEmpty()
