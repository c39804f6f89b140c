"""Test SimHash groups against reference fingerprints and brute-force connected components."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm import made_up
from tests.llm.made_up import sorted_rows
from tillwatch.llm import simhash
from tillwatch.llm.components import connected_components


def expected_fingerprint(text, shingle_size=3):
    words = made_up.split_words(made_up.lower_ascii(text))
    shingles = (
        made_up.word_ngrams(words, min(shingle_size, len(words))) if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(bits)


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def expected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_near_duplicates():
    rng, texts = random.Random(1), []
    for _ in range(8):
        words = made_up.random_text(rng, 400).split()
        for _ in range(10):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return list(enumerate([*texts, texts[0].upper().replace(" ", "\n")]))


def test_groups_match_brute_force(spark):
    pairs = make_near_duplicates() + made_up.edge_case_pairs()
    doc_fingerprints = [(doc_id, expected_fingerprint(text)) for doc_id, text in pairs]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = expected_components(fingerprints, close_pairs(fingerprints, 3))
    expected = [
        (
            doc_id,
            fingerprint,
            min(
                n
                for n, v in doc_fingerprints
                if v in components[fingerprint] and n is not None
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]
    docs = made_up.with_conflicting_columns(made_up.documents(spark, pairs))
    assert sorted_rows(simhash.near_duplicate_groups(docs).collect()) == sorted_rows(
        expected
    )
    assert max(map(len, components.values())) > 3

    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    min_doc_ids = {
        min(components[fingerprint]): min_doc_id
        for _, fingerprint, min_doc_id in expected
    }
    actual = [
        (min(components[expected_fingerprint(row.text)]), row.doc_id)
        for row in deduplicated_df.collect()
    ]
    assert sorted(actual) == sorted(min_doc_ids.items())


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    a, b, c, d = (
        made_up.random_text(random.Random(seed), 40).lower() for seed in range(4)
    )
    pairs = [
        (1, a),
        (5, a),
        (None, a),
        (5, b),
        (7, b),
        (None, c),
        (None, c),
        (None, f"{c} "),
    ]
    docs = made_up.documents(spark, [*pairs, (9, d), (9, f"{d}\n"), (9, d)])
    single_partition, multi_partition = (
        simhash.drop_near_duplicates(docs.repartition(n)).collect() for n in (1, 5)
    )
    assert sorted_rows(single_partition) == sorted_rows(multi_partition)
    actual = sorted_rows((row.doc_id, row.text.strip()) for row in single_partition)
    assert actual == [(None, c), (1, a), (5, b), (9, d)]


@pytest.mark.parametrize(
    ("distance", "max_shard"), [(3, 2048), (3, 60), (1, 60), (5, 2048)]
)
def test_spanning_edges_preserve_components_with_skewed_shards(
    spark, distance, max_shard
):
    rng = random.Random(distance)

    def flip_bits(bits, count):
        return to_signed_int64(
            bits ^ sum(1 << bit for bit in rng.sample(range(64), count))
        )

    centres = [to_signed_int64(rng.getrandbits(64)) for _ in range(400)]
    fingerprints = {
        *centres,
        *(flip_bits(centre, rng.randint(1, 6)) for centre in centres),
    }
    fingerprints |= {flip_bits(centres[0], rng.randint(1, 5)) for _ in range(450)}
    fingerprints_df = made_up.rows(spark, "fingerprint long", zip(fingerprints))
    edges = simhash.find_spanning_edges(fingerprints_df, distance, max_shard).collect()
    assert expected_components(fingerprints, edges) == expected_components(
        fingerprints, close_pairs(fingerprints, distance)
    )


def test_components_of_chain_and_star_exceeding_task_edge_limit(spark):
    edges = [(n, n + 1) for n in range(300)] + [(-1, n) for n in range(1000, 1300)]
    edges += [(500, 501)] * 2
    edges_df = made_up.rows(spark, "a long, b long", [*edges, (9000, 9000)])
    roots = dict(connected_components(edges_df, links_per_task=150).collect())
    assert expected_components(roots, roots.items()) == expected_components(
        roots, edges
    )
    assert len(set(roots.values())) == 3


def test_empty_input_returns_no_groups(spark):
    groups = simhash.near_duplicate_groups(made_up.documents(spark, []))
    assert (
        groups.columns == ["doc_id", "fingerprint", "component_id"] and groups.isEmpty()
    )


def test_single_shingle_fingerprint_equals_its_hash(spark):
    docs = made_up.documents(spark, [(1, "just three words")])
    assert (
        simhash.compute_fingerprints(docs).first()[1]
        == docs.select(F.xxhash64("text")).first()[0]
    )
