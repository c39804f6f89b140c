"""Test the Bloom filter language model against exact n-gram counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm import made_up
from tests.llm.made_up import sorted_rows, word_ngrams
from tillwatch.llm import buckets, language_model, lookup

END_TOKEN = None


def tokenize(text):
    return [*made_up.split_words(made_up.lower_ascii(text)), END_TOKEN]


def markov_text(rng, n_words):
    """Generate text from a Markov chain in which each word has two possible successors."""
    states = [rng.randrange(200)]
    while len(states) < n_words:
        states.append((states[-1] * 7 + rng.randint(1, 2)) % 200)
    return " ".join(f"w{state}" for state in states)


@pytest.fixture(scope="module")
def training():
    rng = random.Random(4)
    return [
        *enumerate(markov_text(rng, 80) for _ in range(200)),
        *made_up.edge_case_pairs(),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    docs = made_up.with_conflicting_columns(made_up.documents(spark, training))
    return language_model.train(docs, text_bytes_per_bucket=50_000)


def test_base_scores_are_exact_and_bloom_scores_are_within_tolerance(
    spark, training, model
):
    unigram_counts = Counter(token for _, text in training for token in tokenize(text))
    bigram_counts = Counter(
        bigram
        for _, text in training
        for bigram in word_ngrams([END_TOKEN, *tokenize(text)], 2)
    )
    assert (model.train_tokens, model.vocabulary) == (
        unigram_counts.total(),
        len(unigram_counts),
    )

    def compute_unigram_prob(token):
        return (unigram_counts[token] + 1) / (
            unigram_counts.total() + len(unigram_counts) + 1
        )

    unigram_probs = {
        token: compute_unigram_prob(token) for token in [*unigram_counts, "unseen"]
    }

    def compute_expected_row(doc_id, text):
        tokens, base_score, score = tokenize(text), 0, 0
        for prev, token in zip([END_TOKEN, *tokens], tokens):
            weight = 0.5 / (unigram_counts[prev] + 20)
            unigram_prob = unigram_probs.get(token, unigram_probs["unseen"])
            base_score += math.log10(unigram_prob)
            interpolated = (
                weight * bigram_counts[prev, token]
                + (1 - weight * unigram_counts[prev]) * unigram_prob
            )
            score += math.log10(interpolated)
        return (
            doc_id,
            len(tokens),
            sum(token in unigram_counts for token in tokens),
            base_score,
            score,
        )

    pairs = [*training, (5000, "words never Seen w1 W8")]
    scored_df = language_model.score(
        made_up.with_conflicting_columns(made_up.documents(spark, pairs)), model
    )
    expected_rows = sorted_rows(compute_expected_row(*pair) for pair in pairs)
    for actual, expected in zip(
        sorted_rows(scored_df.collect()), expected_rows, strict=True
    ):
        assert actual[:4] == (*expected[:3], pytest.approx(expected[3], rel=1e-10))
        assert abs(actual[4] - expected[4]) / expected[1] < math.log10(2)


@pytest.mark.parametrize("order", [2, 3])
def test_held_out_text_scores_higher_than_shuffled_text(spark, training, order):
    model = language_model.train(made_up.documents(spark, training[:200]), order)
    words = markov_text(random.Random(5), 300).split()
    texts = [" ".join(words), " ".join(random.Random(6).sample(words, len(words)))]
    scored_df = language_model.score(made_up.documents(spark, enumerate(texts)), model)
    original, shuffled = sorted(scored_df.collect())
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert (
        original.score > original.base_score / 2
        and shuffled.score < shuffled.base_score
    )


@pytest.mark.parametrize("direct_buckets", [3, 100])
def test_cogroup_fallback_matches_broadcast_scores(
    spark, training, model, monkeypatch, direct_buckets
):
    monkeypatch.setattr(buckets, "MAX_DIRECT_BUCKETS", direct_buckets)
    monkeypatch.setattr(lookup, "CHUNK_BYTES", 40_000)
    docs = made_up.documents(spark, training)
    cogrouped_df = language_model.score(docs, model, max_broadcast_bytes=0)
    assert (
        "FlatMapCoGroups"
        in cogrouped_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted_rows(cogrouped_df.collect()) == sorted_rows(
        language_model.score(docs, model).collect()
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(7)
    keys = rng.integers(0, 2**64, 100_000, np.uint64)
    counts = np.append(rng.zipf(1.8, 49_999), 2**45)
    bloom_filter = language_model.build_bloom_filter(keys[:50_000], counts)
    true_levels = np.append(np.log2(counts).astype(int) + 1, np.zeros(50_000))
    single_filter_args = np.array([0, len(bloom_filter)]), np.zeros(len(keys), int)
    errors = (
        language_model.probe_levels(bloom_filter, *single_filter_args, keys)
        - true_levels
    )
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.025
        and (errors > 1).mean() < 0.001
    )


@pytest.mark.parametrize("limit", [-1, language_model.MAX_BROADCAST_BYTES])
def test_handles_empty_tables(spark, model, limit):
    empty_df = made_up.documents(spark, [])
    single_doc_df = made_up.documents(spark, [(1, "a b")])
    assert language_model.score(empty_df, model, max_broadcast_bytes=limit).isEmpty()
    scored_df = language_model.score(
        single_doc_df, language_model.train(empty_df), max_broadcast_bytes=limit
    )
    assert scored_df.collect() == [(1, 3, 0, 0.0, 0.0)]
