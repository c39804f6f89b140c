"""Test the quality and toxicity classifiers on synthetic texts and labels.

Held-out accuracy is covered in ``test_queries``.
"""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import made_up
from tests.llm.made_up import sorted_rows, random_text
from tillwatch.llm import quality_classifier, toxicity
from tillwatch.llm.corpus import labelled_sample

LABELS_SCHEMA = "doc_id long, quality int, toxic int"

parametrize_classifiers = pytest.mark.parametrize(
    "classifier", [quality_classifier, toxicity]
)


def make_labelled_text(rng, is_positive):
    """Generate random text. In positive examples, every fifth word is a synthetic all-caps insult."""
    words = random_text(rng, rng.randint(30, 200)).split()
    insults = ["GLORBFACE!", "ZNURK!", "ZNURKISH!"]
    if is_positive:
        words[::5] = [rng.choice(insults) for _ in words[::5]]
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(12)
    pairs = [
        *((n, make_labelled_text(rng, n % 4 == 0)) for n in range(200)),
        *made_up.edge_case_pairs(),
    ]
    labels = [(n, int(n % 4 == 0), int(n % 4 == 0)) for n in range(200)]
    labels += [
        (0, 1, 1),
        (1000, 0, 0),
        (-7, 0, 0),
        (1003, None, None),
        (1004, 7, 7),
        (None, 1, 1),
    ]
    docs = made_up.with_conflicting_columns(made_up.documents(spark, pairs))
    return docs, made_up.rows(spark, LABELS_SCHEMA, [*labels, (9999, 1, 1)])


@parametrize_classifiers
def test_classifies_unseen_texts_and_scores_edge_cases(spark, examples, classifier):
    rng = random.Random(13)
    model = classifier.train(*examples)
    pairs = [
        *((n, make_labelled_text(rng, n % 2)) for n in range(60)),
        *made_up.edge_case_pairs(),
    ]
    docs = made_up.with_conflicting_columns(made_up.documents(spark, pairs))
    scored = (
        classifier.score(docs, model, "score")
        .select("doc_id", "text", "score")
        .collect()
    )
    assert sorted_rows(row[:2] for row in scored) == sorted_rows(pairs)
    assert all(0 <= row.score <= 1 for row in scored)
    assert all(
        round(row.score) == row.doc_id % 2 for row in scored if row.doc_id in range(60)
    )
    assert (
        len({round(row.score, 9) for row in scored if not (row.text or "").strip()})
        == 1
    )


@parametrize_classifiers
def test_training_is_independent_of_partitioning(examples, classifier):
    docs, labels = examples
    texts = pa.array(
        [make_labelled_text(random.Random(n), n % 2) + " ZNURK!" * n for n in range(20)]
    )
    single_partition_model, multi_partition_model = (
        classifier.train(docs.repartition(n), labels, max_examples=90) for n in (1, 7)
    )
    assert single_partition_model(texts) == multi_partition_model(texts)


@parametrize_classifiers
def test_handles_empty_and_single_class_labels(spark, examples, classifier):
    docs, labels = examples
    untrained_model = classifier.train(docs, labels.limit(0))
    assert untrained_model(pa.array(["anything", None])).to_pylist() == [0.5, 0.5]
    assert classifier.score(made_up.documents(spark, []), untrained_model).isEmpty()
    single_class_model = classifier.train(docs, labels.filter("toxic = 0"))
    assert max(single_class_model(pa.array(["ZNURK!", ""])).to_pylist()) < 0.3


def test_labelled_sample_is_bounded_and_has_unique_valid_ids(examples):
    ids = [row.doc_id for row in labelled_sample(*examples, "toxic", 1000).collect()]
    assert sorted(ids) == [-7, *range(200), 1000]
    assert 24 <= labelled_sample(*examples, "toxic", 25).count() <= 25


def test_quality_score_matches_exact_knn_vote(examples):
    model = quality_classifier.train(*examples, neighbours=60)
    rng = random.Random(14)
    texts = pa.array(
        [make_labelled_text(rng, False) + " ZNURK!" * (n % 20) for n in range(300)]
    )
    expected = []
    for vector in model.embed(quality_classifier.term_weights(texts)):
        neighbours = sorted(zip(model.vectors @ vector, model.labels))[-60:]
        similarities, labels = np.array([pair for pair in neighbours if pair[0] > 0]).T
        expected.append(similarities @ labels / similarities.sum())
    assert model(texts).to_pylist() == pytest.approx(expected)
    assert any(0.1 < score < 0.9 for score in expected)


def test_drop_toxic_detects_spelling_variants_with_character_ngrams(spark, examples):
    variant_text = "lo mi, you glorbfaced znurks, superznurkish glorbfaces"
    texts = [random_text(random.Random(15), 40), variant_text, None]
    docs = made_up.documents(spark, enumerate(texts))
    clean_df = toxicity.drop_toxic(docs, toxicity.train(*examples), 0.3)
    assert clean_df.columns == docs.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [0, 2]


def test_learns_rare_insult_repeated_in_few_documents(spark):
    rng = random.Random(16)

    def make_text(insult):
        words = ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(150)]
        words[::30] = [insult + word[len(insult) :] for word in words[::30]]
        return " ".join(words)

    insults = ["znur"] * 2 + ["glorb"] * 18 + [""] * 130
    docs = made_up.documents(spark, enumerate(map(make_text, insults)))
    labels = made_up.rows(
        spark,
        LABELS_SCHEMA,
        [(n, 0, int(bool(insult))) for n, insult in enumerate(insults)],
    )
    scores = toxicity.train(docs, labels)(
        pa.array(map(make_text, ["znur", ""] * 10))
    ).to_pylist()
    assert min(scores[::2]) >= 0.3 > max(scores[1::2])
