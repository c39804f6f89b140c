"""A toxicity classifier on character n-grams with naive Bayes scaling (Wang and Manning, 2012).

Spark counts how often each hashed n-gram occurs in toxic and in clean examples. Each feature is
scaled by its log-count ratio, shrunk toward zero when the evidence is weak. A logistic regression
is then fitted on the scaled features, so discriminative n-grams are regularized lightly and the
rest heavily.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import GOLDEN_GAMMA, distinct, counts_to_offsets
from tillwatch.llm.buckets import Exchange
from tillwatch.llm.corpus import (
    labelled_sample,
    checkpoint_and_clean_shuffle,
    map_text_column,
)
from tillwatch.llm.words import ALPHANUMERIC, iter_chunks
from tillwatch.validation import require_columns

_HASH_BITS = 23
_HASH_MASK = 2**_HASH_BITS - 1
_COUNT_BUCKETS = 16
_BUCKET_CELLS = 2 * 2**_HASH_BITS // _COUNT_BUCKETS
_CHUNK_BYTES = 128 * 1024
# Added to every text length so that a single n-gram in a short text does not get a high density.
_PADDING_CHARS = 200
# Repeated occurrences count, but one example's contribution to an n-gram's ratio is capped.
_MAX_EXAMPLE_WEIGHT = 4

_SPARSE_ROW_SCHEMA = "array<struct<column: int, value: float>>"


@dataclass(frozen=True)
class NgramFeatures:
    """Hashes of the selected n-grams and their log-count ratios."""

    lengths: Sequence[int]
    grams: np.ndarray
    ratios: np.ndarray

    def matrix(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format as ``(row, column, value)``.

        Each value is the log-count ratio times the square root of the count per 100 characters.
        """
        code_points, text_lengths = _to_code_points(texts)
        coords = []
        for ngrams in _hash_ngrams(code_points, text_lengths, self.lengths):
            feature_ids = self._numbers[ngrams & _HASH_MASK]
            selected = np.flatnonzero(feature_ids)
            coords.append(
                ngrams[selected] >> _HASH_BITS << 32 | feature_ids[selected] - 1
            )
        coords, counts = distinct(np.concatenate(coords))
        row, column = np.divmod(coords, 2**32)
        density = 100 * counts / (text_lengths[row] + _PADDING_CHARS)
        return row, column, self.ratios[column] * np.sqrt(density)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return each row of :meth:`matrix` as a list of ``(column, value)`` structs."""
        row, column, value = self.matrix(texts)
        fields = [column.astype(np.int32), value.astype(np.float32)]
        offsets = counts_to_offsets(np.bincount(row, minlength=len(texts))).astype(
            np.int32
        )
        entries = pa.StructArray.from_arrays(fields, ["column", "value"])
        return pa.ListArray.from_arrays(offsets, entries)

    @cached_property
    def _numbers(self) -> np.ndarray:
        feature_ids = np.zeros(2**_HASH_BITS, np.min_scalar_type(len(self.grams)))
        feature_ids[self.grams] = np.arange(len(self.grams)) + 1
        return feature_ids


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model with one weight per feature, followed by the intercept."""

    features: NgramFeatures
    weights: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            _sigmoid(
                _compute_logits(*self.features.matrix(texts), self.weights, len(texts))
            )
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    lengths: Sequence[int] = range(3, 9),
    max_features: int = 4096,
    max_examples: int = 16_000,
    penalty: float = 0.125,
) -> ToxicityModel:
    """Fit the classifier on the texts labelled 0 or 1 in ``labels``.

    Samples the ``max_examples`` ids with the lowest hashes and selects the ``max_features`` n-grams
    with the highest chi-square scores. These limits bound how much data is collected and broadcast.
    Case and ASCII punctuation are ignored. With no training examples, every text scores 0.5.
    """
    examples = checkpoint_and_clean_shuffle(
        labelled_sample(docs, labels, label, max_examples)
    )
    features = _select_features(examples, tuple(lengths), max_features)
    sparse_rows = map_text_column(
        docs.sparkSession, features, _SPARSE_ROW_SCHEMA, _CHUNK_BYTES
    )
    train_table = (
        examples.select("doc_id", "label", sparse_rows.alias("cells"))
        .toArrow()
        .sort_by("doc_id")
    )
    sparse_rows = train_table["cells"].combine_chunks()
    row, (column, value) = (
        sparse_rows.value_parent_indices(),
        sparse_rows.flatten().flatten(),
    )
    matrix = [array.to_numpy() for array in (row, column, value)]
    objective = partial(
        _loss_and_gradient, *matrix, train_table["label"].to_numpy(), penalty
    )
    return ToxicityModel(
        features, _minimize(objective, np.zeros(len(features.grams) + 1))
    )


def score(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add a toxicity score from 0 to 1 to every row. Empty texts use only the intercept."""
    require_columns(docs, ["text"], "documents")
    return docs.withColumn(
        column, map_text_column(docs.sparkSession, model, "double", _CHUNK_BYTES)
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``."""
    require_columns(docs, ["text"], "documents")
    toxicity = map_text_column(docs.sparkSession, model, "double", _CHUNK_BYTES)
    return docs.filter(toxicity < threshold)


def _select_features(
    examples: DataFrame, lengths: Sequence[int], max_features: int
) -> NgramFeatures:
    count_type = np.min_scalar_type(_MAX_EXAMPLE_WEIGHT * examples.count())
    exchange = Exchange(_COUNT_BUCKETS, cell=np.int32, count=count_type)

    def select_top_ngrams(bucket: pa.Table) -> pa.Table:
        clean, toxic = (
            np.bincount(*exchange.unpack(bucket), _BUCKET_CELLS).reshape(-1, 2).T
        )
        # A bucket is a random sample of all n-grams, so its totals estimate the class proportions.
        ngram_totals = clean + toxic
        total_clean = clean.sum()
        total_toxic = toxic.sum()
        deviation = toxic * total_clean - clean * total_toxic
        chi_square = deviation**2 / (ngram_totals * total_clean * total_toxic).clip(
            min=1
        )
        top_idx = np.argsort(-chi_square, kind="stable")[:max_features]
        # Smooth with one pseudocount, split by the class prior, to keep the ratio finite.
        prior = (total_toxic + 1) / (total_clean + total_toxic + 2)
        ratio = np.log(
            (toxic[top_idx] / prior + 1) / (clean[top_idx] / (1 - prior) + 1)
        )
        ngrams = bucket["bucket"][0].as_py() * len(ngram_totals) + top_idx
        return pa.table(
            {"gram": ngrams, "ratio": ratio, "chi_square": chi_square[top_idx]}
        )

    counts = examples.mapInArrow(
        partial(_count_ngrams, exchange, lengths), exchange.schema
    )
    top_features = (
        exchange.deliver(counts)
        .applyInArrow(select_top_ngrams, "gram long, ratio double, chi_square double")
        .filter(F.col("chi_square") > 0)
        .orderBy(F.desc("chi_square"), "gram")
        .limit(max_features)
        .toArrow()
    )
    ngrams, ratios, chi_squares = (column.to_numpy() for column in top_features.columns)
    return NgramFeatures(lengths, ngrams, _shrink_ratios(ratios, np.sqrt(chi_squares)))


def _shrink_ratios(ratios: np.ndarray, z_scores: np.ndarray) -> np.ndarray:
    """Shrink each log-count ratio by the fraction of its z-score attributable to noise.

    Among millions of n-grams, many look significant by chance, so the lowest selected z-score
    estimates the noise floor. The floor is capped so that the strongest features keep at least half
    of their ratio, even when all scores are equal.
    """
    noise_floor = z_scores.min(initial=z_scores.max(initial=0) / 2)
    return ratios * (1 - noise_floor / z_scores)


def _count_ngrams(
    exchange: Exchange, lengths: Sequence[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count occurrences by n-gram and label within one partition, capped per example."""
    totals = np.zeros(_COUNT_BUCKETS * _BUCKET_CELLS, np.int32)
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        unique_ngrams = counts = np.zeros(0, np.int64)
        for ngrams in _hash_ngrams(*_to_code_points(chunk["text"]), lengths):
            unique_ngrams, counts = distinct(
                np.append(np.repeat(unique_ngrams, counts), ngrams)
            )
            counts = counts.clip(max=_MAX_EXAMPLE_WEIGHT).astype(np.int32)
        label = chunk["label"].to_numpy()[unique_ngrams >> _HASH_BITS]
        np.add.at(totals, (unique_ngrams & _HASH_MASK) * 2 + label, counts)
    for bucket, counts in enumerate(np.split(totals, _COUNT_BUCKETS)):
        cells = np.flatnonzero(counts)
        yield exchange.pack(np.full(len(cells), bucket), cells, counts[cells])


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize and space-pad the texts, then return their concatenated code points and lengths."""
    normalized = [
        f" {text.translate(ALPHANUMERIC).decode(errors='replace').lower()} "
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
    code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
    return code_points, np.array([len(text) for text in normalized])


def _hash_ngrams(
    code_points: np.ndarray, text_lengths: np.ndarray, lengths: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield chunks of n-gram hashes with the row index in the high bits. A text may span chunks."""
    rows = np.repeat(np.arange(len(text_lengths), dtype=np.int32), text_lengths)
    for start in range(0, len(code_points), _CHUNK_BYTES):
        chunk = slice(start, start + _CHUNK_BYTES + max(lengths))
        row_bits = rows[chunk].astype(np.int64) << _HASH_BITS
        hashes = np.zeros(len(row_bits) + 1, np.uint64)
        results = []
        for length in range(1, max(lengths) + 1):
            hashes = (hashes[:-1] ^ code_points[chunk][length - 1 :]) * GOLDEN_GAMMA
            hashes ^= hashes >> 32
            if length in lengths:
                ngrams = (hashes[:_CHUNK_BYTES] >> 64 - _HASH_BITS).view(np.int64)
                start_row = row_bits[: len(ngrams)]
                end_row = row_bits[length - 1 :][: len(ngrams)]
                results.append((start_row | ngrams)[start_row == end_row])
        yield np.concatenate(results)


def _compute_logits(
    row: np.ndarray,
    column: np.ndarray,
    value: np.ndarray,
    weights: np.ndarray,
    size: int,
) -> np.ndarray:
    return np.bincount(row, value * weights[column], size) + weights[-1]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _loss_and_gradient(
    row: np.ndarray,
    column: np.ndarray,
    value: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    weights: np.ndarray,
) -> tuple[float, np.ndarray]:
    logits = _compute_logits(row, column, value, weights, len(labels))
    errors = _sigmoid(logits) - labels
    loss = (
        np.logaddexp(0, logits).sum()
        - logits @ labels
        + penalty / 2 * weights @ weights
    )
    gradient = np.append(
        np.bincount(column, value * errors[row], len(weights) - 1), errors.sum()
    )
    return loss, gradient + penalty * weights


def _minimize(objective: Callable, x: np.ndarray, max_iter: int = 200) -> np.ndarray:
    """Minimize a strictly convex ``objective`` returning ``(value, gradient)`` with L-BFGS."""
    (value, gradient), history = objective(x), deque(maxlen=10)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-3:
            break
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        delta_x, delta_grad = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = step + delta_x * (alpha - delta_grad @ step / (delta_x @ delta_grad))
        while (trial := objective(x + step))[0] > value + 1e-4 * (gradient @ step):
            step = step / 2
        if trial[0] >= value:
            break
        history.append((step, trial[1] - gradient))
        x, (value, gradient) = x + step, trial
    return x
