"""Quality scoring with a k-nearest-neighbours (k-NN) classifier in a latent semantic space.

Each text is a vector of hashed terms from three feature groups: words, bytes and word shapes.
Latent semantic analysis (a truncated SVD of the labelled examples) reduces it to a few dimensions.
The example vectors are broadcast and every document is compared with all of them, block by block,
so the neighbour search is exact.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.llm.corpus import labelled_sample, map_text_column
from tillwatch.llm.words import CASE_SENSITIVE, TokenizedTexts
from tillwatch.validation import require_columns

_WORD_TERMS = 512
_BYTE_TERMS = 256
_SHAPE_TERMS = 256
_NUM_TERMS = _WORD_TERMS + _BYTE_TERMS + _SHAPE_TERMS
_BLOCK_ROWS = 128
_EPSILON = 1e-9

# Character classes for the word shape features; all other bytes are class 0.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".!?",
    ",;:",
    "\"'()[]-",
    "#$%&*+/<=>@\\^_`{|}~",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(k for k, chars in enumerate(_CHAR_CLASSES, 1) if chr(byte) in chars)
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model: the latent space projection, plus the examples' unit vectors and labels."""

    centre: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, terms: np.ndarray) -> np.ndarray:
        """Project rows of term weights to unit vectors. A text with no terms maps to zero."""
        return _embed(terms, self.centre, self.projection)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the similarity-weighted fraction of each text's neighbours that have label 1."""
        embeddings = self.embed(term_weights(texts))
        scores = np.full(
            len(embeddings), self.labels.mean() if len(self.labels) else 0.5
        )
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(embeddings) if k else 0, _BLOCK_ROWS):
            similarities = embeddings[start : start + _BLOCK_ROWS] @ self.vectors.T
            cutoff = np.maximum(
                np.partition(similarities, -k)[:, -k] - _EPSILON, _EPSILON
            )
            row_idx, example_idx = np.nonzero(similarities >= cutoff[:, None])
            total_weight = np.bincount(row_idx, similarities[row_idx, example_idx])
            positive_weight = np.bincount(
                row_idx, similarities[row_idx, example_idx] * self.labels[example_idx]
            )
            scores[start + row_idx] = positive_weight[row_idx] / total_weight[row_idx]
        return pa.array(scores)


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    dimensions: int = 48,
    neighbours: int = 15,
    max_examples: int = 10_000,
) -> NeighbourModel:
    """Fit the latent space on the texts labelled 0 or 1 in ``labels``.

    Only the ``max_examples`` ids with the lowest hashes are used. This bounds the data collected to
    the driver (4 kB per example) and the broadcast size (``8 * dimensions`` bytes per example).
    """
    examples = labelled_sample(docs, labels, label, max_examples)
    weights = map_text_column(docs.sparkSession, _term_weight_arrays, "array<float>")
    training_table = (
        examples.select("doc_id", "label", weights.alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    terms = (
        training_table["terms"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_TERMS)
    )
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    centre = terms.sum(axis=0, dtype=np.float64) / max(len(terms), 1)
    blocks = np.array_split(terms, len(terms) // 1024 + 1)
    scatter_matrix = sum(
        scaled.T @ scaled for scaled in ((block - centre) * idf for block in blocks)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(scatter_matrix)
    projection = idf[:, None] * eigenvectors[:, eigenvalues > _EPSILON][:, -dimensions:]
    vectors = np.concatenate([_embed(block, centre, projection) for block in blocks])
    return NeighbourModel(
        centre, projection, vectors, training_table["label"].to_numpy(), neighbours
    )


def score(
    docs: DataFrame, model: NeighbourModel, output_col: str = "quality_score"
) -> DataFrame:
    """Add a score from 0 to 1 to every row, based only on its text.

    Examples tied with the k-th neighbour also vote, and only positive cosine similarities count. A
    text with no such neighbour (e.g. an empty text) gets the fraction of examples with label 1, or
    0.5 if there are no examples.
    """
    require_columns(docs, ["text"], "documents")
    return docs.withColumn(
        output_col, map_text_column(docs.sparkSession, model, "double")
    )


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return the document-term matrix.

    Each weight is the square root of the term's relative frequency within its feature group, which
    makes it independent of text length.
    """
    words = TokenizedTexts(texts, CASE_SENSITIVE)
    (word_rows, _), hashes = words.windows(), words.hashes()
    repeats_previous = np.zeros(len(words), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        word_rows[1:] == word_rows[:-1]
    )
    first_class, last_class = (
        _BYTE_TO_CHAR_CLASS[words.codes[offsets]]
        for offsets in (words.starts, words.stops - 1)
    )
    shapes = (
        first_class << 5
        | last_class << 2
        | (words.stops - words.starts > 4) << 1
        | repeats_previous
    )
    byte_rows = np.repeat(word_rows, words.stops - words.starts)

    def compute_weights(
        rows: np.ndarray, terms: np.ndarray, num_terms: int
    ) -> np.ndarray:
        counts = np.bincount(
            rows * num_terms + terms, minlength=len(texts) * num_terms
        ).reshape(-1, num_terms)
        return np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(min=1))

    feature_groups = (
        compute_weights(word_rows, (hashes % _WORD_TERMS).view(np.int64), _WORD_TERMS),
        compute_weights(byte_rows, words.codes[words.codes != ord(" ")], _BYTE_TERMS),
        compute_weights(word_rows, shapes, _SHAPE_TERMS),
    )
    return np.hstack(feature_groups, dtype=np.float32)


def _term_weight_arrays(texts: pa.Array) -> pa.Array:
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * _NUM_TERMS
    return pa.ListArray.from_arrays(offsets, term_weights(texts).ravel())


def _embed(terms: np.ndarray, centre: np.ndarray, projection: np.ndarray) -> np.ndarray:
    embeddings = (terms - centre) @ projection * terms.any(axis=1, keepdims=True)
    return embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True).clip(
        min=_EPSILON
    )
