"""Helpers for building small test corpora. All texts, insults and labels are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.session import local_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ka lo mi ren tus vö shi an Ed pré gu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  Words",
    "ÄRGER İst KELVINK  no break here \x1c\x00 😀 漢字かな",
    "line\nline\n\nline \nline\r\n \n ",
    "x" * 70_000,
    "again " * 400,
    "<|endoftext|> it's  <|endoftext|>don't. e.g., a,b 1.5,́x ́y",
]

# Names that collide with the operators' internal columns; some differ only in case.
CONFLICTING_COLUMNS = (
    "row_key found found_ bucket kind key mask shard group fingerprint spans tags label Score"
    " n_words n_removed kept host line lines words count start length ids edited token_tree a.b"
    " listed_id first rank stays"
).split()


def random_text(rng: random.Random, n_words: int) -> str:
    word_syllables = (
        rng.choices(SYLLABLES, k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def rows(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    columns = [field.split()[0] for field in schema.split(", ")]
    return local_table(spark, [dict(zip(columns, row)) for row in records], schema)


def documents(
    spark: SparkSession, pairs: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame with the full documents schema from ``(doc_id, text)`` pairs."""
    records = [(doc_id, text, "en", "host", len(text or "")) for doc_id, text in pairs]
    return rows(spark, DOCUMENTS_SCHEMA, records)


def edge_case_pairs(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return edge-case ``(doc_id, text)`` pairs.

    Covers ``EDGE_CASE_TEXTS``, a very long text, a duplicate row, a duplicate ID and null IDs.
    """
    rng = random.Random(first_id)
    pairs = list(enumerate([*EDGE_CASE_TEXTS, random_text(rng, 30_000)], first_id))
    duplicate = (-7, random_text(rng, 70))
    return [
        *pairs,
        duplicate,
        duplicate,
        (-7, random_text(rng, 60)),
        (None, duplicate[1]),
        (None, None),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def sorted_rows(records: Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, records), key=lambda row: [(v is not None, v) for v in row]
    )
