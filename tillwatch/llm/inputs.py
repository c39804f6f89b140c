"""Corpus table loaders and settings shared by the queries and the pipeline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import packing, toxicity
from tillwatch.llm.encoding import resolve_tokenizer_path
from tillwatch.sources.tables import Work, repartition_for_workload

SCORE_THRESHOLD = 0.3


@dataclass(frozen=True)
class HoldoutFold:
    """A holdout split of the rows where ``crc32(str(doc_id)) % modulus == remainder``."""

    modulus: int
    remainder: int

    def is_held_out(self) -> Column:
        """Return the holdout predicate. It is never null: rows with a null id are not held out."""
        checksum = F.crc32(F.col("doc_id").cast("string"))
        return (checksum % self.modulus).eqNullSafe(self.remainder)

    def training(self, df: DataFrame) -> DataFrame:
        """Return the training split of ``df``."""
        return df.filter(~self.is_held_out())


LANGUAGE_FOLD = HoldoutFold(7, 2)
QUALITY_FOLD = HoldoutFold(5, 0)
TOXICITY_FOLD = HoldoutFold(4, 2)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus, repartitioning it if it has too few row groups to use all cores."""
    return repartition_for_workload(table(spark, data_dir, "documents"), Work.HEAVY)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier, excluding the held-out labels."""
    labels = TOXICITY_FOLD.training(table(spark, data_dir, "labels"))
    return toxicity.train(table(spark, data_dir, "documents"), labels)


def pack_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences of 2,048 subword tokens, ending each document with token id 1."""
    return packing.pack_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1, window=2048
    )
