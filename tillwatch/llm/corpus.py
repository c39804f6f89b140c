"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.words import CHUNK_BYTES, iter_chunks
from tillwatch.session import broadcast_if_small, materialize, session_options
from tillwatch.validation import require_columns

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a string."""
    require_columns(docs, ["doc_id", "text"], "documents")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its upstream shuffle files, which are no longer needed."""
    with session_options(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # A DataFrame captures this setting when it is created, not when it is executed.
        return materialize(df.select("*"))


def row_key(*extra_columns: str) -> Column:
    """Return a hash that, with ``doc_id``, identifies a row even if its id is null or reused."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text", *extra_columns)


def join_results(
    docs: DataFrame, results: DataFrame, join_key: Column
) -> tuple[DataFrame, str]:
    """Left-join ``results`` to ``docs`` as a struct; return the DataFrame and the struct's name.

    ``results`` has one row per ``doc_id`` and ``row_key``. It is the build side of a shuffle hash
    join, so the texts are neither sorted nor held in memory.
    """
    struct_name = unique_column_name(docs, "found")
    key_name = unique_column_name(docs, "row_key")
    result_structs = results.select(F.struct("*").alias(struct_name)).hint(
        "shuffle_hash"
    )
    same_id = F.col("doc_id").eqNullSafe(F.col(struct_name)["doc_id"])
    same_key = F.col(key_name) == F.col(struct_name)["row_key"]
    # Computing the key as a column avoids shuffling the text when nothing downstream reads it.
    keyed_docs = docs.withColumn(key_name, join_key)
    return (
        keyed_docs.join(result_structs, same_id & same_key, "left").drop(key_name),
        struct_name,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def semi_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` and :func:`row_key` are in ``keys_df``, which is read twice."""
    return _filter_by_keys(docs, keys_df, "left_semi")


def anti_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop the documents listed in ``keys_df``; the complement of :func:`semi_join_docs`."""
    return _filter_by_keys(docs, keys_df, "left_anti")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for the ``max_examples`` lowest-hash labelled ids.

    Labels other than 0 and 1 and those with a null id are skipped. Rows are deduplicated by id,
    keeping the maximum label and the maximum text.
    """
    require_columns(labels, ["doc_id", label_col], "labels")
    sampled_labels = (
        labels.filter(
            F.col("doc_id").isNotNull() & F.col(label_col).cast("double").isin(0, 1)
        )
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    num_partitions = min(
        docs.sparkSession.sparkContext.defaultParallelism, max_examples // 1000 + 1
    )
    repartitioned = examples.repartition(num_partitions, "doc_id")
    return repartitioned.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def broadcast_by_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object from this package along with its code. The caller must bound its size."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def map_text_column(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Broadcast ``func`` and apply it to the ``text`` column as an Arrow UDF, without a shuffle."""
    broadcast_func = broadcast_by_value(spark, func)

    @F.arrow_udf(return_type)
    def map_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(broadcast_func.value, iter_chunks(batches, chunk_bytes))

    return map_text(F.col("text").cast("string"))


def _filter_by_keys(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    id_name = unique_column_name(docs, "listed_id")
    key_name = unique_column_name(docs, "row_key")
    join_keys = keys_df.select("doc_id", "row_key").toDF(id_name, key_name)
    join_condition = F.col("doc_id").eqNullSafe(F.col(id_name)) & (
        row_key() == F.col(key_name)
    )
    return docs.join(
        broadcast_if_small(join_keys, otherwise="shuffle_hash"), join_condition, how
    )


class _PickleByValue:
    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
