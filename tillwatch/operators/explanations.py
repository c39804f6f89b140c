"""SHAP explanations and feature importance for the fraud model.

Contributions are in log-odds; positive values increase the fraud probability.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import ratio_or_zero
from tillwatch.functions.risk import DECISION_THRESHOLD
from tillwatch.operators import sampling, scoring
from tillwatch.operators.features import feature_table, feature_vector
from tillwatch.operators.inference import with_kernel_sum
from tillwatch.operators.models import SavedModel
from tillwatch.operators.reshape import aggregate_rows
from tillwatch.schemas import FEATURE_INPUTS, FEATURES
from tillwatch.session import materialize
from tillwatch.sources import storage

EXPLAINED_SAMPLE_ROWS = 5_000

_SAMPLE_ROWS_PER_TASK = 1_000

# Each task first precomputes lookup tables for the model; less input would not amortize that cost.
_LEAST_BYTES_PER_TASK = storage.MEGABYTE
_MOST_BYTES_PER_TASK = 32 * storage.MEGABYTE


def contributions(transactions: DataFrame, model: SavedModel) -> DataFrame:
    """Return SHAP values, with one row per transaction and feature.

    A transaction's margin equals ``base_value`` plus the sum of its SHAP values.
    """
    shap_df = _with_shap(feature_table(transactions, "event_id"), model)
    base_value = model.base_margin + F.col("shap")[len(FEATURES)]
    return shap_df.select(
        "event_id", F.inline(_contribution_entries()), base_value.alias("base_value")
    )


def importance(transactions: DataFrame, model: SavedModel) -> DataFrame:
    """Rank the features by mean absolute SHAP value over ``transactions``."""
    rows = [
        [
            F.lit(name).alias("feature"),
            F.count("*").alias("explained_rows"),
            F.coalesce(F.avg(F.abs(F.col("shap")[index])), F.lit(0.0)).alias(
                "mean_absolute_shap"
            ),
        ]
        for index, name in enumerate(FEATURES)
    ]
    mean_shap_df = aggregate_rows(_with_shap(feature_table(transactions), model), rows)
    return mean_shap_df.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc("mean_absolute_shap")))
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Rebalance file-backed transactions into equal-sized partitions, spread evenly over cores.

    Rows are expensive to explain, and a filter can leave them all in a few files. Small or
    already repartitioned inputs are returned unchanged.
    """
    size_bytes = storage.size_in_bytes(df)
    core_count = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(size_bytes / _MOST_BYTES_PER_TASK / core_count)
    task_count = min(tasks_per_core * core_count, size_bytes // _LEAST_BYTES_PER_TASK)
    if task_count <= 1 or storage.is_repartitioned(df):
        return df
    # Partition by a hash: round-robin would sort each split in memory, and the id as a key would
    # be wider than the rest of the row.
    hashed_df = df.withColumn("row_hash", F.hash("event_id", *FEATURE_INPUTS))
    return hashed_df.repartition(task_count, "row_hash").drop("row_hash")


def sample_for_explanation(
    transactions: DataFrame,
    size: int = EXPLAINED_SAMPLE_ROWS,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Return a seeded sample, repartitioned because each row is expensive to explain."""
    sample_df = sampling.sample_uniform(
        transactions.select("event_id", "is_fraud", *FEATURE_INPUTS), size, seed
    )
    return sample_df.repartition(max(size // _SAMPLE_ROWS_PER_TASK, 1), "event_id")


def explain_riskiest(
    transactions: DataFrame, model: SavedModel, count: int = 10
) -> DataFrame:
    """Return the top ``count`` contributions by magnitude for the highest-scoring transaction."""
    # Materialize first: in the same plan as the explainer, the top-1 query would become a full sort.
    top_df = materialize(
        scoring.get_top_risk_rows(_score_features(transactions, model), 1).drop("rank")
    )
    return _get_top_contributions(
        _with_shap(top_df, model), F.abs, count, "rank"
    ).select(
        "rank",
        "event_id",
        "fraud_probability",
        "feature",
        "feature_value",
        "shap_value",
    )


def reason_codes(
    transactions: DataFrame, model: SavedModel, count: int = 3
) -> DataFrame:
    """Return up to ``count`` of the largest positive contributions per flagged transaction.

    Only flagged rows are explained. Contributions are ranked within each row, avoiding a shuffle.
    """
    scored_df = _score_features(transactions, model)
    flagged_df = scored_df.filter(F.col("fraud_probability") >= DECISION_THRESHOLD)
    reasons_df = _get_top_contributions(
        _with_shap(flagged_df, model), F.positive, count, "reason_rank"
    )
    return reasons_df.filter(F.col("shap_value") > 0)


def split_gain_importance(model: SavedModel) -> DataFrame:
    """Return each feature's split count, mean gain and importance (normalized mean gain)."""
    nodes_df = model.trees.select(
        F.inline(F.arrays_zip("left_children", "split_indices", "gains"))
    )

    def build_row(index: int, name: str) -> list[Column]:
        gain = F.when(F.col("split_indices") == index, F.col("gains"))
        return [
            F.lit(name).alias("feature"),
            F.count(gain).alias("split_count"),
            F.coalesce(F.avg(gain), F.lit(0.0)).alias("mean_gain"),
        ]

    splits_df = nodes_df.filter(F.col("left_children") != -1)
    gains_df = aggregate_rows(
        splits_df, [build_row(index, name) for index, name in enumerate(FEATURES)]
    )
    total_gain = F.sum("mean_gain").over(Window.partitionBy())
    return gains_df.withColumn(
        "importance", ratio_or_zero(F.col("mean_gain"), total_gain)
    )


def _score_features(transactions: DataFrame, model: SavedModel) -> DataFrame:
    return scoring.with_probability(feature_table(transactions, "event_id"), model)


def _with_shap(features: DataFrame, model: SavedModel) -> DataFrame:
    return with_kernel_sum(features, "shap", model.contribution_parts)


def _contribution_entries() -> Column:
    """Build an array of structs holding each feature's name, value and SHAP value."""
    return F.arrays_zip(
        F.lit(list(FEATURES)).alias("feature"),
        feature_vector().alias("feature_value"),
        F.slice("shap", 1, len(FEATURES)).alias("shap_value"),
    )


def _get_top_contributions(
    shap_df: DataFrame, rank_by: Callable[[Column], Column], count: int, rank_col: str
) -> DataFrame:
    """Return each row's top ``count`` contributions by ``rank_by``; feature order breaks ties."""

    def with_sort_key(entry: Column, index: Column) -> Column:
        return F.struct(-rank_by(entry["shap_value"]), index, entry.alias("entry"))

    top_entries = F.slice(
        F.sort_array(F.transform(_contribution_entries(), with_sort_key)), 1, count
    )
    return shap_df.select(
        "event_id", "fraud_probability", F.posexplode(top_entries)
    ).select(
        "event_id",
        (F.col("pos") + 1).alias(rank_col),
        "fraud_probability",
        "col.entry.*",
    )
