"""Unsupervised anomaly detection on transactions using an isolation forest."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import total
from tillwatch.functions.risk import RISK_BANDS
from tillwatch.kernels.isolation import PathLengthScorer, grow_tree
from tillwatch.operators import metrics, sampling
from tillwatch.operators.features import (
    feature_vector,
    has_finite_features,
    with_features,
)
from tillwatch.operators.inference import build_kernel_columns, with_kernel_sum
from tillwatch.operators.ordering import describe, top_rows
from tillwatch.operators.profiles import PERCENTILES
from tillwatch.operators.reshape import aggregate_rows
from tillwatch.session import local_table, materialize

ANOMALY_COLUMNS = (
    "event_id",
    "event_time",
    "amt",
    "is_fraud",
    "anomaly_score",
    "anomaly_flag",
)

# 128 MB at 32 bytes per node. The default forest cannot exceed this and uses about a tenth of it.
MAX_BROADCAST_NODES = 4_000_000

_TREES_PER_TASK = 25
TREE_SCHEMA = (
    "tree_id bigint, depth bigint, child array<bigint>, feature array<bigint>,"
    " cut array<double>, path_length array<double>"
)


@dataclass(frozen=True)
class ForestParameters:
    """Isolation forest hyperparameters: tree count, rows per tree, total sample size and seed."""

    trees: int = 200
    rows_per_tree: int = 10_000
    sample_rows: int = 100_000
    seed: int = sampling.DEFAULT_SEED


@dataclass(frozen=True)
class IsolationForest:
    """A DataFrame of ``size`` fitted trees, loaded on first use and then cached."""

    trees: DataFrame
    size: int
    rows_per_tree: int
    max_broadcast_nodes: int = MAX_BROADCAST_NODES

    @cached_property
    def excess_parts(self) -> list[Column]:
        """Column expressions that sum to a row's mean excess path length."""
        if not self.size:
            return [F.lit([0.0])]
        trees_df = self.trees.withColumn("nodes", F.size("child"))
        max_nodes = self.size * (2 * self.rows_per_tree - 1)
        build_scorer = partial(
            PathLengthScorer, rows_per_tree=self.rows_per_tree, forest_size=self.size
        )
        return build_kernel_columns(
            trees_df, max_nodes, self.max_broadcast_nodes, build_scorer
        )

    def score(self, transactions: DataFrame) -> DataFrame:
        """Return the rows with finite features, adding ``anomaly_score`` and ``anomaly_flag``.

        The score is ``2 ** -(mean path length / expected path length) - 0.5``. Rows that score
        above 0 are flagged.
        """
        excess_df = with_kernel_sum(
            _filter_finite_features(transactions), "excess", self.excess_parts
        )
        anomaly_score = F.pow(2.0, -1 - F.col("excess")[0]) - 0.5
        score_cols = {
            "anomaly_score": anomaly_score,
            "anomaly_flag": (anomaly_score > 0).cast("int"),
        }
        return excess_df.withColumns(score_cols).drop("excess")


def fit_forest(
    history: DataFrame,
    parameters: ForestParameters = ForestParameters(),
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> IsolationForest:
    """Fit a forest on a seeded sample of the rows with finite features.

    If the sample has fewer than two distinct feature vectors, every score is 0.
    """
    vectors_df = _filter_finite_features(history).select(
        "event_id", feature_vector().alias("vector")
    )
    sample_df = sampling.sample_uniform(
        vectors_df, parameters.sample_rows, parameters.seed
    )
    rows_per_tree = min(sample_df.count(), parameters.rows_per_tree)
    if rows_per_tree < 2:
        return IsolationForest(
            local_table(history.sparkSession, [], TREE_SCHEMA), 0, rows_per_tree
        )
    trees_df = _grow_trees(sample_df, rows_per_tree, parameters.trees, parameters.seed)
    return IsolationForest(
        trees_df, parameters.trees, rows_per_tree, max_broadcast_nodes
    )


def evaluate_anomalies(anomalies: DataFrame) -> DataFrame:
    """Return one row of metrics comparing anomaly scores and flags with the fraud labels.

    Rates are null for empty groups.
    """
    is_flagged = F.col("score") > 0
    row_count = F.col("frauds") + F.col("others")
    anomaly_count = total(F.when(is_flagged, row_count))
    normal_count = total(F.when(~is_flagged, row_count))

    def fraud_rate(condition: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(condition, F.col("frauds"))),
            F.sum(F.when(condition, row_count)),
        )

    scores_df = materialize(anomalies.select("anomaly_score", "is_fraud"))
    return metrics.cumulative_counts_by_score(scores_df, "anomaly_score").agg(
        *metrics.areas(),
        total(row_count).alias("evaluation_rows"),
        anomaly_count.alias("anomalies_detected"),
        normal_count.alias("normal_transactions"),
        F.try_divide(anomaly_count, total(row_count)).alias("anomaly_rate"),
        fraud_rate(~is_flagged).alias("normal_group_fraud_rate"),
        fraud_rate(is_flagged).alias("anomaly_group_fraud_rate"),
    )


def fraud_by_flag(anomalies: DataFrame) -> DataFrame:
    """Return the transaction count, fraud count and fraud rate for each anomaly flag value."""
    rows = [
        [F.lit(flag).alias("anomaly_flag"), *_count_aggregates(_has_flag(flag))]
        for flag in (0, 1)
    ]
    fraud_rate = F.try_divide("fraud_count", "transactions")
    return aggregate_rows(anomalies, rows).withColumn("fraud_rate", fraud_rate)


def fraud_by_band_and_flag(scored_df: DataFrame) -> DataFrame:
    """Return transaction and fraud counts by risk band and anomaly flag, with per-band totals."""

    def build_row(band: str, flag: int) -> list[Column]:
        in_band = F.col("risk_band") == band
        key_cols = [F.lit(band).alias("risk_band"), F.lit(flag).alias("anomaly_flag")]
        return [
            *key_cols,
            *_count_aggregates(in_band & _has_flag(flag)),
            *_count_aggregates(in_band, "band_"),
        ]

    return aggregate_rows(
        scored_df, [build_row(band, flag) for band in RISK_BANDS for flag in (0, 1)]
    )


def score_summary(anomalies: DataFrame) -> DataFrame:
    """Return summary statistics and exact upper percentiles of the anomaly scores."""
    summary_df = describe(
        materialize(anomalies.select("anomaly_score")), "anomaly_score", PERCENTILES
    )
    stat_cols = [
        F.col(name).alias(f"score_{name}") for name in ("count", "mean", "std", "min")
    ]
    return summary_df.select(*stat_cols, *PERCENTILES, F.col("max").alias("score_max"))


def get_top_anomalies(anomalies: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` rows ranked by anomaly score, breaking ties by lowest event id."""
    selected_df = anomalies.select(*ANOMALY_COLUMNS).drop("anomaly_flag")
    return top_rows(selected_df, [F.desc("anomaly_score"), F.asc("event_id")], count)


def _filter_finite_features(transactions: DataFrame) -> DataFrame:
    return with_features(transactions).filter(has_finite_features())


def _grow_trees(
    sample_df: DataFrame, rows_per_tree: int, tree_count: int, seed: int
) -> DataFrame:
    """Grow the trees in groups, replicating the bounded sample to each group.

    Each tree depends only on the seed, its id and the sample order, not on partitioning.
    """
    group_count = -(-tree_count // _TREES_PER_TASK)

    def grow_tree_group(key: tuple[pa.Scalar, ...], sample_table: pa.Table) -> pa.Table:
        vectors = sample_table.sort_by("draw_no")["vector"].combine_chunks()
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        trees = []
        for tree_id in range(key[0].as_py(), tree_count, group_count):
            rng = np.random.default_rng([seed % 2**64, tree_id])
            subsample = matrix[rng.choice(len(matrix), rows_per_tree, replace=False)]
            trees.append({"tree_id": tree_id, **grow_tree(subsample, rng)})
        return pa.Table.from_pylist(trees)

    return (
        sample_df.select(
            "draw_no",
            "vector",
            F.explode(F.lit(list(range(group_count)))).alias("grove"),
        )
        .repartitionById(group_count, "grove")
        .groupBy("grove")
        .applyInArrow(grow_tree_group, TREE_SCHEMA)
    )


def _has_flag(flag: int) -> Column:
    return F.col("anomaly_flag") == flag


def _count_aggregates(condition: Column, prefix: str = "") -> list[Column]:
    return [
        F.count_if(condition).alias(f"{prefix}transactions"),
        F.count_if(condition & (F.col("is_fraud") == 1)).alias(f"{prefix}fraud_count"),
    ]
