"""Compare models, or boosting stages of one model, on the same transactions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import risk
from tillwatch.functions.numbers import total
from tillwatch.operators import metrics, scoring
from tillwatch.operators.features import feature_table
from tillwatch.operators.models import SavedModel
from tillwatch.operators.reshape import pad_groups
from tillwatch.session import materialize


def evaluate_models(transactions: DataFrame, models: Sequence[SavedModel]) -> DataFrame:
    """Compute ranking and threshold metrics for each model.

    Each scan scores as many models as fit within a single model's broadcast limit.
    """
    scored_df = feature_table(transactions, "is_fraud")
    model_indices = range(len(models))
    node_count = 0
    for index, model in enumerate(models):
        if node_count and node_count + model.node_count > model.max_broadcast_nodes:
            scored_df, node_count = materialize(scored_df), 0
        # A model caches its broadcast, so use a copy whose broadcast is released after the scan.
        scored_df = scoring.with_probability(
            scored_df, replace(model), f"score_{index}"
        )
        node_count += model.node_count
    model_scores = F.array(*(f"score_{index}" for index in model_indices)).cast(
        "array<double>"
    )
    exploded_df = scored_df.select(
        "is_fraud", F.posexplode(model_scores).alias("place", "fraud_probability")
    )
    metrics_df = (
        pad_groups(
            metrics.cumulative_counts_by_score(materialize(exploded_df), by=["place"]),
            place=model_indices,
        )
        .groupBy("place")
        .agg(*metrics.areas(), *metrics.confusion_at_threshold(risk.DECISION_THRESHOLD))
    )

    def get_model_attribute(name: str) -> Column:
        values = F.lit([getattr(model, name) for model in models]).cast("array<string>")
        return values[F.col("place")].alias(name)

    return metrics_df.select(
        get_model_attribute("run_id"),
        get_model_attribute("model_version"),
        *metrics_df.columns[1:],
    )


def learning_curve(
    transactions: DataFrame, model: SavedModel, every: int = 25
) -> DataFrame:
    """Compute ranking metrics at intervals of ``every`` boosting rounds and at the final round.

    All stages are scored in a single pass.
    """
    rounds = sorted(
        row[0] for row in model.trees.select("boost_round").distinct().collect()
    )
    stages = [
        round_num
        for round_num in rounds
        if round_num % every == 0 or round_num == rounds[-1]
    ]
    staged_df = scoring.staged_probabilities(
        feature_table(transactions, "is_fraud"), model, stages
    )
    scores_df = materialize(
        staged_df.select("boost_round", "is_fraud", "fraud_probability")
    )
    flagged_count = F.when(
        F.col("score") >= risk.DECISION_THRESHOLD, F.col("frauds") + F.col("others")
    )
    counts_df = pad_groups(
        metrics.cumulative_counts_by_score(scores_df, by=["boost_round"]),
        boost_round=stages,
    )
    return counts_df.groupBy("boost_round").agg(
        *metrics.areas(), total(flagged_count).alias("flagged")
    )


def band_migration(
    transactions: DataFrame, baseline: SavedModel, candidate: SavedModel
) -> DataFrame:
    """Summarize how risk bands would change if the candidate model replaced the baseline."""
    scored_df = scoring.with_probability(
        feature_table(transactions, "is_fraud"), baseline, "before"
    )
    before, after = F.col("before"), F.col("after")
    return (
        scoring.with_probability(scored_df, candidate, "after")
        .groupBy(
            risk.risk_band(before).alias("baseline_band"),
            risk.risk_band(after).alias("candidate_band"),
        )
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(F.col("is_fraud") == 1).alias("fraud_count"),
            F.count_if(
                risk.predicted_class(before) != risk.predicted_class(after)
            ).alias("class_changes"),
            F.avg(F.abs(after - before)).alias("mean_probability_difference"),
        )
    )
