"""Score transactions with a saved model. Scoring requires no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import risk
from tillwatch.operators.features import with_features
from tillwatch.operators.inference import with_kernel_sum
from tillwatch.operators.models import SavedModel
from tillwatch.operators.ordering import top_rows
from tillwatch.operators.reshape import explode_rows
from tillwatch.schemas import GOLD_COLUMNS, PUBLISHED_SCORES
from tillwatch.validation import ContractError, with_row_check, require_columns


def with_probability(
    features: DataFrame, model: SavedModel, output_col: str = "fraud_probability"
) -> DataFrame:
    """Add the model's fraud probability. A missing feature follows each split's default branch."""
    summed = with_kernel_sum(features, "leaf_sums", model.margin_parts)
    return summed.withColumn(
        output_col, _probability(F.col("leaf_sums")[0], model)
    ).drop("leaf_sums")


def staged_probabilities(
    features: DataFrame, model: SavedModel, boost_rounds: Sequence[int]
) -> DataFrame:
    """Return each row once per ``boost_round``, scored using the trees up to that round."""
    summed = with_kernel_sum(
        features, "leaf_sums", model.staged_margin_parts(boost_rounds)
    )
    stages = F.arrays_zip(F.lit(list(boost_rounds)).alias("boost_round"), "leaf_sums")
    return (
        summed.select(*features.columns, F.inline(stages))
        .withColumn("fraud_probability", _probability(F.col("leaf_sums"), model))
        .drop("leaf_sums")
    )


def score(
    transactions: DataFrame,
    model: SavedModel,
    threshold: float = risk.DECISION_THRESHOLD,
) -> DataFrame:
    """Add the feature, fraud probability, decision and model lineage columns."""
    lineage = {
        "model_threshold": F.lit(float(threshold)),
        "model_version": F.lit(model.model_version),
        "model_run_id": F.lit(model.run_id),
    }
    return with_decision(
        with_probability(with_features(transactions), model).withColumns(lineage)
    )


def with_decision(scored: DataFrame) -> DataFrame:
    """Add ``predicted_fraud``, based on each row's ``model_threshold``, and ``risk_band``."""
    probability = F.col("fraud_probability")
    return scored.withColumns(
        {
            "predicted_fraud": risk.predicted_class(
                probability, F.col("model_threshold")
            ),
            "risk_band": risk.risk_band(probability),
        }
    )


def gold_rows(transactions: DataFrame, model: SavedModel) -> DataFrame:
    """Score transactions and select the Gold columns."""
    return score(transactions, model).select(*GOLD_COLUMNS)


def to_gold_schema(published: DataFrame) -> DataFrame:
    """Convert stored scores to the Gold schema, deriving features, class and risk band per row."""
    require_columns(published, PUBLISHED_SCORES.names, "the table of stored scores")
    return with_decision(with_features(published)).select(*GOLD_COLUMNS)


def enforce_gold_contract(df: DataFrame) -> DataFrame:
    """Check eagerly for exactly the Gold columns, and validate scores lazily at execution time."""
    require_columns(df, GOLD_COLUMNS, "the Gold output")
    extra_cols = [name for name in df.columns if name not in GOLD_COLUMNS]
    if extra_cols:
        raise ContractError(
            f"the Gold output must not publish: {', '.join(extra_cols)}"
        )
    validated_probability = _valid_probability(F.col("fraud_probability"))
    return df.withColumn("fraud_probability", validated_probability).select(
        *GOLD_COLUMNS
    )


def decision_counts(scored: DataFrame) -> DataFrame:
    """Count the rows in each risk band and in each predicted class."""
    measures = [
        [F.lit(name).alias("measure"), F.col(name).cast("string").alias("label")]
        for name in ("risk_band", "predicted_fraud")
    ]
    labels = scored.select(explode_rows(measures))
    return labels.groupBy("measure", "label").agg(F.count("*").alias("row_count"))


def get_top_risk_rows(scored: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows ranked by probability, breaking ties by lowest event id."""
    return top_rows(scored, [F.desc("fraud_probability"), F.asc("event_id")], limit)


def top_risk_report(
    transactions: DataFrame, model: SavedModel, limit: int = 10
) -> DataFrame:
    """Return the highest-risk transactions with their label and the key features for triage."""
    report = score(transactions, model).select(
        "event_id",
        "fraud_probability",
        F.col("is_fraud").alias("actual_fraud"),
        "amt",
        "transaction_hour",
        "customer_age",
        "distance_km",
    )
    return get_top_risk_rows(report, limit)


def _probability(leaf_sum: Column, model: SavedModel) -> Column:
    return _valid_probability(risk.sigmoid(model.base_margin + leaf_sum))


def _valid_probability(value: Column) -> Column:
    return with_row_check(
        value, risk.is_probability(value), "a fraud probability is not within 0 to 1"
    )
