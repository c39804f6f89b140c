"""Queries that explain a saved model's predictions on the evaluation set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import explanations, sampling
from tillwatch.queries import inputs
from tillwatch.queries.inputs import PINNED_RUN_ID
from tillwatch.sources.tables import Work


def explain_transactions(
    spark: SparkSession, data_dir: str, run_id: str = PINNED_RUN_ID
) -> DataFrame:
    """Compute the exact Shapley value of each feature for every evaluation transaction."""
    eval_df = inputs.later_transactions(spark, data_dir, Work.HEAVY)
    repartitioned_df = explanations.repartition_evenly(eval_df)
    return explanations.contributions(
        repartitioned_df, inputs.model(spark, data_dir, run_id)
    )


def shap_feature_importance(
    spark: SparkSession, data_dir: str, run_id: str = PINNED_RUN_ID
) -> DataFrame:
    """Rank features by mean absolute Shapley value over the full evaluation set."""
    eval_df = inputs.later_transactions(spark, data_dir, Work.HEAVY)
    repartitioned_df = explanations.repartition_evenly(eval_df)
    importance_df = explanations.importance(
        repartitioned_df, inputs.model(spark, data_dir, run_id)
    )
    return importance_df.drop("explained_rows")


def sampled_shap_importance(
    spark: SparkSession,
    data_dir: str,
    run_id: str = PINNED_RUN_ID,
    size: int = explanations.EXPLAINED_SAMPLE_ROWS,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Compute SHAP importance on a seeded sample, so the SHAP cost is independent of input size."""
    eval_df = inputs.later_transactions(spark, data_dir, Work.LIGHT)
    sample_df = explanations.sample_for_explanation(eval_df, size, seed)
    return explanations.importance(sample_df, inputs.model(spark, data_dir, run_id))


def explain_top_transaction(
    spark: SparkSession, data_dir: str, run_id: str = PINNED_RUN_ID
) -> DataFrame:
    """Return the top ten feature contributions for the highest-risk evaluation transaction."""
    model = inputs.model(spark, data_dir, run_id)
    return explanations.explain_riskiest(
        inputs.later_transactions(spark, data_dir), model
    )


def alert_reason_codes(
    spark: SparkSession, data_dir: str, run_id: str = PINNED_RUN_ID
) -> DataFrame:
    """Return up to three reason codes per flagged transaction, largest contribution first."""
    model = inputs.model(spark, data_dir, run_id)
    return explanations.reason_codes(inputs.later_transactions(spark, data_dir), model)


def split_gain_importance(
    spark: SparkSession, data_dir: str, run_id: str = PINNED_RUN_ID
) -> DataFrame:
    """Compute feature importance from the split gains stored in the model's trees."""
    return explanations.split_gain_importance(inputs.model(spark, data_dir, run_id))
