"""Reconcile stored scores against Silver, recomputed scores and the request path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import risk
from tillwatch.functions.numbers import total
from tillwatch.operators import requests, scoring
from tillwatch.operators.models import SavedModel
from tillwatch.operators.reshape import names_where, cross_join_single_rows
from tillwatch.schemas import FEATURE_INPUTS
from tillwatch.validation import with_row_check, require_columns

PARITY_CHECKS = (
    "probability_match",
    "class_match",
    "risk_band_match",
    "model_version_match",
    "run_id_match",
    "threshold_match",
)

PASSED = "pass"
REFUSED = "refused"
MISMATCH = "mismatch"

_DECISION_COLUMNS = ("fraud_probability", "predicted_fraud", "risk_band")
_LINEAGE_COLUMNS = ("model_version", "model_threshold")


def audit_gold(gold: DataFrame) -> DataFrame:
    """Audit Gold keys, scores, versions and thresholds in one row. Failed checks do not raise."""
    keys = ["event_id", "trans_num"]
    require_columns(
        gold, (*keys, "fraud_probability", *_LINEAGE_COLUMNS), "the Gold table"
    )
    stats = gold.agg(
        F.count("*").alias("row_count"),
        F.count_if(~risk.is_probability(F.col("fraud_probability"))).alias(
            "invalid_probabilities"
        ),
        F.count_if(F.col("trans_num").isNull()).alias("missing_trans_nums"),
        *(_distinct_values(name).alias(f"{name}s") for name in _LINEAGE_COLUMNS),
    )
    duplicate_counts = (
        gold.unpivot([], keys, "key", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("key", "value")
        .count()
        .filter(F.col("count") > 1)
        .agg(
            *(
                F.count_if(F.col("key") == key).alias(f"duplicate_{key}s")
                for key in keys
            )
        )
    )
    error_cols = ["invalid_probabilities", *duplicate_counts.columns]
    return cross_join_single_rows(stats, duplicate_counts).select(
        "row_count",
        *error_cols,
        *stats.columns[2:],
        (F.greatest(*error_cols) == 0).alias("passed"),
    )


def pair_by_event_id(
    silver: DataFrame,
    gold: DataFrame,
    silver_columns: Sequence[str],
    gold_columns: Sequence[str],
) -> DataFrame:
    """Full outer join on ``event_id`` into ``silver`` and ``gold`` structs, null where unmatched.

    A duplicate id on either side fails the job. Each side is aggregated by id, which detects
    duplicates and partitions it by the join key, so the check adds no shuffle.
    """

    def prepare_side(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
        require_columns(df, ("event_id", *columns), f"the {name.title()} table")
        error_message = f"an event_id is repeated in {name.title()}"
        return (
            df.groupBy("event_id")
            .agg(F.count("*").alias("copies"), *(F.first(c).alias(c) for c in columns))
            .filter(with_row_check(F.lit(True), F.col("copies") == 1, error_message))
            .select("event_id", F.struct(*columns).alias(name))
        )

    left = prepare_side(silver, silver_columns, "silver")
    right = prepare_side(gold, gold_columns, "gold")
    return left.join(right, "event_id", "full_outer")


def find_unmatched_events(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the event ids present in only one table, with that table's timestamps."""
    time_cols = ("event_time", "ingestion_time")
    side = F.when(F.col("gold").isNull(), "only_silver").otherwise("only_gold")
    return (
        pair_by_event_id(silver, gold, time_cols, time_cols)
        .filter(~is_matched())
        .select(
            "event_id", side.alias("side"), F.coalesce("silver", "gold").alias("found")
        )
        .select("event_id", "side", "found.*")
    )


def is_matched() -> Column:
    """Return whether a joined row is present in both Silver and Gold."""
    return F.col("silver").isNotNull() & F.col("gold").isNotNull()


def parity_pairs(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Join each transaction's raw inputs to its stored prediction."""
    return pair_by_event_id(
        silver, gold, FEATURE_INPUTS, (*_DECISION_COLUMNS, *_LINEAGE_COLUMNS)
    )


def paired_ids(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Join like :func:`parity_pairs`, with only what sampling and :func:`parity_summary` need."""
    marked = silver.withColumn("is_present", F.lit(True))
    return pair_by_event_id(
        marked, gold, ["is_present"], ("risk_band", *_LINEAGE_COLUMNS)
    )


def replay(
    pairs: DataFrame,
    model: SavedModel,
    expected_run_id: str,
    tolerance: float = risk.SCORE_TOLERANCE,
) -> DataFrame:
    """Replay each matched pair through the request path and compare the response with Gold.

    The result has both sides of every check and any validation errors, but no customer fields.
    """
    inputs = pairs.filter(is_matched()).select("event_id", "gold", "silver.*")
    responses = _score_via_request_path(inputs, model, "gold")
    expected = F.struct(
        *(f"gold.{name}" for name in (*_DECISION_COLUMNS, "model_version")),
        F.lit(expected_run_id).alias("model_run_id"),
        F.col("gold.model_threshold").alias("threshold"),
    )
    actual = F.col("answer")
    checks = dict(zip(PARITY_CHECKS, _parity_checks(expected, actual, tolerance)))
    failed_checks = names_where({name: ~F.col(name) for name in sorted(checks)})
    outcome = F.when(F.col("rejected"), REFUSED).when(F.col("all_checks_pass"), PASSED)
    delta = F.abs(actual["fraud_probability"] - expected["fraud_probability"])
    comparison_cols = [
        values[name].alias(f"{side}_{name.removeprefix('fraud_')}")
        for name in (*_DECISION_COLUMNS, "model_version", "threshold")
        for side, values in (("gold", expected), ("replay", actual))
    ]
    compared = responses.select(
        F.lit(model.run_id).alias("answering_run_id"),
        "event_id",
        F.lit(expected_run_id).alias("expected_run_id"),
        "errors",
        (~requests.is_accepted()).alias("rejected"),
        *comparison_cols,
        delta.alias("probability_abs_delta"),
        *(check.alias(name) for name, check in checks.items()),
        F.least(*checks.values()).alias("all_checks_pass"),
    )
    details = compared.withColumn(
        "failed_checks", F.when(~F.col("rejected"), failed_checks)
    )
    return details.withColumn("outcome", outcome.otherwise(MISMATCH))


def parity_summary(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Summarize a replay in one row: coverage, pass counts per check and two pass/fail flags.

    ``requested_rows`` splits into ``refused_rows``, which failed request validation, and
    ``tested_rows``. ``answered_pass`` covers only tested rows; ``overall_pass`` also requires
    that no request was rejected.
    """
    coverage = pairs.agg(
        F.count("silver").alias("silver_rows"),
        F.count("gold").alias("gold_rows"),
        F.count_if(is_matched()).alias("matched_event_ids"),
        F.count_if(F.col("gold").isNull()).alias("unmatched_silver_ids"),
        _distinct_values("gold.model_version").alias("gold_model_versions"),
        _distinct_values("gold.model_threshold").alias("gold_thresholds"),
    )
    passed, rejected, mismatched = (
        F.count_if(F.col("outcome") == outcome)
        for outcome in (PASSED, REFUSED, MISMATCH)
    )
    outcomes = details.agg(
        F.count("*").alias("requested_rows"),
        (passed + mismatched).alias("tested_rows"),
        rejected.alias("refused_rows"),
        mismatched.alias("mismatching_rows"),
        *(F.count_if(name).alias(name) for name in PARITY_CHECKS),
        ((passed > 0) & (mismatched == 0)).alias("answered_pass"),
        ((passed > 0) & (mismatched + rejected == 0)).alias("overall_pass"),
    )
    return cross_join_single_rows(coverage, outcomes)


def compare_serving_paths(transactions: DataFrame, model: SavedModel) -> DataFrame:
    """Score each transaction in batch and as a JSON request, and report whether they match."""
    batch = scoring.score(transactions, model).withColumn(
        "batch", requests.response_struct()
    )
    checks = _parity_checks(F.col("batch"), F.col("answer"), risk.SCORE_TOLERANCE)
    return _score_via_request_path(batch, model, "batch").select(
        "event_id",
        "errors",
        F.col("batch.fraud_probability").alias("batch_probability"),
        F.col("answer.fraud_probability").alias("request_probability"),
        F.least(*checks).alias("all_checks_pass"),
    )


def reconcile(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two score tables by ``trans_num`` and return a one-row summary.

    A key that is null or duplicated on either side cannot be matched, so its rows are excluded from
    both. A union and aggregation replace the join, so duplicate keys cannot cause fan-out.
    """

    def prepare_side(df: DataFrame, side: str) -> DataFrame:
        require_columns(
            df, ("trans_num", *_DECISION_COLUMNS), f"the {side} score table"
        )
        band_index = F.array_position(F.lit(list(risk.RISK_BANDS)), F.col("risk_band"))
        values = (
            F.lit(1),
            F.col("fraud_probability"),
            F.col("predicted_fraud"),
            band_index,
        )
        names = (f"{side}_{name}" for name in ("rows", "probability", "class", "band"))
        return df.select(
            "trans_num", *(value.alias(name) for name, value in zip(names, values))
        )

    unioned = prepare_side(old, "old").unionByName(
        prepare_side(new, "new"), allowMissingColumns=True
    )
    by_key = unioned.groupBy("trans_num").agg(
        *(total(name).alias(name) for name in unioned.columns[1:])
    )

    old_rows = F.col("old_rows")
    new_rows = F.col("new_rows")
    is_duplicate = F.col("trans_num").isNotNull() & (F.greatest(old_rows, new_rows) > 1)
    is_excluded = is_duplicate | F.col("trans_num").isNull()
    is_pair = ~is_excluded & (old_rows == new_rows)
    difference = F.when(
        is_pair, F.abs(F.col("new_probability") - F.col("old_probability"))
    )

    def count_mismatches(field: str) -> Column:
        return F.count_if(is_pair & (F.col(f"old_{field}") != F.col(f"new_{field}")))

    return by_key.agg(
        total(old_rows).alias("old_rows"),
        total(new_rows).alias("new_rows"),
        F.count_if(is_duplicate).alias("duplicate_ids"),
        total(F.when(is_excluded, old_rows)).alias("old_left_out"),
        total(F.when(is_excluded, new_rows)).alias("new_left_out"),
        F.count_if(is_pair).alias("matched"),
        F.count_if(~is_excluded & (new_rows == 0)).alias("only_old"),
        F.count_if(~is_excluded & (old_rows == 0)).alias("only_new"),
        F.max(difference).alias("max_probability_difference"),
        F.avg(difference).alias("mean_probability_difference"),
        count_mismatches("class").alias("prediction_disagreements"),
        count_mismatches("band").alias("risk_band_disagreements"),
    )


def _score_via_request_path(
    df: DataFrame, model: SavedModel, passthrough_col: str
) -> DataFrame:
    request_df = df.select(
        "event_id", passthrough_col, requests.request_body().alias("body")
    )
    return requests.with_response(requests.validate_request_bodies(request_df), model)


def _parity_checks(expected: Column, actual: Column, tolerance: float) -> list[Column]:
    """Compare two responses in ``PARITY_CHECKS`` order; all checks fail if ``actual`` is null."""
    exact_fields = ("predicted_fraud", "risk_band", "model_version", "model_run_id")
    return [
        risk.is_close(
            actual["fraud_probability"], expected["fraud_probability"], tolerance
        ),
        *(
            F.coalesce(actual[name] == expected[name], F.lit(False))
            for name in exact_fields
        ),
        risk.is_close(actual["threshold"], expected["threshold"], tolerance),
    ]


def _distinct_values(name: str) -> Column:
    return F.sort_array(F.collect_set(name))
