"""Analyst and management reports, built from DataFrames with the Gold schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import display
from tillwatch.functions.numbers import total
from tillwatch.operators import metrics
from tillwatch.operators.ordering import top_rows_per_group, with_rank_by_count
from tillwatch.session import materialize

INVESTIGATION_COLUMNS = (
    "event_id",
    "trans_num",
    "event_time",
    "merchant",
    "category",
    "amt",
    "city",
    "state",
    "transaction_hour",
    "customer_age",
    "distance_km",
    "fraud_probability",
)


@dataclass(frozen=True)
class Filters:
    """The allowed values of four Gold columns; None allows every value."""

    state: Sequence[str] | None = None
    category: Sequence[str] | None = None
    risk_band: Sequence[str] | None = None
    predicted_fraud: Sequence[int] | None = None

    def apply(self, gold: DataFrame) -> DataFrame:
        """Return the rows that match every filter; nulls never match an active filter."""
        for column, allowed in asdict(self).items():
            if allowed is not None:
                gold = gold.filter(F.col(column).isin(list(allowed)))
        return gold


def transaction_date() -> Column:
    """Return the transaction's event date, regardless of when it was ingested."""
    return F.col("event_time").cast("date").alias("transaction_date")


def overview(gold: DataFrame) -> DataFrame:
    """Aggregate volume, value, flags and actual fraud by day and state. Supports streaming."""
    return gold.groupBy(transaction_date(), "state").agg(
        *_volume_aggregates(),
        *_flagged_aggregates(),
        _mean_probability(),
        F.count_if(F.col("is_fraud") == 1).alias("actual_fraud_count"),
    )


def headline_metrics(gold: DataFrame, filters: Filters = Filters()) -> DataFrame:
    """Return the dashboard's headline KPIs as a single row."""
    flagged_count, flagged_value = _flagged_aggregates()
    return filters.apply(gold).agg(
        _transaction_count(),
        flagged_count.alias("flagged_transactions"),
        flagged_value,
        _mean_probability(),
    )


def daily_volume(gold: DataFrame) -> DataFrame:
    """Aggregate transaction count and value by day."""
    return gold.groupBy(transaction_date()).agg(*_volume_aggregates())


def flagged_by_state(gold: DataFrame) -> DataFrame:
    """Rank all states by flagged transaction count."""
    states = materialize(
        gold.groupBy("state").agg(_transaction_count(), *_flagged_aggregates())
    )
    return with_rank_by_count(states, "flagged_transaction_count")


def investigation_table(gold: DataFrame, filters: Filters = Filters()) -> DataFrame:
    """Return the investigation columns for the transactions that match the filters."""
    return filters.apply(gold).select(*INVESTIGATION_COLUMNS)


def format_for_display(gold: DataFrame) -> DataFrame:
    """Select category, merchant, amount and probability, each followed by its formatted value."""
    return gold.select(
        "event_id",
        "category",
        display.category_label(F.col("category")).alias("category_display"),
        "merchant",
        display.merchant_label(F.col("merchant")).alias("merchant_display"),
        "amt",
        display.dollars(F.col("amt")).alias("amount_display"),
        "fraud_probability",
        display.percentage(F.col("fraud_probability")).alias("probability_display"),
    )


def merchant_queues(gold: DataFrame, queue_size: int = 10) -> DataFrame:
    """Return each merchant's highest-risk flagged transactions and its total flagged count."""
    detail_cols = ("event_time", "amt", "fraud_probability")
    flagged = gold.filter(_is_flagged()).select("event_id", "merchant", *detail_cols)
    order_by = [F.desc("fraud_probability"), F.asc("event_id")]
    queues = top_rows_per_group(flagged, "merchant", order_by, queue_size)
    # Count in a separate aggregation so the window need not buffer all of a large merchant's rows.
    flagged_counts = flagged.groupBy(F.col("merchant").alias("owner")).agg(
        F.count("*").alias("merchant_flagged_count")
    )
    return queues.join(
        flagged_counts, F.col("merchant").eqNullSafe(F.col("owner"))
    ).select(
        "event_id",
        "merchant",
        F.col("rank").alias("queue_rank"),
        "merchant_flagged_count",
        *detail_cols,
    )


def daily_model_quality(gold: DataFrame) -> DataFrame:
    """Compute precision, recall and confusion counts of stored predictions by day and version."""
    return gold.groupBy(transaction_date(), "model_version").agg(
        *metrics.confusion_aggregates(_is_flagged())
    )


def _is_flagged() -> Column:
    return F.col("predicted_fraud") == 1


def _transaction_count() -> Column:
    return F.count("*").alias("transaction_count")


def _volume_aggregates() -> list[Column]:
    return [_transaction_count(), F.sum("amt").alias("transaction_value")]


def _flagged_aggregates() -> list[Column]:
    return [
        F.count_if(_is_flagged()).alias("flagged_transaction_count"),
        total(F.when(_is_flagged(), F.col("amt"))).alias("flagged_transaction_value"),
    ]


def _mean_probability() -> Column:
    return F.avg("fraud_probability").alias("average_fraud_probability")
