"""Streaming ingestion of the event feed into Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwatch.operators import events
from tillwatch.sources import bronze
from tillwatch.sources.lake import Lake
from tillwatch.streaming import runner


def capture_feed(
    lake: Lake, messages_df: DataFrame, trigger_interval: str | None = None
) -> None:
    """Append valid JSON messages to Bronze, partitioned by broker partition.

    The file sink's metadata log provides exactly-once semantics. There is no shuffle, so a hot
    partition is written with the same parallelism as it is read.
    """
    bronze.require_events_from(lake, feed=True)
    writer = (
        events.filter_json_messages(messages_df)
        .writeStream.format("json")
        .options(path=lake.path(bronze.EVENTS), **bronze.JSON_OPTIONS)
        .partitionBy("partition_id")
    )
    runner.run(lake, "capture", writer, trigger_interval)
