"""Run streaming queries with checkpointing so they can be stopped and resumed."""

from __future__ import annotations

import json

from pyspark.sql.streaming import DataStreamWriter

from tillwatch.session import session_options
from tillwatch.sources import storage
from tillwatch.sources.lake import Lake

CHECKPOINTS = "checkpoints"

# The number of state partitions is fixed when a stream first starts and cannot change afterwards.
STATE_PARTITIONS_KEY = "spark.tillwatch.statePartitions"
_DEFAULT_STATE_PARTITIONS = "16"

# Keep state on executor disks rather than on the heap, and upload only the changelog.
_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def run(
    lake: Lake,
    name: str,
    writer: DataStreamWriter,
    every: str | None,
    has_state: bool = False,
) -> None:
    """Run a streaming query from the checkpoint stored under ``name`` in the lake.

    It stops once caught up, unless ``every`` sets a trigger interval such as ``"30 seconds"``.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    checkpoint_path = lake.path(f"{CHECKPOINTS}/{name}")
    num_partitions = lake.spark.conf.get(
        STATE_PARTITIONS_KEY, _DEFAULT_STATE_PARTITIONS
    )
    options = (
        _STATE_OPTIONS | {"spark.sql.shuffle.partitions": num_partitions}
        if has_state
        else {}
    )
    with session_options(lake.spark, options):
        query = writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stream_id(lake: Lake, name: str) -> str:
    """Return a started stream's query id, which is stable for the lifetime of its checkpoint."""
    metadata = storage.read_text(
        lake.spark, lake.path(f"{CHECKPOINTS}/{name}/metadata")
    )
    return json.loads(metadata)["id"]
