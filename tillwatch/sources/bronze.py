"""Bronze layer: raw transactions, stored exactly as received."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwatch import schemas
from tillwatch.operators.delivery import MALFORMED, RECORD
from tillwatch.session import local_table, session_options
from tillwatch.sources import storage, versions
from tillwatch.sources.lake import Lake, partition_path
from tillwatch.validation import ContractError

BATCH_RECORDS = "bronze/batch"
EVENTS = "bronze/events"

# Escape quotes by doubling them and preserve whitespace so that text round-trips unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Preserve microsecond precision in arrival timestamps.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_LANDED_LINES = schemas.concat_schemas(schemas.LANDED_RECORDS, schemas.text("line"))


def write_lines(lake: Lake, parsed_df: DataFrame) -> str:
    """Stage records and malformed lines in a new folder, invisible until :func:`commit_lines`."""
    folder = f"write_id={versions.new_write_id()}"
    writer = parsed_df.select(*_LANDED_LINES.names, "line_kind").write.options(
        **CSV_OPTIONS
    )
    with session_options(lake.spark, storage.UNSORTED_WRITE_OPTIONS):
        writer.partitionBy("line_kind").csv(lake.path(f"{BATCH_RECORDS}/{folder}"))
    return folder


def commit_lines(lake: Lake, folder: str) -> None:
    """Atomically replace the landed records and malformed lines with a staged folder."""
    versions.commit_overwrite(lake, BATCH_RECORDS, folder=folder)


def has_records(lake: Lake) -> bool:
    """Return whether a batch has been committed to Bronze."""
    return versions.read_latest(lake, BATCH_RECORDS) is not None


def read_records(lake: Lake) -> DataFrame:
    """Read the landed historical records with their source line ID and file name."""
    return _read_lines(lake, RECORD).select(*schemas.LANDED_RECORDS.names)


def read_malformed(lake: Lake) -> DataFrame:
    """Read the latest batch's malformed lines with the ``source_lines`` schema."""
    return _read_lines(lake, MALFORMED).select(*schemas.SOURCE_LINES.names)


def read_batch(lake: Lake) -> DataFrame:
    """Read the landed historical records with the ``bronze_batch`` schema."""
    return read_records(lake).withColumnRenamed("line_id", "row_no").drop("file_name")


def read_events(lake: Lake) -> DataFrame:
    """Read captured messages with the ``broker_messages`` schema, skipping blank lines."""
    events_df = lake.read(EVENTS, schemas.BROKER_MESSAGES, "json", **JSON_OPTIONS)
    return events_df.select(*schemas.BROKER_MESSAGES.names)


def stream_events(lake: Lake) -> DataFrame:
    """Stream captured messages from all partitions, including those created later."""
    schema = schemas.build_schema("message_id", "enqueued_time", "body", "partition_id")
    events_df = storage.stream_files(
        lake.spark, lake.path(EVENTS), schema, "json", **JSON_OPTIONS
    )
    return events_df.select(*schemas.BROKER_MESSAGES.names)


def require_events_from(lake: Lake, *, feed: bool) -> None:
    """Raise if existing Bronze events came from the other source type (files or streaming feed).

    Mixing the two loses data: file ingestion overwrites the folder, and the streaming sink's
    metadata log exposes only the files that the sink wrote.
    """
    if lake.has(EVENTS) and lake.has(f"{EVENTS}/_spark_metadata") != feed:
        existing_source = "files" if feed else "a feed"
        raise ContractError(
            f"the Bronze events of this lake are captured from {existing_source}"
        )


def _read_lines(lake: Lake, line_kind: str) -> DataFrame:
    manifest = versions.read_latest(lake, BATCH_RECORDS)
    if not manifest:
        return local_table(lake.spark, [], _LANDED_LINES)
    table = partition_path(f"{BATCH_RECORDS}/{manifest['folder']}", line_kind=line_kind)
    return lake.read(table, _LANDED_LINES, "csv", **CSV_OPTIONS)
