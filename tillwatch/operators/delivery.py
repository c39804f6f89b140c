"""Parse the lines of delivered CSV files into transaction records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.times import to_wall_clock, timestamp_ntz_literal
from tillwatch.validation import require_columns

RECORD = "record"
SKIPPED = "skipped"
MALFORMED = "malformed"

# Spark's single-line CSV parser silently repairs unclosed quotes and truncates lines at U+FFFF,
# so lines are validated and split with this regex instead.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_RECORD_LINE = rf"\A{_FIELD}(?:,{_FIELD}){{{len(schemas.TRANSACTION_FIELDS)}}}\z"
_HEADER_LINE = rf'\A{_FIELD},("?){schemas.TRANSACTION_FIELDS[0]}\1(?:,|\z)'


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_kind``: skipped for blank lines and headers, otherwise record or malformed."""
    require_columns(lines, schemas.SOURCE_LINES.names, "the table of delivered lines")
    is_well_formed = F.col("line").rlike(_RECORD_LINE)
    kind = (
        F.when(_is_skipped(), SKIPPED).when(is_well_formed, RECORD).otherwise(MALFORMED)
    )
    return lines.withColumn("line_kind", kind)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Return parsed records and malformed lines in one pass, distinguished by ``line_kind``.

    Records have the fields of :func:`parse_records`. Malformed rows have the raw ``line`` instead.
    """
    is_record = F.col("line_kind") == RECORD
    line = F.col("line")
    data_lines_df = classify_lines(lines).filter(~_is_skipped())
    malformed_line = F.when(~is_record, line).alias("line")
    return _split_into_fields(
        data_lines_df, F.when(is_record, line), "line_kind", malformed_line
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each well-formed line into a row of raw string fields. Empty fields become null."""
    return _split_into_fields(_filter_by_line_kind(lines, RECORD), F.col("line"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with the wrong number of fields or an unclosed quote."""
    return _filter_by_line_kind(lines, MALFORMED)


def assign_ingest_path(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Add ``event_time`` and ``ingest_path``.

    The path is batch before ``cutoff``, streaming at or after it, and undated for a null time.
    """
    event_time = F.col("event_time")
    ingest_path = (
        F.when(event_time.isNull(), schemas.UNDATED)
        .when(event_time < timestamp_ntz_literal(cutoff), schemas.BATCH)
        .otherwise(schemas.STREAMING)
    )
    timestamped_df = records.withColumn(
        "event_time", to_wall_clock(F.col("trans_date_trans_time"))
    )
    return timestamped_df.withColumn("ingest_path", ingest_path)


def _filter_by_line_kind(lines: DataFrame, kind: str) -> DataFrame:
    return classify_lines(lines).filter(F.col("line_kind") == kind).drop("line_kind")


def _is_skipped() -> Column:
    line = F.col("line")
    return line.isNull() | (F.trim(line) == "") | line.rlike(_HEADER_LINE)


def _split_into_fields(
    lines: DataFrame, record_line: Column, *extra_cols: Column | str
) -> DataFrame:
    cells = F.regexp_extract_all(
        F.concat(record_line, F.lit(",")), F.lit(f"({_FIELD}),")
    )

    def parse_field(index: int) -> Column:
        cell = F.col("cells")[index]
        unquoted = F.replace(
            F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            ~cell.isin("", '""'), F.when(cell.startswith('"'), unquoted).otherwise(cell)
        )

    fields = (
        parse_field(index).alias(name)
        for index, name in enumerate(schemas.DELIVERED_RECORD.names)
    )
    return lines.withColumn("cells", cells).select(
        "line_id", "file_name", *fields, *extra_cols
    )
