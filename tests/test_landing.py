"""Tests for ingesting source files into Bronze. Malformed lines are synthetic."""

import gzip
import json
import random
from datetime import datetime
from pathlib import Path

import pytest

from tests import builders
from tests.builders import HEADER, RUN_TIME, csv_line, envelope, transaction, values
from tillwatch import schemas
from tillwatch.operators import delivery, events
from tillwatch.plans import end_to_end, landing
from tillwatch.queries import ingestion
from tillwatch.session import session_options
from tillwatch.sources import bronze, silver, text_files

CUTOFF = datetime(2020, 12, 1)


def lines_table(spark, lines):
    return builders.table(spark, "source_lines", builders.source_lines(lines))


def test_classifies_lines_as_record_skipped_or_malformed(spark):
    valid_line = csv_line(transaction())
    expected_kinds = {
        valid_line: "record",
        valid_line.replace("Testa", 'Tes"ta'): "record",
        **dict.fromkeys(
            [None, "", "  ", HEADER, '0,"trans_date_trans_time"'], "skipped"
        ),
        **dict.fromkeys(
            [
                valid_line[:-2],
                f"{valid_line},",
                f'{valid_line[:-1]}"0',
                "end of export",
            ],
            "malformed",
        ),
        valid_line.replace("Testa", '"Tes"ta'): "malformed",
    }
    classified_df = delivery.classify_lines(lines_table(spark, expected_kinds))
    assert dict(classified_df.select("line", "line_kind").collect()) == expected_kinds


def test_landing_preserves_arbitrary_field_text(spark, lake):
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices("\",\\ |#\t\r0aÜ商\uffff'", k=rng.randrange(5)))

    source_records = [
        {name: random_text() for name in schemas.TRANSACTION_FIELDS} for _ in range(500)
    ]
    landed_df = landing.land_records(
        lake, lines_table(spark, map(csv_line, source_records))
    )
    actual = landed_df.orderBy("line_id").select(*schemas.TRANSACTION_FIELDS).collect()
    assert [row.asDict() for row in actual] == [
        {name: value or None for name, value in fields.items()}
        for fields in source_records
    ]


def test_landing_rerun_overwrites_records_and_malformed_lines(spark, lake):
    landing.land_records(
        lake, lines_table(spark, [csv_line(transaction(1)), "cut, short"])
    )
    assert values(bronze.read_malformed(lake), "line") == ["cut, short"]
    landing.land_records(lake, lines_table(spark, [HEADER, csv_line(transaction(2))]))
    assert values(bronze.read_batch(lake), "row_no", "trans_num") == [(2, "t2")]
    assert bronze.read_malformed(lake).isEmpty()


def test_landing_scans_input_once_and_preserves_malformed_lines(spark, lake):
    malformed_lines = [
        ' "open, quote ',
        '""',
        "#\\,\r\tÜ\uffff",
        "line_id,file_name",
        "x" * 50_000,
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines_df = lines_table(spark, [HEADER, csv_line(transaction()), *malformed_lines])
    assert (
        landing.land_records(
            lake, lines_df.mapInArrow(count_rows, lines_df.schema)
        ).count()
        == 1
    )
    assert values(bronze.read_malformed(lake), "line") == sorted(malformed_lines)
    assert rows_read.value == 2 + len(malformed_lines)


def test_failed_landing_leaves_bronze_unchanged(spark, lake):
    lines_df = lines_table(spark, [csv_line(transaction(1)), "cut, short"])
    failing_df = lines_df.mapInArrow(
        lambda batches: (1 / 0 for _ in batches), lines_df.schema
    )
    for expected_records, expected_malformed in ([], []), (["t1"], ["cut, short"]):
        with pytest.raises(Exception, match="ZeroDivisionError"):
            landing.land_records(lake, failing_df)
        assert bronze.has_records(lake) == bool(expected_records)
        assert values(bronze.read_batch(lake), "trans_num") == expected_records
        assert values(bronze.read_malformed(lake), "line") == expected_malformed
        landing.land_records(lake, lines_df)


def test_split_writes_csv_with_headers_partitioned_by_ingest_path(spark, lake):
    timestamps = ["2020-11-30T23:59:59-05:00", "2020-12-01", "never"]
    lines = [csv_line(transaction(trans_date_trans_time=ts)) for ts in timestamps]
    split_df = landing.split_records(lake, lines_table(spark, lines), CUTOFF)
    assert dict(values(split_df, "ingest_path", "line_id")) == dict(
        batch=1, streaming=2, undated=3
    )
    for ingest_path, ts in zip(("batch", "streaming", "undated"), timestamps):
        (file_path,) = Path(
            lake.path(landing.SPLIT_RECORDS), f"ingest_path={ingest_path}"
        ).glob("*.csv")
        header, record = file_path.read_text().splitlines()
        assert header.endswith(HEADER) and ts in record


def test_published_envelopes_contain_payload_and_event_id(spark, lake):
    fields = transaction(merchant=' A, "B" \\ Ü ', zip="")
    lines = [
        csv_line(fields, 7),
        csv_line(transaction(trans_date_trans_time="2019-01-01")),
    ]
    (published,) = landing.publish_events(
        lake, lines_table(spark, lines), CUTOFF, RUN_TIME
    ).collect()
    assert json.loads(published.body) == {
        "event_id": builders.compute_event_id(fields),
        "event_time": fields["trans_date_trans_time"],
        "ingestion_time": "2021-01-10T00:00:00.000000+00:00",
        "source": "simulated_transactions",
        "payload": {"": "7", **fields},
    }
    assert values(spark.read.text(lake.path(landing.OUTBOX)), "value") == [
        published.body
    ]


def test_published_events_round_trip_to_source_records(spark, data_dir):
    published = ingestion.publish_events(spark, data_dir).collect()
    messages = [builders.message(row.line_id, row.body) for row in published]
    flattened_df = events.flatten(builders.table(spark, "broker_messages", messages))
    streaming_df = ingestion.split_source_by_time(spark, data_dir).filter(
        "ingest_path = 'streaming'"
    )
    source_df = ingestion.land_batch_csv(spark, data_dir).join(
        streaming_df, "line_id", "left_semi"
    )
    fields = schemas.TRANSACTION_FIELDS
    assert published and all(
        row.event_id == json.loads(row.body)["event_id"] for row in published
    )
    expected = values(source_df.fillna(""), "line_id", *fields)
    assert values(flattened_df, "message_id", *fields) == expected


def test_lines_of_split_and_compressed_files_are_numbered_in_order(spark, tmp_path):
    (tmp_path / "later").mkdir()
    lines_by_file = {
        name: [f"{name} {i}" for i in range(count)]
        for name, count in (("a.csv", 30), ("b.csv", 3000), ("later/c.csv.gz", 200))
    }
    for name, lines in lines_by_file.items():
        data = "\r\n".join(lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(data) if name.endswith("gz") else data
        )
    (tmp_path / "notes.md").write_text("not a delivery")

    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        actual = text_files.read_csv_lines(spark, str(tmp_path)).collect()
    assert len({row.line_id for row in actual}) == len(actual)
    assert [row.line for row in sorted(actual)] == sum(lines_by_file.values(), [])


def test_envelope_files_are_captured_by_partition(spark, lake, tmp_path):
    for partition_id in (0, 3):
        partition_dir = tmp_path / "sent" / f"partition={partition_id}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "events.jsonl").write_text(
            f'{envelope(transaction(partition_id))}\n\n  \n{{"cut\n'
        )
    landing.capture_envelope_files(lake, str(tmp_path / "sent"))
    captured_df = events.flatten(bronze.read_events(lake))
    assert bronze.read_events(lake).count() == 2
    assert values(captured_df, "partition_id", "trans_num") == [(0, "t0"), (3, "t3")]


def test_event_id_and_deduplication_order_match_across_ingest_paths(spark, lake):
    duplicates = [transaction(trans_num=f"copy{i:02d}") for i in range(40)]
    lines_df = lines_table(spark, map(csv_line, duplicates)).repartition(5)
    for cutoff, ingest_path in ((CUTOFF, "streaming"), (datetime(2030, 1, 1), "batch")):
        end_to_end.ingest_files(lake, lines_df, cutoff, RUN_TIME)
        accepted = values(
            silver.read_transactions(lake), "event_id", "trans_num", "ingest_path"
        )
        assert accepted == [
            (builders.compute_event_id(duplicates[0]), "copy00", ingest_path)
        ]
