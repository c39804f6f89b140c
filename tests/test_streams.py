"""Tests for streaming jobs across micro-batches, restarts and crashes. Bad payloads are synthetic."""

import json
import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import builders
from tests.builders import (
    envelope,
    message,
    silver_row,
    stored_score,
    transaction,
    values,
)
from tillwatch.operators import events, profiles, quality, reports, scoring
from tillwatch.plans import gating, publishing
from tillwatch.plans.landing import capture_envelope_files
from tillwatch.queries import inputs, streams
from tillwatch.schemas import FEATURES
from tillwatch.session import session_options
from tillwatch.sources import bronze, gold, silver, storage, text_files
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import Tables
from tillwatch.streaming import capture, gate, horizon, monitors, runner
from tillwatch.streaming.replay import replay_in_slices, replay_in_order
from tillwatch.validation import ContractError


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to a table as a new file and returns its stream."""

    def append_rows(rows, name="broker_messages"):
        table_dir = tmp_path / f"{name}.parquet"
        builders.write_parquet_file(
            table_dir / f"{len(list(table_dir.glob('*')))}.parquet", name, rows
        )
        return Tables(spark, str(tmp_path)).stream(name)

    return append_rows


def test_captures_valid_json_exactly_once_across_restarts(lake, deliver):
    valid = {1: '{\r\n "a": "x\\ny"\n}', 2: "null", 3: "[1, 2]", 4: "[1, 2]"}
    malformed = dict(
        enumerate([None, "", " ", '{"a": 1', "{'a': 1}", "text", "1 2"], 5)
    )
    feed = [
        message(n, body, partition_id=n % 2) for n, body in (valid | malformed).items()
    ]
    for batch in (feed[:2], [], feed[2:]):
        capture.capture_feed(lake, deliver(batch))

    captured = values(bronze.read_events(lake), "message_id", "enqueued_time", "body")
    assert [(n, time, json.loads(line)) for n, time, line in captured] == [
        (row["message_id"], row["enqueued_time"], json.loads(row["body"]))
        for row in feed[:4]
    ]
    assert all(len(line.splitlines()) == 1 for *_, line in captured)
    partitions = sorted(
        path.name for path in Path(lake.path(bronze.EVENTS)).glob("partition_id=*")
    )
    assert partitions == ["partition_id=0", "partition_id=1"]


def test_captures_file_with_old_modification_time(lake, deliver, tmp_path):
    capture.capture_feed(lake, deliver([message(1, "1")]))
    messages = deliver([message(2, "2")])
    os.utime(tmp_path / "broker_messages.parquet" / "1.parquet", (1e9, 1e9))
    capture.capture_feed(lake, messages)
    assert values(bronze.read_events(lake), "body") == ["1", "2"]


def test_bronze_events_reject_mixed_feed_and_file_sources(
    spark, lake, deliver, tmp_path
):
    (tmp_path / "sent.jsonl").write_text("2")
    messages = deliver([message(1, "1")])
    file_lake = Lake(spark, str(tmp_path / "other"))
    capture.capture_feed(lake, messages)
    capture_envelope_files(file_lake, str(tmp_path / "sent.jsonl"))
    with pytest.raises(ContractError, match="from a feed"):
        capture_envelope_files(lake, str(tmp_path / "sent.jsonl"))
    with pytest.raises(ContractError, match="from files"):
        capture.capture_feed(file_lake, messages)
    assert [
        values(bronze.read_events(target), "body") for target in (lake, file_lake)
    ] == [["1"], ["2"]]


def test_capture_preserves_json_payloads(spark, data_dir):
    expected = {}
    for row in inputs.messages(spark, data_dir).collect():
        try:
            expected[row.message_id, row.partition_id] = json.loads(row.body or "")
        except ValueError:
            continue
    captured = streams.capture_events(spark, data_dir).collect()
    assert len(captured) == len(expected)
    assert {row[:2]: json.loads(row.line) for row in captured} == expected


def test_replay_emits_all_records_in_order(spark):
    log_df = spark.range(-50, 250).repartition(4)
    replayed = []
    for index, stream in enumerate(replay_in_slices(log_df, log_df.id, slices=3)):
        writer = stream.writeStream.format("memory").queryName(f"replayed_{index}")
        writer.trigger(availableNow=True).start().awaitTermination()
        replayed.append(values(spark.table(f"replayed_{index}"), "id"))
    assert [len(ids) for ids in replayed] == [
        pytest.approx(n, abs=8) for n in (100, 200)
    ] + [300]
    assert all(ids == list(range(-50, len(ids) - 50)) for ids in replayed)


@pytest.mark.parametrize(
    ("times", "is_copied"), [((1, 2, 3), False), ((2, 1, 3), True)]
)
def test_replay_copies_log_only_when_files_are_out_of_order(
    spark, lake, deliver, tmp_path, monkeypatch, times, is_copied
):
    for index, mtime in enumerate(times):
        deliver(
            [
                message(10 * index + n, envelope(transaction(n)))
                for n in range(index + 1)
            ]
        )
        os.utime(
            tmp_path / "broker_messages.parquet" / f"{index}.parquet",
            (1e9, 1e9 + mtime),
        )
    monkeypatch.setattr(storage, "batch_bytes", lambda _: 4000)
    tables = Tables(spark, str(tmp_path))
    run_count = 0
    for messages in replay_in_order(tables, "broker_messages", F.col("message_id")):
        gate.validate_feed(lake, messages)
        run_count += 1
    assert values(silver.read_with_lineage(lake), "record_id") == [0, 11, 22]
    assert silver.read_load_audit(lake).count() > 1 and (run_count > 1) == is_copied


def test_streams_json_lines_from_subdirectories_and_skips_malformed_lines(
    spark, lake, tmp_path
):
    source_dir = tmp_path / "sent"
    line = envelope(transaction())
    files = {
        "a.jsonl": ["", "{cut"],
        "partition=3/late/b.jsonl": [line, " ", line, "[1]"],
    }
    for name, lines in files.items():
        (source_dir / name).parent.mkdir(parents=True)
        (source_dir / name).write_text("\n".join(lines))
        capture.capture_feed(
            lake, text_files.stream_envelope_files(spark, str(source_dir))
        )
        gate.validate_feed(lake, bronze.stream_events(lake))
    captured = values(bronze.read_events(lake), "partition_id", "body")
    assert captured == [(3, "[1]"), (3, line), (3, line)]
    assert silver.read_transactions(lake).count() == 1
    quarantine_df = silver.read_quarantine(lake)
    assert values(quarantine_df, "partition_id", "quarantine_reason") == [
        (3, "duplicate_event_id")
    ]


def test_crash_between_silver_and_gold_does_not_lose_or_duplicate_scores(
    spark, lake, deliver, amount_model
):
    silver_txn, gold_txn, new_txn = (transaction(n, amt="500") for n in range(3))
    existing_rows = [silver_row(1, event_id=builders.compute_event_id(silver_txn))]
    gating.import_transactions(lake, builders.silver(spark, existing_rows))
    existing_scores = [stored_score(2, event_id=builders.compute_event_id(gold_txn))]
    publishing.import_scores(lake, builders.gold(spark, existing_scores))
    messages = deliver(
        builders.messages(map(envelope, (silver_txn, gold_txn, new_txn, new_txn)))
    )
    callbacks = [gate.append_to_gold(amount_model)]

    gate.simulate_crash(lake, messages)
    assert (silver.read_transactions(lake).count(), gold.read_scores(lake).count()) == (
        3,
        1,
    )
    gate.simulate_crash(lake, messages, callbacks)
    gate.validate_feed(lake, deliver(builders.messages([envelope(new_txn)])), callbacks)
    expected = sorted(
        [
            (builders.compute_event_id(gold_txn), 0),
            (builders.compute_event_id(new_txn), 1),
        ]
    )
    assert values(gold.read_scores(lake), "event_id", "predicted_fraud") == expected
    assert (
        silver.read_transactions(lake).count(),
        silver.read_quarantine(lake).count(),
    ) == (3, 3)


def test_state_partition_count_is_configurable(spark, lake, deliver):
    with session_options(spark, {runner.STATE_PARTITIONS_KEY: "3"}):
        monitors.maintain_lag_metrics(
            lake, deliver([message(1, envelope(transaction()))])
        )
    state_dir = Path(lake.path(f"{runner.CHECKPOINTS}/{monitors.HOURLY_LAG}/state/0"))
    assert sorted(path.name for path in state_dir.glob("[0-9]*")) == ["0", "1", "2"]


def test_batch_retry_after_crash_is_idempotent(lake, deliver, amount_model):
    small_txn = transaction(1)
    large_txn = transaction(2, amt="500")
    batches = [
        [
            message(1, envelope(large_txn | {"lat": "91"})),
            message(2, envelope(small_txn)),
        ],
        [
            message(3, envelope(large_txn)),
            message(4, envelope(large_txn)),
            message(5, "{"),
        ],
        [
            message(6, envelope(large_txn, event_time="2019-01-01"), hours=9000),
            message(
                7, envelope(transaction(3, amt="900"), event_time=None), hours=9000
            ),
        ],
    ]
    callbacks = [gate.update_daily_quality, gate.raise_alerts(amount_model)]
    for batch in batches:
        messages = deliver(batch)
        gate.simulate_crash(lake, messages, callbacks)
        snapshot, calls = silver.current_snapshot(lake), []
        gate.validate_feed(
            lake, messages, [*callbacks, lambda *args: calls.append(args)]
        )
        assert len(calls) == 1 and silver.current_snapshot(lake) == snapshot

    assert values(silver.read_with_lineage(lake), "record_id") == [2, 3, 7]
    assert values(silver.read_quarantine(lake), "record_id", "quarantine_reason") == [
        (1, "invalid_latitude"),
        (4, "duplicate_event_id"),
        (6, "duplicate_event_id"),
    ]
    assert (
        values(silver.read_load_audit(lake), "rows_received", "rows_valid")
        == [(2, 1)] * 3
    )
    daily_metrics = values(
        gate.read_daily_quality(lake), "arrival_date", "rows_received", "duplicate_rate"
    )
    assert daily_metrics == [(date(2020, 12, 3), 4, 0.25), (date(2021, 12, 13), 2, 0.5)]
    assert values(gate.read_alerts(lake), "message_id", "amt") == [
        (3, 500.0),
        (7, 900.0),
    ]


def test_deduplicates_out_of_order_messages_by_event_id(lake, deliver):
    for message_id in (5, 1):
        gate.validate_feed(
            lake, deliver([message(message_id, envelope(transaction()))])
        )
    assert values(silver.read_with_lineage(lake), "record_id") == [5]
    assert values(silver.read_quarantine(lake), "record_id") == [1]


def test_deduplication_state_expires_after_watermark(lake, deliver):
    batches = [
        [("a", 0)] * 50 + [("", 0), ("A", 1)],
        [("a", 23.9), ("b", 60)],
        [("c", 61)],
    ]
    batches.append([("a", 62), ("b", 62)])
    message_ids = iter(range(100))
    for batch in batches:
        feed = [
            message(
                next(message_ids),
                envelope(transaction(), event_id=event_id),
                hours=hours,
            )
            for event_id, hours in batch
        ]
        horizon.deduplicate_within_horizon(lake, deliver(feed))
    assert values(horizon.read_distinct_events(lake), "event_id") == [
        "A",
        "a",
        "a",
        "b",
        "c",
    ]


def test_pre_epoch_message_is_not_dropped_as_late(lake, deliver):
    old_message = message(1, envelope(transaction())) | {
        "enqueued_time": datetime(1900, 1, 1)
    }
    horizon.deduplicate_within_horizon(lake, deliver([old_message]))
    assert horizon.read_distinct_events(lake).count() == 1


def test_deduplication_emits_every_event_id_with_bounded_duplicates(spark, data_dir):
    arrival_times = {}
    for row in events.get_events_with_id(inputs.messages(spark, data_dir)).collect():
        arrival_times.setdefault(row.event_id, []).append(row.enqueued_time)
    counts = dict(streams.stream_dedup_within_horizon(spark, data_dir).collect())
    assert counts.keys() == arrival_times.keys()
    for event_id, times in arrival_times.items():
        assert (
            1
            <= counts[event_id]
            <= 1 + sum((time - min(times)).days >= 1 for time in times)
        )


def test_late_rows_update_overview_for_their_event_date(spark, lake, deliver):
    old = datetime(2019, 1, 1)
    new = datetime(2020, 12, 3)
    groups = [(old, "QA"), (old, None), (None, None), (None, "QB"), (new, "QA")]
    groups += [(old, None), (None, None), (None, None)]
    rows = [
        stored_score(n, n / 8, event_time=day, state=s)
        for n, (day, s) in enumerate(groups)
    ]
    for batch in (rows[:5], rows[5:], []):
        scores_df = scoring.to_gold_schema(deliver(batch, "published_scores"))
        actual = monitors.maintain_overview(lake, scores_df)
    expected = reports.overview(builders.gold(spark, rows))
    assert values(actual, *actual.columns) == values(expected, *expected.columns)


def test_lag_metrics_aggregate_across_batches(spark, lake, deliver):
    event_times = [
        "2020-12-03 10:15:03",
        "2020-12-03 08:00:00",
        "2020-12-03 10:00:00",
        "unknown",
    ]
    feed = builders.messages(
        envelope(transaction(), event_time=time) for time in event_times
    )
    for batch in (feed[:2], feed[2:]):
        actual = monitors.maintain_lag_metrics(lake, deliver(batch))
    expected = quality.ingestion_lag(
        builders.table(spark, "broker_messages", feed), 3600
    )
    assert sorted(actual.collect()) == sorted(expected.collect())
    assert sorted(actual.collect())[1] == (
        datetime(2020, 12, 3, 10),
        2,
        1,
        0,
        450.75,
        902.25,
    )


def test_drift_metrics_aggregate_across_batches(spark, lake, deliver):
    baseline = dict.fromkeys(FEATURES, 0.0) | {"amt": 10.0, "lat": None}
    rows = [
        silver_row(1, amt=10.0),
        silver_row(2, amt=20.0),
        silver_row(3, event_time=None),
    ]
    for batch in (rows[:1], rows[1:]):
        actual = monitors.maintain_drift_metrics(
            lake, deliver(batch, "silver_transactions"), baseline
        )
    expected = profiles.daily_drift(builders.silver(spark, rows), baseline)
    assert values(actual, *actual.columns) == values(expected, *expected.columns)
    assert values(actual.dropna(), "feature", "value_count", "mean_change_pct") == [
        ("amt", 2, 50.0)
    ]
