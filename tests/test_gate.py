"""Tests for the data quality gate and its output tables. Invalid records are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests import builders
from tests.builders import RUN_TIME, envelope, message, transaction, values
from tillwatch.operators import gate, membership, quality
from tillwatch.operators.events import get_events_with_id
from tillwatch.plans import gating, serving
from tillwatch.queries import inputs
from tillwatch.queries.quality import approx_duplicate_rate
from tillwatch.sources import silver
from tillwatch.sources.tables import Tables
from tillwatch.validation import ContractError


def make_bronze_df(spark, transactions):
    return builders.table(spark, "bronze_batch", builders.bronze_rows(transactions))


def make_messages_df(spark, transactions):
    return builders.table(
        spark, "broker_messages", builders.messages(map(envelope, transactions))
    )


def test_quarantine_reason_is_first_failed_rule(spark):
    cases = [
        ({}, None),
        ({"amt": "0", "lat": "-90", "long": "180", "is_fraud": "1.0"}, None),
        ({"amt": "inf", "dob": "unknown", "city_pop": None}, None),
        ({"amt": "abc"}, "missing_amount"),
        ({"amt": None, "lat": "95"}, "missing_amount"),
        ({"amt": "-0.01", "is_fraud": "2"}, "negative_amount"),
        ({"lat": "90.01"}, "invalid_latitude"),
        ({"lat": "nan"}, "invalid_latitude"),
        ({"long": "180.01"}, "invalid_longitude"),
        ({"merch_lat": "-90.01"}, "invalid_merchant_latitude"),
        ({"merch_long": None}, "invalid_merchant_longitude"),
        ({"is_fraud": "true"}, "invalid_fraud_flag"),
    ]
    bronze_df = make_bronze_df(
        spark, [transaction(n, **overrides) for n, (overrides, _) in enumerate(cases)]
    )
    reasons_df = quality.get_quarantine_reasons(gate.batch_records(bronze_df, RUN_TIME))
    assert [r for _, r in values(reasons_df, "record_id", "quarantine_reason")] == [
        r for _, r in cases
    ]


def test_deduplication_orders_by_ingest_path_then_partition_then_message(spark):
    batch_txn = transaction(1)
    stream_txn = transaction(2)
    bronze_df = make_bronze_df(spark, [batch_txn | {"lat": "91"}, batch_txn, batch_txn])
    messages = [
        message(1, envelope(batch_txn), partition_id=-1),
        message(2, envelope(stream_txn), partition_id=3),
        message(3, envelope(stream_txn | {"lat": "91"}), partition_id=0),
        message(4, envelope(stream_txn), partition_id=1),
        message(5, envelope(stream_txn), partition_id=1),
        message(6, envelope(stream_txn, event_id="")),
    ]
    records_df = gate.all_records(
        bronze_df, builders.table(spark, "broker_messages", messages), RUN_TIME
    )
    assert values(
        quality.get_quarantine_reasons(records_df),
        "ingest_path",
        "record_id",
        "quarantine_reason",
    ) == [
        ("batch", 1, "invalid_latitude"),
        ("batch", 2, None),
        ("batch", 3, "duplicate_event_id"),
        ("streaming", 1, "duplicate_event_id"),
        ("streaming", 2, "duplicate_event_id"),
        ("streaming", 3, "invalid_latitude"),
        ("streaming", 4, None),
        ("streaming", 5, "duplicate_event_id"),
        ("streaming", 6, "missing_event_id"),
    ]


def test_quarantine_reasons_do_not_depend_on_partitioning(spark, data_dir):
    bronze_df = inputs.bronze_batch(spark, data_dir)
    messages_df = inputs.messages(spark, data_dir)
    records_df = gate.all_records(bronze_df, messages_df, RUN_TIME)
    single_partition_df, multi_partition_df = (
        quality.get_quarantine_reasons(records_df.repartition(n)) for n in (1, 17)
    )
    columns = (*gate.POSITION_COLUMNS, "quarantine_reason")
    assert values(single_partition_df, *columns) == values(multi_partition_df, *columns)


@pytest.mark.parametrize(
    "limit", [gate.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "bloom filter"]
)
def test_classify_records_matches_plain_join(spark, data_dir, monkeypatch, limit):
    monkeypatch.setattr(gate, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(membership, "_FILTER_CELLS", 20)
    bronze_df = inputs.bronze_batch(spark, data_dir)
    messages_df = inputs.messages(spark, data_dir)
    records_df = gate.all_records(bronze_df, messages_df, RUN_TIME)
    existing_df = inputs.silver(spark, data_dir)
    existing_ids = set(values(existing_df, "event_id"))
    columns = (*gate.POSITION_COLUMNS, "event_id", "quarantine_reason")
    expected = [
        (*row, reason or (gate.DUPLICATE if row[-1] in existing_ids else None))
        for *row, reason in values(quality.get_quarantine_reasons(records_df), *columns)
    ]
    assert (
        values(
            gate.classify_records(gate.validate_records(records_df), existing_df),
            *columns,
        )
        == expected
    )


def test_error_lists_missing_columns(spark, tmp_path):
    bronze_df = make_bronze_df(spark, [transaction()]).drop("amt", "zip")
    with pytest.raises(ContractError, match="amt, zip"):
        gate.batch_records(bronze_df, RUN_TIME)
    bronze_df.write.parquet(str(tmp_path / "bronze_batch.parquet"))
    with pytest.raises(ContractError, match="amt, zip"):
        Tables(spark, str(tmp_path)).read("bronze_batch")


def test_quarantine_preserves_unparseable_raw_values(spark, lake):
    bronze_df = make_bronze_df(spark, [transaction(amt="1,204.50")])
    gating.rebuild_silver(lake, bronze_df, make_messages_df(spark, []), RUN_TIME)
    (quarantined,) = silver.read_quarantine(lake).collect()
    assert (quarantined.amt, quarantined.received.amt) == (None, "1,204.50")
    assert (quarantined.street, quarantined.quarantine_time) == (
        "1 Nowhere Lane",
        RUN_TIME,
    )


def test_rerun_removes_stale_rows_and_keeps_one_audit_row_per_day(spark, lake):
    first, second = transaction(1), transaction(2)
    gating.rebuild_silver(
        lake,
        make_bronze_df(spark, [first] * 2),
        make_messages_df(spark, [second] * 2),
        RUN_TIME,
    )
    for run_time in (datetime(2021, 1, 11, 8), datetime(2021, 1, 11, 9)):
        gating.rebuild_silver(
            lake, make_bronze_df(spark, [second]), make_messages_df(spark, []), run_time
        )

    assert values(silver.read_transactions(lake), "ingest_path", "trans_num") == [
        ("batch", "t2")
    ]
    assert silver.read_quarantine(lake).isEmpty()
    assert values(silver.read_run_audit(lake), "run_date") == [
        date(2021, 1, 10),
        date(2021, 1, 11),
    ]
    serving.open_views(lake)
    health = values(
        spark.sql("SELECT * FROM pipeline_health"), "run_time", "duplicate_rate"
    )
    assert health == [(RUN_TIME, 0.5), (datetime(2021, 1, 11, 9), 0.0)]


def test_streaming_only_run_preserves_and_deduplicates_against_batch_records(
    spark, lake
):
    batch_txn, stale_txn, new_txn = map(transaction, range(3))
    gating.rebuild_silver(
        lake,
        make_bronze_df(spark, [batch_txn, batch_txn]),
        make_messages_df(spark, [stale_txn]),
        RUN_TIME,
    )
    gating.rebuild_silver(
        lake, None, make_messages_df(spark, [batch_txn, new_txn]), RUN_TIME
    )
    accepted_df = silver.read_transactions(lake)
    quarantined_df = silver.read_quarantine(lake)
    assert values(accepted_df, "ingest_path", "trans_num") == [
        ("batch", "t0"),
        ("streaming", "t2"),
    ]
    assert values(quarantined_df, "ingest_path", "trans_num") == [
        ("batch", "t0"),
        ("streaming", "t0"),
    ]


def test_rebuild_compacts_small_input_files(spark, lake, tmp_path):
    for row in builders.bronze_rows(map(transaction, range(100))):
        file_path = tmp_path / "bronze_batch.parquet" / f"{row['row_no']}.parquet"
        builders.write_parquet_file(file_path, "bronze_batch", [row])
    bronze_df = Tables(spark, str(tmp_path)).read("bronze_batch")
    gating.rebuild_silver(lake, bronze_df, make_messages_df(spark, []), RUN_TIME)
    assert silver.read_transactions(lake).count() == 100
    assert len(list(Path(lake.path(silver.RECORDS)).rglob("*.parquet"))) == 1


def test_merge_is_idempotent_on_retry_and_deduplicates_across_loads(
    spark, lake, monkeypatch
):
    existing_txn, monday_txn, tuesday_txn = map(transaction, range(3))
    gating.rebuild_silver(
        lake,
        make_bronze_df(spark, [existing_txn]),
        make_messages_df(spark, []),
        RUN_TIME,
    )
    messages_df = make_messages_df(spark, [existing_txn, monday_txn, monday_txn])

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(silver, "write_load_audit", raise_interrupted)
        gating.merge_delivery(lake, messages_df, "monday", RUN_TIME)
    gating.merge_delivery(lake, messages_df, "monday", RUN_TIME)
    gating.merge_delivery(
        lake, make_messages_df(spark, [monday_txn, tuesday_txn]), "tuesday", RUN_TIME
    )

    accepted = values(silver.read_with_lineage(lake), "trans_num", "load_id")
    assert accepted == [("t0", "base"), ("t1", "monday"), ("t2", "tuesday")]
    assert (
        values(silver.read_quarantine(lake), "quarantine_reason")
        == ["duplicate_event_id"] * 3
    )
    audit = values(
        silver.read_load_audit(lake), "load_id", "rows_valid", "duplicate_rows"
    )
    assert audit == [("monday", 1, 2), ("tuesday", 1, 1)]


@pytest.mark.parametrize("load_id", ["base", "../elsewhere", ""])
def test_merge_rejects_reserved_empty_and_path_traversal_load_ids(spark, lake, load_id):
    with pytest.raises(ValueError):
        gating.merge_delivery(
            lake, make_messages_df(spark, [transaction()]), load_id, RUN_TIME
        )
    assert not lake.has(silver.RECORDS)


def test_estimated_duplicate_rate_is_close_to_exact(spark, large_data_dir):
    events_with_id = get_events_with_id(
        inputs.messages(spark, large_data_dir)
    ).collect()
    estimates = approx_duplicate_rate(spark, large_data_dir).collect()
    assert sum(estimate.event_count for estimate in estimates) == len(events_with_id)
    for estimate in estimates:
        ids = {
            row.event_id
            for row in events_with_id
            if row.enqueued_time.date() == estimate.arrival_date
        }
        assert estimate.distinct_ids == pytest.approx(len(ids), rel=0.02, abs=1)
        assert (
            estimate.duplicate_rate == 1 - estimate.distinct_ids / estimate.event_count
        )


def test_estimated_duplicate_rate_counts_only_events_with_an_id(spark):
    bodies = [
        envelope(transaction(), event_id=event_id)
        for event_id in ("a", "a", "a", "A", "", None)
    ]
    messages_df = builders.table(
        spark, "broker_messages", builders.messages([*bodies, None, "{"])
    )
    assert quality.estimated_duplicate_rate(messages_df).collect() == [
        (date(2020, 12, 3), 4, 2, 0.5)
    ]
