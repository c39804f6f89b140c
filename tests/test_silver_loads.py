"""Tests that rebuilds, merges, streaming and compaction never lose or duplicate Silver rows."""

import math
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests import builders
from tests.builders import RUN_TIME, envelope, silver_row, transaction, values
from tests.side_by_side import started
from tests.spark_stages import with_read_counter
from tests.sql_results import assert_same_rows
from tillwatch.plans import compaction, gating
from tillwatch.queries import ingestion, inputs
from tillwatch.sources import silver
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import Tables
from tillwatch.streaming.gate import validate_feed
from tillwatch.validation import ContractError


def make_messages(numbers):
    return builders.messages(envelope(transaction(number)) for number in numbers)


def make_messages_df(spark, numbers):
    return builders.table(spark, "broker_messages", make_messages(numbers))


def read_trans_nums(lake):
    return values(silver.read_transactions(lake), "trans_num")


def stop(*_, **__):
    raise InterruptedError


def test_rebuild_merge_and_stream_deduplicate_in_any_order(spark, tmp_path):
    tables_dir = builders.write_tables(
        tmp_path, broker_messages=make_messages([0, 2, 3, 6])
    )

    def run_loads(session, order):
        lake = Lake(session, str(tmp_path / "-".join(order)))
        history_df = builders.table(
            session, "bronze_batch", builders.bronze_rows([transaction(0)])
        )
        events_df = make_messages_df(session, [1, 2, 4])
        incoming_df = make_messages_df(session, [0, 1, 3, 5])
        jobs = {
            "gate": lambda: gating.rebuild_silver(
                lake, history_df, events_df, RUN_TIME
            ),
            "merge": lambda: gating.merge_delivery(lake, incoming_df, "a", RUN_TIME),
            "feed": lambda: validate_feed(
                lake, Tables(session, tables_dir).stream("broker_messages")
            ),
        }
        for job_name in order:
            jobs[job_name]()
        return read_trans_nums(lake)

    with started(spark, permutations(["gate", "merge", "feed"]), run_loads) as futures:
        assert all(
            future.result() == [f"t{n}" for n in range(7)]
            for future in futures.values()
        )


def test_load_id_cannot_be_reused_for_different_data(spark, lake):
    gating.merge_delivery(lake, make_messages_df(spark, [0, 1]), "daily", RUN_TIME)
    snapshot = silver.current_snapshot(lake)
    gating.merge_delivery(lake, make_messages_df(spark, [1, 0]), "daily", RUN_TIME)
    with pytest.raises(ContractError, match="another delivery"):
        gating.merge_delivery(lake, make_messages_df(spark, [0, 2]), "daily", RUN_TIME)
    assert silver.current_snapshot(lake) == snapshot and read_trans_nums(lake) == [
        "t0",
        "t1",
    ]


def test_initial_import_scans_input_once(spark, lake):
    rows_read = spark.sparkContext.accumulator(0)
    df = builders.silver(spark, map(silver_row, range(5)))
    gating.import_transactions(lake, with_read_counter(df, rows_read))
    assert len(read_trans_nums(lake)) == rows_read.value == 5


def test_initial_import_is_idempotent_with_duplicates_and_nulls(spark, lake):
    rows = [
        silver_row(1),
        silver_row(1),
        silver_row(2, event_id=None, ingest_path=None, city=None),
    ]
    gating.import_transactions(lake, builders.silver(spark, rows))
    snapshot = silver.current_snapshot(lake)
    gating.import_transactions(lake, builders.silver(spark, rows[::-1]))
    with pytest.raises(ContractError, match="another delivery"):
        gating.import_transactions(lake, builders.silver(spark, rows[1:]))
    assert silver.current_snapshot(lake) == snapshot and read_trans_nums(lake) == [
        "t1",
        "t1",
        "t2",
    ]


def test_initial_import_commits_nothing_for_empty_input_or_invalid_load_id(spark, lake):
    for load_id in (silver.BASE_LOAD, "a/b"):
        with pytest.raises(ValueError, match="load.id"):
            gating.import_transactions(
                lake, builders.silver(spark, [silver_row()]), load_id
            )
    assert not lake.has(silver.RECORDS)
    gating.import_transactions(lake, builders.silver(spark, []))
    assert silver.current_snapshot(lake) == silver.Snapshot()


def test_failed_rebuild_leaves_silver_unchanged(spark, lake, monkeypatch):
    def inject_write_failure(*args):
        return original_as_stored(*args).withColumn(
            "city", F.raise_error("lost").cast("string")
        )

    original_as_stored = silver.as_stored
    gating.rebuild_silver(lake, None, make_messages_df(spark, [0, 0]), RUN_TIME)
    monkeypatch.setattr(silver, "as_stored", inject_write_failure)
    with pytest.raises(Exception, match="lost"):
        gating.rebuild_silver(lake, None, make_messages_df(spark, [1]), RUN_TIME)
    assert (
        read_trans_nums(lake)
        == values(silver.read_quarantine(lake), "trans_num")
        == ["t0"]
    )


def test_concurrent_commit_from_stale_snapshot_fails(spark, lake):
    stale_snapshot = silver.current_snapshot(lake)
    gating.merge_delivery(lake, make_messages_df(spark, [0]), "quick", RUN_TIME)
    with pytest.raises(ContractError, match="another job"):
        silver.commit(lake, stale_snapshot)
    assert read_trans_nums(lake) == ["t0"]


def test_compaction_is_atomic_and_keeps_loads_idempotent(spark, lake, monkeypatch):
    def run_loads():
        batch_rows = [silver_row(n, ingest_path="batch") for n in range(10, 16)]
        gating.import_transactions(
            lake, builders.silver(spark, batch_rows), F.col("trans_num")
        )
        for number in range(2):
            gating.merge_delivery(
                lake, make_messages_df(spark, [number] * 2), f"day{number}", RUN_TIME
            )

    def count_files():
        tables = silver.read_transactions(lake), silver.read_quarantine(lake)
        return [len(table.inputFiles()) for table in tables]

    run_loads()
    before = read_trans_nums(lake)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(silver, "commit", stop)
        compaction.compact_silver(lake)
    assert (read_trans_nums(lake), count_files()) == (before, [8, 2])

    compaction.compact_silver(lake)
    snapshot = silver.current_snapshot(lake)
    run_loads()
    compaction.compact_silver(lake)
    assert (read_trans_nums(lake), count_files(), silver.current_snapshot(lake)) == (
        before,
        [2, 1],
        snapshot,
    )


@pytest.mark.parametrize("folder", ["awkward_data_dir", "empty_data_dir"])
def test_compaction_preserves_data_and_bounds_file_count_and_size(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    compacted_df = ingestion.compact_silver(spark, folder, rows_per_file=25)
    assert_same_rows(
        compacted_df.drop("file_no").toArrow(), inputs.silver(spark, folder).toArrow()
    )
    for ingest_path in set(values(compacted_df, "ingest_path")):
        row_counts = Counter(
            values(compacted_df.filter(F.col("ingest_path") == ingest_path), "file_no")
        )
        assert (
            list(row_counts) == list(range(1, len(row_counts) + 1))
            and max(row_counts.values()) <= 25
        )
        assert len(row_counts) <= 2 * math.ceil(row_counts.total() / 25)
