"""Test the CLI end to end, from file ingestion to serving views."""

import subprocess
import sys
from collections import defaultdict
from concurrent.futures import wait
from pathlib import Path

import pytest

from tests import builders
from tests.builders import csv_line, envelope, transaction, values
from tests.side_by_side import started
from tillwatch import cli
from tillwatch.cli import commands
from tillwatch.queries.inputs import CANDIDATE_RUN_ID, PINNED_RUN_ID
from tillwatch.sources import bronze, gold, silver
from tillwatch.sources.lake import Lake
from tillwatch.streaming.gate import read_alerts
from tillwatch.streaming.horizon import read_distinct_events

TABLE_COMMANDS = [
    "retrain --trees 1",
    "backtest --trees 1 --months 1",
    "anomalies",
    "profile",
    "drift",
    "releases",
    "watch-lag --feed {tables}/broker*",
    "watch-drift --feed {tables}/silver*",
    "watch-overview --feed {tables}/published*",
    f"promote --run-id {CANDIDATE_RUN_ID} --baseline-run-id {PINNED_RUN_ID}",
    *(
        f"{command} --run-id {PINNED_RUN_ID}"
        for command in "explain upsert refresh backfill answer reconcile rescore".split()
    ),
]


@pytest.fixture
def run(spark, lake):
    def run_command(line):
        command, *options = line.split()
        return cli.main([command, "--lake", lake.root, *options], spark)

    return run_command


@pytest.fixture
def delivery(tmp_path):
    records = [
        transaction(
            n, trans_date_trans_time=day, amt=f"{n % 2 * 500}", is_fraud=f"{n % 2}"
        )
        for day in ("2020-06-01", "2020-12-05")
        for n in range(120)
    ]
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "day.csv").write_text(
        "\n".join([builders.HEADER, *map(csv_line, records), "end"])
    )
    return input_dir


def test_module_entry_point_prints_help():
    command = [sys.executable, "-m", "tillwatch", "score", "--help"]
    result = subprocess.run(
        command, capture_output=True, text=True, cwd=Path(__file__).parents[1]
    )
    assert result.returncode == 0 and "--dry-run" in result.stdout


def test_ingest_train_score_and_serve_end_to_end(spark, lake, run, delivery, capsys):
    run_id = "--run-id 20210110T000000Z"
    assert run(f"ingest --files {delivery} --cutoff 2020-12-01") == 0
    assert run("gate --stream-only") == 0
    assert run("train --trees 4 --run-time 2021-01-10") == 0

    assert run(f"score {run_id} --dry-run --strict") == 0
    assert not lake.has("gold")
    assert run(f"score {run_id}") == 0
    assert run(f"parity {run_id} --sample-size 10") == 0
    assert run(f"parity {run_id} --tolerance -1") == 1
    assert run(f"publish-metrics {run_id} --classifier-only") == 0
    assert lake.has(gold.CLASSIFIER_METRICS) and not lake.has(gold.ANOMALY_METRICS)

    capsys.readouterr()
    statement = "SELECT concat('rows=', sum(transaction_count)) FROM executive_overview"
    assert cli.main(["sql", "--lake", lake.root, "--statement", statement], spark) == 0
    assert "rows=120" in capsys.readouterr().out
    assert values(spark.table("threshold_curve"), "threshold") == [0.3, 0.5, 0.7]


def test_sql_outputs_all_rows_unless_preview_is_set(spark, lake, capsys, tmp_path):
    statement = "SELECT id, 'a,b' AS text FROM range(700)"
    command = ["sql", "--lake", lake.root, "--statement", statement]
    assert cli.main(command, spark) == 0
    assert capsys.readouterr().out.splitlines() == [
        "id,text",
        *(f'{n},"a,b"' for n in range(700)),
    ]
    assert cli.main([*command, "--output", str(tmp_path / "result")], spark) == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 700
    assert cli.main([*command, "--preview", "3"], spark) == 0
    assert capsys.readouterr().out.count("a,b") == 3


def test_parity_requires_model_run_that_produced_release(run, tmp_path, capsys):
    trees = [
        builders.tree_rows(name, [builders.decision_stump("amt", 100, -2, 2)])[0]
        for name in "ab"
    ]
    rows = [builders.silver_row(1), builders.silver_row(2, dob=None)]
    runs = map(builders.run_row, "ab")
    builders.write_tables(
        tmp_path, model_runs=runs, model_trees=trees, silver_transactions=rows
    )
    assert run(f"score --tables {tmp_path} --run-id a") == 0
    assert run(f"parity --tables {tmp_path} --run-id a --allow-refused") == 0
    assert run(f"parity --tables {tmp_path} --run-id a") == 1
    assert run(f"parity --tables {tmp_path} --run-id b --allow-refused") == 1
    assert "1 of 1 answers do not match" in capsys.readouterr().err


def test_streams_events_from_files_and_captures_outbox(lake, run, delivery):
    options = f"--files {delivery} --cutoff 2020-12-01"
    assert run(f"stream-events {options}") == 0
    (delivery / "again.csv").write_text((delivery / "day.csv").read_text())
    assert run(f"stream-events {options}") == run("compact") == run("define-views") == 0
    assert (
        silver.read_transactions(lake).count()
        == silver.read_quarantine(lake).count()
        == 120
    )

    capture_options = (
        f"--lake {lake.root}-other --json-lines --feed {lake.path('delivery/outbox')}"
    )
    assert (
        run(f"publish-events {options}") == run(f"capture-feed {capture_options}") == 0
    )
    assert bronze.read_events(Lake(lake.spark, f"{lake.root}-other")).count() == 2 * 120


def test_ingestion_steps_run_individually(lake, run, delivery):
    options = f"--files {delivery} --cutoff 2020-12-01"
    assert run(f"split {options}") == run(f"publish-events {options}") == 0
    assert run(f"capture-files --envelopes {lake.path('delivery/outbox')}") == 0
    assert run("merge --load-id first") == 0
    assert silver.read_transactions(lake).count() == 120
    assert run(f"land --files {delivery}") == run("gate") == 0
    assert values(silver.read_run_audit(lake), "rows_valid", "duplicate_rows") == [
        (240, 120)
    ]


def test_feeds_are_captured_validated_and_deduplicated(lake, run, tmp_path):
    trees = builders.tree_rows("r1", [builders.decision_stump("amt", 100, -2, 2)])
    tables = builders.write_tables(
        tmp_path, model_runs=[builders.run_row("r1")], model_trees=trees
    )
    feed = builders.messages(
        envelope(transaction(amt=amount)) for amount in ("5", "500", "500")
    )
    builders.write_parquet_file(
        tmp_path / "feed" / "0.parquet", "broker_messages", feed
    )
    assert run(f"capture-feed --feed {tmp_path}/feed") == 0
    assert (
        run(f"gate-feed --feed {tmp_path}/feed --tables {tables} --alert-run-id r1")
        == 0
    )
    assert run(f"deduplicate-feed --feed {tmp_path}/feed") == 0
    assert (bronze.read_events(lake).count(), read_distinct_events(lake).count()) == (
        3,
        2,
    )
    assert values(read_alerts(lake), "message_id") == [2]


@pytest.fixture(scope="module")
def outcomes(spark, small_data_dir, tmp_path_factory):
    lakes = {line: tmp_path_factory.mktemp("lake") for line in TABLE_COMMANDS}
    reports = defaultdict(list)

    def run_command(session, line):
        command = f"{line} --tables {{tables}} --lake {lakes[line]}".format(
            tables=small_data_dir
        )
        return cli.main(command.split(), session), reports[session]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            commands, "_show", lambda df: reports[df.sparkSession].append(df.head(5))
        )
        with started(spark, TABLE_COMMANDS, run_command) as futures:
            wait(futures.values())
    return futures


@pytest.mark.parametrize("line", TABLE_COMMANDS)
def test_commands_read_from_tables_directory(outcomes, line):
    exit_code, reports = outcomes[line].result()
    assert exit_code == 0 and reports


@pytest.mark.parametrize(
    ("line", "problem"),
    [
        ("score --run-id 20201109T020000Z", "missing_model"),
        (f"score --run-id {PINNED_RUN_ID} --strict", "missing or infinite"),
        (f"parity --run-id {PINNED_RUN_ID}", "does not record which model run"),
        (
            f"parity --run-id {PINNED_RUN_ID} --expected-run-id {PINNED_RUN_ID}",
            "do not match Gold",
        ),
        (
            f"parity --run-id {CANDIDATE_RUN_ID} --expected-run-id any",
            "stored scores are not of",
        ),
    ],
)
def test_failed_check_exits_with_code_one_and_prints_error(
    lake, run, data_dir, capsys, line, problem
):
    assert run(f"{line} --tables {data_dir}") == 1
    assert problem in capsys.readouterr().err
    assert not lake.has("gold")


def test_missing_input_is_reported(run, capsys):
    assert run("drift") == 1
    assert "silver_transactions" in capsys.readouterr().err
