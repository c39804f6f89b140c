"""CLI argument parsing. Each option has one definition, shared by every command that accepts it."""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from tillwatch.cli.commands import COMMANDS
from tillwatch.functions.risk import SCORE_TOLERANCE
from tillwatch.functions.times import utc_now
from tillwatch.operators.boosting import BoostingParameters
from tillwatch.operators.sampling import DEFAULT_SEED
from tillwatch.plans.compaction import ROWS_PER_FILE
from tillwatch.streaming.horizon import DEFAULT_HORIZON


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per handler, storing the selected one in ``command``."""
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Card-transaction risk jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    options = _options()
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        _, *command_options = inspect.signature(command).parameters
        for option in ("lake", "tables", *command_options):
            subparser.add_argument(f"--{option.replace('_', '-')}", **options[option])
    return parser


def _options() -> dict[str, dict]:
    return {
        "lake": _required("root folder of the lake"),
        "tables": _optional(
            "folder of Parquet tables, for inputs that the lake does not hold yet"
        ),
        "files": _optional("folder of delivered files to read instead of a table"),
        "envelopes": _required("folder of files with one JSON envelope per line"),
        "feed": _required("folder in which the files of the feed appear"),
        "json_lines": _flag(
            "the feed's files hold one JSON envelope per line, not Parquet"
        ),
        "remember_for": _optional(
            "how long an event id is remembered", str, DEFAULT_HORIZON
        ),
        "every": _optional(
            "keep running with a batch at this interval, such as '30 seconds'"
        ),
        "cutoff": _required(
            "first purchase time that travels as an event", _zoneless_time
        ),
        "run_time": _optional(
            "UTC time of the run; by default now", _zoneless_time, utc_now()
        ),
        "stream_only": _flag(
            "rebuild only the events and keep the batch path as it is"
        ),
        "load_id": _required("name of the delivery; no other delivery may have had it"),
        "rows_per_file": _optional(
            "most rows that a file may hold", _positive, ROWS_PER_FILE
        ),
        "run_id": _required("the saved model run to use"),
        "baseline_run_id": _required("the approved model run"),
        "alert_run_id": _optional("raise fraud alerts with this saved model run"),
        "score_run_id": _optional(
            "append new events to Gold with this saved model run"
        ),
        "expected_run_id": _optional(
            "the run that should answer; by default Gold's own"
        ),
        "allow_refused": _flag("judge only the requests that validation accepts"),
        "trees": _optional(
            "number of boosted trees", _positive, BoostingParameters.trees
        ),
        "months": _optional("number of months to test on", _positive, 3),
        "seed": _optional("seed of all random choices", int, DEFAULT_SEED),
        "saved_forest": _flag(
            "score with the forest that was fitted last, not a new one"
        ),
        "dry_run": _flag("score and check, but leave Gold as it is"),
        "strict": _flag("fail if any feature is missing or infinite"),
        "allow_empty": _flag("let a release without rows replace one that has rows"),
        "classifier_only": _flag("leave the anomaly and importance tables as they are"),
        "sample_size": _optional(
            "replay only this many rows, drawn across risk bands", _positive
        ),
        "tolerance": _optional(
            "greatest difference that counts as equal", float, SCORE_TOLERANCE
        ),
        "restore": _optional("id of the release to go back to"),
        "statement": _required("the SQL query"),
        "output": _optional("new folder to store the result in, as Parquet"),
        "preview": _optional("show only this many rows, as a table", _positive),
    }


def _required(help_text: str, arg_type=str) -> dict:
    return {"help": help_text, "type": arg_type, "required": True}


def _optional(help_text: str, arg_type=str, default=None) -> dict:
    return {"help": help_text, "type": arg_type, "default": default}


def _flag(help_text: str) -> dict:
    return {"help": help_text, "action": "store_true"}


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _zoneless_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is not None:
        raise argparse.ArgumentTypeError(
            "must be an ISO date or time without an offset"
        )
    return timestamp
