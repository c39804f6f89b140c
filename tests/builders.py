"""Test data builders. All names, addresses and card numbers are synthetic."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.operators import scoring
from tillwatch.operators.models import ModelRegistry, SavedModel
from tillwatch.sources.tables import TABLE_SCHEMAS

RUN_TIME = datetime(2021, 1, 10)
HEADER = ",".join(["", *schemas.TRANSACTION_FIELDS])


def transaction(number: int = 0, **changes: object) -> dict:
    """Return the raw string fields of a valid transaction, unique for each ``number``."""
    fields = {
        "trans_date_trans_time": "2020-12-03 10:15:00",
        "cc_num": f"0999{number:012d}",
        "merchant": "fraud_Example Goods",
        "category": "pantry_pos",
        "amt": "12.50",
        "first": "Testa",
        "last": "Sample",
        "gender": "F",
        "street": "1 Nowhere Lane",
        "city": "Faketon",
        "state": "QA",
        "zip": "00123",
        "lat": "35.5",
        "long": "-100.25",
        "city_pop": "1500",
        "dob": "1980-02-29",
        "trans_num": f"t{number}",
        "unix_time": "1606990500",
        "merch_lat": "35.75",
        "merch_long": "-100.5",
        "is_fraud": "0",
    }
    return fields | changes


def compute_event_id(fields: dict) -> str:
    key_parts = [
        fields[name] or ""
        for name in ("trans_date_trans_time", "cc_num", "amt", "merchant")
    ]
    return hashlib.sha256("|".join(key_parts).encode()).hexdigest()


def csv_line(fields: dict, index: int = 0) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow([index, *fields.values()])
    return buffer.getvalue()


def source_lines(lines: Iterable[str | None]) -> list[dict]:
    return [
        {"line_id": n, "file_name": "a.csv", "line": line}
        for n, line in enumerate(lines, 1)
    ]


def bronze_rows(transactions: Iterable[dict]) -> list[dict]:
    return [
        {"row_no": row_no, **fields} for row_no, fields in enumerate(transactions, 1)
    ]


def envelope(fields: dict, **changes: object) -> str:
    defaults = {
        "event_id": compute_event_id(fields),
        "event_time": fields["trans_date_trans_time"],
        "ingestion_time": "2020-12-03T10:15:02.250000+00:00",
        "source": "test_sender",
        "payload": fields,
    }
    return json.dumps(defaults | changes)


def message(
    message_id: int, body: str | None, partition_id: int = 0, hours: float = 0
) -> dict:
    return {
        "message_id": message_id,
        "partition_id": partition_id,
        "enqueued_time": datetime(2020, 12, 3, 11)
        + timedelta(hours=hours, seconds=message_id),
        "body": body,
    }


def messages(bodies: Iterable[str | None]) -> list[dict]:
    return [message(message_id, body) for message_id, body in enumerate(bodies, 1)]


def silver_row(number: int = 0, **changes: object) -> dict:
    fields = transaction(number)
    typed_fields = {
        name: float(fields[name]) for name in schemas.PASSTHROUGH_FEATURES
    } | {
        "event_id": f"e{number:05d}",
        "ingest_path": "streaming",
        "event_time": datetime(2020, 12, 3, 10, 15),
        "ingestion_time": datetime(2020, 12, 3, 10, 15, 2),
        "source": "test_sender",
        "dob": date(1980, 2, 29),
        "unix_time": 1606990500,
        "is_fraud": 0,
    }
    return fields | typed_fields | changes


def stored_score(
    number: int = 0, fraud_probability: float = 0.1, **changes: object
) -> dict:
    score = {
        "fraud_probability": fraud_probability,
        "model_threshold": 0.5,
        "model_version": "v1",
    }
    return silver_row(number) | score | changes


def request_body(**changes: object) -> str:
    """Build a JSON request body from valid defaults. Set a field to ``...`` to omit it."""
    defaults = {
        "event_time": "2020-12-03T10:15:00",
        "dob": "1980-02-29",
        **{name: silver_row()[name] for name in schemas.PASSTHROUGH_FEATURES},
    }
    return json.dumps(
        {name: v for name, v in (defaults | changes).items() if v is not ...}
    )


def decision_stump(
    feature: str, threshold: float, left_value: float, right_value: float
) -> dict:
    return {
        "left_children": [1, -1, -1],
        "right_children": [2, -1, -1],
        "split_indices": [schemas.FEATURES.index(feature), -1, -1],
        "split_conditions": [threshold, 0.0, 0.0],
        "default_left": [True, False, False],
        "leaf_values": [0.0, left_value, right_value],
        "covers": [4.0, 3.0, 1.0],
        "gains": [1.0, 0.0, 0.0],
    }


def random_tree(
    rng: random.Random,
    max_depth: int,
    thresholds: dict[int, Sequence[float]],
    leaf_prob: float = 0.2,
) -> dict:
    """Generate a tree with shuffled node IDs, inconsistent covers and unreachable branches."""
    children = [[None, None]]
    frontier = [0]
    for _ in range(max_depth):
        split_nodes, frontier = [
            node for node in frontier if rng.random() >= leaf_prob
        ], []
        for node in split_nodes:
            children[node] = [len(children), len(children) + 1]
            frontier += children[node]
            children += [[None, None], [None, None]]
    order = [0, *rng.sample(range(1, len(children)), len(children) - 1)]
    node_ids = {None: -1} | {node: node_id for node_id, node in enumerate(order)}
    features = [rng.choice(list(thresholds)) for _ in order]
    return {
        "left_children": [node_ids[children[node][0]] for node in order],
        "right_children": [node_ids[children[node][1]] for node in order],
        "split_indices": features,
        "split_conditions": [
            float(rng.choice(thresholds[feature])) for feature in features
        ],
        "default_left": [rng.random() < 0.5 for _ in order],
        "leaf_values": [rng.randint(-1000, 1000) / 1024 for _ in order],
        "covers": [rng.uniform(0.5, 9) for _ in order],
        "gains": [rng.uniform(0, 5) for _ in order],
    }


def run_row(run_id: str, **changes: object) -> dict:
    defaults = {
        "run_id": run_id,
        "model_version": "v1",
        "manifest": json.dumps({"run_id": run_id, "features": schemas.FEATURES}),
        "model_features": list(schemas.FEATURES),
        "base_margin": 0.0,
    }
    return defaults | changes


def tree_rows(run_id: str, trees: Iterable[dict], first_id: int = 1) -> list[dict]:
    return [
        {
            "tree_id": first_id + index,
            "run_id": run_id,
            "boost_round": index + 1,
            **tree,
        }
        for index, tree in enumerate(trees)
    ]


def build_registry(
    spark: SparkSession, runs: Sequence[dict], trees: Sequence[dict]
) -> ModelRegistry:
    return ModelRegistry(
        table(spark, "model_runs", runs), table(spark, "model_trees", trees)
    )


def build_model(
    spark: SparkSession, trees: Sequence[dict], **run_overrides: object
) -> SavedModel:
    return build_registry(
        spark, [run_row("r1", **run_overrides)], tree_rows("r1", trees)
    ).open("r1")


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(TABLE_SCHEMAS[name], rows), TABLE_SCHEMAS[name]
    )


def silver(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, "silver_transactions", rows)


def gold(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return scoring.to_gold_schema(table(spark, "published_scores", rows))


def write_parquet_file(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(TABLE_SCHEMAS[table_name], rows), path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_parquet_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as scalars, or several as tuples, sorted with nulls first."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
