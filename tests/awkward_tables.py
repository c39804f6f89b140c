"""Edge-case input tables. All malformed text is synthetic test data."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime

from tests import builders
from tests.builders import envelope, request_body, silver_row, transaction
from tillwatch.queries.inputs import CANDIDATE_RUN_ID, PINNED_RUN_ID
from tillwatch.schemas import FEATURES

_SPLIT_THRESHOLDS = {
    0: [0, 12.5, 40, 1e6],
    1: [0, 1500],
    2: [35.5, 90],
    3: [-100.25, 0],
    6: [2, 10, 23],
    7: [3, 6],
    8: [3, 12],
    9: [0, 40, 100],
    10: [1, 50],
}

_RAW_OVERRIDES = [
    *(
        {"amt": text}
        for text in (" 5 ", "1.5e2", "+INF", "-inf", "-0.0", "1f", "nan", "", None)
    ),
    *({"lat": text} for text in ("90", "-90.000001", None)),
    *(
        {"long": "180.5"},
        {"merch_lat": "inf"},
        {"merch_long": "x"},
        {"amt": None, "lat": "95"},
    ),
    *({"is_fraud": text} for text in ("1.0", "2", "true", "0.5", None)),
    *({"unix_time": text} for text in ("17.0", "17.5", "9007199254740992", "-3e2")),
    *({"city_pop": "1,204"}, {"dob": "1980"}, {"dob": "1980-02-29T23:00:00-05:00"}),
    {"trans_date_trans_time": "2020-03-08 02:30:00"},
    {"trans_date_trans_time": "2020-11-30T23:59:59.999999-11:00"},
    {"trans_date_trans_time": " 2020-12-01 "},
    {"trans_date_trans_time": "2020-02-30 10:00:00"},
    {"trans_date_trans_time": None, "state": None},
    {"merchant": ' fraud_A, "B" \\ Ü|商店 ', "street": "x" * 5000},
    {"merchant": None},
]

_TYPED_OVERRIDES = [
    *(
        {"amt": amount}
        for amount in (0.0, 2.675, 1e6, 1e6 + 0.01, 123456789012.345, math.inf)
    ),
    *({"city_pop": population} for population in (None, math.nan, -3.0, math.inf)),
    *(
        {"dob": dob}
        for dob in (None, date(1893, 3, 2), date(2031, 5, 17), date(2020, 12, 3))
    ),
    {"event_time": None},
    {"event_time": datetime(2020, 3, 8, 2, 30)},
    {"event_time": datetime(2020, 11, 1, 1, 30, 0, 500)},
    {"event_time": datetime(2020, 12, 31, 23, 59, 59, 999999)},
    {"merch_lat": 35.5, "merch_long": -100.25},
    {"lat": 90.0, "long": 180.0, "merch_lat": -90.0, "merch_long": -180.0},
    *({"state": text} for text in (None, "qa", "QA ", "QB")),
    *(
        {"category": text}
        for text in (None, "", "bazaar_net", "A__b c-d", "élan_VITAL")
    ),
    *({"merchant": text} for text in (None, "Fraud_X", "fraud_fraud_X")),
    *({"trans_num": text} for text in (None, None, "twice", "twice")),
]


def model_tables() -> dict[str, list[dict]]:
    rng = random.Random(1)
    reversed_features = list(reversed(FEATURES))
    runs = [
        builders.run_row(PINNED_RUN_ID, base_margin=0.25),
        builders.run_row(CANDIDATE_RUN_ID, model_version="v2", model_features=None),
        builders.run_row("no-manifest", manifest=None),
        builders.run_row("list-manifest", manifest="[1]"),
        builders.run_row("cut-manifest", manifest='{"run_id": "cut-manifest"'),
        builders.run_row("no-id", manifest="{}"),
        builders.run_row("no-features", manifest='{"run_id": "no-features"}'),
        builders.run_row(
            "text", manifest=json.dumps({"run_id": "text", "features": "amt"})
        ),
        builders.run_row(
            "back",
            manifest=json.dumps({"run_id": "back", "features": reversed_features}),
        ),
        builders.run_row("other-names", model_features=[*FEATURES[:-1], None]),
    ]
    tree_rows = []
    for run in runs:
        trees = [builders.random_tree(rng, 4, _SPLIT_THRESHOLDS) for _ in range(27)]
        tree_rows += builders.tree_rows(run["run_id"], trees, first_id=len(tree_rows))
    rng.shuffle(tree_rows)
    return {
        "model_runs": [*runs, builders.run_row("no-trees")],
        "model_trees": tree_rows,
    }


def tables() -> dict[str, list[dict]]:
    return {
        "source_lines": builders.source_lines(_csv_lines()),
        "bronze_batch": builders.bronze_rows(_raw_transactions(0)),
        "broker_messages": _messages(),
        "silver_transactions": _silver_rows(),
        "published_scores": _stored_scores(),
        "scoring_requests": _requests(),
        **model_tables(),
    }


def _raw_transactions(start: int) -> list[dict]:
    """Return one row per edge case, an invalid row with its correction, and a skewed key.

    Duplicates of the skewed transaction make up about a third of the rows.
    """
    edge_cases = [
        transaction(start + n, **overrides)
        for n, overrides in enumerate(_RAW_OVERRIDES)
    ]
    correction_pair = [transaction(start + 90, lat="91"), transaction(start + 90)]
    return [
        *edge_cases,
        *correction_pair,
        *(transaction(start + 91, trans_num=f"c{n}") for n in range(18)),
    ]


def _csv_lines() -> list[str | None]:
    valid = builders.csv_line(transaction(500))
    malformed = [
        None,
        "",
        "   ",
        "\t",
        "end of export",
        valid[:40],
        f"{valid},spare",
        f'{valid[:-1]}"0',
    ]
    records = [builders.csv_line(fields) for fields in _raw_transactions(0)]
    return [
        builders.HEADER,
        *records,
        *malformed,
        'x,"trans_date_trans_time"',
        valid,
        valid,
    ]


def _messages() -> list[dict]:
    base_txn = transaction(300, amt="75")
    bodies = [
        *map(envelope, _raw_transactions(100)),
        envelope(transaction(91)),
        envelope(transaction(301), event_id="e00001"),
        *(
            envelope(base_txn, event_id=text)
            for text in (None, "", builders.compute_event_id(base_txn).upper())
        ),
        envelope(
            base_txn,
            payload=base_txn | {"event_id": "inner", "AMT": "1", "is_fraud": 1},
        ),
        envelope(
            base_txn,
            payload=base_txn | {"merchant": "Another"},
            event_time="2019-01-01",
        ),
        envelope(transaction(302), payload={}),
        envelope(transaction(303), ingestion_time="2020-12-03T10:14:59.5Z"),
        envelope(transaction(304), ingestion_time="2020-12-03T11:15:00+00:00"),
        envelope(transaction(305), ingestion_time="later"),
        json.dumps(json.loads(envelope(transaction(306))), indent=1),
        *(envelope(base_txn, payload=payload) for payload in (None, "text", [], 1)),
        *(None, "", " ", "null", "[1, 2]", "link reset", f"[{envelope(base_txn)}]"),
        *(
            envelope(base_txn)[:-1],
            envelope(base_txn) + " x",
            envelope(base_txn).replace('"', "'"),
        ),
    ]
    return [
        builders.message(10 * n, body, partition_id=-n % 4, hours=n)
        for n, body in enumerate(bodies)
    ]


def _silver_rows() -> list[dict]:
    rng = random.Random(2)
    cases = [
        *_TYPED_OVERRIDES,
        *({"amt": rng.randint(1, 9000) / 100} for _ in range(20)),
    ]
    return [
        silver_row(
            start + n,
            ingest_path=ingest_path,
            is_fraud=int(rng.random() < 0.3),
            **overrides,
        )
        for start, ingest_path in ((0, "streaming"), (1000, "batch"))
        for n, overrides in enumerate(cases)
    ]


def _stored_scores() -> list[dict]:
    """Return scores for most streaming rows, one batch row and many rows with no silver match.

    The scores include ties and boundary values.
    """
    rng = random.Random(3)
    streaming_rows = [
        row for row in _silver_rows() if row["ingest_path"] == "streaming"
    ]
    unmatched_rows = [
        silver_row(2000 + n, is_fraud=n % 2, amt=n / 8) for n in range(200)
    ]
    matched_rows = [row for n, row in enumerate(streaming_rows) if n % 7]
    return [
        row
        | {
            "fraud_probability": rng.choice(
                [0, 0.00125, 0.3, 0.4, 0.5, 0.7, rng.random()]
            ),
            "model_threshold": rng.choice([0.4, 0.5]),
            "model_version": rng.choice(["v1", "v0", "V1"]),
        }
        for row in [
            *matched_rows,
            *unmatched_rows,
            silver_row(1001),
            silver_row(3000, event_time=None),
        ]
    ] + [builders.stored_score(3001, 1.0, category="bazaar_net")]


def _requests() -> list[dict]:
    bodies = [
        request_body(),
        *(
            request_body(amt=amount)
            for amount in (0, 1e6, 1e6 + 1, -5, " 7 ", "inf", True, [1])
        ),
        *(
            request_body(lat=None),
            request_body(dob=...),
            request_body(long=181, city_pop=-1),
        ),
        *(
            request_body(cc_num="0"),
            request_body(Amt=None),
            request_body(amt=..., note="n" * 9000),
        ),
        *(
            request_body(event_time=time)
            for time in ("2020-12-03T10:15:00+08:00", 20201203, "x")
        ),
        *(
            request_body(dob=dob)
            for dob in ("2020-12-03 10:15:00", "2020-12-03 10:14:59.9")
        ),
        *(
            request_body(dob=dob)
            for dob in ("1900-12-03 10:15:00", "1900-12-03 10:14:59")
        ),
        *(None, "", "{}", "[]", "null", request_body()[:-1], request_body() + "}"),
    ]
    requests = [
        {"request_id": f"r{n}", "received_at": datetime(2020, 12, 3), "body": body}
        for n, body in enumerate(bodies)
    ]
    return requests + requests[:1] * 15 + requests[-3:]
