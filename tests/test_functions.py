"""Edge case and invalid input tests for column functions. Malformed strings are synthetic."""

import json
import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import builders
from tillwatch import schemas
from tillwatch.functions import display, geo, identity, json_text, numbers, risk, times


def apply(spark, column_fn, inputs, data_type="string"):
    df = spark.createDataFrame(list(enumerate(inputs)), f"place int, value {data_type}")
    return [
        row[1]
        for row in sorted(df.select("place", column_fn(F.col("value"))).collect())
    ]


def assert_maps(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, column_fn, list(cases), data_type))) == cases


def test_numbers_are_parsed_strictly(spark):
    valid = {"5": 5, "+5.0": 5, " .75 ": 0.75, "40.": 40, "1.5e2": 150, "-2E-1": -0.2}
    infinite = {
        "inf": math.inf,
        "-Infinity": -math.inf,
        " +INF ": math.inf,
        "1e999": math.inf,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "nan",
        "true",
        "1f",
        "7d",
        "0x1p3",
        "1,204.50",
        "$8.20",
    ]
    invalid += [
        "1e",
        "1.2.3",
        "--1",
        "\t5",
        "5\n",
        "1 2",
        "٣",
        "infinit",
        "9" * 50_000 + "x",
    ]
    assert_maps(spark, numbers.to_number, valid | infinite | dict.fromkeys(invalid))


def test_only_exact_whole_numbers_become_integers(spark):
    cases = {
        17.0: 17,
        -3.0: -3,
        17.5: None,
        2.0**53 - 1: 2**53 - 1,
        2.0**53: None,
        math.inf: None,
    }
    assert_maps(spark, numbers.whole_or_null, cases, "double")


def test_timestamps_are_parsed_as_wall_clock_time(spark):
    ten_am = datetime(2020, 3, 1, 10)
    valid = {
        "2020-03-01": datetime(2020, 3, 1),
        " 2020-03-01 10:00:00 ": ten_am,
        "2020-03-01T10:00:00Z": ten_am,
        "2020-03-01T10:00:00+08:00": ten_am,
        "2020-03-01 10:00:00.25-23:30": ten_am.replace(microsecond=250_000),
        "2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30),
        "0001-01-01": datetime(1, 1, 1),
    }
    invalid = [
        None,
        "",
        "2020",
        "2020-3-1",
        "2020/03/01",
        "2021-02-29",
        "0000-01-01",
        "today",
    ]
    invalid += [
        f"2020-03-01{suffix}"
        for suffix in ("Z", " 10:00", " 24:00:00", " 10:00:60", "\n")
    ]
    invalid += [
        f"2020-03-01 10:00:00{suffix}" for suffix in (".", ".1234567", "+08", " +08:00")
    ]
    assert_maps(spark, times.to_wall_clock, valid | dict.fromkeys(invalid))


def test_whole_days_are_floored(spark):
    start = times.timestamp_ntz_literal(datetime(2020, 3, 7, 6))
    cases = {
        datetime(2020, 3, 7, 6): 0,
        datetime(2020, 3, 7, 5, 59, 59, 999_999): -1,
        datetime(2020, 3, 6, 6): -1,
        datetime(2020, 3, 8, 5, 59): 0,
        datetime(2020, 3, 8, 6): 1,
    }
    assert_maps(
        spark, lambda end: times.whole_days_between(start, end), cases, "timestamp_ntz"
    )


def test_timestamp_arithmetic_ignores_session_timezone_dst_gap(spark):
    timestamps = [
        datetime(2020, 3, 8, 2, 30, 1, 5),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]

    def round_trip(ts):
        return times.to_utc_ntz(F.timestamp_micros(times.epoch_micros(ts)))

    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert apply(spark, times.epoch_micros, timestamps, "timestamp_ntz") == [
        1583634601_000005,
        -1,
    ]
    assert apply(spark, round_trip, timestamps, "timestamp_ntz") == timestamps
    assert apply(spark, times.start_of_hour, timestamps, "timestamp_ntz") == hours


def test_event_id_hashes_raw_strings(spark):
    variants = [
        {},
        {"amt": "12.5"},
        {"merchant": None},
        {"merchant": "Café"},
        {"merchant": "café"},
    ]
    rows = builders.bronze_rows(
        builders.transaction(**overrides) for overrides in variants
    )
    ids_df = builders.table(spark, "bronze_batch", rows).select(
        identity.event_id_from_fields()
    )
    assert [row[0] for row in ids_df.collect()] == [
        builders.compute_event_id(row) for row in rows
    ]
    assert ids_df.distinct().count() == len(rows)


def test_json_validation_matches_python_on_fuzzed_documents(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def try_parse(text):
        try:
            return [json.loads(text, parse_constant=reject_constant)]
        except ValueError:
            return []

    rng = random.Random(0)
    valid_json = (
        '{"a": "x\\n\\"y", "payload": {"amt": "1.5", "n": [1, -2e3, null]}, "b": true}'
    )
    texts = [
        "",
        " ",
        "null",
        "1",
        '"x"',
        "1,2",
        "1] x",
        '1],"z":[2',
        "NaN",
        "{'a': 1}",
        "{}{}",
    ]
    for _ in range(4000):
        offset = rng.randrange(len(valid_json) + 1)
        delete_count = rng.choice([0, 1, 1, 3, 99])
        inserted = rng.choice(["", *'"\\{}[],: \n0e'])
        texts.append(
            valid_json[:offset] + inserted + valid_json[offset + delete_count :]
        )

    objects = [[v for v in try_parse(text) if isinstance(v, dict)] for text in texts]
    assert apply(spark, json_text.is_json, texts) == [
        bool(try_parse(text)) for text in texts
    ]
    members = apply(spark, json_text.json_members, texts)
    assert [m and set(m) for m in members] == [
        o[0] and set(o[0]) if o else None for o in objects
    ]
    structs = apply(
        spark, lambda text: json_text.parse_json_object(text, schemas.text("b")), texts
    )
    assert [struct is not None for struct in structs] == [
        bool(parsed) for parsed in objects
    ]


def test_great_circle_distance_handles_pole_antipode_null_and_nan(spark):
    def distance_from_home(latitude):
        return geo.great_circle_km(F.lit(33.3), F.lit(-10.0), latitude, F.lit(170.0))

    pole_km, antipode_km, null_result, nan_result = apply(
        spark, distance_from_home, [90.0, -33.3, None, math.nan], "double"
    )
    assert pole_km == pytest.approx(math.radians(56.7) * 6371)
    assert antipode_km == pytest.approx(math.pi * 6371)
    assert null_result is None and math.isnan(nan_result)


def test_risk_band_upper_bounds_and_decision_threshold_are_inclusive(spark):
    def classify(probability):
        return F.struct(risk.risk_band(probability), risk.predicted_class(probability))

    cases = {
        0.0: ("Low", 0),
        0.3: ("Low", 0),
        0.3001: ("Medium", 0),
        0.5: ("Medium", 1),
        0.7: ("Medium", 1),
        0.7001: ("High", 1),
        None: (None, None),
    }
    assert_maps(spark, classify, cases, "double")


def test_currency_and_percentages_round_half_up(spark):
    amounts = {
        2045.5: "$2,045.50",
        2.675: "$2.68",
        0.125: "$0.13",
        999.995: "$1,000.00",
    }
    amounts |= {
        -0.0: "$0.00",
        1e21: "$1" + ",000" * 7 + ".00",
        math.inf: None,
        None: None,
    }
    assert_maps(spark, display.dollars, amounts, "double")
    ratios = {
        0.00125: "0.13%",
        0.28345: "28.35%",
        1e-300: "0.00%",
        0.99995: "100.00%",
        None: None,
    }
    assert_maps(spark, display.percentage, ratios, "double")


def test_formats_category_and_merchant_labels(spark):
    categories = {
        "pantry_pos": "Pantry Pos",
        " A__bC d-e_": " A  Bc D-e ",
        "": "",
        None: None,
    }
    assert_maps(spark, display.category_label, categories)
    merchants = {
        "fraud_fraud_A": "fraud_A",
        "Fraud_A": "Fraud_A",
        " fraud_A": " fraud_A",
    }
    assert_maps(spark, display.merchant_label, merchants)


def test_display_formatting_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert_maps(spark, display.category_label, {"idée_ÉCRIT": "Idée Écrit"})
        assert_maps(spark, display.dollars, {2045.5: "$2,045.50"}, "double")
    finally:
        locale.setDefault(original_locale)
