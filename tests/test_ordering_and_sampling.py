"""Tests for order statistics and sampling against Python reference results."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import values
from tillwatch.operators import ordering, sampling
from tillwatch.queries import datasets, inputs, reconciliation
from tillwatch.session import session_options

QUANTILES = {"least": 0.0, "p50": 0.5, "p90": 0.9, "p99": 0.99, "most": 1.0}


def make_events_df(spark, count, **columns):
    return spark.range(count).withColumns(
        {"event_id": F.col("id").cast("string"), **columns}
    )


@pytest.mark.parametrize(
    "cuts", [[], [-5.0, 0.0, 0.0, 7.5, 1e9], list(map(float, range(-20, 20)))]
)
def test_running_totals_do_not_depend_on_range_boundaries(spark, cuts):
    rows = [
        (group, float(v), abs(v) + 1)
        for group in ("a", None)
        for v in range(19, -20, -1)
    ]
    df = spark.createDataFrame(rows, "g string, v double, n long").repartition(5)
    totals = ordering.running_totals(df, "v", ["n"], cuts, by=["g"]).collect()
    cumulative_sums = list(accumulate(n for group, _, n in rows if group == "a"))
    expected = {
        (g, v): (total, cumulative_sums[-1])
        for (g, v, _), total in zip(rows, cumulative_sums * 2)
    }
    assert len(totals) == len(rows)
    assert {(row.g, row.v): (row.n_so_far, row.n_in_all) for row in totals} == expected


def test_describe_is_exact_across_distributions(spark):
    rng = random.Random(0)
    groups = {
        "smooth": [rng.gauss(0, 1) for _ in range(3001)],
        "one value is a third": [7.0] * 1000
        + [rng.uniform(0, 14) for _ in range(2000)],
        "far from zero": [1e9 + rng.random() for _ in range(500)],
        "zeros": [-0.0, 0.0, -0.0, 1.0],
        None: [1.0, 1e12],
        "single": [3.0],
        "nothing": [],
    }
    rows = [
        (name, value)
        for name, group_values in groups.items()
        for value in [*group_values, None]
    ]
    df = spark.createDataFrame(rows, "g string, v double")
    stats_df = ordering.describe(df, "v", QUANTILES, ["g"])
    stats_by_group = {row.g: row.asDict() for row in stats_df.collect()}

    assert set(stats_by_group.pop("nothing").values()) == {"nothing", 0, None}
    assert len(stats_by_group) == len(groups) - 1
    for name, row in stats_by_group.items():
        group_values = np.array(groups[name])
        assert (row["count"], row["min"], row["max"]) == (
            len(group_values),
            min(group_values),
            max(group_values),
        )
        assert row["mean"] == pytest.approx(group_values.mean(), rel=1e-12)
        assert row["std"] == (
            pytest.approx(group_values.std(ddof=1)) if len(group_values) > 1 else None
        )
        exact = np.quantile(group_values, list(QUANTILES.values()))
        assert [row[quantile] for quantile in QUANTILES] == pytest.approx(
            exact, rel=1e-14
        )


@pytest.mark.parametrize("count", [100_000, 1_000_000])
def test_range_bucket_size_per_group_stays_bounded_as_row_count_grows(
    spark, monkeypatch, count
):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 1000)
    group = F.col("id") % 11
    events_df = make_events_df(
        spark, count, g=group, v=F.rand(1) * F.pow(10.0, group) + group
    )
    bucketed_df = ordering.with_range_bucket(
        events_df, "v", ordering.compute_range_boundaries(events_df, "v")
    )
    assert max(values(bucketed_df.groupBy("g", "slice").count(), "count")) < 2000


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_rows_per_group_with_and_without_salting(spark, threshold):
    events_df = make_events_df(
        spark, 300, g=F.when(F.col("id") % 3 > 0, F.col("id") % 3)
    )
    with session_options(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        top_rows = values(
            ordering.top_rows_per_group(events_df, "g", [F.desc("id")], 3), "id", "rank"
        )
    assert top_rows == [(row_id, (299 - row_id) // 3 + 1) for row_id in range(291, 300)]


def test_sample_has_exact_size_and_is_deterministic_per_seed(spark):
    events_df = make_events_df(spark, 20_000)
    sample = values(sampling.sample_uniform(events_df, 500, seed=1), "draw_no", "id")
    assert [draw_no for draw_no, _ in sample] == list(range(1, 501))
    assert len({row_id for _, row_id in sample}) == 500
    assert (
        values(
            sampling.sample_uniform(events_df.repartition(7), 500, seed=1),
            "draw_no",
            "id",
        )
        == sample
    )
    other_seed_ids = values(sampling.sample_uniform(events_df, 500, seed=2), "id")
    assert len(set(other_seed_ids) & {row_id for _, row_id in sample}) < 50


def test_sample_is_uniformly_distributed(spark):
    sampled_ids = values(
        sampling.sample_uniform(make_events_df(spark, 50_000), 5_000), "id"
    )
    assert all(
        400 < count < 600
        for count in Counter(row_id // 5_000 for row_id in sampled_ids).values()
    )


def test_sampling_prefilter_widens_when_too_few_rows_pass(spark, monkeypatch):
    events_df = make_events_df(spark, 5_000)
    expected = [
        values(sampling.sample_uniform(events_df, 50, seed), "draw_no", "id")
        for seed in range(4)
    ]
    monkeypatch.setattr(sampling, "_MARGIN_IN_DEVIATIONS", 0.0)
    assert [
        values(sampling.sample_uniform(events_df, 50, seed), "draw_no", "id")
        for seed in range(4)
    ] == expected


def test_seeded_samples_include_all_rows_of_small_ingest_path(spark, data_dir):
    sample_df = datasets.seeded_samples(spark, data_dir, evaluation_size=100)
    silver_df = inputs.silver(spark, data_dir)
    sizes_df = sample_df.groupBy("ingest_path").agg(
        F.max("draw_no"), F.count_distinct("event_id")
    )
    batch_count = silver_df.filter("ingest_path = 'batch'").count()
    assert sorted(sizes_df.collect()) == [
        ("batch", batch_count, batch_count),
        ("streaming", 100, 100),
    ]
    assert sample_df.join(
        silver_df, ["ingest_path", "event_id", "is_fraud"], "left_anti"
    ).isEmpty()


@pytest.mark.parametrize(
    ("bands", "size", "expected"),
    [
        (
            {"High": 2, "Low": 500, "Medium": 50},
            20,
            {"High": 2, "Low": 6, "Medium": 6, "fill": 6},
        ),
        ({"High": 9, "Low": 9, "Medium": 9}, 2, {"High": 1, "Low": 1}),
        ({"Low": 8, "Medium": 1}, 10, {"Low": 5, "Medium": 1, "fill": 3}),
        ({}, 5, {}),
    ],
)
def test_stratified_sample_applies_band_quotas_and_fills_remainder(
    spark, bands, size, expected
):
    rows = [(f"{band}{i}", band) for band, count in bands.items() for i in range(count)]
    candidates_df = spark.createDataFrame(rows, "event_id string, risk_band string")
    sample = sorted(sampling.sample_across_bands(candidates_df, size).collect())
    assert [row.drawn_as for row in sample] == list(Counter(expected).elements())
    assert [row.slot for row in sample] == list(range(1, len(sample) + 1))
    assert len({row.event_id for row in sample}) == len(sample)
    assert all(row.drawn_as in ("fill", row.risk_band) for row in sample)
    assert (
        sorted(
            sampling.sample_across_bands(candidates_df.repartition(3), size).collect()
        )
        == sample
    )


def test_parity_sample_contains_only_replayable_scores(spark, data_dir):
    sample_df = reconciliation.band_stratified_sample(spark, data_dir)
    replayable_df = inputs.read_stored_gold(spark, data_dir).join(
        inputs.later_transactions(spark, data_dir), "event_id", "left_semi"
    )
    assert (
        sample_df.join(replayable_df, ["event_id", "risk_band"]).count()
        == sample_df.count()
        == 100
    )
