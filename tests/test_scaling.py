"""Scalability tests for query plans: scan pruning, shuffle avoidance and data skew."""

import re
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests import builders
from tests.builders import envelope, silver_row, stored_score, transaction, values
from tests.spark_stages import with_read_counter
from tillwatch import session
from tillwatch.operators import (
    comparison,
    gate,
    membership,
    metrics,
    ordering,
    quality,
    reconciliation,
    reports,
    requests,
    scoring,
)
from tillwatch.queries import datasets, explanations, ingestion, inputs, serving
from tillwatch.sources.tables import Tables, Work

ROWS = 24_000
SHUFFLE_PARTITIONS = 24


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def columns_read(df):
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return set(scans.head().requiredSchema().fieldNames())


def shuffle_sizes(df):
    """Execute the plan and return the partition sizes, in bytes, of each shuffle."""
    df.collect()
    sizes = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "ShuffleQueryStage":
            sizes.append(list(node.mapStats().get().bytesByPartitionId()))
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return sizes


def is_hot_row():
    return F.col("id") % 3 == 0


def skewed_key():
    return F.when(is_hot_row(), "hot").otherwise(F.md5(F.col("id").cast("string")))


def replicate_row(single_row_df, **columns):
    """Return ``ROWS`` copies of a row, with ``columns`` computed from each copy's ``id``."""
    copies_df = single_row_df.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(ROWS))).alias("id")
    )
    return session.materialize(copies_df.repartition(4).withColumns(columns).drop("id"))


def skewed_messages(spark):
    body = envelope(transaction(), event_id="@")
    single_row_df = builders.table(spark, "broker_messages", builders.messages([body]))
    body_with_id = F.replace("body", F.lit("@"), skewed_key())
    return replicate_row(
        single_row_df, message_id=F.col("id").cast("long"), body=body_with_id
    )


def skewed_gold(spark):
    return replicate_row(
        builders.gold(spark, [stored_score(0, 0.9)]),
        event_id=F.md5(F.col("id").cast("string")),
        merchant=skewed_key(),
        trans_num=skewed_key(),
        fraud_probability=F.when(is_hot_row(), 0.75).otherwise(F.rand(1)),
        is_fraud=F.col("id") % 2,
    )


def skewed_requests(spark):
    single_row_df = spark.createDataFrame([(builders.request_body(),)], "body string")
    return replicate_row(single_row_df, request_id=skewed_key())


def apply_quality_gate(validated_df):
    return gate.mark_duplicates(validated_df, gate.find_first_occurrences(validated_df))


SKEW_CASES = {
    "gate": lambda spark: apply_quality_gate(
        gate.validate_records(gate.event_records(skewed_messages(spark)))
    ),
    "replays": lambda spark: quality.replayed_events(skewed_messages(spark)),
    "requests": lambda spark: requests.validate_request_log(skewed_requests(spark)),
    "curve": lambda spark: metrics.score_curve(skewed_gold(spark)),
    "areas": lambda spark: metrics.ranking_metrics(skewed_gold(spark), by=["category"]),
    "queues": lambda spark: reports.merchant_queues(skewed_gold(spark)),
    "reconcile": lambda spark: reconciliation.reconcile(
        skewed_gold(spark), skewed_gold(spark)
    ),
}


def max_partition_fraction(spark, build_query):
    """Return the size of the largest partition in any shuffle relative to the largest shuffle."""
    options = {
        "spark.sql.shuffle.partitions": str(SHUFFLE_PARTITIONS),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session.session_options(spark, options):
        sizes = shuffle_sizes(build_query(spark))
    return max(map(max, sizes)) / max(map(sum, sizes))


def test_skew_metric_detects_hot_key_in_naive_window(spark):
    def rank_by_merchant(spark):
        rank = F.expr("row_number() OVER (PARTITION BY merchant ORDER BY event_id)")
        return skewed_gold(spark).select("event_id", rank)

    assert max_partition_fraction(spark, rank_by_merchant) > 4 / SHUFFLE_PARTITIONS


@pytest.mark.parametrize("name", SKEW_CASES)
def test_hot_key_does_not_skew_partitions(spark, name):
    assert max_partition_fraction(spark, SKEW_CASES[name]) < 3 / SHUFFLE_PARTITIONS


def test_quality_gate_shuffles_only_potential_duplicates(
    spark, large_data_dir, monkeypatch
):
    batch_df = Tables(spark, large_data_dir).stored("bronze_batch")
    validated_df = gate.validate_records(
        gate.batch_records(batch_df, builders.RUN_TIME)
    )
    assert shuffle_sizes(gate.classify_records(validated_df)) == []
    monkeypatch.setattr(gate, "MAX_BROADCAST_BYTES", 0)
    (full_shuffle,) = shuffle_sizes(validated_df.repartition(8))
    assert (
        0
        < sum(map(sum, shuffle_sizes(gate.classify_records(validated_df))))
        < sum(full_shuffle) / 8
    )


def test_quality_gate_avoids_skew_when_duplicate_ids_exceed_broadcast_limit(
    spark, monkeypatch
):
    def classify_skewed_messages(spark):
        return gate.classify_records(
            gate.validate_records(gate.event_records(skewed_messages(spark)))
        )

    monkeypatch.setattr(gate, "MAX_BROADCAST_BYTES", 0)
    assert (
        max_partition_fraction(spark, classify_skewed_messages) < 3 / SHUFFLE_PARTITIONS
    )


def test_model_comparison_batches_models_within_broadcast_limit(
    spark, amount_model, monkeypatch
):
    def materialize_spy(df):
        models_per_scan.append(get_executed_plan(df).count("apply_trees("))
        return session.materialize(df)

    models_per_scan = []
    monkeypatch.setattr(comparison, "materialize", materialize_spy)
    df = builders.silver(spark, [silver_row(1), silver_row(2, amt=500.0, is_fraud=1)])
    metrics_df = comparison.evaluate_models(
        df, [replace(amount_model, max_broadcast_nodes=7)] * 5
    )
    assert values(metrics_df, "roc_auc") == [1.0] * 5 and models_per_scan == [2, 2, 1]


def test_median_shuffles_small_fraction_of_input(spark):
    numbers_df = spark.range(400_000).select(F.rand(1).alias("v"))
    sizes = shuffle_sizes(ordering.describe(numbers_df, "v", {"median": 0.5}))
    assert max(map(sum, sizes)) < 400_000 * 8 / 20


@pytest.mark.parametrize(
    "query",
    [
        ingestion.flatten_events,
        datasets.transaction_features,
        serving.transaction_investigation,
        explanations.explain_transactions,
        explanations.alert_reason_codes,
    ],
    ids=lambda query: query.__name__,
)
def test_row_level_queries_do_not_shuffle(spark, data_dir, query):
    assert "Exchange" not in get_executed_plan(query(spark, data_dir))


def test_expensive_expressions_are_evaluated_once_per_row(
    spark, data_dir, pinned_model
):
    assert (
        get_executed_plan(ingestion.flatten_events(spark, data_dir)).count("from_json(")
        == 1
    )
    assert (
        get_executed_plan(explanations.explain_transactions(spark, data_dir)).count(
            "apply_trees("
        )
        == 1
    )
    gold_df = scoring.gold_rows(
        inputs.later_transactions(spark, data_dir), pinned_model
    )
    assert (
        get_executed_plan(scoring.enforce_gold_contract(gold_df)).count("apply_trees(")
        == 1
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir):
    expected = {
        "event_time",
        "state",
        "amt",
        "is_fraud",
        "fraud_probability",
        "model_threshold",
    }
    assert columns_read(serving.executive_overview(spark, data_dir)) == expected
    watchlist_plan = get_executed_plan(serving.filtered_investigation(spark, data_dir))
    assert re.search(r"PushedFilters: \[[^\]]*In\(state", watchlist_plan)
    transactions_plan = get_executed_plan(inputs.later_transactions(spark, data_dir))
    assert "EqualTo(ingest_path,streaming)" in transactions_plan


def test_repartitions_only_tables_with_too_few_row_groups(
    spark, large_data_dir, tmp_path
):
    single_group_df = Tables(spark, large_data_dir).read(
        "silver_transactions", Work.HEAVY
    )
    assert ("Exchange" in get_executed_plan(single_group_df)) == (
        spark.sparkContext.defaultParallelism > 2
    )
    single_group_df.write.parquet(str(tmp_path / "silver_transactions.parquet"))
    multi_group_df = Tables(spark, str(tmp_path)).read(
        "silver_transactions", Work.HEAVY
    )
    assert "Exchange" not in get_executed_plan(multi_group_df)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(100, True), (1, False)])
def test_missing_ids_are_found_with_or_without_broadcast(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(membership, "MAX_BROADCAST_HASHES", limit)
    left_df, right_df = (
        spark.range(n, n + 6).selectExpr("string(id) AS event_id") for n in (0, 2)
    )
    with session.session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for missing_df in (
            membership.find_new_rows(left_df, right_df),
            membership.find_missing_rows(left_df, right_df),
        ):
            assert (
                "BroadcastHashJoin" in get_executed_plan(missing_df)
            ) == is_broadcast
            assert values(missing_df, "event_id") == ["0", "1"]
        joined_df = left_df.join(
            session.broadcast_if_small(right_df, limit), "event_id"
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("limit", [membership.MAX_BROADCAST_HASHES, 0])
def test_find_new_rows_handles_edge_case_ids_without_recomputation(
    spark, monkeypatch, limit
):
    def make_silver_df(*ids):
        return builders.silver(
            spark, [silver_row(event_id=event_id) for event_id in ids]
        )

    monkeypatch.setattr(membership, "MAX_BROADCAST_HASHES", limit)
    incoming_df = make_silver_df(None, "", "a", "a", "A", "b", "b")
    existing_df = make_silver_df(None, "", "a", "a", "c")
    rows_read = spark.sparkContext.accumulator(0)
    with session.session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert membership.find_new_rows(make_silver_df(), existing_df).isEmpty()
        assert membership.find_new_rows(incoming_df, make_silver_df()).count() == 7
        new_df = membership.find_new_rows(
            incoming_df, with_read_counter(existing_df, rows_read)
        )
        assert (
            values(new_df, "event_id") == [None, "A", "b", "b"] and new_df.count() == 4
        )
        assert "Exchange hashpartitioning" not in get_executed_plan(new_df)
    assert rows_read.value == 5


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(**settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        context.setCheckpointDir = lambda folder: None
        return SimpleNamespace(conf=settings, sparkContext=context)

    configured_session = make_cluster_session(
        **{"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert session.new_scratch_folder(configured_session, "job").startswith(
        "hdfs:///scratch/tillwatch/job-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_folder(make_cluster_session(), "job")
