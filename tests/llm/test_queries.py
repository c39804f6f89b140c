"""Test the corpus queries on the sample tables."""

import zlib

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.sql_results import assert_same_rows
from tillwatch.llm import inputs, queries, queries_sql

REFERENCE_SQL = {
    queries.benchmark_leaks: queries_sql.BENCHMARK_LEAKS,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.quality_verdicts: queries_sql.TEXT_STATISTICS,
    queries.license_labels: queries_sql.LICENSE_PHRASES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(REFERENCE_SQL[query]))
    assert_same_rows(
        query(spark, data_dir).select(*expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize(
    ("query", "label", "modulus", "remainder"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 4, 2),
    ],
)
def test_held_out_accuracy_per_class(
    spark, large_data_dir, query, label, modulus, remainder
):
    labels = inputs.table(spark, large_data_dir, "labels")
    scored = query(spark, large_data_dir).join(labels, "doc_id").collect()
    for row in scored:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % modulus == remainder
        )
        assert row.predicted == (row.score >= 0.3)
    for true_label, min_accuracy in (0, 0.98), (1, 0.9):
        predicted = [
            row.predicted for row in scored if row.held_out and row[label] == true_label
        ]
        assert predicted.count(true_label) / len(predicted) > min_accuracy


@pytest.mark.parametrize(
    ("query", "label", "fold"),
    [
        (queries.quality_scores, "quality", inputs.QUALITY_FOLD),
        (queries.toxicity_scores, "toxic", inputs.TOXICITY_FOLD),
    ],
)
def test_held_out_labels_do_not_affect_scores(
    spark, small_data_dir, tmp_path, query, label, fold
):
    flipped = F.when(fold.is_held_out(), 1 - F.col(label)).otherwise(F.col(label))
    labels = inputs.table(spark, small_data_dir, "labels").withColumn(label, flipped)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{small_data_dir}/documents.parquet")
    assert_same_rows(
        query(spark, str(tmp_path)).toArrow(), query(spark, small_data_dir).toArrow()
    )


def test_language_model_training_excludes_held_out_fold(spark, small_data_dir):
    scores = queries.language_model_scores(spark, small_data_dir).collect()
    train_rows = [
        row for row in scores if zlib.crc32(str(row.doc_id).encode()) % 7 != 2
    ]
    assert train_rows == [row for row in scores if not row.held_out]
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in train_rows)
    }
    assert all(row.n_known == row.n_tokens for row in train_rows)
    assert any(row.n_known < row.n_tokens for row in scores)


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.license_labels])
def test_quality_and_license_queries_do_not_shuffle_text(spark, data_dir, query):
    pending = [
        query(spark, data_dir)._jdf.queryExecution().executedPlan().executedPlan()
    ]
    while pending:
        node = pending.pop()
        assert "Python" not in node.nodeName() and "Arrow" not in node.nodeName()
        assert node.nodeName() != "Exchange" or "text" not in node.schema().fieldNames()
        pending += [node.children().apply(n) for n in range(node.children().size())]
