"""Test the pipeline end to end on the sample corpus and on synthetic cases for each stage."""

import random

import corpus_pipeline
from tests.llm import made_up
from tests.llm.made_up import random_text, split_words
from tillwatch.llm import inputs


def run_stages(spark, docs, data_dir, output_dir):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        yield docs


def test_each_stage_drops_expected_documents(spark, data_dir, tmp_path):
    rng = random.Random(18)
    original = random_text(rng, 3000)
    shared_passage = random_text(rng, 60)
    unique_text = random_text(rng, 90)
    benchmark_text = inputs.table(spark, data_dir, "benchmark").first().text
    labels = inputs.table(spark, data_dir, "labels").filter("toxic = 1")
    toxic_df = inputs.load_documents(spark, data_dir).join(
        inputs.TOXICITY_FOLD.training(labels), "doc_id"
    )
    texts = [
        original,
        f"{random_text(rng, 90)} {shared_passage}",
        toxic_df.orderBy("doc_id").first().text,
        f"{original} more",
        f"{shared_passage}\n{unique_text}",
        shared_passage,
        f"{random_text(rng, 200)} {benchmark_text}",
    ]
    docs = made_up.documents(spark, [*enumerate(texts), *made_up.edge_case_pairs()])
    docs = made_up.with_conflicting_columns(docs)
    *filtered_dfs, pieces_df = run_stages(spark, docs, data_dir, tmp_path)

    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    ids_by_stage = [
        {row.doc_id for row in df.collect()} for df in (docs, *filtered_dfs, pieces_df)
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    # Both rows with a null ID duplicate the text of rows with a non-null ID.
    assert dropped_ids == [{2}, {3, 1001, 1002, None}, {5}, {6}, set()]
    trimmed_doc = filtered_dfs[-1].filter("doc_id = 4").first()
    assert (split_words(trimmed_doc.text), trimmed_doc.n_chars) == (
        split_words(unique_text),
        len(unique_text),
    )


def test_all_stages_handle_empty_corpus(spark, small_data_dir, tmp_path):
    results = run_stages(spark, made_up.documents(spark, []), small_data_dir, tmp_path)
    assert [result.count() for result in results] == [0] * 5


def test_run_packs_most_of_the_corpus(spark, small_data_dir):
    pieces = corpus_pipeline.run(spark, small_data_dir).collect()
    token_counts = {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert sum(piece.length for piece in pieces) == sum(token_counts.values())
    assert (
        0.7
        < len(token_counts) / inputs.load_documents(spark, small_data_dir).count()
        < 0.9
    )
