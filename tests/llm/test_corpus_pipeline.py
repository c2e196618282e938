"""Tests for the corpus pipeline stages, using synthetic documents with known defects."""

import random

import pytest

import corpus_pipeline
from chesslake.llm import corpus
from tests.helpers import values
from tests.llm.invented import (
    LONG_TEXT,
    documents,
    replace_random_words,
    with_conflicting_columns,
    words,
)
from tests.test_recovery import fail_first_task_attempts


def test_each_stage_removes_expected_documents_despite_task_failures(
    spark, sample_dir, tmp_path
):
    rng = random.Random(1)
    words_a = words(rng, 200)
    words_b = words(rng, 200)
    texts = {
        1: " ".join(words_a),
        2: " ".join(words_a).capitalize(),
        3: " ".join(words_b),
        4: " ".join(replace_random_words(rng, words_b, 2)),
        5: "!! ".join(words_a[:30] * 7).upper(),
        6: None,
        7: "",
        8: LONG_TEXT,
        None: " ".join(words(rng, 200)),
    }
    docs_df = with_conflicting_columns(
        documents(spark, [*texts.values(), texts[3]], [*texts, 3])
    )
    docs_df = docs_df.selectExpr("map('a', 1) AS tags", "*")
    schema, ids_by_stage = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        flaky_df = fail_first_task_attempts(
            docs_df.withColumnRenamed("a.b", "ab")
        ).toDF(*docs_df.columns)
        stage(spark, flaky_df, sample_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append(values(docs_df, "doc_id"))
    assert ids_by_stage[:3] == [[1, 2, 3, 4, 8], [2, 3, 4, 8], [2, 3, 8]]
    assert set(ids_by_stage[3]) == {2, 3, 8}


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_returns_no_rows_for_empty_input(spark, sample_dir, stage):
    assert stage(spark, documents(spark, []), sample_dir).collect() == []


def test_pipeline_packs_clean_documents_and_filters_junk(spark, sample_dir):
    packed_ids = set(values(corpus_pipeline.run(spark, sample_dir), "doc_id"))
    labels = corpus.ratings(corpus.read_table(spark, sample_dir, "labels")).collect()
    junk, clean = (
        {doc_id for doc_id, grade in labels if grade == g}
        for g in (corpus.JUNK, corpus.CLEAN)
    )
    assert len(junk & packed_ids) <= 0.05 * len(junk) and len(
        clean & packed_ids
    ) >= 0.8 * len(clean)
