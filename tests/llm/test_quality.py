"""Tests for the ordinal quality model, on known parameters and held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chesslake.llm import corpus, quality, queries
from chesslake.llm.ordinal import fit_ordinal
from tests.helpers import collect_rows
from tests.llm.invented import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)

RATING_SCHEMA = "doc_id long, grade int"


def test_fit_recovers_weights_and_thresholds_from_noisy_data():
    rng = np.random.default_rng(1)
    features = rng.random((8000, 300)) < 0.3
    latent = features[:, :3] @ [2.0, -3.0, 1.5] + rng.logistic(size=len(features))
    grades = np.searchsorted([-2.0, 0.0, 2.5], latent)
    examples = [
        (np.flatnonzero(row), np.ones(row.sum()), g) for row, g in zip(features, grades)
    ]
    model = fit_ordinal(examples, 300, 4)
    assert model.weights == pytest.approx([2, -3, 1.5] + [0] * 297, abs=0.15)
    assert model.thresholds == pytest.approx([-2, 0, 2.5], abs=0.15)


@pytest.mark.parametrize("observed", [[0], [2], [0, 4], [4]])
def test_thresholds_stay_ordered_when_grades_have_no_example(observed):
    model = fit_ordinal([(np.array([g]), np.ones(1), g) for g in observed * 50], 5, 5)
    assert (np.diff(model.thresholds) > 0).all()
    assert model.tails(model.weights[observed]).sum(axis=1) == pytest.approx(
        observed, abs=0.2
    )


def test_classifies_held_out_documents(spark, snapshots):
    data_dir = str(snapshots / "sf0.1")
    docs_df = corpus.read_table(spark, data_dir, "documents")
    ratings_df = corpus.ratings(corpus.read_table(spark, data_dir, "labels"))
    model = quality.train_classifier(
        docs_df, ratings_df.filter("doc_id % 4 > 0"), len(corpus.GRADES)
    )
    held_out_df = quality.with_quality(
        docs_df.join(ratings_df.filter("doc_id % 4 = 0"), "doc_id"), model
    )
    pass_rate = F.avg(quality.meets_quality_threshold(corpus.CLEAN).cast("int"))
    means_df = held_out_df.groupBy("grade").agg(
        pass_rate, F.avg("quality.expected_grade")
    )
    toxic, junk, clean = sorted(means_df.collect())
    assert junk[1] <= 0.03 and toxic[1] <= 0.1 and clean[1] >= 0.99
    assert [toxic[2], junk[2], clean[2]] == pytest.approx([0, 1, 2], abs=1 / 3)


def test_trains_on_edge_case_rows_and_scores_full_text(spark):
    # "spoiler" is a placeholder for an offensive word.
    rng = random.Random(2)
    texts = [" ".join(words(rng, 30) + ["spoiler"] * (i % 2)) for i in range(100)]
    docs_df = documents(
        spark,
        [*texts, *EDGE_CASE_TEXTS, "no id"],
        [*range(100 + len(EDGE_CASE_TEXTS)), None],
    )
    rating_rows = [(doc_id, 1 - doc_id % 2) for doc_id in range(100)]
    rating_rows += [(1, 1), (2, None), (4, 7), (None, 0), (100, 1), (101, 1), (999, 0)]
    ratings_df = with_conflicting_columns(
        spark.createDataFrame(rating_rows, RATING_SCHEMA)
    )
    model = quality.train_classifier(
        with_conflicting_columns(docs_df.union(docs_df)), ratings_df, 2, max_examples=90
    )

    eval_texts = [
        None,
        "",
        " \n",
        LONG_TEXT,
        LONG_TEXT + " spoiler",
        texts[0],
        texts[1],
    ]
    scored_df = quality.with_quality(
        with_conflicting_columns(documents(spark, eval_texts)), model
    ).orderBy("doc_id")
    passed = [
        row[0] for row in scored_df.select(quality.meets_quality_threshold(1)).collect()
    ]
    assert passed == [False, False, False, True, False, True, False]
    assert scored_df.first().quality == (0.0, [1.0, 0.0])


def test_model_without_ratings_keeps_any_text_containing_a_word(spark):
    model = quality.train_classifier(
        documents(spark, []), spark.createDataFrame([], RATING_SCHEMA), 3
    )
    assert quality.with_quality(documents(spark, []), model).collect() == []
    scored_df = quality.with_quality(documents(spark, ["a", ""]), model)
    assert scored_df.filter(quality.meets_quality_threshold(2)).count() == 1


def test_classifies_every_sample_document(spark, sample_dir):
    predictions = collect_rows(queries.quality_grades(spark, sample_dir))
    assert len(predictions) == corpus.read_table(spark, sample_dir, "documents").count()
    assert all(row["kept"] == (row["clean_probability"] >= 0.5) for row in predictions)
    assert 0.6 < np.mean([row["kept"] for row in predictions]) < 0.9
