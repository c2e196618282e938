"""Tests for the LSH tables and nearest-neighbour search, checked against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from chesslake.llm import queries
from chesslake.llm.cross_polytope import HashTables, hadamard_transform
from chesslake.llm.neighbours import SearchSettings, find_nearest_neighbours
from tests.helpers import read_rows
from tests.llm.invented import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def _validate_and_compute_recall(
    result_df, vectors: dict[int, np.ndarray], query_ids
) -> float:
    """Validate the ranks and scores of the results, and return recall@10 against exact search."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    hits = 0
    rows = sorted(result_df.collect())
    assert [row[:2] for row in rows] == [
        (q, r) for q in sorted(query_ids) for r in range(1, 11)
    ]
    for start in range(0, len(rows), 10):
        query_id, neighbours = rows[start].query_id, rows[start : start + 10]
        distances = dict(zip(ids, np.linalg.norm(matrix - vectors[query_id], axis=1)))
        del distances[query_id]
        scores = [(row.score, row.vec_id) for row in neighbours]
        assert scores == sorted(scores)
        assert all(
            score == pytest.approx(distances[vec_id], rel=1e-14)
            for score, vec_id in scores
        )
        exact_ids = sorted(distances, key=lambda vec_id: (distances[vec_id], vec_id))[
            :10
        ]
        hits += len({row.vec_id for row in neighbours} & set(exact_ids))
    return hits / len(rows)


def test_hadamard_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)) == pytest.approx(np.array(signs) / 4)


def test_probes_cover_all_buckets_in_consistent_order():
    tables = HashTables.sized(3, 6, 1000)
    vectors = np.random.default_rng(1).normal(size=(20, 6))
    probes = tables.probes(vectors, 5000)
    assert tables.axes == (8, 8, 2) and (np.sort(probes) == np.arange(1024)).all()
    for count in (1, 7):
        assert (tables.probes(vectors * 2.0**600, count) == probes[:, :, :count]).all()


@pytest.mark.parametrize("shape", ["uniform", "clusters", "crowded"])
def test_recall_generalises_beyond_tuning_queries(spark, shape):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24))
    if shape == "clusters":
        vectors = vectors[rng.integers(60, size=3000)] * 3 + vectors * rng.random(
            (3000, 1)
        )
    if shape == "crowded":
        vectors[:1000] = vectors[0] + vectors[:1000] * 1e-7
        vectors[:300] = vectors[0]
    df = spark.createDataFrame(
        pa.table({"vec_id": range(3000), "embedding": list(vectors)})
    )
    settings = SearchSettings(bucket_rows=16, block_rows=64, tuning_queries=40)
    result_df = find_nearest_neighbours(df, df.filter("vec_id % 10 = 0"), settings)
    assert (
        _validate_and_compute_recall(
            result_df, dict(enumerate(vectors)), range(0, 3000, 10)
        )
        >= 0.9
    )


def test_ranks_small_input_with_ties_duplicates_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [0.0, 1.0]),
        (4, [0.0, -1.0]),
        (3, [-2.0]),
        (9, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *valid_rows,
        *valid_rows[:2],
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    result_df = find_nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 10"))
    expected = [(0, 1, 9, 0.0), (0, 2, 4, 2**0.5), (0, 3, 5, 2**0.5), (0, 4, 3, 3.0)]
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert find_nearest_neighbours(df, df).collect() == []


def test_recall_on_sample_data(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(sample_dir, "embeddings")
    }
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        _validate_and_compute_recall(
            result_df, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
        >= 0.9
    )
