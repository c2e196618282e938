"""Approximate nearest neighbour search by Euclidean distance, using cross-polytope LSH.

Rows and queries are cogrouped on the buckets that the queries probe, and exact distances are
computed within each bucket. The number of probes needed depends on the data, so it is tuned against
brute-force results for a sample of the queries. To handle skew, large buckets are split into blocks
on both sides.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from chesslake.llm.batches import get_offsets, get_parent_indices, iter_slices
from chesslake.llm.cross_polytope import HashTables
from chesslake.llm.tables import broadcast_if_small, materialize_to_storage
from chesslake.operators.ranking import top_n_per_group

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
_BUCKET_KEYS = ["table", "bucket"]
_VALUES_PER_BLOCK = 1 << 18


@dataclass(frozen=True)
class SearchSettings:
    """Neighbour count, target recall and index sizing; ``tuning_queries`` caps the tuning sample."""

    neighbours: int = 10
    recall: float = 0.97
    tables: int = 8
    max_probes: int = 128
    bucket_rows: int = 512
    block_rows: int = 1024
    tuning_queries: int = 200

    def __post_init__(self) -> None:
        if not 0 < self.recall <= 1:
            raise ValueError("the recall must be in (0, 1]")


def filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a non-null id and a finite, non-zero vector."""
    is_finite = F.forall(vector_column, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.isnotnull(id_column)
        & is_finite
        & F.exists(vector_column, lambda value: value != 0)
    )
    return (
        df.filter(is_valid)
        .select(F.col(id_column).cast("long"), vector_column)
        .toDF("id", "vector")
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a double-precision matrix, padding shorter ones with zeros."""
    if not len(vectors):
        return np.zeros((0, width))
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    offsets = get_offsets(vectors)
    row_indices = get_parent_indices(offsets)
    matrix = np.zeros((len(vectors), width))
    matrix[row_indices, np.arange(len(row_indices)) - offsets[row_indices]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _rerank(queries: pa.Table, rows: pa.Table, width: int, k: int) -> pa.Table:
    """Return each query's ``k`` nearest rows with exact distances, excluding its own id.

    Candidates are preselected with a matrix product, allowing a margin for its rounding error.
    """
    if not (len(queries) and len(rows)):
        empty_ids = np.zeros(0, np.int64)
        return pa.table(
            {"query_id": empty_ids, "vec_id": empty_ids, "score": np.zeros(0)}
        )
    query_matrix = _to_padded_matrix(queries["vector"], width)
    row_matrix = _to_padded_matrix(rows["vector"], width)
    query_ids = queries["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    sq_norm_sums = np.add.outer(
        np.square(query_matrix).sum(axis=1), np.square(row_matrix).sum(axis=1)
    )
    approx_sq_dist = sq_norm_sums - 2 * query_matrix @ row_matrix.T
    margin = 1e-11 * sq_norm_sums
    is_not_self = np.not_equal.outer(query_ids, row_ids)
    kth = min(k, len(rows)) - 1
    cutoff = np.partition(
        np.where(is_not_self, approx_sq_dist + margin, np.inf), kth, axis=1
    )[:, [kth]]

    neighbour_indices, scores = [], []
    for query, candidates in zip(
        query_matrix,
        map(np.flatnonzero, is_not_self & ~(approx_sq_dist - margin > cutoff)),
    ):
        distances = np.sqrt(np.square(row_matrix[candidates] - query).sum(axis=1))
        top_k = np.lexsort((row_ids[candidates], distances))[:k]
        neighbour_indices.append(candidates[top_k])
        scores.append(distances[top_k])
    return pa.table(
        {
            "query_id": np.repeat(query_ids, list(map(len, neighbour_indices))),
            "vec_id": row_ids[np.concatenate(neighbour_indices)],
            "score": np.concatenate(scores),
        }
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    top_k = top_n_per_group(deduplicated, ["query_id"], ["score", "vec_id"], k)
    return top_k.selectExpr("query_id", "place AS rank", "vec_id", "score")


def find_exact_neighbours(
    vectors: DataFrame, queries: pa.Table, width: int, settings: SearchSettings
) -> DataFrame:
    """Broadcast a small set of queries and search all vectors by brute force, block by block."""
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), settings.block_rows):
                block = batch.slice(start, settings.block_rows)
                yield from _rerank(
                    broadcast_queries.value, block, width, settings.neighbours
                ).to_batches()

    return _rank_top_k(
        vectors.select("id", "vector").mapInArrow(search, _NEIGHBOUR_SCHEMA),
        settings.neighbours,
    )


def _sample_ground_truth(
    vectors: DataFrame, queries: DataFrame, width: int, settings: SearchSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return sampled queries and their exact neighbours as two matrices with one row per pair."""
    sample = materialize_to_storage(
        queries.orderBy(F.xxhash64("id")).limit(settings.tuning_queries)
    )
    ground_truth = find_exact_neighbours(vectors, sample.toArrow(), width, settings)
    pairs = (
        vectors.join(F.broadcast(ground_truth.withColumnRenamed("vec_id", "id")), "id")
        .dropDuplicates(["query_id", "id"])
        .join(F.broadcast(sample.toDF("query_id", "query")), "query_id")
        .toArrow()
    )
    return _to_padded_matrix(pairs["query"], width), _to_padded_matrix(
        pairs["vector"], width
    )


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index of materialized ``rows``: ``id``, ``vector`` and ``buckets``, one per table.

    ``measured_recall`` is the recall on a sample of the queries with ``probes`` probes per table.
    """

    rows: DataFrame
    width: int
    tables: HashTables
    probes: int
    measured_recall: float
    settings: SearchSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, queries: DataFrame, settings: SearchSettings
    ) -> Self:
        """Index the output of :func:`filter_valid_vectors`, tuning the tables for ``queries``.

        The bucket count is reduced until the target recall is reached within ``max_probes``. The
        coarsest tables may exceed that limit.
        """
        # Ties go to the smallest ids, so further duplicates of a vector can never be returned.
        vectors = materialize_to_storage(
            top_n_per_group(
                vectors.distinct(), ["vector"], ["id"], settings.neighbours + 1
            )
        )
        sizes = vectors.select(F.size("vector")).union(queries.select(F.size("vector")))
        width = sizes.groupBy().max().first()[0] or 1
        ground_truth = _sample_ground_truth(vectors, queries, width, settings)
        tables = HashTables.sized(
            settings.tables, width, vectors.count() / settings.bucket_rows
        )
        while True:
            probe_limit = (
                settings.max_probes if len(tables.axes) > 1 else tables.buckets
            )
            if (recalls := tables.recalls(*ground_truth, probe_limit))[
                -1
            ] >= settings.recall:
                break
            tables = HashTables.sized(settings.tables, width, tables.buckets / 4)
        num_probes = 1 + int(np.argmax(recalls >= settings.recall))
        rows = materialize_to_storage(_with_buckets(vectors, tables, width, 1))
        return cls(
            rows, width, tables, num_probes, float(recalls[num_probes - 1]), settings
        )

    def probe(self, queries: DataFrame, num_probes: int) -> DataFrame:
        """Return each query's nearest rows from ``num_probes`` buckets of every table."""
        width, settings = self.width, self.settings
        query_buckets = _explode_buckets(
            materialize_to_storage(
                _with_buckets(queries, self.tables, width, num_probes)
            )
        )
        row_buckets = _explode_buckets(self.rows)

        def count_blocks(df: DataFrame, alias: str) -> DataFrame:
            return df.groupBy(_BUCKET_KEYS).agg(
                F.ceil(F.count("*") / settings.block_rows).alias(alias)
            )

        block_counts = count_blocks(query_buckets, "query_blocks").join(
            count_blocks(row_buckets, "row_blocks"), _BUCKET_KEYS
        )
        block_counts = broadcast_if_small(materialize_to_storage(block_counts))

        def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
            return (
                df.join(block_counts, _BUCKET_KEYS)
                .withColumn(
                    f"{side}_block", F.expr(f"pmod(xxhash64(id), {side}_blocks)")
                )
                .withColumn(
                    f"{other_side}_block",
                    F.expr(f"explode(sequence(0, {other_side}_blocks - 1))"),
                )
                .drop("query_blocks", "row_blocks")
                .groupBy(*_BUCKET_KEYS, "query_block", "row_block")
            )

        tiles = group_by_tile(query_buckets, "query", "row").cogroup(
            group_by_tile(row_buckets, "row", "query")
        )
        candidates = tiles.applyInArrow(
            lambda left, right: _rerank(left, right, width, settings.neighbours),
            _NEIGHBOUR_SCHEMA,
        )
        return _rank_top_k(candidates, settings.neighbours)

    def search(self, queries: DataFrame) -> DataFrame:
        """Search with the tuned probe count, retrying with more for queries with too few results."""
        num_probes = self.probes
        results = materialize_to_storage(self.probe(queries, num_probes))
        completed_results = results.limit(0)
        while num_probes < self.tables.buckets:
            completed_ids = results.filter(
                F.col("rank") == self.settings.neighbours
            ).select("query_id")
            queries = materialize_to_storage(
                queries.join(completed_ids.toDF("id"), "id", "anti")
            )
            if queries.isEmpty():
                break
            completed_results = completed_results.union(
                results.join(completed_ids, "query_id", "semi")
            )
            num_probes *= 4
            results = materialize_to_storage(self.probe(queries, num_probes))
        return completed_results.union(results)


def _with_buckets(
    vectors: DataFrame, tables: HashTables, width: int, num_probes: int
) -> DataFrame:
    def hash_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch, _VALUES_PER_BLOCK // num_probes):
                buckets = tables.probes(_to_padded_matrix(chunk, width), num_probes)
                bucket_lists = pa.array(buckets.ravel())
                for size in buckets.shape[:0:-1]:
                    bucket_lists = pa.ListArray.from_arrays(
                        np.arange(0, len(bucket_lists) + 1, size), bucket_lists
                    )
                yield bucket_lists

    buckets = F.arrow_udf(hash_vectors, "array<array<long>>")("vector")
    return vectors.select("id", "vector", buckets.alias("buckets"))


def _explode_buckets(df: DataFrame) -> DataFrame:
    per_table = df.select(
        "id", "vector", F.posexplode("buckets").alias("table", "probed")
    )
    return per_table.withColumn("bucket", F.explode("probed")).drop("probed")


def find_nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    settings: SearchSettings = SearchSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return approximate neighbours as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    The score is the Euclidean distance in double precision, and ties go to the smaller id. A query
    never matches its own id, and gets fewer neighbours only if there are not enough rows. Rows and
    queries are ignored if their id is null, or their vector is null, zero or has a null or
    non-finite component. Duplicate rows count once, and shorter vectors are padded with zeros.
    """
    queries = materialize_to_storage(
        filter_valid_vectors(queries, id_column, vector_column)
    )
    index = VectorIndex.build(
        filter_valid_vectors(rows, id_column, vector_column), queries, settings
    )
    return index.search(queries)
