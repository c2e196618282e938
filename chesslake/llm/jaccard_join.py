"""Document self-join on the Jaccard similarity of word n-grams, using MinHash LSH.

Documents with identical n-gram sets collapse into one node, identified by their minimum id. Nodes
that share a band hash are candidates, and each candidate pair is verified once on the full sets.

Candidate pairs are never materialized as rows. Buckets with the same minimum node (the anchor) are
grouped into a cell, so each set is shuffled to a few cells rather than once per band. Large cells
are split into blocks of bounded size, and a task compares one pair of blocks (a tile) at a time.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chesslake.functions.text import ColumnOrName
from chesslake.llm.banding import (
    TOLERANCE,
    Banding,
    find_colliding_buckets,
    with_anchors,
)
from chesslake.llm.batches import map_slices
from chesslake.llm.tables import (
    select_texts_with_id,
    broadcast_if_small,
    materialize_to_storage,
)
from chesslake.llm.union_find import find_roots, with_root
from chesslake.llm.word_ngrams import jaccard_matrix, ngram_sets, compute_signatures

_PAIR_SCHEMA = "left_id long, right_id long, jaccard double"
_SIGNATURE_SCHEMA = "struct<size: int, digest: binary, buckets: array<long>>"


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria, target recall and block size limits for the join.

    ``recall`` applies to pairs exactly at the threshold; more similar pairs are missed far less
    often. The block size limits do not affect the result.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 1 - 1e-7
    max_hashes: int = 330
    block_nodes: int = 128
    block_ngrams: int = 250_000

    @property
    def banding(self) -> Banding:
        """The LSH banding that achieves the target recall."""
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def _verify_candidates(
    tile: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and similarity of the matching pairs owned by this tile.

    A pair is owned by the cell of the first band in which it collides.
    """
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    anchors = (
        tile["anchors"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    unassigned = np.less.outer(left, right) | (low != high)
    owned = np.zeros_like(unassigned)
    for band in anchors.T:
        collisions = unassigned & np.equal.outer(band[left], band[right])
        owned |= collisions & (band[left] == cell)[:, None]
        unassigned ^= collisions

    masks = owned.any(axis=1), owned.any(axis=0)
    if low == high:
        masks = (masks[0] | masks[1],) * 2
    left = left[masks[0]]
    right = right[masks[1]]
    owned = owned[np.ix_(*masks)]
    if not owned.size:
        return left, right, np.zeros(0)
    sets = tile["ngrams"].combine_chunks()
    left_sets = sets.take(left)
    similarity = jaccard_matrix(
        left_sets, left_sets if low == high else sets.take(right)
    )
    rows, columns = np.nonzero(owned & (similarity >= threshold - TOLERANCE))
    return left[rows], right[columns], similarity[rows, columns]


def _compute_tile_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    left, right, similarity = _verify_candidates(tile, threshold)
    endpoints = np.sort(tile["node"].to_numpy()[[left, right]], axis=0)
    return pa.table(
        {"left_id": endpoints[0], "right_id": endpoints[1], "jaccard": similarity}
    )


def _summarize_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched node's minimum reachable node and matching document count in the tile."""
    left, right, _ = _verify_candidates(tile, threshold)
    src = np.append(left, right)
    dst = np.append(right, left)
    degrees = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )
    prev_labels = None
    labels = tile["node"].to_numpy().copy()
    while not np.array_equal(prev_labels, labels):
        prev_labels = labels.copy()
        np.minimum.at(labels, src, prev_labels[dst])
    return pa.table({"a": tile["node"], "b": labels, "links": degrees}).filter(
        degrees > 0
    )


def _explode_anchors() -> Column:
    return F.explode(F.array_distinct("anchors"))


@dataclass(frozen=True)
class JaccardJoinResult:
    """The result of :func:`jaccard_join`.

    ``members`` has one row per document: its ``doc_id``, its ``node`` and the node's ``copies``.
    ``candidates`` holds the nodes that share a bucket, each with the ``anchors`` of its buckets.
    """

    members: DataFrame
    candidates: DataFrame
    texts: DataFrame
    settings: JoinSettings

    def pairs(self) -> DataFrame:
        """Return each matching node pair once, as ``left_id`` < ``right_id`` with ``jaccard``."""
        return self._per_tile(self.tiles(), _compute_tile_pairs, _PAIR_SCHEMA)

    def classes(self) -> DataFrame:
        """Return each document's connected component (``class_id``) and degree (``n_links``).

        A component is identified by its minimum id. Each tile emits one row per node, regardless
        of how many edges it finds.
        """
        summary_df = self._summary(self.tiles())
        degrees_df = summary_df.groupBy(F.col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        members_df = self.members.join(
            broadcast_if_small(materialize_to_storage(degrees_df)), "node", "left"
        )
        return with_root(
            members_df, find_roots(summary_df), "node", "class_id"
        ).selectExpr("doc_id", "class_id", "copies - 1 + coalesce(links, 0) AS n_links")

    def class_ids(self) -> DataFrame:
        """Like :meth:`classes` without ``n_links``, in roughly linear time for near-duplicates.

        Each large cell is first compared against only one of its blocks. After that, only nodes
        outside its largest component need to be compared with all others.
        """
        large_cells_df = self._large_cells()
        roots_df = find_roots(
            self._summary(
                self._tiles(large_cells_df.withColumn("open_blocks", F.lit(1)))
            )
        )
        if (
            not large_cells_df.isEmpty()
            and not (
                split_cells_df := self._split_cells(large_cells_df, roots_df)
            ).isEmpty()
        ):
            edges_df = self._summary(self._tiles(split_cells_df, roots_df)).select(
                "a", "b"
            )
            roots_df = (
                roots_df if edges_df.isEmpty() else find_roots(edges_df.union(roots_df))
            )
        return with_root(self.members, roots_df, "node", "class_id").select(
            "doc_id", "class_id"
        )

    def tiles(self) -> DataFrame:
        """Return one row per candidate and tile, including the candidate's ``ngrams``."""
        return self._tiles(
            self._large_cells().withColumn("open_blocks", F.col("blocks"))
        )

    def _blocks(self, num_nodes: Column, num_ngrams: Column) -> Column:
        fill_ratios = (
            num_nodes / self.settings.block_nodes,
            num_ngrams / self.settings.block_ngrams,
        )
        return F.least(num_nodes, F.ceil(F.greatest(*fill_ratios)))

    def _large_cells(self) -> DataFrame:
        num_blocks = self._blocks(F.count("*"), F.sum("size")).alias("blocks")
        cells_df = (
            self.candidates.withColumn("cell", _explode_anchors())
            .groupBy("cell")
            .agg(num_blocks)
        )
        return materialize_to_storage(cells_df.filter("blocks > 1"))

    def _split_cells(self, large_cells_df: DataFrame, roots_df: DataFrame) -> DataFrame:
        """Return the large cells that span multiple components.

        All components except the largest, ``main``, go into the open blocks for further comparison.
        """
        cell_nodes_df = self.candidates.withColumn("cell", _explode_anchors()).join(
            broadcast_if_small(large_cells_df), "cell", "semi"
        )
        largest = F.max(F.struct("nodes", "ngrams", "root"))
        open_blocks = self._blocks(
            F.sum("nodes") - largest["nodes"], F.sum("ngrams") - largest["ngrams"]
        )
        total_blocks = open_blocks + self._blocks(largest["nodes"], largest["ngrams"])
        return materialize_to_storage(
            with_root(cell_nodes_df, roots_df, "node", "root")
            .groupBy("cell", "root")
            .agg(F.count("*").alias("nodes"), F.sum("size").alias("ngrams"))
            .groupBy("cell")
            .agg(largest["root"], open_blocks, total_blocks)
            .toDF("cell", "main", "open_blocks", "blocks")
            .filter("open_blocks > 0")
        )

    def _tiles(
        self, cells_df: DataFrame, roots_df: DataFrame | None = None
    ) -> DataFrame:
        """Pair each of a cell's first ``open_blocks`` blocks with all of its ``blocks``.

        Cells missing from ``cells_df`` are treated as a single block. If ``roots_df`` is given they
        are excluded instead, and each listed cell's ``main`` component fills its non-open blocks.
        """
        nodes_df = self.candidates
        block_expr = "pmod(xxhash64(node), blocks)"
        if roots_df is not None:
            cell_nodes_df = nodes_df.withColumn("cell", _explode_anchors()).join(
                broadcast_if_small(cells_df), "cell", "semi"
            )
            nodes_df = materialize_to_storage(
                with_root(
                    cell_nodes_df.drop("cell").distinct(), roots_df, "node", "root"
                )
            )
            main_block_expr = "open_blocks + pmod(xxhash64(node), blocks - open_blocks)"
            block_expr = (
                f"if(root = main, {main_block_expr}, pmod(xxhash64(node), open_blocks))"
            )

        ngram_size = self.settings.words
        ngrams = map_slices(
            nodes_df.sparkSession,
            "text",
            "array<long>",
            lambda: partial(ngram_sets, n=ngram_size),
        )
        paired_blocks_expr = (
            "sequence(0, if(block < open_blocks, blocks, open_blocks) - 1)"
        )
        return (
            self.texts.withColumnRenamed("doc_id", "node")
            .join(broadcast_if_small(nodes_df.select("node")), "node", "semi")
            .join(nodes_df, "node")
            .withColumn("ngrams", ngrams)
            .withColumn("cell", _explode_anchors())
            .join(
                broadcast_if_small(cells_df),
                "cell",
                "left" if roots_df is None else "inner",
            )
            .fillna(1, ["blocks", "open_blocks"])
            # Sorting keeps a cell's similar sets adjacent, which greatly improves shuffle compression.
            .sortWithinPartitions("cell")
            .withColumn("block", F.expr(block_expr))
            .withColumn("partner", F.explode(F.expr(paired_blocks_expr)))
            .withColumn("low", F.least("block", "partner"))
            .withColumn("high", F.greatest("block", "partner"))
            .select(
                "cell", "low", "high", "block", "node", "copies", "anchors", "ngrams"
            )
        )

    def _per_tile(
        self,
        tiles_df: DataFrame,
        tile_fn: Callable[[pa.Table, float], pa.Table],
        schema: str,
    ) -> DataFrame:
        threshold = self.settings.threshold
        grouped_tiles = tiles_df.groupBy("cell", "low", "high")
        return grouped_tiles.applyInArrow(lambda tile: tile_fn(tile, threshold), schema)

    def _summary(self, tiles_df: DataFrame) -> DataFrame:
        return materialize_to_storage(
            self._per_tile(tiles_df, _summarize_tile, "a long, b long, links long")
        )


def _find_candidates(nodes_df: DataFrame, num_bands: int) -> DataFrame:
    """Return the nodes that share a bucket. In bands with no collision, a node is its own anchor."""
    anchor_by_band = F.map_from_entries(
        F.collect_list(F.struct("band", "anchor"))
    ).alias("found")
    anchors_expr = f"transform(sequence(0, {num_bands - 1}), n -> coalesce(try_element_at(found, n), node))"
    members_df = with_anchors(find_colliding_buckets(nodes_df, "node"))
    candidates_df = (
        members_df.groupBy("node").agg(anchor_by_band).join(nodes_df, "node")
    )
    return materialize_to_storage(
        candidates_df.selectExpr("node", "copies", "size", f"{anchors_expr} AS anchors")
    )


def _deduplicate_by_id(texts_df: DataFrame) -> DataFrame:
    """Keep the lexicographically greatest text per id, shuffling only texts with duplicate ids."""
    duplicate_ids_df = materialize_to_storage(
        texts_df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids_df.isEmpty():
        return texts_df
    duplicate_ids_df = broadcast_if_small(duplicate_ids_df)
    deduplicated_df = (
        texts_df.join(duplicate_ids_df, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max("text"))
    )
    return texts_df.join(duplicate_ids_df, "doc_id", "anti").union(deduplicated_df)


def jaccard_join(
    docs_df: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_column: str = "doc_id",
    text: ColumnOrName = "text",
) -> JaccardJoinResult:
    """Match documents whose full-text Jaccard similarity is at or above the threshold.

    Text is lowercased and split on whitespace. A text shorter than one n-gram matches only texts
    with the same words, so null, empty and blank texts are all duplicates of each other. Rows with
    a null id are dropped. Rows sharing an id count as one document, represented by their
    lexicographically greatest text.
    """
    input_df = select_texts_with_id(docs_df, id_column, F.make_valid_utf8(text))
    texts_df = _deduplicate_by_id(input_df)
    ngram_size = settings.words
    banding = settings.banding

    def make_signature_fn() -> Callable[[pa.Array], pa.Array]:
        return lambda batch: compute_signatures(ngram_sets(batch, ngram_size), banding)

    signature = map_slices(
        docs_df.sparkSession, "text", _SIGNATURE_SCHEMA, make_signature_fn
    )
    signatures_df = materialize_to_storage(
        texts_df.select("doc_id", signature.alias("signed")).select(
            "doc_id", "signed.*"
        )
    )
    nodes_df = materialize_to_storage(
        signatures_df.groupBy("digest", "size", "buckets").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies")
        )
    )
    duplicates_df = broadcast_if_small(
        nodes_df.filter("copies > 1").select("digest", "node", "copies")
    )
    members_df = signatures_df.join(duplicates_df, "digest", "left").selectExpr(
        "doc_id", "coalesce(node, doc_id) AS node", "coalesce(copies, 1) AS copies"
    )
    members_df = input_df.select("doc_id").join(members_df, "doc_id")
    return JaccardJoinResult(
        members_df, _find_candidates(nodes_df, banding.bands), texts_df, settings
    )
