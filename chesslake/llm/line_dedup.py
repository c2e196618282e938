"""Corpus-wide removal of exact and near-duplicate lines. No Python code runs on the executors.

Each distinct line is a node with a MinHash signature of its character shingles. Nodes that share an
LSH band get an edge if their exact Jaccard similarity reaches the threshold, and each connected
component keeps its first line. Candidate generation shuffles the lines once, and only the
candidates are materialized.

Members of a bucket are not compared all-pairs. They are first compared with a single anchor, then
only those outside the bucket's largest component are compared with a growing set of pivots.
Skipped pairs are already connected, so the resulting components are the same.
"""

import math
import random
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chesslake.llm.banding import (
    TOLERANCE,
    Banding,
    find_colliding_buckets,
    with_anchors,
)
from chesslake.llm.tables import broadcast_if_small, materialize_to_storage
from chesslake.llm.union_find import find_roots, with_root
from chesslake.operators.tuning import with_columns_once
from chesslake.session import overridden

_SEED = 20_240_302
_CONTENDERS_PER_BIN = 3
# The aggregate rewrites its whole buffer row for every shingle, so signatures are built in parts.
_BANDS_PER_PART = 3
# A task has more parts and buckets than the aggregate's fast hash map holds by default.
_WHILE_SIGNING = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": 20}
# A lambda call costs more than hashing a shingle, so each call hashes a block of shingles.
_SHINGLES_PER_BLOCK = 16
_PIVOT_GROWTH = 64
_STRAYS_PER_SLICE = 64
_PARITY_WORDS = 16
# A line is identified by two independent 64-bit hashes.
_KEY = ["key", "check"]


@dataclass(frozen=True)
class LineDedupSettings:
    """Near-duplicate detection settings; ``recall`` applies to pairs exactly at the threshold."""

    characters: int = 8
    threshold: float = 0.8
    recall: float = 0.99
    max_hashes: int = 40

    @property
    def banding(self) -> Banding:
        """The LSH bands and rows that achieve the target recall."""
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def _shingle_offsets_sql(
    shingle_length: int, bytes_per_char: int, every: int = 1
) -> str:
    """Return SQL for the shingle start offsets in ``wide``, a line in a fixed-width encoding.

    In UTF-8, locating a shingle would require a scan from the start of the line.
    """
    return f"sequence(1, greatest(length(wide) - {bytes_per_char * shingle_length - 1}, 1), {bytes_per_char * every})"


def _encode_fixed_width(line: str) -> Column:
    """Encode a line with four bytes per character, for :func:`_hash_shingles`."""
    # Every fourth byte is zero. Shifting one to the end of each shingle lets the hash skip it.
    return F.expr(f"substring(encode({line}, 'UTF-32') || X'00', 2)")


def _hash_shingles(wide: str, shingle_length: int) -> Column:
    """Hash the shingles of a fixed-width line. A line shorter than a shingle counts as one.

    Use this in a projection. Inside a generator, the expressions around its lambdas are also
    evaluated in interpreted mode.
    """
    shingle_bytes = 4 * shingle_length - 1
    offsets = range(1, 4 * _SHINGLES_PER_BLOCK, 4)
    block_sql = f"substring(wide, at, {offsets[-1] + shingle_bytes})"
    blocks_sql = f"transform({_shingle_offsets_sql(shingle_length, 4, len(offsets))}, at -> {block_sql})"
    # Bind the line as a lambda argument; as a column it would be copied for every block.
    blocks_sql = f"transform(array({wide}), wide -> {blocks_sql})[0]"
    hashes_sql = ", ".join(
        f"xxhash64(substring(block, {offset}, {shingle_bytes}))" for offset in offsets
    )
    count_sql = f"greatest(shiftright(length({wide}), 2) - {shingle_length - 1}, 1)"
    return F.expr(
        f"slice(flatten(transform({blocks_sql}, block -> array({hashes_sql}))), 1, {count_sql})"
    )


def _explode_lines(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Return one row per non-blank line. ``version`` distinguishes texts that share an id."""
    return (
        docs.filter(F.isnotnull(id_column))
        .select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
        .transform(with_columns_once, {"version": F.xxhash64("text")})
        .selectExpr(
            "doc_id", "version", r"posexplode(split(text, '\n')) AS (line_no, line)"
        )
        .filter(F.ltrim("line", F.lit(string.whitespace)) != "")
        .withColumns(
            {"key": F.xxhash64("line"), "check": F.xxhash64(F.lit(_SEED), "line")}
        )
    )


def _hash_rank_threshold(size: int, num_bins: int) -> Column:
    """Return the 32-bit rank cutoff that keeps a few distinct shingles of length ``size`` per bin.

    A repetitive line has fewer distinct shingles than characters. Two sampled substrings are used
    to estimate the repetition factor.
    """
    target_shingles = _CONTENDERS_PER_BIN * num_bins
    samples = (
        f"string(substring(binary(line), bytes DIV {divisor}, {size}))"
        for divisor in (2, 4)
    )
    remaining_bytes = ", ".join(
        f"octet_length(replace(line, {sample}))" for sample in samples
    )
    repetition_factor = (
        f"if(bytes > {target_shingles}, (bytes - least({remaining_bytes})) / {size}, 1)"
    )
    return F.expr(
        f"bigint({2 * target_shingles << 32} * {repetition_factor} / length(wide))"
    )


def _compute_minhash_signatures(
    lines: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return a few rows per distinct line with its key and ``buckets``; one also has ``copies``.

    Uses one-permutation MinHash (Li, Owen and Zhang, 2012): every shingle is hashed to a bin and a
    rank, and each bin keeps its minimum rank. The many high-rank shingles can therefore be filtered
    out before the aggregate. An empty bin is densified with the minimum of its signature part under
    a bin-specific ordering.
    """
    shingle_length = settings.characters
    banding = settings.banding
    rng = random.Random(_SEED)
    num_parts = math.ceil(banding.bands / _BANDS_PER_PART)
    num_bins = banding.rows * _BANDS_PER_PART
    orderings = (
        f"shiftleft(mixed, {3 * i % 40}) ^ {rng.getrandbits(63)}L"
        for i in range(num_bins)
    )
    min_hashes = [
        f"min(if(bin = {i}, own, shiftrightunsigned({ordering}, 1)))"
        for i, ordering in enumerate(orderings)
    ]
    band_columns = [f"band_{band}" for band in range(_BANDS_PER_PART)]
    bucket_exprs = [
        f"xxhash64(part, {band}, {', '.join(min_hashes[band::_BANDS_PER_PART])}) AS {name}"
        for band, name in enumerate(band_columns)
    ]
    # Two bytes per character suffice for candidate generation: a surrogate pair just counts twice.
    wide = "coalesce(encode(line, 'UTF-16LE'), X'') AS wide"
    # Group exact duplicates so that each is hashed once. This also partitions the lines by key, so
    # aggregating their signature parts needs no further shuffle.
    lines = lines.groupBy(_KEY).agg(
        F.count("*").alias("copies"), F.first("line").alias("line")
    )
    lines = lines.selectExpr("*", "octet_length(line) AS bytes", wide)
    per_line_columns = {
        "wide": F.col("wide"),
        "rank_limit": _hash_rank_threshold(shingle_length, num_parts * num_bins),
    }
    # The zero term is opaque to the optimizer, which would otherwise rehash after the filter.
    rank_sql = (
        f"crc32(substring(wide, at, {2 * shingle_length})) | spark_partition_id() & 0"
    )
    signatures = (
        with_columns_once(lines, per_line_columns)
        .withColumn("at", F.expr(f"explode({_shingle_offsets_sql(shingle_length, 2)})"))
        .withColumn("rank", F.expr(rank_sql))
        .filter("rank < rank_limit OR at = 1")
        .selectExpr(
            *_KEY,
            "copies",
            "at",
            "xxhash64(rank) AS mixed",
            f"rank | {-1 << 32} AS own",
        )
        # These products are exact as doubles, which need no overflow check.
        .withColumn("part", F.floor(F.expr("mixed & 1023") * (num_parts / 2**10)))
        .withColumn("bin", F.floor(F.expr("mixed & 1048575") * (num_bins / 2**20)))
        .groupBy(*_KEY, "part")
        .agg(
            F.expr("max(copies) FILTER (WHERE at = 1) AS copies"),
            *map(F.expr, bucket_exprs),
        )
        .drop("part")
    )
    # Scalar columns are cheaper to write and read than an array.
    return materialize_to_storage(signatures).select(
        *_KEY, "copies", F.array(*band_columns).alias("buckets")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return the node pairs ``a``, ``b`` whose exact Jaccard similarity reaches the threshold."""
    pairs = materialize_to_storage(
        pairs.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    )
    for side in "ab":
        pairs = pairs.join(texts.toDF(side, f"line_{side}"), side)
    pairs = with_columns_once(
        pairs, {f"line_{side}": _encode_fixed_width(f"line_{side}") for side in "ab"}
    )
    shingle_columns = {
        f"in_{side}": _hash_shingles(f"line_{side}", settings.characters)
        for side in "ab"
    }
    pairs = with_columns_once(
        pairs.withColumns(shingle_columns),
        {"union": F.size(F.array_union(*shingle_columns))},
    )
    min_overlap = F.col("union") * (settings.threshold - TOLERANCE)
    # Including duplicate shingles gives a cheap upper bound that rejects most dissimilar pairs.
    max_overlap = F.size("in_a") + F.size("in_b") - F.col("union")
    overlap = (
        F.size(F.array_distinct("in_a"))
        + F.size(F.array_distinct("in_b"))
        - F.col("union")
    )
    is_similar = F.when(max_overlap >= min_overlap, overlap) >= min_overlap
    return materialize_to_storage(pairs.filter(is_similar).select("a", "b"))


def _compute_parity_bitmaps(texts: DataFrame, shingle_length: int) -> DataFrame:
    """Return each node's distinct ``shingles`` count and a 1024-bit ``parity`` of its bin counts."""
    words_sql = ", ".join(
        f"coalesce(bit_xor(bit) FILTER (WHERE word = {word}), 0L)"
        for word in range(_PARITY_WORDS)
    )
    return (
        with_columns_once(
            texts.repartition("node"), {"line": _encode_fixed_width("line")}
        )
        .withColumn(
            "shingles", F.array_distinct(_hash_shingles("line", shingle_length))
        )
        # A plain explode would first check for an empty array, which would hash the line again.
        .withColumn("shingle", F.explode_outer("shingles"))
        .withColumn("word", F.expr(f"shiftright(shingle, 6) & {_PARITY_WORDS - 1}"))
        .withColumn("bit", F.expr("shiftleft(1L, int(shingle & 63))"))
        .groupBy("node")
        .agg(F.count("*").alias("shingles"), F.expr(f"array({words_sql}) AS parity"))
    )


def _find_multi_component_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components.

    ``main`` is the root of the bucket's largest component; ``strays`` counts the members outside it.
    """
    members = with_root(members.select("bucket", "node", "size"), roots, "node", "root")
    multi_component_buckets = materialize_to_storage(
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max_by(root, count) AS main"),
            F.expr("sum(count) - max(count) AS strays"),
        )
        .filter("strays > 0")
    )
    return materialize_to_storage(
        members.join(broadcast_if_small(multi_component_buckets), "bucket")
    )


def _find_cross_component_candidates(
    members: DataFrame, num_pivots: int, threshold: float
) -> DataFrame:
    """Pair nodes outside a bucket's largest component with about ``num_pivots`` sampled members.

    Each differing parity bit implies a shingle that only one of the lines has (Sandes, Teodoro and
    Melo, 2020). This bitmap filter prunes most dissimilar pairs in the join, with no false negatives.
    """
    num_slices = F.ceil(F.col("strays") / _STRAYS_PER_SLICE)
    minority_nodes = members.filter("root != main").withColumn(
        "slice", F.pmod(F.xxhash64("node"), num_slices)
    )
    pivots = members.filter(F.pmod(F.xxhash64("node", "bucket"), "size") < num_pivots)
    pivots = pivots.withColumn("slice", F.explode(F.sequence(F.lit(0), num_slices - 1)))
    words = range(_PARITY_WORDS)
    hamming_distance = " + ".join(
        f"bit_count(x.parity[{word}] ^ y.parity[{word}])" for word in words
    )
    max_distance_ratio = (1 - threshold) / (1 + threshold) + TOLERANCE
    join_condition = F.expr(
        "x.bucket = y.bucket AND x.slice = y.slice AND x.root != y.root"
        f" AND {hamming_distance} <= {max_distance_ratio}D * (x.shingles + y.shingles)"
    )
    # Keep only each node's closest pivot, except in a bucket's final pass, which keeps every pair.
    return (
        minority_nodes.alias("x")
        .join(pivots.alias("y"), join_condition)
        .groupBy(
            F.col("x.node").alias("a"),
            F.expr(f"if(x.size <= {num_pivots}, y.node, NULL)"),
        )
        .agg(F.expr(f"min_by(y.node, {hamming_distance}) AS b"))
    )


def _find_connected_components(
    members: DataFrame, texts: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return the component roots of the graph that connects similar members of each bucket."""
    anchor_pairs = (
        with_anchors(members)
        .filter("node != anchor")
        .selectExpr("node AS a", "anchor AS b")
    )
    roots = find_roots(_verify_pairs(anchor_pairs, texts, settings))
    num_pivots = 1
    bitmaps = None
    members = members.filter("size > 2")
    while (
        not members.isEmpty()
        and not (members := _find_multi_component_buckets(members, roots)).isEmpty()
    ):
        if bitmaps is None:
            bitmaps = materialize_to_storage(
                _compute_parity_bitmaps(
                    texts.join(members, "node", "semi"), settings.characters
                )
            )
        num_pivots *= _PIVOT_GROWTH
        pairs = _find_cross_component_candidates(
            members.join(bitmaps, "node"), num_pivots, settings.threshold
        )
        if not (edges := _verify_pairs(pairs, texts, settings)).isEmpty():
            roots = find_roots(edges.union(roots))
        members = members.filter(F.col("size") > num_pivots)
    return roots


def find_duplicate_lines(
    docs: DataFrame,
    settings: LineDedupSettings = LineDedupSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the ``doc_id`` and zero-based ``line_no`` of every duplicate of an earlier line.

    ``keep_id`` and ``keep_line_no`` identify the retained line: the first in its component by id
    and position. ``version`` is the ``xxhash64`` of the text that contains the line.
    """
    lines = _explode_lines(docs, id_column, text)
    with overridden(docs.sparkSession, _WHILE_SIGNING):
        signatures = _compute_minhash_signatures(lines, settings)
        members = find_colliding_buckets(signatures, *_KEY)
    nodes = materialize_to_storage(
        members.selectExpr(*_KEY, "true AS is_candidate")
        .union(signatures.filter("copies > 1").selectExpr(*_KEY, "false"))
        .groupBy(_KEY)
        .agg(F.bool_or("is_candidate").alias("is_candidate"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = broadcast_if_small(nodes)
    members = materialize_to_storage(
        members.join(nodes, _KEY).select("bucket", "size", "node")
    )
    occurrences = materialize_to_storage(
        lines.join(nodes, _KEY).selectExpr(
            "node",
            "struct(doc_id, version, line_no) AS place",
            "if(is_candidate, line, NULL) line",
        )
    )
    texts = materialize_to_storage(
        occurrences.filter(F.isnotnull("line")).select("node", "line").distinct()
    )

    clustered = with_root(
        occurrences,
        _find_connected_components(members, texts, settings),
        "node",
        "root",
    )
    first_occurrences = materialize_to_storage(
        clustered.groupBy("root").agg(F.min("place").alias("first"))
    )
    return (
        clustered.join(broadcast_if_small(first_occurrences), "root")
        .filter("place != first")
        .selectExpr(
            "place.*", "first.doc_id AS keep_id", "first.line_no AS keep_line_no"
        )
    )


def remove_duplicate_lines(
    docs: DataFrame,
    settings: LineDedupSettings = LineDedupSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove the lines found by :func:`find_duplicate_lines` and set ``lines_removed``.

    Lines are split on line feeds, may have any length and are compared case-sensitively. Blank lines
    are kept. No row is dropped, even if its text becomes empty. Rows with a null id or text are left
    unchanged, and duplicate rows all get the same result.
    """
    duplicates = materialize_to_storage(
        find_duplicate_lines(docs, settings, id_column, text)
        .groupBy("doc_id", "version")
        .agg(F.collect_set("line_no").alias("gone"))
    )
    wrapped = docs.select(
        F.col(id_column).alias("doc_id"),
        F.xxhash64(text).alias("version"),
        F.struct("*").alias("row"),
    )
    original_text = F.col("row")[text]
    joined = wrapped.join(
        broadcast_if_small(duplicates, F.size("gone")), ["doc_id", "version"], "left"
    )
    lines = F.when(F.isnotnull("gone"), F.split(original_text, "\n"))
    joined = with_columns_once(joined, {"lines": lines})
    remaining_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), gone), no -> lines[no])"
    )
    updated_columns = {
        text: F.when(F.isnull("gone"), original_text).otherwise(
            F.array_join(remaining_lines, "\n")
        ),
        "lines_removed": F.coalesce(F.array_size("gone"), F.lit(0)),
    }
    columns = {name: F.col("row")[name] for name in docs.columns} | updated_columns
    return joined.select(*(column.alias(name) for name, column in columns.items()))
