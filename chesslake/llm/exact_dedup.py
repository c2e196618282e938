"""Exact text deduplication using counting quotient filters and byte-for-byte verification.

Each task aggregates its fingerprints into filters, one per shard of the fingerprint space, so a
text with millions of duplicates costs one entry per task. The filters of a shard merge losslessly.
Only texts whose fingerprint occurs more than once are re-read and compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chesslake.functions.text import ColumnOrName
from chesslake.llm.quotient_filter import QuotientFilter
from chesslake.llm.tables import (
    select_texts_with_id,
    broadcast_if_small,
    materialize_to_storage,
)

FINGERPRINT_BITS = 56

_FINGERPRINTS_PER_FILTER = 1_000_000
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _rebatch_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the first column of the batches in arrays of roughly one filter's size."""
    buffer = []
    for batch in batches:
        buffer.append(batch.column(0).to_numpy())
        if sum(map(len, buffer)) >= _FINGERPRINTS_PER_FILTER:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def find_duplicate_fingerprints(df: DataFrame, fingerprint_bits: int) -> DataFrame:
    """Return each ``fingerprint`` that occurs more than once in ``df``.

    ``df`` should already be materialized, and ``fingerprint_bits`` is the fingerprint width.
    """
    num_shards = max(
        df.sparkSession.sparkContext.defaultParallelism,
        df.count() // _FINGERPRINTS_PER_FILTER,
    )
    filter_bits = fingerprint_bits - min(num_shards.bit_length(), fingerprint_bits)

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fingerprints in map(np.sort, _rebatch_fingerprints(batches)):
            shard_ids, shard_starts = np.unique(
                fingerprints >> filter_bits, return_index=True
            )
            shards = np.split(fingerprints & (1 << filter_bits) - 1, shard_starts[1:])
            filters = [
                QuotientFilter.of(shard, filter_bits).to_bytes() for shard in shards
            ]
            yield pa.record_batch({"shard": shard_ids, "filter": filters})

    def merge_filters(shard: pa.Table) -> pa.Table:
        merged = QuotientFilter.merge(
            map(QuotientFilter.from_bytes, shard["filter"].to_pylist())
        )
        fingerprints, counts = merged.items()
        high_bits = shard["shard"][0].as_py() << filter_bits
        return pa.table({"fingerprint": high_bits | fingerprints[counts > 1]})

    filters_df = df.select("fingerprint").mapInArrow(
        build_filters, "shard long, filter binary"
    )
    return filters_df.groupBy("shard").applyInArrow(merge_filters, "fingerprint long")


def find_exact_duplicates(
    docs_df: DataFrame,
    text: ColumnOrName = "text",
    id_column: str = "doc_id",
    keep_largest: bool = False,
    fingerprint_bits: int = FINGERPRINT_BITS,
) -> DataFrame:
    """Group rows with identical ``text`` and mark the smallest or largest id per group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row with
    a non-null id. ``text`` may be a normalising expression; null is treated as empty. Repeated rows
    each count towards the group size and get the same ``kept`` value. ``fingerprint_bits`` can be
    at most 60; lowering it sends more texts to verification but does not change the result.
    """

    def hash_texts(df: DataFrame) -> DataFrame:
        texts_df = select_texts_with_id(df, id_column, text)
        return texts_df.withColumn("text_sha256", F.sha2("text", 256))

    leading_bits = F.conv(F.left("text_sha256", F.lit(15)), 16, 10).cast("long")
    fingerprint = F.shiftright(leading_bits, 60 - fingerprint_bits).alias("fingerprint")
    digests_df = materialize_to_storage(
        hash_texts(docs_df).select("doc_id", "text_sha256", fingerprint)
    )

    collisions_df = materialize_to_storage(
        find_duplicate_fingerprints(digests_df, fingerprint_bits)
    )
    candidate_ids_df = broadcast_if_small(
        materialize_to_storage(
            digests_df.join(broadcast_if_small(collisions_df), "fingerprint").select(
                "doc_id"
            )
        )
    )
    candidates_df = materialize_to_storage(
        hash_texts(docs_df.join(candidate_ids_df.toDF(id_column), id_column, "semi"))
    )
    keep_id = (F.max if keep_largest else F.min)("doc_id").alias("keep_id")
    dedup_keys = ["text_sha256", "text"]
    groups_df = materialize_to_storage(
        candidates_df.groupBy(dedup_keys).agg(keep_id, F.count("*").alias("size"))
    )

    verified_df = candidates_df.join(groups_df, dedup_keys).selectExpr(
        "doc_id",
        "keep_id",
        "size AS group_size",
        "doc_id = keep_id AS kept",
        "text_sha256",
    )
    unique_df = digests_df.join(candidate_ids_df, "doc_id", "anti")
    return verified_df.union(
        unique_df.selectExpr("doc_id", "doc_id", "1L", "true", "text_sha256")
    )
