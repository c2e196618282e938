"""Helpers for intermediate tables, size-checked broadcasts and document filtering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chesslake.functions.text import ColumnOrName
from chesslake.scratch import materialize
from chesslake.session import overridden

# Keeps a broadcast below 50 MB when each row holds a few numbers or a digest.
MAX_BROADCAST_ROWS = 500_000

_WHILE_STORING = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and write it to shared storage, so that it survives executor loss."""
    with overridden(df.sparkSession, _WHILE_STORING):
        return materialize(df)


def broadcast_if_small(
    table: DataFrame, extra_values_per_row: Column | int = 0
) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised table if it is within the row limit.

    ``extra_values_per_row`` is the number of additional numeric values in a row, such as array
    elements; every four count as one more row. Larger tables fall back to a shuffle join, where
    adaptive query execution splits skewed partitions.
    """
    weighted_row_count = (
        table.agg(F.sum(1 + F.lit(extra_values_per_row) / 4)).first()[0] or 0
    )
    return F.broadcast(table) if weighted_row_count <= MAX_BROADCAST_ROWS else table


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null text with the empty string."""
    return F.coalesce(text, F.lit(""))


def select_texts_with_id(
    docs: DataFrame, id_column: str, text: ColumnOrName
) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and treating null text as empty."""
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), null_to_empty(text).alias("text")
    )
    return texts.filter(F.isnotnull("doc_id"))


def filter_kept_documents(
    docs: DataFrame, decisions: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Filter ``docs`` by ``decisions``, which has a ``doc_id`` and a ``kept`` flag for each row.

    Rows with a null id are dropped. An id is retained if any of its rows is flagged as kept, and
    the result is deduplicated on id and text.
    """
    dropped_or_duplicate_ids = materialize_to_storage(
        decisions.groupBy(F.col("doc_id").alias(id_column))
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("row_count"))
        .filter("NOT kept OR row_count > 1")
    )
    dropped_or_duplicate_ids = broadcast_if_small(dropped_or_duplicate_ids)
    unique_docs = docs.filter(F.isnotnull(id_column)).join(
        dropped_or_duplicate_ids, id_column, "anti"
    )
    duplicate_docs = docs.join(
        dropped_or_duplicate_ids.filter("kept"), id_column, "semi"
    )
    return unique_docs.unionByName(duplicate_docs.dropDuplicates([id_column, text])).to(
        docs.schema
    )
