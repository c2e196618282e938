"""Top-N selection per group and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chesslake.functions.text import ColumnOrName


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``place``.

    For limits up to 1000, Spark applies the limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def asc_nulls_last_terms(column: str) -> list[Column]:
    """Return sort terms for :func:`deduplicate_by_key`: column ascending, nulls last."""
    return [F.isnull(column), F.col(column)]


def desc_integer_terms(column: ColumnOrName) -> list[Column]:
    """Return sort terms for :func:`deduplicate_by_key`: integer descending, nulls last."""
    return [F.isnull(column), F.bitwise_not(column)]


def desc_timestamp_terms(column: str) -> list[Column]:
    """Return sort terms for :func:`deduplicate_by_key`: timestamp descending, nulls last."""
    return desc_integer_terms(F.unix_micros(column))


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    sort_terms: Sequence[Column],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Keep the first row per key, ordered by ``sort_terms``, and sum the ``summed`` columns.

    Remaining ties are broken by row content, so the result is independent of input order and can
    be merged with new rows by calling this function again. Unlike a window, the aggregation reduces
    hot keys map-side, before the shuffle.
    """
    content = F.struct(*(name for name in df.columns if name not in (*keys, *summed)))
    sortable_row = F.struct(
        F.struct(*sort_terms).alias("terms"), content.alias("content")
    )
    return (
        df.groupBy(*keys)
        .agg(
            F.min(sortable_row).alias("_least"),
            *(F.sum(name).alias(name) for name in summed)
        )
        .select(*keys, "_least.content.*", *summed)
    )
