"""Running totals and row numbers over groups too large for one task.

A window over a whole file or month sorts it in a single task. These operators split the sort order
into blocks, compute within each block, and combine the results using one summary row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chesslake.functions.text import ColumnOrName
from chesslake.scratch import materialize


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[ColumnOrName],
    *,
    sums: Mapping[str, ColumnOrName],
    maxima: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add sums (0 if empty) and maxima (null if empty) over the preceding rows with the same keys.

    Rows are ordered by ``block``, then by ``order_by``; keys and blocks must not be null. If
    ``order_by`` is a single integer column, tied rows are excluded from each other's window frames.
    """
    aggregates = {name: F.sum(value) for name, value in sums.items()}
    aggregates |= {name: F.max(value) for name, value in (maxima or {}).items()}
    df = df.withColumn("_block", block)

    preceding_frame = (Window.unboundedPreceding, -1)
    cross_block_window = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding_frame)
    )
    block_totals = df.groupBy(*keys, "_block").agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    preceding_totals = block_totals.select(
        *keys,
        "_block",
        *(
            F.sum(name).over(cross_block_window).alias(f"_carried_{name}")
            for name in sums
        ),
        *(
            F.max(name).over(cross_block_window).alias(f"_carried_{name}")
            for name in maxima or ()
        ),
    )

    window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    window = (
        window.rangeBetween(*preceding_frame)
        if len(order_by) == 1
        else window.rowsBetween(*preceding_frame)
    )
    running_cols = {}
    for name, aggregate in aggregates.items():
        partials = aggregate.over(window), F.col(f"_carried_{name}")
        running_sum = F.coalesce(partials[0], F.lit(0)) + F.coalesce(
            partials[1], F.lit(0)
        )
        running_cols[name] = running_sum if name in sums else F.greatest(*partials)
    return (
        df.join(preceding_totals, [*keys, "_block"])
        .withColumns(running_cols)
        .drop("_block", *(f"_carried_{name}" for name in aggregates))
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add 1-based row numbers within each group of non-null ``keys``, sorted by ``order_by``.

    Spark samples the rows to build range partitions of equal size. Tied rows get consecutive
    numbers. The source partition id is the tiebreaker, so even a heavily skewed sort key is
    spread over several ranges.
    """
    partitioned = materialize(
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_source")
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
        .drop("_source")
    )
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy(*keys).orderBy("_range")
    )
    offsets = partitioned.groupBy(*keys, "_range").agg(
        (running_count - F.max("_row")).alias("_shift")
    )
    return partitioned.join(materialize(offsets), [*keys, "_range"]).select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias(output_col)
    )
