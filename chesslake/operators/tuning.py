"""Query plan optimizations for expensive text processing. They do not affect results."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but avoid re-evaluating expensive columns in downstream filters.

    Spark inlines a projected expression into every filter that uses it. A generator is evaluated
    once per row, and filters on the other columns can still be pushed down to the scan.
    """
    passthrough_cols = (name for name in rows.columns if name not in columns)
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_cols, F.inline(F.array(computed)))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work.

    Movetext compresses about tenfold, so Spark splits a small table into too few tasks. A scan
    that already has enough partitions is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )
