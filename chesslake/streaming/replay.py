"""Replay historical input in arrival order."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_arrival_time(
    df: DataFrame, arrival_column: str, num_batches: int
) -> Iterator[DataFrame]:
    """Split ``df`` by arrival time into at most ``num_batches`` batches of similar size."""
    arrival_micros = F.unix_micros(arrival_column)
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(F.percentile_approx(arrival_micros, percentiles)).first()[0] or []
    )
    remaining_df = df
    for upper_bound in sorted(set(upper_bounds))[:-1]:
        yield remaining_df.filter(arrival_micros <= upper_bound)
        remaining_df = df.filter(arrival_micros > upper_bound)
    yield remaining_df
