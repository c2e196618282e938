"""Helpers for processing Arrow batches in Spark tasks."""

import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chesslake.functions.text import ColumnOrName

# Intermediate arrays take roughly 30 times the bytes or list elements of a slice.
_ELEMENTS_PER_SLICE = 1 << 20


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the zero-based start offset of each string or list, plus the final end offset."""
    is_large_type = values.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64 if is_large_type else np.int32
    )
    offsets = offsets[values.offset : values.offset + len(values) + 1]
    return offsets - offsets[0]


def get_flat_bytes(texts: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of all texts."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[len(texts)]
    ]


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent string or list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def iter_slices(
    values: pa.Array, max_elements: int = _ELEMENTS_PER_SLICE
) -> Iterator[pa.Array]:
    """Yield slices of up to ``max_elements`` elements; an oversized value gets its own slice."""
    start = 0
    offsets = get_offsets(values).astype(np.int64) if len(values) else ()
    while start < len(values):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + max_elements, "right") - 1,
        )
        yield values[start:end]
        start = end


def map_slices(
    spark: SparkSession,
    column: ColumnOrName,
    result_type: str,
    factory: Callable[..., Callable[[pa.Array], pa.Array]],
    *factory_args,
) -> Column:
    """Apply the function ``factory(*factory_args)`` to slices of a non-null string or list column.

    ``factory_args`` must be plain data whose size is independent of the rows. They are broadcast,
    and each Python worker calls ``factory`` once, so the function's caches are reused across all
    of that worker's tasks.
    """
    broadcast_state = spark.sparkContext.broadcast({"model": factory_args})

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        state = broadcast_state.value
        if "function" not in state:
            # Caches from an earlier job's function form reference cycles and would stay in memory.
            gc.collect()
            state["function"] = factory(*state["model"])
        for batch in batches:
            yield from map(state["function"], iter_slices(batch))

    return F.arrow_udf(process_batches, result_type)(column)


def iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema, size_fn: Callable[[dict], int]
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches, flushing when their total size reaches the slice size."""
    buffer, buffered_size = [], 0
    for row in rows:
        buffer.append(row)
        buffered_size += size_fn(row)
        if buffered_size >= _ELEMENTS_PER_SLICE:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
