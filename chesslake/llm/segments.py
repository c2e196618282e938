"""Memoise expensive computations so they run once per distinct word rather than per occurrence."""

from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from chesslake.llm.batches import get_flat_bytes, get_offsets

# Together these limits keep each worker's cache below 100 MB.
_SEGMENT_CACHE_SIZE = 300_000
_MAX_CACHED_SEGMENT_BYTES = 40


def encode_byte_bigrams(data: np.ndarray) -> np.ndarray:
    """Return the bigram code ``256 * previous_byte + byte`` for each byte."""
    return np.roll(data, 1).astype(np.uint16) << 8 | data


class SegmentMapper:
    """Splits texts into segments, maps each to integers, and concatenates the results per text.

    ``boundary_fn`` takes the bytes of the texts and returns a boolean mask of segment starts.
    ``map_fn`` must return the same integers for a segment regardless of its position or context.
    """

    def __init__(
        self,
        boundary_fn: Callable[[np.ndarray], np.ndarray],
        map_fn: Callable[[str], Iterable[int]],
    ) -> None:
        self._may_cut = boundary_fn
        self._compute = map_fn
        self._cached = lru_cache(_SEGMENT_CACHE_SIZE)(self._packed)

    def _packed(self, segment: bytes) -> bytes:
        return array("i", self._compute(segment.decode("utf-8", "replace"))).tobytes()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data = get_flat_bytes(texts)
        text_offsets = get_offsets(texts)
        is_boundary = np.append(self._may_cut(data), True)
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(segment_offsets) - 1, buffers
        )

        encoded = segments.dictionary_encode()
        distinct_results = [
            (
                self._cached
                if len(segment) <= _MAX_CACHED_SEGMENT_BYTES
                else self._packed
            )(segment)
            for segment in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        results = pa.array(distinct_results, pa.large_binary()).take(encoded.indices)
        values = get_flat_bytes(results).view(np.int32)
        offsets = (
            get_offsets(results)[np.searchsorted(segment_offsets, text_offsets)]
            // values.itemsize
        )
        return pa.ListArray.from_arrays(offsets, values)
