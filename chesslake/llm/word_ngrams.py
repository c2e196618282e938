"""Vectorized word n-gram hashing, MinHash signatures and Jaccard similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chesslake.llm.banding import Banding
from chesslake.llm.batches import get_offsets, get_parent_indices

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEED = 20_240_301
_COLUMNS_PER_BLOCK = 4096


def _combine_hashes(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix values into running 64-bit hashes. The result is order-dependent."""
    state = (state ^ values) * _HASH_MULTIPLIER
    return state ^ state >> np.uint64(32)


def ngram_sets(texts: pa.Array, n: int) -> pa.ListArray:
    """Return the sorted 64-bit hashes of each text's distinct word n-grams.

    Texts are lowercased and split on whitespace. A text with fewer than ``n`` words, including an
    empty one, yields a single n-gram.
    """
    tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)

    # Zero-pad after each text to fill out short texts and keep n-grams from spanning two texts.
    offsets = get_offsets(tokens)
    padded = np.zeros(len(encoded) + n * (len(texts) + 1), np.uint64)
    padded[np.arange(len(encoded)) + n * get_parent_indices(offsets)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    ngram_hashes = np.zeros(len(padded) - n, np.uint64)
    for shift in range(n):
        ngram_hashes = _combine_hashes(
            ngram_hashes, padded[shift : shift + len(ngram_hashes)]
        )

    sets = []
    for start, word_count in zip(
        offsets[:-1] + n * np.arange(len(texts)), np.diff(offsets)
    ):
        sorted_hashes = np.sort(
            ngram_hashes[start : start + max(word_count - n + 1, 1)].view(np.int64)
        )
        sets.append(
            sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
        )
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, sets)]), np.concatenate(sets)
    )


def compute_signatures(sets: pa.ListArray, banding: Banding) -> pa.StructArray:
    """Compute each set's ``size``, 128-bit ``digest`` and MinHash LSH ``buckets``, one per band."""
    values = sets.flatten().to_numpy()
    offsets = get_offsets(sets)
    digests = [
        xxhash.xxh3_128_digest(values[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]

    # The values are already hashes, so multiplying by an odd number is a sufficient permutation.
    factors = np.random.RandomState(_SEED).randint(
        1 << 32, size=banding.hashes, dtype=np.uint32
    )
    values_32 = values.astype(np.uint32)
    minhashes = np.array(
        [
            np.minimum.reduceat(values_32 * factor, offsets[:-1])
            for factor in factors | 1
        ]
    )
    buckets = np.arange(banding.bands, dtype=np.uint64)[:, None] * _HASH_MULTIPLIER
    for row in minhashes.reshape(banding.rows, banding.bands, -1):
        buckets = _combine_hashes(buckets, row)
    bucket_lists = pa.ListArray.from_arrays(
        np.arange(len(offsets)) * banding.bands, buckets.T.ravel().view(np.int64)
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), pa.array(digests), bucket_lists],
        ["size", "digest", "buckets"],
    )


def jaccard_matrix(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarity between the left and right sets.

    Intersection sizes are the product of two indicator matrices over the values both sides share.
    """
    offsets = get_offsets(left), get_offsets(right)
    values = np.concatenate([left.flatten().to_numpy(), right.flatten().to_numpy()])
    unique_values, codes = np.unique(values, return_inverse=True)
    codes = np.split(codes, [offsets[0][-1]])
    left_counts, right_counts = (
        np.bincount(side_codes, minlength=len(unique_values)) for side_codes in codes
    )
    # In a self-comparison, values that occur in only one set would only affect the diagonal.
    is_shared = (
        left_counts > 1 if left is right else (left_counts > 0) & (right_counts > 0)
    )
    code_to_column = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    coords = [
        (get_parent_indices(side_offsets), code_to_column[side_codes])
        for side_offsets, side_codes in zip(offsets, codes)
    ]

    intersections, shared_count = np.zeros((len(left), len(right))), int(
        is_shared.sum()
    )
    for block_start in range(0, shared_count, _COLUMNS_PER_BLOCK):
        width = min(_COLUMNS_PER_BLOCK, shared_count - block_start)
        indicators = [
            np.zeros((set_count, width), np.float32)
            for set_count in intersections.shape
        ]
        for matrix, (rows, columns) in zip(indicators, coords):
            in_block = (columns >= block_start) & (columns < block_start + width)
            matrix[rows[in_block], columns[in_block] - block_start] = 1
        intersections += indicators[0] @ indicators[1].T
    if left is right:
        np.fill_diagonal(intersections, np.diff(offsets[0]))
    return intersections / (np.add.outer(*map(np.diff, offsets)) - intersections)
