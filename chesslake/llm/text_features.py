"""Hashed text features: words, stems, word shapes and repetition rates."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex

from chesslake.llm.batches import get_offsets, get_parent_indices
from chesslake.llm.segments import SegmentMapper

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS

# Features 0 and 1 measure repetition. Shapes hash below this offset, and words at or above it.
_WORD_FEATURE_OFFSET = 1 << 14
_STEM_LENGTH = 4
_SHAPE_SYMBOLS = {
    r"\p{Lu}\p{Lu}+": "AA",
    r"\p{Lu}": "A",
    r"[^\P{L}A]+": "a",
    r"\p{N}+": "0",
}
# A relative frequency of 1 carries the same weight as this many binary word features.
_SHARE_SCALE = 8.0
# Added to the word count to smooth relative frequencies, which are noisy for short texts.
_PRIOR_WORDS = 10


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    return (data <= ord(" ")) & (np.roll(data, 1) > ord(" "))


def _count_distinct_pairs(
    row_indices: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct (row index, value) pairs and their counts."""
    keys, counts = np.unique(row_indices << value_bits | values, return_counts=True)
    return keys >> value_bits, keys & (1 << value_bits) - 1, counts


class Featuriser:
    """Maps texts to sparse feature vectors. A text with no words has no features.

    Word features are binary, so that a rare but informative word is not diluted in a long text.
    Word shapes such as ``Aa,`` or ``AA!!`` and repetitions are weighted by relative frequency.
    """

    def __init__(self) -> None:
        self._shape_rules = [
            (regex.compile(pattern), symbol)
            for pattern, symbol in _SHAPE_SYMBOLS.items()
        ]
        self._non_letters = regex.compile(r"\P{L}+")
        self._describe = SegmentMapper(_word_boundary_mask, self._word_stem_and_shape)

    def _word_stem_and_shape(self, segment: str) -> Iterator[int]:
        if shape := segment.strip():
            for pattern, symbol in self._shape_rules:
                shape = pattern.sub(symbol, shape)
            shape += "\n" * ("\n" in segment)
            word = self._non_letters.sub("", segment).lower() or segment.strip()
            for term in (word, word[:_STEM_LENGTH] + "-" * (len(word) > _STEM_LENGTH)):
                yield _WORD_FEATURE_OFFSET + zlib.crc32(term.encode()) % (
                    NUM_FEATURES - _WORD_FEATURE_OFFSET
                )
            yield 2 + zlib.crc32(shape.encode()) % (_WORD_FEATURE_OFFSET - 2)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the vectors in coordinate (COO) format: row indices, features and values."""
        hashes = self._describe(texts)
        words, stems, shapes = (
            hashes.flatten().to_numpy().astype(np.int64).reshape(-1, 3).T
        )
        offsets = get_offsets(hashes) // 3
        row_indices = get_parent_indices(offsets)
        word_counts = np.diff(offsets)

        word_rows, word_features, _ = _count_distinct_pairs(
            row_indices, np.stack([words, stems]), FEATURE_BITS
        )
        is_valid_bigram = row_indices[1:] == row_indices[:-1]
        repeated_word_rows = row_indices[1:][
            is_valid_bigram & (words[1:] == words[:-1])
        ]
        # Word trigrams rarely repeat by chance. A 40-bit hash is enough to identify them.
        trigrams = (
            words[:-2] * 0x9E3779B1 ^ words[1:-1] << FEATURE_BITS ^ words[2:]
        ) % (1 << 40)
        is_valid_trigram = row_indices[2:] == row_indices[:-2]
        trigram_rows, _, trigram_counts = _count_distinct_pairs(
            row_indices[2:][is_valid_trigram], trigrams[is_valid_trigram], 40
        )
        repeated_trigram_rows = np.repeat(trigram_rows, trigram_counts - 1)

        repetition_features = np.repeat(
            [0, 1], [len(repeated_word_rows), len(repeated_trigram_rows)]
        )
        frequency_rows, frequency_features, counts = _count_distinct_pairs(
            np.concatenate([row_indices, repeated_word_rows, repeated_trigram_rows]),
            np.append(shapes, repetition_features),
            FEATURE_BITS,
        )
        frequencies = counts / (word_counts[frequency_rows] + _PRIOR_WORDS)
        return (
            np.append(word_rows, frequency_rows),
            np.append(word_features, frequency_features),
            np.append(np.ones(len(word_features)), _SHARE_SCALE * frequencies),
        )
