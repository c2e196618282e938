"""Exact token counts for every prefix of a text, and column expressions built on them.

Truncating a text after its n-th token is not the same as finding the longest prefix of n tokens,
because the end of a prefix is tokenised differently in isolation. One dynamic programming pass
stores each prefix's count as if it were encoded alone. The other functions query that array.
"""

import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chesslake.functions.text import ColumnOrName, as_column
from chesslake.llm.batches import map_slices, get_offsets
from chesslake.llm.lattice import Lattice
from chesslake.llm.pieces import Normaliser
from chesslake.llm.segments import SegmentMapper
from chesslake.llm.tables import null_to_empty
from chesslake.llm.tokenizer_files import read_tokenizer


class PrefixTokenCounter:
    """Maps a text of n characters to the token counts of its n + 1 prefixes."""

    def __init__(self, model_file: bytes) -> None:
        self._lattice = Lattice(model_file)
        self._normalise = Normaliser(model_file)
        self._changes = SegmentMapper(
            self._lattice.sure_boundaries, self._changes_within
        )

    def _changes_within(self, segment: str) -> Iterator[int]:
        """Return each character's token count delta, which can be negative when pieces merge."""
        counts = [0, *self._lattice.prefix_counts(segment)]
        return map(operator.sub, counts[1:], counts)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        deltas = self._changes(self._normalise(texts))
        values = deltas.flatten().to_numpy()
        delta_offsets = get_offsets(deltas)
        dummy_prefix_length = len(self._normalise.prefix)
        offsets = np.append(
            0,
            np.cumsum(np.maximum(np.diff(delta_offsets) - dummy_prefix_length, 0) + 1),
        )
        counts = np.zeros(offsets[-1], np.int32)
        for delta_start, delta_end, start, end in zip(
            delta_offsets, delta_offsets[1:], offsets, offsets[1:]
        ):
            counts[start + 1 : end] = values[delta_start:delta_end].cumsum(
                dtype=np.int32
            )[dummy_prefix_length:]
        return pa.ListArray.from_arrays(offsets, counts)


def with_prefix_counts(
    docs: DataFrame,
    model_path: str,
    text: ColumnOrName = "text",
    name: str = "prefix_tokens",
) -> DataFrame:
    """Add array column ``name``, whose element i is the token count of the first i characters.

    Counts come from a SentencePiece model and exclude BOS and EOS. Rows are counted independently,
    without truncation; null or empty text yields ``[0]``. Raises ``ValueError`` if the model's
    normaliser rewrites text, because its pieces would not align with the original characters.
    """
    model = read_tokenizer(model_path)
    if not Normaliser(model).keeps_text:
        raise ValueError(f"{model_path} rewrites text before it encodes it")
    counts = map_slices(
        docs.sparkSession, null_to_empty(text), "array<int>", PrefixTokenCounter, model
    )
    return docs.withColumn(name, counts)


def total_tokens(counts: ColumnOrName = "prefix_tokens") -> Column:
    """Return the token count of the full text."""
    return F.element_at(counts, -1).cast("long")


def prefix_token_count(
    num_chars: Column | int, counts: ColumnOrName = "prefix_tokens"
) -> Column:
    """Return the token count of the first ``num_chars`` characters, or the full text if shorter."""
    index = F.least(F.greatest(F.lit(num_chars), F.lit(0)), F.size(counts) - 1)
    return as_column(counts)[index.cast("int")].cast("long")


def max_prefix_length(
    budget: Column | int, counts: ColumnOrName = "prefix_tokens"
) -> Column:
    """Return the length of the longest prefix that has at most ``budget`` tokens.

    Counts are not monotonic: a longer prefix can have fewer tokens. The result is the last position
    within the budget, which may come after the first position that exceeds it.
    """
    last_valid_index = F.array_max(
        F.transform(counts, lambda count, index: F.when(count <= budget, index))
    )
    is_within_budget = total_tokens(counts) <= budget
    return F.when(is_within_budget, F.size(counts) - 1).otherwise(
        F.coalesce(last_valid_index, F.lit(0))
    )


def truncate_to_token_budget(
    budget: Column | int,
    text: ColumnOrName = "text",
    counts: ColumnOrName = "prefix_tokens",
) -> Column:
    """Truncate the text to its longest prefix that has at most ``budget`` tokens."""
    return F.left(null_to_empty(text), max_prefix_length(budget, counts))
