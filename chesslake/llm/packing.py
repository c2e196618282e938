"""Pack tokenised documents into training sequences without unnecessary splits.

Only the length histogram is collected to the driver, and only the packing plan is broadcast back.
Neither grows with the corpus. Token ids are stored in the binary format that a data loader reads:
little-endian 32-bit integers.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chesslake.llm.packing_plan import Pattern, plan_sequences
from chesslake.llm.tables import materialize_to_storage
from chesslake.operators.running import with_row_numbers

BYTES_PER_TOKEN_ID = 4

_SLOT_FIELDS = (
    "length",
    "first_rank",
    "last_rank",
    "first_sequence",
    "first_offset",
    "times",
)


def split_into_pieces(
    docs: DataFrame,
    capacity: int,
    end_id: int | None = None,
    id_column: str = "doc_id",
    tokens_column: str = "ids",
) -> DataFrame:
    """Split only the documents that exceed ``capacity``, so that all pieces but the first are full.

    Returns ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``ids``. ``end_id`` is
    appended to each document; without it, null or empty token ids produce no piece. Each row is
    split independently, including duplicate rows and rows with a null id.
    """
    tokens = F.coalesce(tokens_column, F.lit(b""))
    if end_id is not None:
        tokens = F.concat(tokens, F.lit(end_id.to_bytes(BYTES_PER_TOKEN_ID, "little")))
    docs = docs.select(F.col(id_column).alias("doc_id"), tokens.alias("ids"))

    num_tokens = (F.length("ids") / BYTES_PER_TOKEN_ID).cast("int")
    end_offsets = F.when(
        num_tokens > 0,
        F.sequence((num_tokens - 1) % capacity + 1, num_tokens, F.lit(capacity)),
    )
    length = F.least("end", F.lit(capacity))
    start = F.col("end") - length
    return docs.select(
        "doc_id", "ids", F.posexplode(end_offsets).alias("piece", "end")
    ).select(
        "doc_id",
        "piece",
        start.cast("long").alias("start"),
        length.cast("long").alias("length"),
        F.substring(
            "ids", BYTES_PER_TOKEN_ID * start + 1, BYTES_PER_TOKEN_ID * length
        ).alias("ids"),
    )


def _iter_slot_runs(plan: Mapping[Pattern, int]) -> Iterator[tuple[int, ...]]:
    """Assign the pieces of each length, by one-based rank, to the patterns with that length."""
    assigned, sequence_id = Counter(), 0
    for pattern, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, multiplicity in Counter(pattern).items():
            yield length, assigned[length] + 1, assigned[
                length
            ] + multiplicity * count, sequence_id, offset, multiplicity
            assigned[length] += multiplicity * count
            offset += multiplicity * length
        sequence_id += count


def pack_sequences(
    pieces: DataFrame, capacity: int, order_by: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, using as few sequences as possible.

    Sequence ids and offsets both start at 0 and leave no gaps. Pieces of equal ``length`` are
    assigned slots in ``order_by`` order, and duplicate rows each get their own slot. Rows with a
    null or non-positive length are dropped; a length above ``capacity`` raises an error. Other
    columns are preserved, but existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    pieces = materialize_to_storage(
        pieces.drop("sequence_id", "offset").filter("length > 0")
    )
    histogram = pieces.groupBy(F.least("length", F.lit(capacity + 1))).count()
    plan = plan_sequences(dict(histogram.collect()), capacity)
    slots = pa.Table.from_pylist(
        [dict(zip(_SLOT_FIELDS, run)) for run in _iter_slot_runs(plan)],
        pa.schema(dict.fromkeys(_SLOT_FIELDS, pa.int64())),
    )

    wrapped = pieces.select("length", F.struct("*").alias("row"))
    ranked = with_row_numbers(
        wrapped, ["length"], [F.col("row")[name] for name in order_by], "rank"
    )
    return (
        ranked.join(F.broadcast(pieces.sparkSession.createDataFrame(slots)), "length")
        .filter("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV times AS sequence_id",
            "first_offset + (rank - first_rank) % times * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "binary(array_join(CAST(parts.ids AS array<string>), '')) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )
