"""Synthetic test data. All texts are fictitious, and their anomalies are intentional."""

import random
import string

from pyspark.sql import DataFrame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "Same text",
    "same TEXT",
    "Same text",
    "  two  spaces \t\n\r\n and wide   spaces\u0085 \x1c ",
    "it's we'll 'd ''s 1234567 3.14, (a)[b]{c}!!!",
    "<s> a<|endoftext|>b </s> <|endoftext|> <unk> <0x41>",
    "Éé ßİ 漢字かな 😀👩‍👩‍👧 \U000e0100 �\x00",
    "a" * 3001,
    " " * 517 + "x",
]


def words(rng: random.Random, count: int) -> list[str]:
    lengths = (rng.randint(2, 9) for _ in range(count))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    ]


def replace_random_words(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``original`` with ``num_edits`` words replaced at random."""
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        (edited[index],) = words(rng, 1)
    return edited


LONG_TEXT = " ".join(random.Random(1).choices(words(random.Random(2), 3000), k=200_000))


def documents(spark, texts, ids=None) -> DataFrame:
    """Create a three-partition DataFrame with one row per text."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns whose names collide with the operators' internal and output columns."""
    column_names = """ids start length offset rank row node root size count key check line lines gone
        version kept quality bucket digest payload shared prompt vector id score prefix_tokens
        a.b"""
    return df.selectExpr(
        "*", *(f"'clutter' AS `{name}`" for name in column_names.split())
    )
