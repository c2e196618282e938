"""Tests for tokenisation, splitting and packing, against ``tokenizers`` and known optima."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chesslake.llm import byte_bpe, packing, queries
from chesslake.llm.packing_plan import (
    best_fit_decreasing,
    find_best_patterns,
    plan_sequences,
)
from chesslake.llm.tokenizer_files import tokenizer_path
from tests.helpers import read_rows, collect_rows, values
from tests.llm.invented import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\r.,'<|>1é漢  \u0085\x1c²ª",
    "  ",
    "the",
    "s",
    "ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path("byte_bpe_50k.json")


def _encode_token_bytes(
    tokenizer: Tokenizer, text: str | None, *extra_ids: int
) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *extra_ids], "<u4").tobytes()


def _assert_contiguous(pieces: list[dict], capacity: int) -> int:
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer_json = Path(tokenizer_path(name)).read_text()
    encode = byte_bpe.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=1000, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        assert encode(pa.array(texts)).to_pylist() == [
            _encode_token_bytes(tokenizer, t) for t in texts
        ]

    assert_matches_reference()
    latin_texts = [
        f"a{chr(code)}1{chr(code)} {chr(code)}{chr(code)}." for code in range(0x250)
    ]
    assert encode(pa.array(latin_texts)).to_pylist() == [
        _encode_token_bytes(tokenizer, t) for t in latin_texts
    ]


def test_knapsack_finds_highest_value_pattern_for_each_length():
    prices = np.zeros(11)
    prices[[3, 4, 7]] = 0.3, 0.45, 0.6
    assert find_best_patterns(prices, np.array([3, 4, 7])) == [
        (4, 3, 3),
        (4, 3, 3),
        (7, 3),
    ]


@pytest.mark.parametrize("scale", [1, 10**3, 10**10])
def test_plan_reaches_optimum_missed_by_best_fit(scale):
    histogram = {513: 6 * scale, 258: 6 * scale, 257: 6 * scale, 254: 12 * scale}
    assert best_fit_decreasing({}, histogram, 1024).total() == 11 * scale
    assert plan_sequences(histogram, 1024).total() == pytest.approx(9 * scale, rel=1e-6)


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**9)))
def test_plan_has_one_slot_per_piece_and_is_competitive_with_best_fit(histogram):
    plan = plan_sequences(histogram, 40)
    slots = Counter()
    for pattern, count in plan.items():
        assert 0 < sum(pattern) <= 40 and count > 0
        slots.update(
            {length: repeats * count for length, repeats in Counter(pattern).items()}
        )
    assert slots == Counter(histogram)
    assert plan.total() <= 1.002 * best_fit_decreasing({}, histogram, 40).total() + 2


def test_packing_preserves_tokens_of_edge_case_long_and_duplicate_documents(
    spark, path
):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "no id",
        "twice",
        "twice",
        " a" * 63,
        " a" * 64,
    ]
    doc_ids = [*range(len(EDGE_CASE_TEXTS) + 1), None, 100, 100, 101, 102]
    tokenized_df = byte_bpe.with_token_ids(
        with_conflicting_columns(documents(spark, texts, doc_ids)), path
    )
    packed_df = packing.pack_sequences(
        packing.split_into_pieces(tokenized_df, 64, end_id=2).selectExpr("*", "1 rank"),
        64,
    )
    sequences = dict(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )

    pieces = collect_rows(packed_df)
    chunks_by_doc = defaultdict(dict)
    assert _assert_contiguous(pieces, 64) == len(sequences)
    for piece in pieces:
        assert piece["length"] == 64 or piece["piece"] == 0
        chunk = sequences[piece["sequence_id"]][4 * piece["offset"] :][
            : 4 * piece["length"]
        ]
        chunks_by_doc[piece["doc_id"]][piece["start"]] = chunk
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in zip(doc_ids, texts):
        reassembled = b"".join(
            chunk for _, chunk in sorted(chunks_by_doc[doc_id].items())
        )
        assert reassembled == _encode_token_bytes(tokenizer, text, 2)
    assert [
        sum(piece["doc_id"] == doc_id for piece in pieces) for doc_id in (100, 101, 102)
    ] == [2, 1, 2]


def test_placement_does_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, 0, rng.choice([7, 7, 7, rng.randint(1, 20)])) for doc_id in range(3000)
    ]
    pieces_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    single_partition, multi_partition = (
        sorted(packing.pack_sequences(pieces_df.repartition(n), 20).collect())
        for n in (1, 7)
    )
    assert single_partition == multi_partition


def test_empty_input_and_invalid_lengths(spark, path):
    empty_df = packing.split_into_pieces(
        byte_bpe.with_token_ids(documents(spark, [None, ""]), path), 8
    )
    assert packing.pack_sequences(empty_df, 8).isEmpty()
    pieces_df = spark.sql(
        "FROM VALUES (1, 0, NULL), (2, 0, 0), (3, 0, 9) AS t(doc_id, piece, length)"
    )
    assert values(packing.pack_sequences(pieces_df, 9), "doc_id") == [3]
    with pytest.raises(ValueError, match="capacity"):
        packing.pack_sequences(pieces_df, 8)


def test_sample_data_packs_close_to_lower_bound(spark, sample_dir, path):
    tokenizer = Tokenizer.from_file(path)
    docs = read_rows(sample_dir, "documents")
    token_bytes = {
        doc["doc_id"]: _encode_token_bytes(tokenizer, doc["text"], 2) for doc in docs
    }
    pieces = collect_rows(queries.packed_pieces(spark, sample_dir))
    for piece in pieces:
        expected_bytes = token_bytes[piece["doc_id"]][4 * piece["start"] :][
            : 4 * piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(expected_bytes)
    total_tokens = sum(map(len, token_bytes.values())) // 4
    assert sum(piece["length"] for piece in pieces) == total_tokens
    assert _assert_contiguous(pieces, 1024) <= 1.01 * total_tokens / 1024
