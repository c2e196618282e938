"""Tests for streaming encoding, decoding and prefix token counts, against SentencePiece."""

import itertools
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from chesslake.llm import pieces, queries, token_counts
from chesslake.llm.lattice import Lattice
from chesslake.llm.tokenizer_files import tokenizer_path
from tests.helpers import read_rows, collect_rows
from tests.llm.invented import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\r.;-=*▁1é漢😀\U000e0100aet",
    "    ",
    "the",
    "ing",
    "tion",
    "<s>",
    "-" * 9,
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
)
MODEL_TYPES = ["bpe", "no bytes, no prefix", "unigram"]
THOROUGH_SETTINGS = settings(max_examples=400, deadline=None)


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def _make_model_variant(path: str, kind: str) -> bytes:
    """Return the serialised model, modified as ``kind`` specifies. Unigram scores are synthetic."""
    model = ModelProto.FromString(Path(path).read_bytes())
    if "unigram" in kind:
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        rng = random.Random(4)
        for piece in model.pieces:
            piece.score = -rng.randint(16, 120) / 8
    if "no bytes" in kind:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    model.normalizer_spec.remove_extra_whitespaces = "trimming" in kind
    model.normalizer_spec.add_dummy_prefix = "no prefix" not in kind
    return model.SerializeToString()


@pytest.mark.parametrize("kind", [*MODEL_TYPES, "unigram, no bytes, trimming"])
def test_encoding_and_decoding_match_sentencepiece(path, kind):
    model = _make_model_variant(path, kind)
    reference = SentencePieceProcessor(model_proto=model)
    encode = pieces.Encoder(model)
    decode = pieces.Decoder(model)
    special_ids = st.sampled_from([0, 1, 2, *reference.piece_to_id(["▁", "▁▁", "▁a"])])

    @THOROUGH_SETTINGS
    @given(
        TEXTS_STRATEGY,
        st.lists(st.lists(special_ids | st.integers(0, 400)), min_size=1),
    )
    def assert_matches_reference(texts, id_lists):
        assert encode(pa.array(texts)).to_pylist() == list(map(reference.encode, texts))
        decoded = decode(pa.array(id_lists, pa.list_(pa.int32())))
        assert decoded.to_pylist() == list(map(reference.decode, id_lists))

    assert_matches_reference()


@pytest.mark.parametrize("kind", MODEL_TYPES)
def test_prefix_counts_match_encoding_each_prefix_separately(path, kind):
    model = _make_model_variant(path, kind)
    reference = SentencePieceProcessor(model_proto=model)
    count_tokens = token_counts.PrefixTokenCounter(model)

    @THOROUGH_SETTINGS
    @given(TEXTS_STRATEGY)
    def assert_matches_reference(texts):
        expected = [
            [len(reference.encode(t[:end])) for end in range(len(t) + 1)] for t in texts
        ]
        assert count_tokens(pa.array(texts)).to_pylist() == expected

    assert_matches_reference()


def test_stream_emits_ids_incrementally_on_unbounded_input(path, library):
    chars_read = itertools.count()
    char_stream = (
        character
        for character, _ in zip(itertools.cycle(" thenationalanthem"), chars_read)
    )
    ids = list(
        itertools.islice(Lattice(Path(path).read_bytes()).stream(char_stream), 1000)
    )
    assert ids == library.encode("thenationalanthem " * 1000)[:1000]
    assert next(chars_read) <= len(library.decode(ids)) + 2 * 16


def test_edge_case_long_and_duplicate_texts_round_trip(spark, path, library):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT[:20_000].replace(" ", "")]
    encoded_df = pieces.encode_pieces(
        with_conflicting_columns(documents(spark, texts, [None] * len(texts))), path
    )
    rows = collect_rows(pieces.decode_pieces(encoded_df, path, name="decoded"))
    assert len(rows) == len(texts)
    for row in rows:
        assert row["ids"] == library.encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "") and row["a.b"] == "clutter"


def test_null_and_out_of_range_ids_decode_as_unknown(spark, path, library):
    ids_df = spark.createDataFrame([(None,), ([None, -1, 32_000],)], "ids array<int>")
    texts = [row.text for row in pieces.decode_pieces(ids_df, path).collect()]
    assert texts == ["", library.decode([0, 0, 0])]


def test_token_counts_and_truncation_use_stored_prefix_counts(spark, path, library):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, LONG_TEXT, "one two three information x"])
    )
    result_df = token_counts.with_prefix_counts(docs_df, path).select(
        "text",
        token_counts.total_tokens(),
        token_counts.prefix_token_count(11),
        token_counts.truncate_to_token_budget(4),
        token_counts.truncate_to_token_budget(0),
    )
    for (
        text,
        total,
        prefix_count,
        truncated_to_four,
        truncated_to_zero,
    ) in result_df.collect():
        text = text or ""
        assert (total, prefix_count) == tuple(
            map(len, library.encode([text, text[:11]]))
        )
        prefixes_in_budget = [
            text[:end] for end in range(100) if len(library.encode(text[:end])) <= 4
        ]
        assert (truncated_to_four, truncated_to_zero) == (prefixes_in_budget[-1], "")


def test_empty_input_and_unsupported_models(spark, path, tmp_path):
    empty_df = documents(spark, [])
    assert pieces.with_round_trip(empty_df, path).collect() == []
    assert token_counts.with_prefix_counts(empty_df, path).collect() == []
    (tmp_path / "trimming.model").write_bytes(_make_model_variant(path, "trimming"))
    with pytest.raises(ValueError, match="rewrites text"):
        token_counts.with_prefix_counts(empty_df, str(tmp_path / "trimming.model"))


def test_sample_data_ids_and_counts_match_sentencepiece(spark, sample_dir, library):
    texts = {
        doc["doc_id"]: doc["text"] or "" for doc in read_rows(sample_dir, "documents")
    }
    expected_ids = dict(zip(texts, library.encode(list(texts.values()))))
    encoded_rows = collect_rows(queries.piece_ids(spark, sample_dir))
    assert {
        row["doc_id"]: row["ids"] for row in encoded_rows if row["decodes_exactly"]
    } == expected_ids
    count_rows = queries.document_tokens(spark, sample_dir).collect()
    assert len(count_rows) == len(texts)
    for doc_id, n_bytes, n_tokens, over_limit, chars_in_budget in count_rows:
        assert (n_bytes, n_tokens) == (
            len(texts[doc_id].encode()),
            len(expected_ids[doc_id]),
        )
        assert over_limit == (n_tokens > 4096) == (chars_in_budget < len(texts[doc_id]))
