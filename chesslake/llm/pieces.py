"""SentencePiece encoding and decoding, with token ids that match the reference library."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from chesslake.functions.text import ColumnOrName
from chesslake.llm.batches import get_flat_bytes, map_slices, get_offsets
from chesslake.llm.lattice import SPACE_MARK, Lattice
from chesslake.llm.segments import SegmentMapper
from chesslake.llm.tables import null_to_empty
from chesslake.llm.tokenizer_files import read_tokenizer

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def _decode_utf8_lossy(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", raw.decode(errors="surrogateescape"))


class Normaliser:
    """Applies a model's text normalisation, emitting plain spaces instead of space markers."""

    def __init__(self, model_file: bytes) -> None:
        spec = sentencepiece_model_pb2.ModelProto.FromString(model_file).normalizer_spec
        self.prefix = " " if spec.add_dummy_prefix else ""
        self.keeps_text = not (
            spec.precompiled_charsmap or spec.remove_extra_whitespaces
        )
        self._rules = (
            None if self.keeps_text else SentencePieceProcessor(model_proto=model_file)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        texts = (
            text.decode(errors="replace")
            for text in texts.cast(pa.binary()).to_pylist()
        )
        if self.keeps_text:
            normalised = (text and self.prefix + text for text in texts)
        else:
            normalised = map(self._rules.normalize, texts)
        return pa.array(
            [text.replace(SPACE_MARK, " ") for text in normalised], pa.string()
        )


class Encoder:
    """Encodes texts as lists of token ids, running the lattice search once per distinct word."""

    def __init__(self, model_file: bytes) -> None:
        lattice = Lattice(model_file)
        self._normalise = Normaliser(model_file)
        self._encode = SegmentMapper(lattice.sure_boundaries, lattice.encode)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return self._encode(self._normalise(texts))


class Decoder:
    """Decodes lists of token ids into texts."""

    def __init__(self, model_file: bytes) -> None:
        model = sentencepiece_model_pb2.ModelProto.FromString(model_file)
        piece_types = model.SentencePiece
        spec = model.normalizer_spec
        special_surfaces = {
            piece_types.CONTROL: "",
            piece_types.UNKNOWN: model.trainer_spec.unk_surface,
        }
        self._surfaces = [
            (
                bytes([int(entry.piece[1:-1], 16)])
                if entry.type == piece_types.BYTE
                else special_surfaces.get(
                    entry.type, entry.piece.replace(SPACE_MARK, " ")
                ).encode()
            )
            for entry in model.pieces
        ]
        self._surface_array = pa.array(self._surfaces, pa.large_binary())
        self._is_marked = [entry.piece.startswith(SPACE_MARK) for entry in model.pieces]
        self._unknown_id = model.trainer_spec.unk_id
        self._drops_all_marks = spec.remove_extra_whitespaces
        self._drops_a_mark = spec.add_dummy_prefix or spec.remove_extra_whitespaces

    def _leading_marks(self, ids: np.ndarray) -> int:
        """Return the number of leading spaces to strip from the decoded bytes."""
        num_spaces = 0
        for piece_id in ids if self._drops_a_mark else ():
            if surface := self._surfaces[piece_id]:
                num_spaces += self._is_marked[piece_id]
                if not (
                    self._drops_all_marks
                    and self._is_marked[piece_id]
                    and surface == b" "
                ):
                    break
        return num_spaces

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        surfaces = self._surface_array.take(ids)
        data = get_flat_bytes(surfaces)
        byte_offsets = get_offsets(surfaces)
        row_offsets = get_offsets(id_lists)
        texts = []
        for row_start, row_end in zip(row_offsets, row_offsets[1:]):
            offsets = byte_offsets[row_start : row_end + 1]
            start = offsets[0] + self._leading_marks(ids[row_start:row_end])
            # Split at control tokens: bytes on opposite sides must not combine into one character.
            splits = [
                start,
                *offsets[1:][(offsets[1:] == offsets[:-1]) & (offsets[1:] > start)],
                offsets[-1],
            ]
            texts.append(
                "".join(
                    _decode_utf8_lossy(data[a:b].tobytes())
                    for a, b in zip(splits, splits[1:])
                )
            )
        return pa.array(texts, pa.string())


class _RoundTripCodec:
    def __init__(self, model_file: bytes) -> None:
        self._encode = Encoder(model_file)
        self._decode = Decoder(model_file)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        ids = self._encode(texts)
        return pa.StructArray.from_arrays([ids, self._decode(ids)], ["ids", "decoded"])


def encode_pieces(
    docs: DataFrame, model_path: str, text: ColumnOrName = "text", name: str = "ids"
) -> DataFrame:
    """Add column ``name`` with the token ids of the full text, excluding BOS and EOS.

    Rows are encoded independently, without truncation; null or empty text yields an empty array.
    Strings such as ``<s>`` are treated as plain text. Tied BPE merges are applied left to right,
    and tied unigram paths are resolved in favour of the longer final piece.
    """
    model = read_tokenizer(model_path)
    ids = map_slices(
        docs.sparkSession, null_to_empty(text), "array<int>", Encoder, model
    )
    return docs.withColumn(name, ids)


def decode_pieces(
    df: DataFrame, model_path: str, ids: ColumnOrName = "ids", name: str = "text"
) -> DataFrame:
    """Add column ``name`` with the text decoded from the token ids.

    Null or empty arrays and control tokens decode to the empty string. Null or out-of-vocabulary
    ids are treated as the unknown token, and each invalid UTF-8 byte becomes U+FFFD. A literal
    space marker (U+2581) in the original text decodes to a space.
    """
    id_lists = F.coalesce(ids, F.array().cast("array<int>"))
    text = map_slices(
        df.sparkSession, id_lists, "string", Decoder, read_tokenizer(model_path)
    )
    return df.withColumn(name, text)


def with_round_trip(
    docs: DataFrame,
    model_path: str,
    text: ColumnOrName = "text",
    name: str = "round_trip",
) -> DataFrame:
    """Add struct column ``name`` with the token ``ids`` and the text ``decoded`` from them.

    Encoding and decoding share one Python worker, which uses half the memory of chaining them.
    """
    model = read_tokenizer(model_path)
    schema = "struct<ids: array<int>, decoded: string>"
    result = map_slices(
        docs.sparkSession, null_to_empty(text), schema, _RoundTripCodec, model
    )
    return docs.withColumn(name, result)
