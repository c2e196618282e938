"""Fast tokenization that produces the same token ids as the ``tokenizers`` library."""

import json
import string

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from chesslake.functions.text import ColumnOrName
from chesslake.llm.batches import map_slices, get_offsets
from chesslake.llm.segments import SegmentMapper, encode_byte_bigrams
from chesslake.llm.tables import null_to_empty
from chesslake.llm.tokenizer_files import read_tokenizer

# Pre-tokenization regex that byte-level tokenizers apply before merging.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to themselves in a vocabulary. The rest map to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Up to this code point, all Unicode versions agree on which characters are letters.
_LAST_LATIN_CHAR = "\u024f"


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check that words are encoded independently and that merge order matches token id order."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    merges = (
        rule.split(" ") if isinstance(rule, str) else rule
        for rule in model.get("merges", ())
    )
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(map(model.get, unsupported_options))
        and all(
            token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
        and bool(merged_ids := [model["vocab"]["".join(pair)] for pair in merges])
        and merged_ids == sorted(set(merged_ids))
    )


def _merger(vocabulary: dict[str, int]) -> tiktoken.Encoding:
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = dict(enumerate(non_printable_bytes, 256))
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
    return tiktoken.Encoding(
        "", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


class Encoder:
    """Encodes texts as binary-packed token ids.

    Byte-level BPE runs once per distinct word, using the faster ``tiktoken`` merge loop for Latin
    words. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._encode = SegmentMapper(
            lambda data: np.zeros(len(data), bool), self._text_ids
        )
        config = json.loads(tokenizer_json)
        if not _is_plain_byte_bpe(config):
            return

        self._added = [token["content"] for token in config["added_tokens"]]
        vocabulary = config["model"]["vocab"]
        self._merger = _merger(
            {t: rank for t, rank in vocabulary.items() if t not in self._added}
        )
        self._starts_visible = np.arange(256) > ord(" ")
        self._starts_visible[list(_MULTIBYTE_SPACE_LEAD_BYTES)] = False
        self._parted = np.zeros((256, 256), bool)
        self._parted[0x21:0x7F, ord("\n")] = True
        for letter in string.ascii_letters.encode():
            self._parted[letter, list(string.punctuation.encode())] = True
        for token in map(str.encode, self._added):
            self._parted[list(token[:-1]), list(token[1:])] = False
        self._encode = SegmentMapper(self._word_starts, self._word_ids)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of split points that no added token or split-pattern lookahead crosses."""
        is_leading_space = (data == ord(" ")) & self._starts_visible.take(
            np.roll(data, -1)
        )
        return is_leading_space | self._parted.take(encode_byte_bigrams(data))

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, word: str) -> list[int]:
        is_latin = word.isascii() or max(word) <= _LAST_LATIN_CHAR
        if is_latin and not any(map(word.__contains__, self._added)):
            return self._merger.encode_ordinary(word)
        return self._text_ids(word)

    def __call__(self, texts: pa.Array) -> pa.Array:
        id_lists = self._encode(texts)
        ids = id_lists.flatten().to_numpy().astype("<u4")
        buffers = [
            None,
            pa.py_buffer(get_offsets(id_lists) * ids.itemsize),
            pa.py_buffer(ids),
        ]
        return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


def with_token_ids(
    docs_df: DataFrame,
    tokenizer_file: str,
    text: ColumnOrName = "text",
    output_column: str = "ids",
) -> DataFrame:
    """Set ``output_column`` to the token ids of the full text, without adding special tokens.

    The column is binary, with each id stored as a little-endian 32-bit integer. Null or empty text
    produces no ids. A special token that appears literally in the text is encoded as that token.
    """
    tokenizer_json = read_tokenizer(tokenizer_file).decode()
    ids = map_slices(
        docs_df.sparkSession, null_to_empty(text), "binary", Encoder, tokenizer_json
    )
    return docs_df.withColumn(output_column, ids)
