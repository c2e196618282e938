"""Streaming Viterbi tokenization for SentencePiece models.

For a unigram model, the best path has the highest total score. BPE scores are merge priorities, so
their sum is meaningless. However, the BPE encoding is the unique path on which every pair of
adjacent pieces would be encoded the same way in isolation (Berglund and van der Merwe, 2023), so
the same search finds it when restricted to those transitions.
"""

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from sentencepiece import sentencepiece_model_pb2

from chesslake.llm.segments import encode_byte_bigrams

SPACE_MARK = "▁"
# Penalty for an unknown character, relative to the lowest piece score of a unigram model.
_UNKNOWN_PENALTY = 10.0
_NEIGHBOUR_CACHE_SIZE = 50_000
_STATE_CACHE_SIZE = 200_000
_MAX_WORD_LENGTH = 32


class Path:
    """The best path to a token boundary: its last piece and a backpointer to the previous path."""

    __slots__ = ("before", "end", "ids", "piece", "score", "tokens")

    def __init__(
        self,
        parent: "Path | None",
        piece: str,
        ids: tuple[int, ...],
        score: float = 0.0,
    ) -> None:
        self.before = parent
        self.piece = piece
        self.ids = ids
        self.score = score
        self.end = parent.end + len(piece) if parent else 0
        self.tokens = parent.tokens + len(ids) if parent else 0


def _find_common_ancestor(paths: Iterable[Path]) -> Path:
    """Return the last boundary shared by all paths."""
    ancestor, *other_paths = paths
    for path in other_paths:
        while path is not ancestor:
            if path.end > ancestor.end:
                path = path.before
            else:
                ancestor = ancestor.before
    return ancestor


def _flush_path(path: Path) -> tuple[int, ...]:
    """Return the ids on a path that have not been emitted yet, and clear its backpointer."""
    ids, node = [], path
    while node.before:
        ids += reversed(node.ids)
        node = node.before
    path.before = None
    return tuple(reversed(ids))


class Lattice:
    """Viterbi search over a model's vocabulary, with space marks replaced by plain spaces."""

    def __init__(self, model_file: bytes) -> None:
        self.model = model = sentencepiece_model_pb2.ModelProto.FromString(model_file)
        piece_types = model.SentencePiece
        spec = model.trainer_spec
        if (
            spec.model_type not in (spec.UNIGRAM, spec.BPE)
            or spec.treat_whitespace_as_suffix
            or any(
                entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
                for entry in model.pieces
            )
        ):
            raise ValueError(
                "only unigram and BPE models without custom symbols are supported"
            )

        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        for piece_id, entry in enumerate(model.pieces):
            if entry.type == piece_types.NORMAL:
                piece = entry.piece.replace(SPACE_MARK, " ")
                self._ids[piece], self._scores[piece] = (piece_id,), entry.score
            elif entry.type == piece_types.BYTE:
                self._byte_ids[int(entry.piece[1:-1], 16)] = piece_id
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._unfinished = {
            piece[:end] for piece in self._ids for end in range(1, len(piece))
        }
        self._choose = (
            self._unmerged_step if spec.model_type == spec.BPE else self._best_step
        )
        self._merges = lru_cache(None)(self._merges)
        self._stay_apart = lru_cache(_NEIGHBOUR_CACHE_SIZE)(self._stay_apart)
        self._advance = lru_cache(_STATE_CACHE_SIZE)(self._advance)
        self._uncrossed = self._uncrossed_byte_pairs()

    def _uncrossed_byte_pairs(self) -> np.ndarray:
        is_boundary = np.zeros((256, 256), bool)
        if self._byte_ids:
            is_boundary[:, :0x80] = is_boundary[:, 0xC0:] = True
        else:
            # Consecutive unknown characters form one token, so only a known one can start a segment.
            is_boundary[:, [byte for byte in range(0x80) if chr(byte) in self._ids]] = (
                True
            )
        for piece in map(str.encode, self._ids):
            for pair in zip(piece, piece[1:]):
                is_boundary[pair] = False
        return is_boundary

    def sure_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of UTF-8 bytes that always start a token, as no piece spans the boundary."""
        return self._uncrossed.take(encode_byte_bigrams(data))

    def _ids_of(self, piece: str, parent: Path) -> tuple[int, ...]:
        if piece in self._ids:
            return self._ids[piece]
        if self._byte_ids:
            return tuple(self._byte_ids[byte] for byte in piece.encode())
        follows_unknown = parent.piece and parent.piece not in self._ids
        return () if follows_unknown else (self.model.trainer_spec.unk_id,)

    def _best_step(self, edges: list[tuple[str, Path]]) -> Path:
        scores = [
            path.score + self._scores.get(suffix, self._unknown_score)
            for suffix, path in edges
        ]
        piece, parent = edges[scores.index(max(scores))]
        return Path(parent, piece, self._ids_of(piece, parent), max(scores))

    def _unmerged_step(self, edges: list[tuple[str, Path]]) -> Path:
        piece, parent = next(
            edge for edge in edges if self._stay_apart(edge[1].piece, edge[0])
        )
        return Path(parent, piece, self._ids_of(piece, parent))

    def _merges(self, piece: str) -> list[tuple[float, str, str]] | None:
        """Return the BPE merges that build a piece, or None if BPE cannot produce it.

        Each entry holds the merge score and the first and last symbols before that merge. A final
        sentinel entry represents the completed piece.
        """
        symbols, merges = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == -math.inf:
                return None
            merges.append((best_score, symbols[0], symbols[-1]))
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [*merges, (-math.inf, piece, piece)]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE completes both pieces without merging across their boundary."""
        if not (right_merges := self._merges(right)) or not left:
            return bool(right_merges)
        left_merges, i, j = self._merges(left), 0, 0
        while True:
            (left_score, _, last), (right_score, first, _) = (
                left_merges[i],
                right_merges[j],
            )
            boundary_score = self._scores.get(last + first, -math.inf)
            # Ties are broken in favour of the leftmost merge.
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _windows(self, characters: Iterable[str]) -> Iterator[dict[str, Path]]:
        """Yield the active paths after each character, keyed by the text read since each one ended.

        That text must be a prefix of a piece, so the window size is bounded by the length of the
        longest piece. The empty key maps to the best path over all input read so far.
        """
        window = {"": Path(None, "", ())}
        for character in characters:
            extended = [(suffix + character, path) for suffix, path in window.items()]
            edges = [
                edge
                for edge in extended
                if edge[0] in self._ids or edge[0] == character
            ]
            window = {
                suffix: path for suffix, path in extended if suffix in self._unfinished
            }
            window[""] = self._choose(edges)
            yield window

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield each token id of normalised text as soon as all active paths agree on it."""
        window = None
        for window in self._windows(characters):
            if (ancestor := _find_common_ancestor(window.values())).before:
                yield from _flush_path(ancestor)
        if window:
            yield from _flush_path(window[""])

    def _advance(self, pending: str) -> tuple[tuple[int, ...], str, tuple[int, ...]]:
        """Split uncommitted text into the ids to commit, the remaining text and its tentative ids.

        Input before a committed boundary does not affect the search, so ``pending`` is the entire
        search state. States repeat far more often than words, so this transition is cached.
        """
        *_, window = self._windows(pending)
        ancestor = _find_common_ancestor(window.values())
        return _flush_path(ancestor), pending[ancestor.end :], _flush_path(window[""])

    def _is_word(self, text: str) -> bool:
        """Check that text is short and has no unknown characters, whose runs would span states."""
        is_known = self._byte_ids or all(map(self._ids.__contains__, text))
        return bool(is_known) and len(text) <= _MAX_WORD_LENGTH

    def encode(self, text: str) -> Iterable[int]:
        """Return the same ids as :meth:`stream`, using cached transitions for short words."""
        if not self._is_word(text):
            return self.stream(text)
        ids = []
        pending = ""
        pending_ids = ()
        advance = self._advance
        for character in text:
            committed_ids, pending, pending_ids = advance(pending + character)
            ids += committed_ids
        return *ids, *pending_ids

    def prefix_counts(self, text: str) -> Iterator[int]:
        """Yield the token count of every non-empty prefix of normalised text.

        Each count is that of the prefix before the last piece, plus the tokens of that piece.
        """
        if not self._is_word(text):
            for window in self._windows(text):
                window[""].before = None
                yield window[""].tokens
            return
        num_committed = 0
        pending = ""
        advance = self._advance
        for character in text:
            committed_ids, pending, pending_ids = advance(pending + character)
            num_committed += len(committed_ids)
            yield num_committed + len(pending_ids)
