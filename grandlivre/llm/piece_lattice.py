"""A max-plus lattice of the possible SentencePiece segmentations of a text.

A transition's weight depends on the current and previous pieces. For a unigram model, it is the
current piece's score. A BPE encoding is the unique sequence in which every adjacent pair, encoded
in isolation, yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023); all other transitions have a weight of negative infinity. For both model
types, the best path therefore matches the library's encoding, and a search from a given start
state only needs to track the best piece at each position.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece

from grandlivre.llm.tasks import split_bytes, offsets
from grandlivre.llm.words import WordCache

NEG_INF = -np.inf
NO_PIECE = -1
# The model's space symbol. This module uses literal spaces and reuses it for unknown characters.
SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
_WORD_END = re.compile(r"[^ ](?= )")

# (overhang, piece id) of the last piece that starts before a chunk boundary.
type State = tuple[int, int]
BOUNDARY_STATE: State = (0, NO_PIECE)


class PieceLattice:
    """Viterbi segmentation of normalised text. A word includes its leading spaces."""

    def __init__(self, model_proto: bytes) -> None:
        self._processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        )
        checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        self._text = {
            piece: processor.id_to_piece(piece).replace(SPACE_MARKER, " ")
            for piece in range(len(processor))
            if not any(is_special(piece) for is_special in checks)
        }
        self._score = {
            text: processor.get_score(piece) for piece, text in self._text.items()
        }
        self._letters = {text for text in self._score if len(text) == 1}
        self._words_stand_alone = not any(map(_WORD_END.search, self._score))
        self._unknown = processor.unk_id()
        self._is_unigram = _is_unigram(processor)
        self._text[self._unknown] = SPACE_MARKER
        self._score[SPACE_MARKER] = min(self._score.values()) - _UNKNOWN_PENALTY
        self._byte_ids = [
            piece for piece in range(len(processor)) if processor.is_byte(piece)
        ]
        self.longest = max(map(len, self._score))
        self._joinable = _joinable_bytes(self._score)
        if not self._byte_ids:
            # Without byte fallback, consecutive unknown characters collapse into a single piece.
            self._joinable[np.ix_(*[np.arange(256) != ord(" ")] * 2)] = True

        self._pieces = ahocorasick.Automaton()
        for piece, text in self._text.items():
            self._pieces.add_word(text, (piece, len(text), {}))
        self._pieces.make_automaton()
        self._cache = WordCache(lambda words: map(self._path, words), pa.large_binary())

    def normalize(self, text: str | None) -> str:
        """Apply the model's text normalisation, using literal spaces."""
        return self._processor.normalize(text or "").replace(SPACE_MARKER, " ")

    def encode(self, texts: list[str]) -> pa.Array:
        """Encode each text, which must consist of whole words, as a list of piece ids.

        Texts are split at boundaries no piece can span, so each segment is encoded once and cached.
        """
        encoded = [text.encode() for text in texts]
        data = b"".join(encoded)
        text_starts = offsets(np.array([len(text) for text in encoded]))
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[byte_values[:-1], byte_values[1:]]
        is_boundary[text_starts] = True
        bounds = np.flatnonzero(is_boundary)
        paths = self._cache.values(split_bytes(data, bounds).cast(pa.large_string()))
        _, id_offsets, ids = paths.buffers()
        id_offsets = np.frombuffer(id_offsets, np.int64, len(paths) + 1) // 4
        ids = np.frombuffer(ids or b"", np.int32, id_offsets[-1])
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(bounds, text_starts)], ids
        )

    def states(self, text: str, boundary: int) -> list[State]:
        """Return the possible states at a boundary, sorted so adjacent chunks agree on indices."""
        if boundary in (0, len(text)):
            return [BOUNDARY_STATE]
        origin = max(0, boundary - self.longest)
        matches = self._pieces.iter(
            self._marked(text[origin : boundary + self.longest])
        )
        ends = [
            (origin + last + 1 - boundary, piece, size)
            for last, (piece, size, _) in matches
        ]
        return sorted(
            (overhang, piece) for overhang, piece, size in ends if 0 <= overhang < size
        )

    def transfer_matrix(self, text: str, start: int, end: int) -> np.ndarray:
        """Return the best path scores from ``start`` states to ``end`` states, up to a constant."""
        entry_states = self.states(text, start)
        exit_states = self.states(text, end)
        # Skip the interior whole words, which add the same score to every path.
        if inner := self._whole_words(text, start, end):
            text = text[: inner.start] + text[inner.stop :]
            end = end - (inner.stop - inner.start)
        matrix = np.full((len(entry_states), len(exit_states)), NEG_INF)
        for row, (skipped, prev_piece) in enumerate(entry_states):
            scores, best_pieces = self._forward(text[start + skipped :], prev_piece)
            for column, (overhang, piece) in enumerate(exit_states):
                pos = (
                    end
                    + overhang
                    - len(self._text.get(piece, ""))
                    - start
                    - skipped
                    - 1
                )
                if pos >= -1:
                    matrix[row, column] = scores[pos] + self._weight(
                        best_pieces[pos], piece
                    )
        return matrix

    def backtrace(
        self, text: str, start: int, end: int, entry_idx: int, exit_idx: int
    ) -> np.ndarray:
        """Return the ids of the pieces starting in a chunk, given entry and exit state indices."""
        skipped, prev_piece = self.states(text, start)[entry_idx]
        overhang, last_piece = self.states(text, end)[exit_idx]
        if not (inner := self._whole_words(text, start, end)):
            path = self._path(
                text[start + skipped : end + overhang], prev_piece, last_piece
            )
            return np.frombuffer(path, np.int32)
        head = self._path(text[start + skipped : inner.start], prev_piece)
        middle = self.encode([text[inner]]).flatten().to_numpy().tobytes()
        tail = self._path(text[inner.stop : end + overhang], last=last_piece)
        return np.frombuffer(head + middle + tail, np.int32)

    def _whole_words(self, text: str, start: int, end: int) -> slice | None:
        """Return the slice from a chunk's first word end to its last, if no piece spans words."""
        first = _WORD_END.search(text, start, end) if self._words_stand_alone else None
        return first and slice(
            first.end(), len(text[: text.rindex(" ", start, end)].rstrip(" "))
        )

    def _marked(self, text: str) -> str:
        if self._letters.issuperset(text):
            return text
        return "".join(char if char in self._letters else SPACE_MARKER for char in text)

    def _forward(self, text: str, entry_piece: int) -> tuple[list[float], list[int]]:
        """Return the score and last piece of the best path ending at each character.

        Index -1 holds the start state.
        """
        scores = [NEG_INF] * len(text) + [0.0]
        best_pieces = [NO_PIECE] * len(text) + [entry_piece]
        for end, (piece, size, weight_cache) in self._pieces.iter(self._marked(text)):
            prev_piece = best_pieces[end - size]
            try:
                weight = weight_cache[prev_piece]
            except KeyError:
                weight = weight_cache[prev_piece] = self._weight(prev_piece, piece)
            if (score := scores[end - size] + weight) > scores[end]:
                scores[end], best_pieces[end] = score, piece
        return scores, best_pieces

    def _path(
        self, text: str, prev_piece: int = NO_PIECE, last: int = NO_PIECE
    ) -> bytes:
        (_, best_pieces), end, ids = (
            self._forward(text, prev_piece),
            len(text) - 1,
            array("i"),
        )
        piece = best_pieces[end] if last == NO_PIECE else last
        while end >= 0:
            if piece != self._unknown:
                ids.append(piece)
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in text[end].encode()[::-1])
            elif best_pieces[end - 1] != piece:
                ids.append(piece)
            end -= len(self._text[piece])
            piece = best_pieces[end]
        return ids[::-1].tobytes()

    def _weight(self, prev_piece: int, piece: int) -> float:
        if piece == NO_PIECE:
            return 0.0
        if self._is_unigram:
            return self._score[self._text[piece]]
        pair = [
            self._text[piece_id]
            for piece_id in (prev_piece, piece)
            if piece_id != NO_PIECE
        ]
        parts = list("".join(pair))
        while len(parts) > 1:
            scores = [
                self._score.get(left + right, NEG_INF)
                for left, right in pairwise(parts)
            ]
            if max(scores) == NEG_INF:
                break
            merge_idx = scores.index(max(scores))
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        return 0.0 if parts == pair else NEG_INF


def _joinable_bytes(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that can be adjacent within a character or piece."""
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    joinable[*zip(*{pair for piece in pieces for pair in pairwise(piece.encode())})] = (
        True
    )
    return joinable


def _is_unigram(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which no other model type supports."""
    try:
        processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True
