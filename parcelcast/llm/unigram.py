"""Vectorised unigram encoding and decoding of text batches (Kudo, "Subword Regularization", 2018)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelcast.llm.batches import (
    to_byte_buffer,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
)
from parcelcast.llm.double_array import DoubleArrayTrie
from parcelcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SPACE_MARKER = "▁"

# SentencePiece conventions for out-of-vocabulary characters: the penalty below the minimum score, and the decoded text.
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_TEXT = " ⁇ "


@dataclass(frozen=True)
class UnigramModel:
    """A unigram tokenizer backed by a vocabulary with log scores.

    Texts are not normalised, and the trie stores the space marker as a literal space. With byte fallback, every text
    therefore round-trips exactly, even if it contains the marker itself.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    unknown_id: int
    spans_words: bool

    @classmethod
    def of(
        cls,
        pieces: Mapping[int, tuple[str, float]],
        unknown_id: int,
        byte_ids: Sequence[int] = (),
        vocab_size: int = 0,
    ) -> "UnigramModel":
        """Build a model from a mapping of token id to (piece, score) and, optionally, the 256 byte fallback ids.

        Other ids below ``vocab_size`` are control tokens, which are never emitted and decode to an empty string.
        """
        vocab_size = max(vocab_size, 1 + max(unknown_id, *pieces, *byte_ids))
        scores = np.zeros(vocab_size)
        surfaces = [b""] * vocab_size
        for token_id, (piece, score) in pieces.items():
            scores[token_id], surfaces[token_id] = (
                score,
                piece.replace(SPACE_MARKER, " ").encode(),
            )
        for byte, token_id in enumerate(byte_ids):
            surfaces[token_id] = bytes([byte])
        scores[unknown_id], surfaces[unknown_id] = (
            scores.min() - _UNKNOWN_PENALTY,
            _UNKNOWN_TEXT.encode(),
        )
        trie = DoubleArrayTrie.build(
            {surfaces[token_id]: token_id for token_id in pieces}
        )
        spans_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece, _ in pieces.values()
        )
        return cls(
            trie,
            scores,
            pa.array(surfaces),
            np.array(byte_ids, np.int32),
            unknown_id,
            spans_words,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text's highest-scoring segmentation.

        Non-empty texts are prefixed with a space. Each distinct word is segmented only once.
        """
        texts = texts.cast(pa.string()).fill_null("")
        data, text_offsets = to_byte_buffer(
            pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
            )
        )
        if not len(data):
            return to_list_array(np.empty(0, np.int32), np.zeros(len(texts), int))
        is_word_start = np.zeros(len(data) + 1, bool)
        if not self.spans_words:
            is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()

        ids, id_offsets = self._segment(*to_byte_buffer(words.dictionary))
        codes = words.indices.to_numpy()
        tokens_per_word = np.diff(id_offsets)[codes]
        tokens_per_text = np.diff(
            counts_to_offsets(tokens_per_word)[word_offsets.searchsorted(text_offsets)]
        )
        return to_list_array(
            ids[concat_ranges(id_offsets[codes], tokens_per_word)], tokens_per_text
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode token id lists to text. Null or out-of-range ids decode as unknown, and invalid UTF-8 as U+FFFD."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        surfaces = self.surfaces.take(
            np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        )
        joined = pc.binary_join(
            to_list_array(
                surfaces, pc.list_value_length(token_ids).fill_null(0).to_numpy()
            ),
            b"",
        )
        return pa.array(
            [
                raw.removeprefix(b" ").decode(errors="replace")
                for raw in joined.to_pylist()
            ],
            pa.string(),
        )

    def _segment(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment a buffer of concatenated words. Return the token ids and each word's offset into them."""
        starts, ends, ids = self._lattice(data, offsets)
        best_edges = _viterbi_decode(starts, ends, self.scores[ids], len(data))
        id_by_position = np.full(len(data), -1, np.int32)
        id_by_position[starts[best_edges]] = ids[best_edges]
        if len(self.byte_ids):
            unknown_edges = best_edges[ids[best_edges] == self.unknown_id]
            positions = concat_ranges(
                starts[unknown_edges], ends[unknown_edges] - starts[unknown_edges]
            )
            id_by_position[positions] = self.byte_ids[data[positions]]
        return (
            id_by_position[id_by_position >= 0],
            counts_to_offsets(id_by_position >= 0)[offsets],
        )

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return lattice edges as (starts, ends, ids) for all matching pieces and out-of-vocabulary characters."""
        char_starts = np.flatnonzero((data & 0xC0) != 0x80)
        word_ends = np.repeat(offsets[1:], np.diff(offsets))[char_starts]
        starts, ends, ids = map(
            np.concatenate, zip(*self.trie.matches(data, char_starts, word_ends))
        )
        uncovered_end = np.zeros(len(data), np.int64)
        uncovered_end[char_starts] = np.append(char_starts[1:], len(data))
        uncovered_end[starts[ends == uncovered_end[starts]]] = 0
        unknown_starts = np.flatnonzero(uncovered_end)
        unknown_ids = np.full(len(unknown_starts), self.unknown_id, np.int32)
        return (
            np.append(starts, unknown_starts),
            np.append(ends, uncovered_end[unknown_starts]),
            np.append(ids, unknown_ids),
        )


def _viterbi_decode(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, n_bytes: int
) -> np.ndarray:
    """Return the edge indices on the Viterbi path through a lattice. Ties favour the longer final piece.

    The lattice splits into independent segments at positions that no edge crosses. All segments are decoded together.
    """
    max_ends = np.zeros(n_bytes + 1, np.int64)
    np.maximum.at(max_ends, starts + 1, ends)
    positions = np.arange(n_bytes + 1)
    is_boundary = np.maximum.accumulate(max_ends) <= positions
    depths = starts - np.maximum.accumulate(positions * is_boundary)[starts]

    best_scores = np.full(n_bytes + 1, -np.inf)
    backpointers = np.zeros(n_bytes + 1, np.int64)
    order = np.argsort(depths.astype(np.min_scalar_type(depths.max())), kind="stable")
    for lo, hi in pairwise(np.unique(counts_to_offsets(np.bincount(depths)))):
        edges = order[lo:hi]
        candidate_scores = scores[edges] + (best_scores[starts[edges]] if lo else 0.0)
        is_better = candidate_scores > best_scores[ends[edges]]
        improved_ends = ends[edges[is_better]]
        best_scores[improved_ends], backpointers[improved_ends] = (
            candidate_scores[is_better],
            edges[is_better],
        )

    path = []
    frontier = np.flatnonzero(is_boundary)[1:]
    while len(frontier):
        edges = backpointers[frontier]
        path.append(edges)
        frontier = starts[edges[depths[edges] > 0]]
    return np.concatenate(path)
