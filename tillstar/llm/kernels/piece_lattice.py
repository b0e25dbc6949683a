"""Batch subword segmentation using a suffix array.

The words are concatenated and their suffixes sorted. Two binary searches per vocabulary piece give the range of
suffixes with that prefix, and hence all its occurrences. These form the edges of a lattice over each word's byte
positions. Edges are sorted by end offset and relaxed in that order, vectorized across all words.

A unigram model selects the highest-scoring path (Viterbi). A BPE model has no path score. Instead, a path is the BPE
encoding if and only if every adjacent pair of pieces, encoded in isolation, yields the same pair. Exactly one edge
into each position is therefore compatible with the preceding piece, and relaxation selects that edge.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tillstar.llm.kernels.ragged import (
    RaggedArray,
    bounded_slices,
    byte_windows,
    concat_ranges,
    run_start_mask,
    stable_argsort,
)
from tillstar.llm.kernels.suffix_sort import sort_by_prefix
from tillstar.llm.kernels.words import GOLDEN_GAMMA

# Neither byte occurs in UTF-8.
_SEPARATOR, _ABOVE_ALL = 0xFE, b"\xff"
_INDEXED_BYTES = 384 << 10
_UNKNOWN_PENALTY = 10
_PAIR_CACHE_BITS = 21


class Segmentation(NamedTuple):
    """Piece IDs per word. Each out-of-vocabulary ID corresponds to the next unknown character in `spellings`."""

    pieces: RaggedArray
    spellings: RaggedArray


class MergeOrder:
    """Checks whether two pieces can be adjacent in a BPE encoding."""

    def __init__(self, pieces: Sequence[str], scores: np.ndarray):
        piece_ids = {piece: index for index, piece in enumerate(pieces)}
        self._base = len(pieces) + 1
        merge_scores = {
            piece_ids[piece[:split]] * self._base
            + piece_ids[piece[split:]]: scores[index]
            for piece, index in piece_ids.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_ids and piece[split:] in piece_ids
        }
        self._splits = pd.Index(np.fromiter(merge_scores, np.int64))
        self._split_scores = np.array([*merge_scores.values(), -np.inf], np.float32)

        histories = [
            self._history(
                [piece_ids[ch] for ch in piece], pieces, piece_ids, merge_scores
            )
            for piece in pieces
        ]
        self.reachable = np.array(
            [steps[-1][1] == index for index, steps in enumerate(histories)], bool
        )
        histories.append([(-np.inf, len(pieces), len(pieces))])
        self._first_step = np.cumsum([0, *map(len, histories)])
        next_scores, first_ids, last_ids = zip(
            *(step for steps in histories for step in steps)
        )
        self._next_score = np.float32(next_scores)
        self._first = np.int64(first_ids)
        self._last = np.int64(last_ids)
        self._remembered = None

    def _history(
        self,
        symbols: list[int],
        pieces: Sequence[str],
        piece_ids: dict[str, int],
        merge_scores: dict[int, float],
    ) -> list[tuple[float, int, int]]:
        """Run BPE on a piece's characters and return (next merge score, first symbol, last symbol) for each step."""
        steps = []
        while True:
            scores = [
                merge_scores.get(left * self._base + right, -np.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            steps.append((max(scores, default=-np.inf), symbols[0], symbols[-1]))
            if steps[-1][0] == -np.inf:
                return steps
            index = scores.index(steps[-1][0])
            symbols[index : index + 2] = [
                piece_ids[pieces[symbols[index]] + pieces[symbols[index + 1]]]
            ]

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that BPE leaves unmerged.

        Results are cached in a fixed-size table. Each entry holds the pair key, with the result in the lowest bit.
        """
        if self._remembered is None:
            self._remembered = np.full(1 << _PAIR_CACHE_BITS, -1)
        pair_keys = left.astype(np.int64) * self._base + right
        slots = (
            pair_keys.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - _PAIR_CACHE_BITS)
        ).view(np.int64)
        entries = self._remembered[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            unique_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            new_entries = unique_keys << 1 | self._replay(
                *np.divmod(unique_keys, self._base)
            )
            self._remembered[slots[misses]] = entries[misses] = new_entries[inverse]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both histories in merge order, leftmost first on ties. False where a cross-boundary merge occurs."""
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        left = self._first_step[left]
        right = self._first_step[right]
        while len(active):
            cross_score = self._split_scores[
                self._splits.get_indexer(
                    self._last[left] * self._base + self._first[right]
                )
            ]
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            is_merged = (cross_score > left_score) & (cross_score >= right_score)
            is_compatible[active[is_merged]] = False
            pending = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            left = (left + (left_score >= right_score))[pending]
            right = (right + (left_score < right_score))[pending]
            active = active[pending]
        return is_compatible


class Lattice:
    """Segments words into vocabulary pieces. `extra_chars` can take part in merges but are unknown on their own."""

    def __init__(
        self,
        pieces: Sequence[str],
        extra_chars: Sequence[str],
        scores: np.ndarray,
        by_merges: bool,
    ):
        self._listed, pieces = len(pieces), [*pieces, *extra_chars]
        self._unknown = len(pieces)
        self._merges = MergeOrder(pieces, scores) if by_merges else None
        self._scores = np.append(
            scores, scores.min(initial=0) - _UNKNOWN_PENALTY
        ).astype(np.float32)
        self._sought = (
            np.flatnonzero(self._merges.reachable)
            if by_merges
            else np.arange(len(pieces))
        )
        encoded = [pieces[index].encode() for index in self._sought]
        self._sizes = np.array([len(piece) for piece in encoded], np.int32)
        self._is_char = np.array(
            [len(pieces[index]) == 1 for index in self._sought], bool
        )
        self._depth = -(-int(self._sizes.max(initial=1)) // 8) * 8
        # Suffixes that start with a piece sort between the piece itself and the piece padded with 0xFF bytes.
        self._bounds = np.array(
            [
                *encoded,
                *(piece.ljust(self._depth + 8, _ABOVE_ALL) for piece in encoded),
            ],
            "S",
        )

    def cut(self, words: pa.Array) -> Segmentation:
        """Segment each word into pieces, returned as vocabulary indices."""
        sizes = RaggedArray.of_bytes(words).lengths
        results = [
            self._cut(RaggedArray.of_bytes(words[chunk]))
            for chunk in bounded_slices(sizes + 1, _INDEXED_BYTES)
        ]
        return Segmentation(*map(RaggedArray.concatenate, zip(*results)))

    def _cut(self, words: RaggedArray) -> Segmentation:
        text = RaggedArray.of_lengths(
            np.insert(words.values, words.offsets[1:], _SEPARATOR), words.lengths + 1
        )
        depth = (
            np.arange(len(text.values)) - np.repeat(text.offsets[:-1], text.lengths)
        ).astype(np.int32)
        starts, ends, pieces = self._edges(text.values)
        order = stable_argsort(depth[ends])
        previous, last_piece = self._relax(
            starts[order], ends[order], pieces[order], depth
        )

        on_path = np.zeros(len(depth), bool)
        cursors = text.offsets[1:] - 1
        while len(cursors := cursors[depth[cursors] > 0]):
            on_path[cursors] = True
            cursors = previous[cursors]
        ends = np.flatnonzero(on_path)
        unk_ends = ends[last_piece[ends] >= self._listed]
        piece_ids = RaggedArray(
            np.minimum(last_piece[ends], self._listed),
            np.searchsorted(ends, text.offsets),
        )
        return Segmentation(
            piece_ids,
            text.slices(
                previous[unk_ends].astype(np.int64), unk_ends - previous[unk_ends]
            ),
        )

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and piece ID of each match, plus an unknown edge per out-of-vocabulary character."""
        boundaries = np.flatnonzero(text & 0xC0 != 0x80)
        is_char = text[boundaries[:-1]] != _SEPARATOR
        char_starts = boundaries[:-1][is_char]
        char_ends = boundaries[1:][is_char]
        u64_windows = byte_windows(text, ">u8", self._depth)
        suffixes = sort_by_prefix(
            u64_windows, char_starts, self._depth
        ).positions.astype(np.int32)

        lower, upper = self._search(text, u64_windows, suffixes).reshape(2, -1)
        matches = np.repeat(np.arange(len(lower), dtype=np.int32), upper - lower)
        starts = suffixes[concat_ranges(lower, upper - lower)]
        is_unknown = np.ones(len(text), bool)
        is_unknown[starts[self._is_char[matches]]] = False
        unk_mask = is_unknown[char_starts]
        return (
            np.concatenate([starts, char_starts[unk_mask]], dtype=np.int32),
            np.concatenate(
                [starts + self._sizes[matches], char_ends[unk_mask]], dtype=np.int32
            ),
            np.concatenate(
                [
                    self._sought[matches],
                    np.full(np.count_nonzero(unk_mask), self._unknown),
                ],
                dtype=np.int32,
            ),
        )

    def _search(
        self, text: np.ndarray, u64_windows: np.ndarray, suffixes: np.ndarray
    ) -> np.ndarray:
        """Count the suffixes below each bound. Narrow the range by 8-byte prefix, then binary search within it."""
        prefixes = u64_windows[suffixes].astype(np.uint64)
        windows = byte_windows(text, f"S{self._depth}")
        bound_prefixes = self._bounds.astype("S8").view(">u8").astype(np.uint64)
        low = np.searchsorted(prefixes, bound_prefixes)
        high = np.searchsorted(prefixes, bound_prefixes, "right")
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = windows[suffixes[middle]] < self._bounds[active]
            low[active[is_below]], high[active[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
        return low

    def _relax(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
        depth: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return backpointers: the start and piece ID of the last edge on the selected path to each position."""
        previous = np.full(len(depth), len(depth), np.int32)
        last_piece = np.full(len(depth), self._unknown, np.int32)
        best_scores = np.where(depth == 0, 0, -np.inf).astype(np.float32)
        level_offsets = np.append(
            np.flatnonzero(run_start_mask(depth[ends])), len(ends)
        )
        for level in map(slice, level_offsets, level_offsets[1:]):
            start = starts[level]
            end = ends[level]
            piece = pieces[level]
            if self._merges:
                selected = self._merges.stay_apart(last_piece[start], piece)
            else:
                scores = best_scores[start] + self._scores[piece]
                np.maximum.at(best_scores, end, scores)
                np.minimum.at(
                    previous,
                    end,
                    np.where(scores == best_scores[end], start, len(depth)),
                )
                selected = start == previous[end]
            previous[end[selected]], last_piece[end[selected]] = (
                start[selected],
                piece[selected],
            )
        return previous, last_piece
