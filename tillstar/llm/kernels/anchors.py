"""Compute a key for each sliding window of a text. Identical windows share a key, and adjacent ones usually do.

The *anchor* of a window is its minimizer (Roberts et al., 2004): the smallest hash among its shorter substrings.
"""

from typing import NamedTuple

import numpy as np

from tillstar.llm.kernels.ragged import (
    RaggedArray,
    byte_windows,
    concat_ranges,
    run_start_mask,
)
from tillstar.llm.kernels.words import GOLDEN_GAMMA

# Windows are hashed in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
# A periodic text has the same anchor throughout. Splitting its run bounds the row size and yields identical segments.
_MAX_RUN_LENGTH = 1024


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor, each with a text index, start offset and window count."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(texts: RaggedArray, length: int, anchor_length: int) -> AnchorRuns:
    """Assign each window of `length` bytes to one run. `recurs` flags runs whose anchor occurs at several positions."""
    changes, anchors, positions = _find_anchor_changes(
        texts.values, length, anchor_length
    )
    eligible_texts = np.flatnonzero(texts.lengths >= length)
    text_starts = texts.offsets[eligible_texts]
    stops = texts.offsets[eligible_texts + 1] - length + 1

    first_change = np.searchsorted(changes, text_starts, "right") - 1
    change_counts = np.searchsorted(changes, stops) - first_change
    change_idx = concat_ranges(first_change, change_counts)
    text_idx = np.repeat(np.arange(len(text_starts)), change_counts)
    run_starts = np.flatnonzero(run_start_mask(text_idx, anchors[change_idx]))
    first = change_idx[run_starts]
    last = change_idx[np.append(run_starts, len(change_idx))[1:] - 1]
    text_idx = text_idx[run_starts]
    starts = np.maximum(changes[first], text_starts[text_idx])
    window_counts = (
        np.minimum(np.append(changes, len(texts.values))[last + 1], stops[text_idx])
        - starts
    )

    n_segments = -(-window_counts // _MAX_RUN_LENGTH)
    run_idx = np.repeat(np.arange(len(run_starts)), n_segments)
    offsets = concat_ranges(np.zeros_like(n_segments), n_segments) * _MAX_RUN_LENGTH
    return AnchorRuns(
        text=eligible_texts[text_idx[run_idx]],
        start=(starts - text_starts[text_idx])[run_idx] + offsets,
        windows=np.minimum(window_counts[run_idx] - offsets, _MAX_RUN_LENGTH),
        anchor=anchors[first[run_idx]],
        recurs=(positions[first] != positions[last])[run_idx],
    )


def _find_anchor_changes(
    data: np.ndarray, length: int, anchor_length: int
) -> np.ndarray:
    """Return three rows: the window offsets where the anchor changes, the anchor hashes and the anchor positions."""
    # Replace the low bits of each hash with its position, so one minimum finds both and ties go to the leftmost.
    position_mask = np.uint64((1 << (_CHUNK_SIZE + length).bit_length()) - 1)
    indices = np.arange(_CHUNK_SIZE + length, dtype=np.uint64)
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(data) - length + 1, _CHUNK_SIZE):
        hashes = _hash_substrings(
            data[start : start + _CHUNK_SIZE + length - 1], anchor_length
        )
        minimizers = hashes & ~position_mask | indices[: len(hashes)]
        for step in _doubling_steps(1, length - anchor_length + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        changes = np.flatnonzero(run_start_mask(minimizers))
        positions = (minimizers[changes] & position_mask).view(np.int64)
        results.append(
            np.stack(
                [changes + start, hashes[positions].view(np.int64), positions + start]
            )
        )
    return np.concatenate(results, axis=1)


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    initial_width = min(length, 8)
    hashes = byte_windows(data, "<u8")[: len(data) - initial_width + 1] & np.uint64(
        (1 << 8 * initial_width) - 1
    )
    hashes *= GOLDEN_GAMMA
    for step in _doubling_steps(initial_width, length):
        hashes ^= hashes >> np.uint64(29)
        hashes = hashes[:-step] * GOLDEN_GAMMA + hashes[step:]
        hashes *= GOLDEN_GAMMA
    return hashes


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the shift offsets that grow windows from `width` to `target_width` by repeated doubling."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps
