"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

A difference cover is a set of remainders such that any two positions can be shifted into it by a common offset
smaller than the period. The suffixes at those remainders are ranked first. Two suffixes that match for a full period
can then be ordered by a single rank comparison, regardless of the length of their common prefix. The remaining
suffixes are sorted one bucket at a time, so the full suffix array is never held in memory.
"""

from collections.abc import Iterator

import numpy as np

from tillstar.llm.kernels.ragged import byte_windows, stable_argsort

PERIOD = 64
# A minimum-size set whose pairwise differences cover every remainder modulo the period.
DIFFERENCE_COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])

_REMAINDERS = np.arange(PERIOD)
_COVER_SLOT = np.searchsorted(DIFFERENCE_COVER, _REMAINDERS)
_REACHES_COVER = np.isin(
    (_REMAINDERS[:, None] + _REMAINDERS) % PERIOD, DIFFERENCE_COVER
)
# For each pair of remainders, the smallest offset that shifts both into the cover.
_COMMON_COVER_OFFSET = (_REACHES_COVER[:, None] & _REACHES_COVER).argmax(axis=2)


class PartialSuffixOrder:
    """Suffix positions sorted by the keys compared so far. `tied` holds the indices of unresolved ties."""

    def __init__(self, positions: np.ndarray):
        self.positions = positions.copy()
        self.heads = np.arange(len(positions)) == 0
        self.tied = np.arange(len(positions) if len(positions) > 1 else 0)

    def refine(self, keys: np.ndarray) -> None:
        """Sort each run of ties by `keys`, which holds one key per entry in `tied`."""
        is_run_start = self.heads[self.tied]
        key_changes = np.flatnonzero((keys[1:] != keys[:-1]) & ~is_run_start[1:])
        if not len(key_changes):
            return
        run_ids = np.cumsum(is_run_start)
        needs_split = np.zeros(run_ids[-1] + 1, bool)
        needs_split[run_ids[key_changes]] = True
        to_sort = np.flatnonzero(needs_split[run_ids])
        by_key = to_sort[np.argsort(keys[to_sort])]
        by_run_and_key = by_key[stable_argsort(run_ids[by_key])]

        target_indices = self.tied[to_sort]
        keys = keys[by_run_and_key]
        self.positions[target_indices] = self.positions[self.tied[by_run_and_key]]
        self.heads[target_indices[1:]] |= keys[1:] != keys[:-1]
        is_run_start = self.heads[self.tied]
        self.tied = self.tied[~(is_run_start & np.append(is_run_start[1:], True))]


def sort_by_prefix(
    u64_windows: np.ndarray, positions: np.ndarray, depth: int
) -> PartialSuffixOrder:
    """Sort suffixes by at least their first `depth` bytes. `u64_windows` must be big-endian `byte_windows`."""
    order = PartialSuffixOrder(positions)
    for offset in range(0, depth, 8):
        order.refine(
            u64_windows[order.positions[order.tied] + offset].astype(np.uint64)
        )
    return order


class SuffixSorter:
    """Sorts any subset of the suffixes of a byte block."""

    def __init__(self, data: np.ndarray):
        self._size = len(data)
        self._eight_bytes = byte_windows(data, ">u8", PERIOD)
        cover_positions = (
            np.arange(0, self._size + PERIOD, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        # Positions past the end rank lowest, so a suffix sorts before any longer suffix it is a prefix of.
        self._ranks = -cover_positions
        sample = sort_by_prefix(
            self._eight_bytes, cover_positions[cover_positions < self._size], PERIOD
        )
        self._rank_sample(sample)

    def _rank_sample(self, sample: PartialSuffixOrder) -> None:
        """Rank the sample by prefix doubling until no ties remain. Shifting by whole periods stays in the cover."""
        changed = np.arange(len(sample.positions))
        prefix_length = PERIOD
        while len(changed):
            run_starts = np.maximum.accumulate(
                np.where(sample.heads[changed], changed, 0)
            )
            self._ranks[_cover_index(sample.positions[changed])] = run_starts
            changed = sample.tied
            sample.refine(self._rank(sample.positions[changed] + prefix_length))
            prefix_length *= 2

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        return np.where(
            positions < self._size,
            self._ranks.take(_cover_index(positions), mode="clip"),
            -positions,
        )

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes whose first `PERIOD` bytes are equal, returning -1, 0 or 1 per pair."""
        offset = _COMMON_COVER_OFFSET[left % PERIOD, right % PERIOD]
        return np.sign(self._rank(left + offset) - self._rank(right + offset))

    def _precede(self, positions: np.ndarray, pivot: int) -> np.ndarray:
        is_less = np.zeros(len(positions), bool)
        tied = np.arange(len(positions))
        for offset in range(0, PERIOD, 8):
            keys = self._eight_bytes[positions[tied] + offset]
            pivot_key = self._eight_bytes[pivot + offset]
            is_less[tied[keys < pivot_key]] = True
            tied = tied[keys == pivot_key]
        is_less[tied] = (
            self._compare_tied(positions[tied], np.full(len(tied), pivot)) < 0
        )
        return is_less

    def _sorted(self, positions: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sort by the first `PERIOD` bytes, then quicksort all runs of ties at once using the sample ranks."""
        order = sort_by_prefix(self._eight_bytes, positions, PERIOD)
        while len(order.tied):
            tied = order.positions[order.tied]
            run_starts = np.flatnonzero(order.heads[order.tied])
            run_lengths = np.diff(run_starts, append=len(tied))
            order.refine(
                self._compare_tied(
                    tied,
                    np.repeat(
                        tied[run_starts + rng.integers(run_lengths)], run_lengths
                    ),
                )
            )
        return order.positions

    def buckets(self, positions: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the suffix array of `positions` in consecutive buckets of at most `bucket_size` entries."""
        rng = np.random.default_rng(0)
        stack = [positions]
        while stack:
            bucket = stack.pop()
            if len(bucket) > bucket_size:
                pivot_candidates = self._sorted(
                    rng.choice(bucket, min(len(bucket), 63), replace=False), rng
                )
                is_less = self._precede(
                    bucket, pivot_candidates[len(pivot_candidates) // 2]
                )
                stack += [bucket[~is_less], bucket[is_less]]
            elif len(bucket):
                yield self._sorted(bucket, rng)


def _cover_index(cover_positions: np.ndarray) -> np.ndarray:
    return (
        cover_positions // PERIOD * len(DIFFERENCE_COVER)
        + _COVER_SLOT[cover_positions % PERIOD]
    )


def mark_repeated_windows(
    data: np.ndarray, positions: np.ndarray, length: int, bucket_size: int
) -> np.ndarray:
    """Return a mask over `data` marking the `positions` whose `length`-byte window is duplicated among `positions`."""
    windows = byte_windows(data, f"S{length}")
    is_duplicate = np.zeros(len(data), bool)
    previous = positions[:0]
    for bucket in SuffixSorter(data).buckets(positions, bucket_size):
        suffixes = np.concatenate([previous, bucket])
        prefixes = windows[suffixes]
        matches = np.flatnonzero(prefixes[1:] == prefixes[:-1])
        is_duplicate[suffixes[matches]] = is_duplicate[suffixes[matches + 1]] = True
        previous = bucket[-1:]
    return is_duplicate
