"""Variable-length rows stored as flat values plus offsets, matching Arrow's string and list layout."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class RaggedArray:
    """Array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | Sequence[int]
    ) -> Self:
        offsets = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, out=offsets[1:])
        return cls(values, offsets)

    @classmethod
    def of_bytes(cls, column: pa.Array) -> Self:
        """Build from the bytes of a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array, field: str | None = None) -> Self:
        """Build from a numeric list column, or from one `field` of a list of structs. Nulls become empty rows."""
        items = column.flatten()
        values = items.field(field) if field else items
        return cls.of_lengths(
            values.to_numpy(), pc.list_value_length(column).fill_null(0).to_numpy()
        )

    @classmethod
    def concatenate(cls, arrays: Sequence[Self]) -> Self:
        values = np.concatenate([array.values for array in arrays])
        return cls.of_lengths(
            values, np.concatenate([array.lengths for array in arrays])
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:stop] for start, stop in zip(bounds, bounds[1:]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> Self:
        starts = self.offsets[indices]
        return self.slices(starts, self.offsets[indices + 1] - starts)

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Build new rows from arbitrary slices of the flat values."""
        return self.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean `mask`, preserving the number of rows."""
        return type(self)(
            self.values[mask],
            self.offsets - np.searchsorted(np.flatnonzero(~mask), self.offsets),
        )

    def to_binary(self) -> pa.Array:
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any column differs from its previous value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of keys below 2**31. Sorting packed (key, index) values is several times faster."""
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`. An oversized element gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def byte_windows(data: np.ndarray, dtype: str, padding: int = 0) -> np.ndarray:
    """Return zero-padded sliding windows, one `dtype` value per byte offset, plus `padding` offsets past the end."""
    padded = np.zeros(len(data) + padding + np.dtype(dtype).itemsize, np.uint8)
    padded[: len(data)] = data
    return np.ndarray(len(data) + padding, dtype, padded, strides=(1,))
