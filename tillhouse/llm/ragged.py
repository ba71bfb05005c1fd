"""Variable-length lists stored as flat NumPy arrays, for vectorized processing of text batches."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. An oversized item gets its own slice."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


class RaggedArray:
    """Variable-length numeric lists, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets
        self.lengths = np.diff(offsets)

    @classmethod
    def from_arrow(cls, array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build a ragged array from an Arrow list column, treating null lists as empty."""
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        lengths = array.value_lengths().fill_null(0).to_numpy()
        return cls(
            array.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
        )

    @classmethod
    def utf8(cls, texts: pa.Array) -> RaggedArray:
        """Return the UTF-8 bytes of each text."""
        texts = texts.fill_null("").cast(pa.large_string())
        offsets = np.frombuffer(
            texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def code_points(cls, texts: pa.Array) -> RaggedArray:
        """Return the Unicode code points of each text."""
        encoded = cls.utf8(texts)
        code_points = np.frombuffer(
            encoded.values.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        continuation_indices = np.flatnonzero(encoded.values & 0xC0 == 0x80)
        return cls(
            code_points,
            encoded.offsets - np.searchsorted(continuation_indices, encoded.offsets),
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_texts(self) -> pa.Array:
        """Convert lists of UTF-8 bytes to an Arrow string array."""
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(self.offsets), pa.py_buffer(self.values)
        )

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the lists at the given indices."""
        lengths = self.lengths[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def heads(self, lengths: np.ndarray) -> RaggedArray:
        """Truncate each list ``i`` to its first ``lengths[i]`` values."""
        return RaggedArray(
            self.values[concat_ranges(self.offsets[:-1], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each list using a boolean ``mask`` over the flat values."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def substitute(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value with the elements of the list at that index in ``lookup``."""
        replaced = lookup.take(self.values)
        return RaggedArray(replaced.values, replaced.offsets[self.offsets])

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per list. ``terms`` must be aligned with the flat values."""
        return np.bincount(self.owners(), terms, len(self))

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each list sorted and deduplicated, along with the count of each distinct value in its list."""
        values = self.values.copy()
        for start, stop in itertools.pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return RaggedArray(
            values[run_starts[:-1]], np.searchsorted(run_starts, self.offsets)
        ), np.diff(run_starts)
