"""Text columns as flat byte arrays, for vectorised processing inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Maximum bytes of text a task processes at a time. A single longer text is processed whole.
SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class TextArray:
    """Byte strings in a contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextArray:
        """Build an array from a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the string containing each of the byte ``positions`` in ``data``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def take(self, indices: np.ndarray) -> TextArray:
        """Return the strings at ``indices``."""
        return TextArray.of(self.to_arrow().take(indices))

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> TextArray:
        """Extract the substrings of ``data`` with the given ``starts`` and ``lengths``."""
        buffer = self.data.data
        bounds = zip(starts.tolist(), (starts + lengths).tolist())
        joined = b"".join([buffer[start:end] for start, end in bounds])
        return TextArray(np.frombuffer(joined, np.uint8), lengths_to_offsets(lengths))

    def grams(self, starts: np.ndarray, length: int) -> TextArray:
        """Extract byte n-grams at ``starts``. Faster than :meth:`excerpts` for a fixed ``length``."""
        if not len(starts):
            return TextArray(self.data[:0], self.offsets[:1])
        ngrams = np.lib.stride_tricks.sliding_window_view(self.data, length)[starts]
        return TextArray(ngrams.ravel(), np.arange(len(starts) + 1) * length)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the strings, giving each distinct value a code below ``len(self)``."""
        return self.to_arrow().dictionary_encode().indices.to_numpy()

    def slices(self, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, TextArray]]:
        """Yield ``(start_row, slice)`` pairs of up to ``max_bytes``, never splitting a string."""
        start_row = 0
        while start_row < len(self):
            start_byte = self.offsets[start_row]
            end_row = max(start_row + 1, int(self.owners(start_byte + max_bytes)))
            offsets = self.offsets[start_row : end_row + 1]
            yield start_row, TextArray(
                self.data[start_byte : offsets[-1]], offsets - start_byte
            )
            start_row = end_row

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def map_texts(
    text_col: Column | str, func: Callable[[TextArray], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to size-bounded slices of ``text_col``, returning a ``return_type`` column."""

    def apply_to_slices(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for _, chunk in TextArray.of(column).slices()]
        )

    return nondeterministic_arrow_udf(apply_to_slices, return_type)(text_col)


def nondeterministic_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that Spark will not inline into downstream filters and projections."""
    return arrow_udf(func, return_type).asNondeterministic()
