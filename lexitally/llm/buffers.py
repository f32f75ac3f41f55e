"""Flat NumPy buffers for vectorized byte and word operations on batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Spans(NamedTuple):
    """Half-open ranges in a batch. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


class TextBuffer(NamedTuple):
    """The concatenated bytes of a batch of texts. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Create a view of a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> TextBuffer:
        """Return a buffer with one text per byte range."""
        return TextBuffer(
            self.data[concat_ranges(starts, stops - starts)],
            sizes_to_offsets(stops - starts),
        )

    def without(self, spans: Spans) -> TextBuffer:
        """Return the texts with the given byte spans removed. The spans must not overlap."""
        removed = sizes_to_offsets(spans.stops - spans.starts)[spans.offsets]
        return TextBuffer(
            self.data[~coverage_mask(spans.starts, spans.stops, len(self.data))],
            self.offsets - removed,
        )

    def ascii_lowered(self) -> TextBuffer:
        return TextBuffer(
            self.data | ((self.data - ord("A") < 26).view(np.uint8) << 5), self.offsets
        )

    def words(self) -> Spans:
        """Return the byte spans of words, split on ASCII whitespace."""
        return find_runs(
            (self.data != ord(" ")) & (self.data - ord("\t") >= 5), self.offsets
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of the bytes in each span."""
        windows = uint64_windows(self.data, "<")
        sizes = spans.stops - spans.starts
        hashes = mix64(
            windows[spans.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.view(np.uint64)
        long_span_ids = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_span_ids] - 1) // 8
        span_ids = np.repeat(long_span_ids, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tails = (
            windows[spans.starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - offsets, 8)]
        )
        np.add.at(hashes, span_ids, mix64(mix64(tails) + offsets.view(np.uint64)))
        return mix64(hashes)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``size`` bytes or elements in ``column``."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        row_offsets = sizes_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
        bounds = group_offsets(row_offsets // size)
        for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
            yield batch.slice(start, stop - start)


def uint64_windows(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def sliding_reduce(
    values: np.ndarray, width: int, combine: Callable, reach: int = 1
) -> np.ndarray:
    """Reduce each sliding window of ``width`` positions by doubling. Each input value covers ``reach`` positions."""
    while reach < width:
        step = min(reach, width - reach)
        values = combine(values[:-step], values[step:])
        reach = reach + step
    return values


def window_hashes(hashes: np.ndarray, width: int, reach: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` positions. Each input hash covers ``reach`` positions."""
    return sliding_reduce(hashes, width, lambda left, right: mix64(left) + right, reach)


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts of all ``width``-sized windows that fit within one text, and per-text offsets into them."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), sizes_to_offsets(counts)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text or group that each position belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def group_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + sizes[i])`` for every ``i``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the maximal runs of true values in ``mask`` within each text."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return Spans(
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers. Packs each key with its index, if it fits, for speed."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort((keys.astype(np.int64) << index_bits) | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )
