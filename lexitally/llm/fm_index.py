"""A per-shard FM-index with matching statistics by backward search (Ohlebusch, Gog and Kügel, 2010)."""

from __future__ import annotations

import numpy as np

from lexitally.llm.buffers import group_offsets, sizes_to_offsets, stable_argsort
from lexitally.llm.wavelet import WaveletTree

_SEPARATOR = 0


class FMIndex:
    """An FM-index over short symbol sequences. Sequence ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``.

    ``symbols`` must be non-empty, with values below ``alphabet_size``. Each sequence has a numeric owner id,
    and a query only matches sequences whose owner id is smaller than its own.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        owner_ids: np.ndarray,
        alphabet_size: int,
    ) -> None:
        present = np.bincount(symbols, minlength=alphabet_size) > 0
        self._codes = np.where(present, np.cumsum(present), _SEPARATOR).astype(np.int32)
        text = np.insert(self._codes[symbols], offsets[1:], _SEPARATOR)
        suffix_array = _build_suffix_array(text, int(np.diff(offsets).max()))
        self._rows = len(text)
        self._first_row = sizes_to_offsets(np.bincount(text))
        self._transform = WaveletTree(text[suffix_array - 1])
        self._owners = _RangeMinimum(
            np.repeat(owner_ids, np.diff(offsets) + 1)[suffix_array]
        )
        self._common = _build_lcp_array(text, suffix_array)
        # For each prefix length, store the bounds of the runs of rows that share a prefix of that length.
        shares_prefix = (
            self._common
            >= np.arange(self._common.max() + 1, dtype=self._common.dtype)[:, None]
        )
        self._run_bounds = np.flatnonzero(np.diff(shares_prefix.ravel()))

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        owner_ids: np.ndarray,
        min_length: int = 1,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each query position, among smaller owner ids.

        The backward search is vectorized across all queries. Each step extends a match one symbol to the left
        if possible, and otherwise shortens it from the right. Lengths below ``min_length`` are reported as zero,
        so a query can stop early once it can no longer reach that length.
        """
        statistics = np.zeros(len(symbols), np.int64)
        codes = self._codes[symbols]
        full_interval = np.array([[0], [self._rows]])
        remaining = stops - starts
        lengths = np.zeros(len(starts), np.int64)
        intervals = np.repeat(full_interval, len(starts), axis=1)
        while len(
            active := np.flatnonzero(
                (remaining > 0) & (remaining + lengths >= min_length)
            )
        ):
            starts = starts[active]
            remaining = remaining[active]
            lengths = lengths[active]
            owner_ids = owner_ids[active]
            intervals = intervals.take(active, axis=1)
            positions = starts + remaining - 1
            query_codes = codes[positions]
            narrowed = self._first_row[query_codes] + self._transform.rank(
                query_codes, intervals
            )
            matched = (query_codes != _SEPARATOR) & (narrowed[0] < narrowed[1])
            matched[matched] = (
                self._owners.minimum(*narrowed.compress(matched, axis=1))
                < owner_ids[matched]
            )

            retry = ~matched & (lengths > 0) & (query_codes != _SEPARATOR)
            parent_lengths, parent_intervals = self._enclosing(
                *intervals.compress(retry, axis=1)
            )
            lengths = np.where(matched, lengths + 1, 0)
            intervals = np.where(matched, narrowed, full_interval)
            statistics[positions] = lengths
            lengths[retry], intervals[:, retry] = parent_lengths, parent_intervals
            remaining = remaining - ~retry
        return np.where(statistics >= min_length, statistics, 0)

    def _enclosing(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix length and bounds of each interval's parent LCP interval."""
        rows = np.where(self._common[low] >= self._common[high], low, high)
        lengths = self._common[rows].astype(np.int64)
        offsets = lengths * len(self._common)
        end_idx = np.searchsorted(self._run_bounds, rows + offsets)
        return (
            lengths,
            np.stack([self._run_bounds[end_idx - 1], self._run_bounds[end_idx] + 1])
            - offsets,
        )


class _RangeMinimum:
    """A sparse table for range minimum queries. Each query combines two precomputed power-of-two ranges."""

    def __init__(self, values: np.ndarray) -> None:
        self._minima = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(self._minima)):
            half = 1 << level - 1
            prev_minima = self._minima[level - 1]
            np.minimum(
                prev_minima[:-half], prev_minima[half:], out=self._minima[level, :-half]
            )

    def minimum(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        levels = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._minima[levels, low], self._minima[levels, high - (1 << levels)]
        )


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by at least their first ``depth`` symbols, using prefix doubling to resolve ties."""
    suffix_array = np.arange(len(text))
    ranks = np.zeros(len(text) + depth, np.int64)
    rows = np.arange(len(text))
    keys = text
    prefix_length = 1
    while True:
        order = stable_argsort(keys)
        suffix_array[rows] = suffix_array[rows][order]
        bucket_offsets = group_offsets(keys[order])
        bucket_sizes = np.diff(bucket_offsets)
        ranks[suffix_array[rows]] = np.repeat(
            rows[bucket_offsets[:-1]] + 1, bucket_sizes
        )
        rows = rows[np.repeat(bucket_sizes > 1, bucket_sizes)]
        if prefix_length >= depth or not len(rows):
            return suffix_array
        keys = (
            ranks[suffix_array[rows]] * (len(text) + 1)
            + ranks[suffix_array[rows] + prefix_length]
        )
        prefix_length *= 2


def _build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Build the longest common prefix (LCP) array, stopping at separators, with -1 sentinels at both ends."""
    lcp = np.zeros(len(text) + 1, np.int32)
    lcp[[0, -1]] = -1
    rows = np.arange(1, len(text))
    prev_pos = suffix_array[:-1]
    curr_pos = suffix_array[1:]
    while len(rows):
        symbols = text[curr_pos]
        matches = np.flatnonzero((text[prev_pos] == symbols) & (symbols != _SEPARATOR))
        rows = rows[matches]
        prev_pos = prev_pos[matches] + 1
        curr_pos = curr_pos[matches] + 1
        lcp[rows] += 1
    return lcp
