"""A wavelet tree that stores a sequence in space close to its entropy and supports rank queries."""

from __future__ import annotations

import numpy as np

from lexitally.llm.buffers import sizes_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
_LEAF = -1


class WaveletTree:
    """A wavelet tree over the symbols ``0..k-1``. Requires ``k >= 2`` and that every symbol occurs.

    Splits are balanced by frequency rather than alphabet size, so frequent symbols have short paths. The bits of
    all nodes are stored in level order in one packed bit vector.
    """

    def __init__(self, sequence: np.ndarray) -> None:
        cum_counts = sizes_to_offsets(np.bincount(sequence))
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        bits, sizes, splits, children = [], [], [], []
        num_nodes = 1
        while len(low):
            split = np.clip(
                np.searchsorted(cum_counts, (cum_counts[low] + cum_counts[high]) // 2),
                low + 1,
                high - 1,
            )
            sizes.append(cum_counts[high] - cum_counts[low])
            splits.append(split)
            bits.append(
                is_right := sequence
                >= np.repeat(split.astype(sequence.dtype), sizes[-1])
            )

            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            is_internal = high - low > 1
            children.append(
                np.where(is_internal, num_nodes + np.cumsum(is_internal) - 1, _LEAF)
                .reshape(2, -1)
                .T
            )
            num_nodes += is_internal.sum()
            sequence = np.concatenate(
                [sequence.compress(~is_right), sequence.compress(is_right)]
            )
            sequence = sequence[
                np.repeat(is_internal, cum_counts[high] - cum_counts[low])
            ]
            low, high = low[is_internal], high[is_internal]

        packed = np.packbits(np.concatenate(bits), bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before_word = sizes_to_offsets(np.bitwise_count(self._words))
        self._first_bit = sizes_to_offsets(np.concatenate(sizes))
        self._ones_before_node = self._ones_before(self._first_bit)
        self._split = np.concatenate(splits)
        self._child = np.concatenate(children).ravel()

    @property
    def bits(self) -> int:
        """The length of the packed vector in bits."""
        return int(self._first_bit[-1])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each position in ``ends[:, i]``."""
        ranks = np.empty_like(ends)
        query_ids = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(query_ids):
            ones = (
                self._ones_before(ends + self._first_bit[nodes])
                - self._ones_before_node[nodes]
            )
            is_right = symbols >= self._split[nodes]
            zeros = ends - ones
            ends = zeros + is_right * (ones - zeros)
            nodes = self._child[2 * nodes + is_right]
            is_leaf = nodes == _LEAF
            if is_leaf.any():
                ranks[:, query_ids[is_leaf]] = ends.compress(is_leaf, axis=1)
                active = np.flatnonzero(~is_leaf)
                query_ids = query_ids[active]
                nodes = nodes[active]
                symbols = symbols[active]
                ends = ends.take(active, axis=1)
        return ranks

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        return self._ones_before_word[word_idx] + np.bitwise_count(
            self._words[word_idx] & _LOW_BIT_MASKS[positions & 63]
        )
