"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for one shard, vectorized across all groups."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lexitally.llm.buffers import (
    uint64_windows,
    group_offsets,
    mix64,
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    stable_argsort,
)

SHALLOW_DEPTH = 18

_BUCKET_BYTES = 2
_COMPARISON_BATCH_SIZE = 4096
_NO_NODE = -1


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    group_ids: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by group, then by their first ``depth`` bytes (``depth`` must be at least 8).

    Returns the sort order and a mask of the sorted positions whose suffix equals the previous one.
    """
    byte_keys = uint64_windows(data, ">")
    buckets = (group_ids << 8 * _BUCKET_BYTES) | (
        byte_keys[starts] >> 64 - 8 * _BUCKET_BYTES
    ).view(np.int64)
    order = stable_argsort(buckets)
    lo, sizes = _multikey_quicksort(
        byte_keys, starts, order, group_offsets(buckets[order]), depth, shallow_depth
    )

    tied_positions = concat_ranges(lo, sizes)
    ranks = _BlindTries(
        data, starts[order[tied_positions]], sizes_to_offsets(sizes), depth
    ).ranks()
    rank_order = stable_argsort(ranks)
    order[tied_positions] = order[tied_positions][rank_order]
    equals_previous = np.zeros(len(order), bool)
    equals_previous[tied_positions[1:]] = np.diff(ranks[rank_order]) == 0
    return order, equals_previous


def _multikey_quicksort(
    byte_keys: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket of ``order`` in place up to ``shallow_depth``, using eight-byte keys.

    Returns the start position and size of each group that is still tied.
    """
    members = order.copy()
    lo = buckets[:-1]
    sizes = np.diff(buckets)
    lcp = np.full(len(sizes), _BUCKET_BYTES)
    tied_groups = [np.empty((2, 0), np.int64)]
    while len(members):
        done = (sizes < 2) | (lcp >= min(shallow_depth, depth))
        member_done = np.repeat(done, sizes)
        order[concat_ranges(lo[done], sizes[done])] = members[member_done]
        needs_deep_sort = done & (sizes > 1)
        tied_groups.append(np.stack([lo[needs_deep_sort], sizes[needs_deep_sort]]))
        members = members[~member_done]
        lo = lo[~done]
        sizes = sizes[~done]
        lcp = lcp[~done]

        offsets = sizes_to_offsets(sizes)
        keys = byte_keys[
            starts[members] + np.repeat(np.minimum(lcp, depth - 8), sizes)
        ].astype(np.uint64)
        pivots = np.repeat(keys[offsets[:-1] + sizes // 2], sizes)
        less, greater = keys < pivots, keys > pivots
        n_less = np.diff(sizes_to_offsets(less)[offsets])
        n_greater = np.diff(sizes_to_offsets(greater)[offsets])
        members = np.concatenate(
            [members[less], members[less == greater], members[greater]]
        )
        lo = np.concatenate([lo, lo + n_less, lo + sizes - n_greater])
        sizes = np.concatenate([n_less, sizes - n_less - n_greater, n_greater])
        nonempty = np.flatnonzero(sizes)
        lo = lo[nonempty]
        sizes = sizes[nonempty]
        lcp = np.concatenate([lcp, lcp + 8, lcp])[nonempty]
    lo, sizes = np.concatenate(tied_groups, axis=1)
    return lo, sizes


class _BlindTries:
    """One blind trie for each group of suffixes with a long common prefix.

    A node stores only its branching depth, and an edge only the byte at that depth. To insert a suffix, follow
    those bytes to a leaf, compare the suffix with that leaf in full, and branch at the first mismatch.
    Node ``i`` is the leaf for suffix ``i``; internal nodes are numbered after the leaves.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, offsets: np.ndarray, depth: int
    ) -> None:
        count = len(starts)
        self._data = data
        self._starts = starts
        self._depth = depth
        self._nodes = count
        self._roots = offsets[:-1].copy()
        self._trie = np.concatenate(
            [offsets_to_group_ids(offsets), np.zeros(count, np.int64)]
        )
        self._parent = np.full(2 * count, _NO_NODE)
        self._branch_depth = np.full(2 * count, depth)
        self._edge_byte = np.zeros(2 * count, np.uint8)
        self._some_leaf = np.arange(2 * count)
        self._leaf_of = np.arange(count)
        pending = np.delete(np.arange(count), self._roots)
        while len(pending):
            pending = self._insert(pending)
            # Randomize the insertion order; in text order, periodic text would split only one edge per round.
            pending = pending[np.argsort(mix64(pending.view(np.uint64)))]

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank, ordered by trie and then by left-to-right leaf position."""
        count = len(self._starts)
        leaves = np.flatnonzero(self._parent[:count] != _NO_NODE)
        leaf_counts = np.zeros(self._nodes, np.int64)
        nodes = leaves
        while len(nodes):
            np.add.at(leaf_counts, nodes, 1)
            nodes = self._parent[nodes]
            nodes = nodes[nodes != _NO_NODE]

        _, children = self._edges(np.flatnonzero(self._parent != _NO_NODE))
        child_offsets = group_offsets(self._parent[children])
        leaf_offsets = sizes_to_offsets(leaf_counts[children])
        rank_offsets = np.zeros(self._nodes, np.int64)
        rank_offsets[children] = leaf_offsets[:-1] - np.repeat(
            leaf_offsets[child_offsets[:-1]], np.diff(child_offsets)
        )

        ranks = group_offsets(self._trie[:count])[self._trie[:count]]
        nodes = leaves
        while len(nodes):
            ranks[leaves] += rank_offsets[nodes]
            nodes = self._parent[nodes]
            leaves = leaves[nodes != _NO_NODE]
            nodes = nodes[nodes != _NO_NODE]
        return ranks[self._leaf_of]

    def _insert(self, suffixes: np.ndarray) -> np.ndarray:
        """Insert at most one suffix per insertion point, and return those that must be retried."""
        leaves = self._descend(suffixes)
        lcp = self._common_prefix(suffixes, leaves)
        is_duplicate = lcp == self._depth
        self._leaf_of[suffixes[is_duplicate]] = leaves[is_duplicate]
        suffixes = suffixes[~is_duplicate]
        nodes = leaves[~is_duplicate]
        lcp = lcp[~is_duplicate]

        active = np.arange(len(nodes))
        while len(active):
            parents = self._parent[nodes[active]]
            too_deep = (parents != _NO_NODE) & (
                self._branch_depth[parents] >= lcp[active]
            )
            active = active[too_deep]
            nodes[active] = parents[too_deep]

        next_bytes = self._data[self._starts[suffixes] + lcp].astype(np.int64)
        needs_split = self._branch_depth[nodes] > lcp
        _, selected = np.unique(
            nodes * 257 + np.where(needs_split, 256, next_bytes), return_index=True
        )
        split_indices = selected[needs_split[selected]]
        nodes[split_indices] = self._split_above(
            nodes[split_indices], lcp[split_indices]
        )
        self._parent[suffixes[selected]] = nodes[selected]
        self._edge_byte[suffixes[selected]] = next_bytes[selected]
        return np.delete(suffixes, selected)

    def _descend(self, suffixes: np.ndarray) -> np.ndarray:
        """For each suffix, return a leaf with which it has the longest common prefix (LCP)."""
        active_tries = np.zeros(len(self._roots), bool)
        active_tries[self._trie[suffixes]] = True
        attached = np.flatnonzero(self._parent[: self._nodes] != _NO_NODE)
        edge_keys, children = self._edges(attached[active_tries[self._trie[attached]]])
        nodes = self._roots[self._trie[suffixes]]
        active = np.flatnonzero(self._branch_depth[nodes] < self._depth)
        while len(active):
            current = nodes[active]
            lookup_keys = (
                current * 256
                + self._data[
                    self._starts[suffixes[active]] + self._branch_depth[current]
                ]
            )
            positions = np.minimum(
                np.searchsorted(edge_keys, lookup_keys), len(edge_keys) - 1
            )
            found = edge_keys[positions] == lookup_keys
            active = active[found]
            nodes[active] = children[positions[found]]
            active = active[self._branch_depth[nodes[active]] < self._depth]
        return self._some_leaf[nodes]

    def _edges(self, children: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return integer keys for the nodes' incoming edges, and the nodes, both sorted by parent and edge byte."""
        edge_keys = self._parent[children] * 256 + self._edge_byte[children]
        order = stable_argsort(edge_keys)
        return edge_keys[order], children[order]

    def _split_above(self, nodes: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Split each node's incoming edge with a new internal node."""
        new_nodes = self._nodes + np.arange(len(nodes))
        self._nodes += len(nodes)
        for field in (self._trie, self._parent, self._edge_byte, self._some_leaf):
            field[new_nodes] = field[nodes]
        self._branch_depth[new_nodes] = depths
        self._parent[nodes] = new_nodes
        self._edge_byte[nodes] = self._data[
            self._starts[self._some_leaf[nodes]] + depths
        ]
        roots = new_nodes[self._parent[new_nodes] == _NO_NODE]
        self._roots[self._trie[roots]] = roots
        return new_nodes

    def _common_prefix(self, suffixes: np.ndarray, others: np.ndarray) -> np.ndarray:
        prefixes = sliding_window_view(self._data, self._depth)
        lcp = np.empty(len(suffixes), np.int64)
        for start in range(0, len(suffixes), _COMPARISON_BATCH_SIZE):
            batch = slice(start, start + _COMPARISON_BATCH_SIZE)
            differs = (
                prefixes[self._starts[suffixes[batch]]]
                != prefixes[self._starts[others[batch]]]
            )
            first_mismatch = differs.argmax(axis=1)
            lcp[batch] = np.where(
                differs[np.arange(len(first_mismatch)), first_mismatch],
                first_mismatch,
                self._depth,
            )
        return lcp
