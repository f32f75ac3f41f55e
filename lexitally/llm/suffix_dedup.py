"""Remove all occurrences of long repeated byte strings, found as adjacent entries in a sharded suffix array."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from lexitally.llm.buffers import (
    Spans,
    TextBuffer,
    coverage_mask,
    uint64_windows,
    mix64,
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    window_hashes,
)
from lexitally.llm.suffix_sort import sort_suffixes
from lexitally.llm.windows import Shard, WindowRule, remove_repeats

_MIN_WINDOW_BYTES = 8


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, crowd: int = WindowRule.crowd
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that occurs more than once.

    Occurrences may be in the same document and may overlap, but never span two documents. All occurrences are
    removed, and duplicates are detected against the original input. Each row keeps its other columns and gets

    - ``spans``: the maximal removed ranges, as ``start`` and ``stop`` byte offsets into the input,
    - ``kept_bytes``: the exact remaining bytes, and ``text``: the same without partial UTF-8 characters,
    - ``n_bytes`` and ``n_removed``: the input and removed byte counts.

    Null text is treated as empty. Ids are ignored, so a duplicate row counts as another occurrence.
    """
    if min_bytes < _MIN_WINDOW_BYTES:
        raise ValueError(
            f"min_bytes must be at least {_MIN_WINDOW_BYTES}, not {min_bytes}"
        )
    return remove_repeats(docs, _RepeatedBytesRule(min_bytes, crowd))


class _RepeatedBytesRule(WindowRule):
    size_column = "n_bytes"
    shard_bytes = 1 << 20

    def anchor_lengths(self) -> list[int]:
        return [
            max(self.length // 5, _MIN_WINDOW_BYTES),
            max(2 * self.length // 3, _MIN_WINDOW_BYTES),
        ]

    def units(self, texts: TextBuffer) -> Spans:
        bounds = np.arange(len(texts.data) + 1)
        return Spans(bounds[:-1], bounds[1:], texts.offsets)

    def hashes(self, texts: TextBuffer, units: Spans, width: int) -> np.ndarray:
        return window_hashes(
            mix64(uint64_windows(texts.data, "<").copy()), width, reach=8
        )

    def search(self, shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        # Deduplicate identical segments so that their suffixes are sorted only once.
        text_codes = shard.rows["text"].dictionary_encode().indices.to_numpy()
        _, unique_rows, counts = np.unique(
            text_codes, return_index=True, return_counts=True
        )
        sizes = np.diff(shard.window_offsets)
        windows = concat_ranges(shard.window_offsets[unique_rows], sizes[unique_rows])
        anchor_ids = np.repeat(
            offsets_to_group_ids(shard.anchor_offsets)[unique_rows], sizes[unique_rows]
        )
        order, equals_previous = sort_suffixes(
            shard.texts.data, shard.windows[windows], anchor_ids, self.length
        )

        is_duplicate = np.repeat(counts > 1, sizes[unique_rows])
        is_duplicate[order[equals_previous | np.roll(equals_previous, -1)]] = True
        is_representative = np.zeros(len(shard.windows), bool)
        is_representative[windows[order[~equals_previous]]] = True
        return (
            is_duplicate[
                concat_ranges(sizes_to_offsets(sizes[unique_rows])[text_codes], sizes)
            ],
            is_representative,
        )

    def removed(
        self, texts: TextBuffer, units: Spans, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        return coverage_mask(starts, stops, len(texts.data))
