"""Remove word sequences that already occur in an earlier document, using an FM-index per shard."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from lexitally.llm.buffers import (
    Spans,
    TextBuffer,
    coverage_mask,
    mix64,
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    stable_argsort,
    window_hashes,
    window_starts,
)
from lexitally.llm.fm_index import FMIndex
from lexitally.llm.windows import Shard, WindowRule, remove_repeats


def remove_repeated_words(
    docs: DataFrame, min_words: int = 13, crowd: int = WindowRule.crowd
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. The first document keeps its copy,
    and duplicates are detected against the original input. Each row keeps its other columns and gets

    - ``spans``: the maximal removed word sequences, as ``start`` and ``stop`` byte offsets into the input,
    - ``text`` and ``kept_bytes``: the remaining content, with whitespace preserved,
    - ``n_words`` and ``n_removed``: the input and removed word counts.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other. Null ids sort last.
    """
    return remove_repeats(docs, _RepeatedWordsRule(min_words, crowd))


class _RepeatedWordsRule(WindowRule):
    size_column = "n_words"
    shard_bytes = 3 << 20

    def anchor_lengths(self) -> list[int]:
        return [(self.length + 2) // 3, (2 * self.length + 2) // 3]

    def units(self, texts: TextBuffer) -> Spans:
        return texts.words()

    def hashes(self, texts: TextBuffer, units: Spans, width: int) -> np.ndarray:
        return window_hashes(texts.hashes(units), width)

    def search(self, shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        is_duplicate = self._matching_statistics(shard)[shard.windows] >= self.length
        is_representative = np.zeros(len(is_duplicate), bool)
        if shard.rows["crowded"].true_count:
            # One window represents its duplicates in the same text; ``removed`` propagates its result to them.
            doc_ids, variants = (
                shard.rows[name].to_numpy().astype(np.uint64)
                for name in ("doc", "variant")
            )
            window_keys = self._identities(
                shard.texts, shard.units, mix64(doc_ids) + variants
            )[shard.windows]
            is_representative[~is_duplicate] = ~pd.Index(
                window_keys[~is_duplicate]
            ).duplicated()
        return is_duplicate, is_representative

    def removed(
        self, texts: TextBuffer, units: Spans, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        word_starts = np.searchsorted(units.starts, starts)
        word_stops = np.searchsorted(units.starts, stops)
        window_keys = self._identities(
            texts, units, np.arange(len(texts.offsets) - 1, dtype=np.uint64)
        )
        duplicate_keys = window_keys[
            concat_ranges(word_starts, word_stops - word_starts - self.length + 1)
        ]
        windows, _ = window_starts(units.offsets, self.length)
        duplicate_starts = windows[pd.Index(window_keys[windows]).isin(duplicate_keys)]
        return coverage_mask(
            duplicate_starts, duplicate_starts + self.length, len(units.starts)
        )

    def _identities(
        self, texts: TextBuffer, units: Spans, doc_keys: np.ndarray
    ) -> np.ndarray:
        """Hash the window starting at each word together with its text's document key."""
        hashes = self.hashes(texts, units, self.length)
        return (
            hashes + np.repeat(mix64(doc_keys), np.diff(units.offsets))[: len(hashes)]
        )

    def _matching_statistics(self, shard: Shard) -> np.ndarray:
        """Index the segments a later document may match, then query with those that may match an earlier one."""
        doc_ranks = np.unique(shard.rows["doc"].to_numpy(), return_inverse=True)[
            1
        ].astype(np.int32)
        anchor_ids = offsets_to_group_ids(shard.anchor_offsets)
        query_rows = np.flatnonzero(
            doc_ranks
            > np.minimum.reduceat(doc_ranks, shard.anchor_offsets[:-1])[anchor_ids]
        )
        if not len(query_rows):
            return np.zeros(len(shard.units.starts), np.int64)
        index_rows = np.flatnonzero(
            doc_ranks
            < np.maximum.reduceat(doc_ranks, shard.anchor_offsets[:-1])[anchor_ids]
        )
        index_rows = index_rows[stable_argsort(doc_ranks[index_rows])]
        text_codes = (
            shard.rows["text"].take(index_rows).dictionary_encode().indices.to_numpy()
        )
        index_rows = index_rows[np.unique(text_codes, return_index=True)[1]]

        words = (
            shard.texts.slices(shard.units.starts, shard.units.stops)
            .to_arrow()
            .dictionary_encode()
        )
        symbols = words.indices.to_numpy()
        starts = shard.units.offsets[:-1]
        sizes = np.diff(shard.units.offsets)
        content = symbols[concat_ranges(starts[index_rows], sizes[index_rows])]
        index = FMIndex(
            content,
            sizes_to_offsets(sizes[index_rows]),
            doc_ranks[index_rows],
            len(words.dictionary),
        )
        stops = starts[query_rows] + sizes[query_rows]
        return index.matching_statistics(
            symbols, starts[query_rows], stops, doc_ranks[query_rows], self.length
        )
