"""Find and remove duplicate text windows using shards of bounded size.

A window's *anchor* is its minimizer: the smallest hash among its substrings of a given shorter length. Identical
windows therefore have the same anchor. Adjacent windows usually share an anchor, and such a run is a *piece*.
Partitioning pieces by anchor co-locates all copies of a window, and a piece whose anchor is unique in the corpus
skips the shuffle. Hashes are only used for partitioning; a ``WindowRule`` searches the actual text.

Common lines or passages turn an anchor into a hot key. Its pieces are salted across several shards, and one copy
of each distinct window per shard is passed to the next level, which uses longer anchors to distinguish them.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, repeat
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    inline,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from lexitally.llm.buffers import (
    Spans,
    TextBuffer,
    split_batches,
    group_offsets,
    offsets_to_group_ids,
    concat_ranges,
    find_runs,
    sliding_reduce,
    window_starts,
)
from lexitally.llm.frames import ROW_KEY, pack_row, row_key, settle
from lexitally.plans.joins import lookup_join
from lexitally.plans.scratch import release
from lexitally.sources.tables import repartition_if_needed

# A passage is a full text or, at later levels, a substring starting at byte offset ``base``.
_PASSAGE_KEY = [*ROW_KEY, "base"]
_ANCHOR_SCHEMA = "doc long, variant int, base int, start int, size int, anchor long"
_RUN_SCHEMA = "doc long, variant int, start int, stop int, text binary"
_REMOVAL_COLUMNS = {
    "text": "binary",
    "kept_bytes": "binary",
    "spans": "array<struct<start: int, stop: int>>",
    "n_units": "long",
    "n_removed": "long",
}
_CHUNK_BYTES = 1 << 18
_SAMPLES_PER_HOT_KEY = 16


class Shard(NamedTuple):
    """A batch of pieces searched together, with their rows, texts, units, windows and offsets by salted anchor."""

    rows: pa.RecordBatch
    texts: TextBuffer
    units: Spans
    windows: np.ndarray
    window_offsets: np.ndarray
    anchor_offsets: np.ndarray


@dataclass(frozen=True)
class WindowRule(ABC):
    """Strategy for splitting text into windows of ``length`` units and detecting duplicates.

    Anchors with more than roughly ``crowd`` pieces are salted as hot keys. This affects the plan, never the result.
    """

    length: int
    crowd: int = 128

    size_column: ClassVar[str]
    shard_bytes: ClassVar[int]

    def __post_init__(self) -> None:
        if self.length < 1 or self.crowd < 4:
            raise ValueError("length must be at least 1, and crowd at least 4")

    @abstractmethod
    def anchor_lengths(self) -> list[int]:
        """Return the anchor lengths for the initial levels. Later levels use the full window length."""

    @abstractmethod
    def units(self, texts: TextBuffer) -> Spans:
        """Return the byte range of each unit."""

    @abstractmethod
    def hashes(self, texts: TextBuffer, units: Spans, width: int) -> np.ndarray:
        """Hash the ``width`` consecutive units starting at each unit."""

    @abstractmethod
    def search(self, shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        """Return two window masks: duplicates found in this shard, and each distinct window's representative in it."""

    @abstractmethod
    def removed(
        self, texts: TextBuffer, units: Spans, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the units to remove, given the byte ranges of the runs of duplicate windows."""


def remove_repeats(docs: DataFrame, rule: WindowRule) -> DataFrame:
    """Remove duplicate windows from each ``text``.

    Adds ``spans`` (the removed byte ranges of the input), ``kept_bytes`` (the remaining bytes), the input size
    in units and ``n_removed``. The output ``text`` also drops any character that a span partially covers.
    """
    output_cols = {*_REMOVAL_COLUMNS, rule.size_column} - {"n_units"}
    keyed = docs.select(
        *row_key(),
        col("text").cast("binary").alias("text"),
        pack_row(docs, without=output_cols),
    )
    repeats = _find_repeated_runs(
        keyed.select(*ROW_KEY, lit(0).alias("base"), "text"), rule
    )
    repeats_by_doc = repeats.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "stop")).alias("repeats")
    )
    joined = keyed.join(repeats_by_doc.hint("shuffle_hash"), ROW_KEY, "left").drop(
        *ROW_KEY
    )
    schema = joined.select(
        "row",
        *[
            lit(None).cast(dtype).alias(name)
            for name, dtype in _REMOVAL_COLUMNS.items()
        ],
    ).schema
    deduplicated = joined.mapInArrow(partial(_remove_spans, rule), schema)
    size = col("n_units").alias(rule.size_column)
    return deduplicated.select(
        "row.*", col("text").cast("string"), "kept_bytes", "spans", size, "n_removed"
    )


def _find_repeated_runs(passages: DataFrame, rule: WindowRule) -> DataFrame:
    """Return the ``start, stop`` byte range of each run of duplicate windows.

    The loop terminates because, at full anchor length, each level keeps about ``1 / crowd`` of an anchor's pieces.
    """
    levels = []
    for anchor_length in chain(rule.anchor_lengths(), repeat(rule.length)):
        levels.append(_search_level(passages, rule, anchor_length))
        passages = (
            levels[-1]
            .filter(col("text").isNotNull())
            .select(*ROW_KEY, col("start").alias("base"), "text")
        )
        if passages.isEmpty():
            break
    return reduce(DataFrame.union, levels).filter(col("text").isNull()).drop("text")


def _search_level(
    passages: DataFrame, rule: WindowRule, anchor_length: int
) -> DataFrame:
    """Return window runs for one level. ``text`` is null for duplicates and set for runs that need another level."""
    anchors = settle(
        repartition_if_needed(passages).mapInArrow(
            partial(_compute_anchor_batches, rule, anchor_length), _ANCHOR_SCHEMA
        )
    )
    pieces_agg = collect_set(struct("start", "size", "route", "crowded")).alias(
        "wanted"
    )
    candidates = settle(
        _route_shared_pieces(anchors, rule.crowd).groupBy(*_PASSAGE_KEY).agg(pieces_agg)
    )
    release(anchors)

    pieces = passages.join(candidates.hint("shuffle_hash"), _PASSAGE_KEY).select(
        *_PASSAGE_KEY, "text", inline("wanted")
    )
    text = substring("text", col("start") + 1, col("size")).alias("text")
    routed = pieces.select(
        *ROW_KEY, (col("base") + col("start")).alias("base"), text, "route", "crowded"
    )
    shards = routed.repartition("route").sortWithinPartitions("route")
    runs = settle(shards.mapInArrow(partial(_search_shards, rule), _RUN_SCHEMA))
    release(candidates)
    return runs


def _route_shared_pieces(anchors: DataFrame, hot_key_threshold: int) -> DataFrame:
    """Return pieces with a non-unique anchor, adding the partition key ``route`` and the hot-key flag ``crowded``.

    Hot-key counts are estimated from a hash-based sample. Estimation errors only skew a shard or add a level.
    """
    sample_modulus = max(hot_key_threshold // _SAMPLES_PER_HOT_KEY, 1)
    piece_hash = xxhash64("anchor", *_PASSAGE_KEY, "start")
    sampled = anchors.filter(pmod(piece_hash, lit(sample_modulus)) == 0).groupBy(
        "anchor"
    )
    hot_keys = settle(
        sampled.agg(
            ceil(count("*") * sample_modulus / hot_key_threshold).alias("salts")
        ).filter(col("salts") > 1)
    )

    salt = pmod(xxhash64(piece_hash, "salts"), col("salts"))
    routed = lookup_join(
        anchors, hot_keys, ["anchor"], "salts", keep_unmatched=True
    ).withColumns(
        {"route": xxhash64("anchor", salt), "crowded": col("salts").isNotNull()}
    )
    with_counts = routed.withColumn(
        "pieces", count("*").over(Window.partitionBy("route"))
    )
    return with_counts.filter(col("crowded") | (col("pieces") > 1))


def _compute_anchor_batches(
    rule: WindowRule, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        texts = TextBuffer.of(chunk["text"])
        units = rule.units(texts)
        hashes = rule.hashes(texts, units, anchor_length)
        anchors = sliding_reduce(hashes, rule.length - anchor_length + 1, np.minimum)
        row_ids, first, last = _split_into_pieces(
            hashes, anchors, units.offsets, rule.length
        )
        starts = units.starts[first]
        stops = units.stops[last + rule.length - 1]
        passage_keys = chunk.select(_PASSAGE_KEY).take(row_ids)
        columns = [
            (starts - texts.offsets[row_ids]).astype(np.int32),
            (stops - starts).astype(np.int32),
        ]
        names = [*_PASSAGE_KEY, "start", "size", "anchor"]
        yield pa.record_batch(
            [*passage_keys.columns, *columns, anchors[first].view(np.int64)], names
        )


def _split_into_pieces(
    hashes: np.ndarray, anchors: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, first window and last window of each piece.

    Periodic text has a constant anchor, so runs are split every ``length`` windows and right after the anchor's
    first occurrence. This ensures that a piece with internal repeats never has a unique anchor.
    """
    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    bounds = np.unique(np.concatenate([group_offsets(anchors), offsets, window_ends]))
    after_anchor = np.flatnonzero(hashes[: len(anchors)] == anchors) + 1
    bounds = np.union1d(
        bounds, after_anchor[group_offsets(np.searchsorted(bounds, after_anchor))[:-1]]
    )
    row_ids = np.searchsorted(offsets, bounds[:-1], "right") - 1
    in_range = bounds[:-1] < window_ends[row_ids]
    row_ids = row_ids[in_range]
    first = bounds[:-1][in_range]
    stop = bounds[1:][in_range]
    piece_counts = (stop - first - 1) // length + 1
    first = np.repeat(first, piece_counts) + length * concat_ranges(
        np.zeros_like(piece_counts), piece_counts
    )
    return (
        np.repeat(row_ids, piece_counts),
        first,
        np.minimum(first + length, np.repeat(stop, piece_counts)) - 1,
    )


def _search_shards(
    rule: WindowRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_route(
        split_batches(batches, "text", _CHUNK_BYTES), rule.shard_bytes
    ):
        texts = TextBuffer.of(rows["text"])
        units = rule.units(texts)
        windows, window_offsets = window_starts(units.offsets, rule.length)
        shard = Shard(
            rows,
            texts,
            units,
            windows,
            window_offsets,
            group_offsets(rows["route"].to_numpy()),
        )
        is_duplicate, is_representative = rule.search(shard)
        is_hot_key = np.repeat(
            rows["crowded"].to_numpy(zero_copy_only=False), np.diff(window_offsets)
        )
        yield _build_run_batch(shard, is_duplicate, rule.length, with_text=False)
        yield _build_run_batch(
            shard, is_representative & is_hot_key, rule.length, with_text=True
        )


def _rebatch_by_route(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by ``route`` into batches of about ``size`` bytes, keeping each route in one batch."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= size:
            rows = pa.concat_batches(buffered)
            last_route_start = group_offsets(rows["route"].to_numpy())[-2]
            buffered = [rows.slice(last_route_start)]
            if last_route_start:
                yield rows.slice(0, last_route_start)
    if buffered:
        yield pa.concat_batches(buffered)


def _build_run_batch(
    shard: Shard, mask: np.ndarray, length: int, with_text: bool
) -> pa.RecordBatch:
    runs = find_runs(mask, shard.window_offsets)
    piece_ids = offsets_to_group_ids(runs.offsets)
    starts = shard.units.starts[shard.windows[runs.starts]]
    stops = shard.units.stops[shard.windows[runs.stops - 1] + length - 1]
    text = (
        shard.texts.slices(starts, stops).to_arrow()
        if with_text
        else pa.nulls(len(piece_ids), pa.binary())
    )
    shift = shard.rows["base"].to_numpy()[piece_ids] - shard.texts.offsets[piece_ids]
    columns = [
        (starts + shift).astype(np.int32),
        (stops + shift).astype(np.int32),
        text,
    ]
    row_keys = shard.rows.select(ROW_KEY).take(piece_ids)
    return pa.record_batch(
        [*row_keys.columns, *columns], [*ROW_KEY, "start", "stop", "text"]
    )


def _remove_spans(
    rule: WindowRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        texts = TextBuffer.of(chunk["text"])
        units = rule.units(texts)
        repeats = chunk["repeats"]
        shift = np.repeat(
            texts.offsets[:-1], repeats.value_lengths().fill_null(0).to_numpy()
        )
        starts, stops = (
            bound.to_numpy() + shift for bound in repeats.flatten().flatten()
        )
        removed_runs = find_runs(
            rule.removed(texts, units, starts, stops), units.offsets
        )
        spans = Spans(
            units.starts[removed_runs.starts],
            units.stops[removed_runs.stops - 1],
            removed_runs.offsets,
        )

        row_ids = offsets_to_group_ids(spans.offsets)
        bounds = [
            (bound - texts.offsets[row_ids]).astype(np.int32)
            for bound in (spans.starts, spans.stops)
        ]
        span_structs = pa.StructArray.from_arrays(bounds, ["start", "stop"])
        columns = [
            texts.without(_align_to_utf8_boundaries(texts, spans)).to_arrow(),
            texts.without(spans).to_arrow(),
            pa.ListArray.from_arrays(spans.offsets.astype(np.int32), span_structs),
            np.diff(units.offsets),
            np.bincount(
                row_ids, removed_runs.stops - removed_runs.starts, len(chunk)
            ).astype(np.int64),
        ]
        yield pa.record_batch([chunk["row"], *columns], ["row", *_REMOVAL_COLUMNS])


def _align_to_utf8_boundaries(texts: TextBuffer, spans: Spans) -> Spans:
    """Expand byte ranges to UTF-8 character boundaries without creating overlaps."""
    is_continuation = np.append(texts.data & 0xC0 == 0x80, False)
    is_continuation[texts.offsets] = False
    starts, stops = spans.starts, spans.stops
    for _ in range(3):
        starts = starts - is_continuation[starts]
        stops = stops + is_continuation[stops]
    starts[1:] = np.maximum(starts[1:], stops[:-1])
    return Spans(starts, stops, spans.offsets)
