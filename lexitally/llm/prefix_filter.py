"""Positional prefix filtering (Xiao et al., 2008) to generate candidate pairs without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, row_number, size, struct

from lexitally.llm.buffers import TextBuffer, split_batches, sizes_to_offsets
from lexitally.llm.frames import settle
from lexitally.llm.sketch import hashed_shingle_sets
from lexitally.plans.joins import lookup_join
from lexitally.plans.scratch import release

_CHUNK_BYTES = 1 << 20


def pairs_across_components(
    texts: DataFrame, components: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return ``source, target`` candidates, including every cross-component pair whose similarity meets ``threshold``.

    ``texts`` has columns ``id, text``, and ``components`` has ``id, component``. With shingles sorted by ascending
    frequency, the first one that two similar sets share falls in both prefixes, so only prefixes are joined.
    For each shingle, the largest component containing it is never joined with itself.
    """
    component_sizes = settle(
        components.groupBy("component").agg(count("*").alias("members"))
    )
    prefixes = _build_prefixes(
        texts,
        lookup_join(components, component_sizes, ["component"], "members"),
        shingle_words,
        threshold,
    )
    shingle_stats = prefixes.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min("size").alias("least_size"),
        F.max("room").alias("most_room"),
        F.max(struct("members", "component"))["component"].alias("largest"),
        (F.min("component") < F.max("component")).alias("divided"),
    )
    cross_component_shingles = settle(shingle_stats.filter("divided"))
    has_compatible_size = (col("least_size") <= col("room")) & (
        col("size") <= col("most_room")
    )
    entries = settle(
        lookup_join(prefixes, cross_component_shingles, ["shingle"], "holders").filter(
            has_compatible_size
        )
    )

    probe_entries = entries.filter(col("component") != col("largest"))
    joined = probe_entries.alias("one").join(entries.alias("other"), "shingle")
    candidates = joined.filter(
        "one.component != other.component AND one.size <= other.room AND other.size <= one.room"
    )
    ordered_pairs = candidates.selectExpr(
        "least(one.id, other.id) AS source", "greatest(one.id, other.id) AS target"
    )
    pairs = settle(ordered_pairs.distinct())
    release(component_sizes, prefixes, cross_component_shingles, entries)
    return pairs


def _build_prefixes(
    texts: DataFrame, components: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the prefix shingles of each set.

    ``room`` is the maximum size of a matching set, given that this shingle is the first the two sets share.
    """
    shingle_sets = settle(
        texts.mapInArrow(
            partial(_shingle_batches, shingle_words), "id long, shingles array<long>"
        )
    )
    shingles = shingle_sets.select(
        "id", size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    shared_shingles = settle(
        shingles.groupBy("shingle")
        .agg(count("*").alias("sets"))
        .filter(col("sets") > 1)
    )

    suffix_length = row_number().over(
        Window.partitionBy("id").orderBy(desc("sets"), "shingle")
    )
    ranked = lookup_join(shingles, shared_shingles, ["shingle"], "sets").withColumn(
        "rest", suffix_length.cast("long")
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    with_size_bound = ranked.selectExpr(
        "id",
        "size",
        "shingle",
        f"rest * {numerator + denominator} DIV {numerator} - size AS room",
    )
    prefixes = settle(
        with_size_bound.filter(f"room * {denominator} >= size * {numerator}L").join(
            components, "id"
        )
    )
    release(shingle_sets, shared_shingles)
    return prefixes


def _shingle_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        shingle_sets = hashed_shingle_sets(TextBuffer.of(chunk["text"]), shingle_words)
        offsets = sizes_to_offsets(
            np.array([len(shingles) for shingles in shingle_sets])
        ).astype(np.int32)
        shingles = pa.ListArray.from_arrays(
            offsets, np.concatenate(shingle_sets).view(np.int64)
        )
        yield pa.record_batch({"id": chunk["id"], "shingles": shingles})
