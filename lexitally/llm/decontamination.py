"""Detect benchmark contamination in documents using only DataFrame operations."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    greatest,
    lit,
    log1p,
    lower,
    map_from_entries,
    map_keys,
    map_values,
    min_by,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lexitally.llm.frames import ROW_KEY, row_key, settle, exclude_documents
from lexitally.llm.simhash import BLOCKS, block_keys, probe_masks, with_fingerprints
from lexitally.plans.joins import lookup_join
from lexitally.plans.scratch import release, summarize
from lexitally.sources.tables import repartition_if_needed

# Window sizes in words. Odd sizes prevent ties in the per-bit SimHash majority vote.
WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 23, 31, 39, 47)

_LONGEST_STRIDE = 4
_WORD = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for matching a passage to a benchmark item.

    A passage is a candidate if one of its window fingerprints is within Hamming distance ``radius`` of one of
    the item's. It is a leak if it contains at least the fraction ``similarity`` of the item's shingles, weighted
    by inverse document frequency across items. A benchmark with more than ``index_entries`` keys is broadcast
    in shards.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 7
    index_entries: int = 2_000_000


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id, item_id, first_word, similarity`` for the best match of each item found in a document.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of letters and digits; case, punctuation
    and whitespace are ignored. A contiguous verbatim quote, full or truncated, is always found if it meets the
    similarity threshold; an edited copy must also stay within the Hamming radius. ``first_word`` is the
    zero-based word offset of the first matching shingle.

    Null and empty texts never match, nor do items shorter than one shingle. Null ids are preserved, and
    duplicate rows are reported once.
    """
    return _find_best_matches(docs, benchmark, rules).drop(*ROW_KEY)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks`` and return the rest unchanged."""
    return exclude_documents(docs, _find_best_matches(docs, benchmark, rules))


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationConfig
) -> DataFrame:
    items_df = _weight_benchmark_items(benchmark, rules)
    min_match_length = summarize(items_df, words=F.min("quote"))["words"] or 1
    stride = min(max(min_match_length // 3, 1), _LONGEST_STRIDE)
    # This size and stride guarantee that every qualifying quote fully contains a window, so none is missed.
    size = array_max(
        F.filter(
            lit(list(WINDOW_SIZES)), lambda words: words <= col("quote") - stride + 1
        )
    )
    items_df = items_df.withColumn("item_size", size)
    stats = summarize(
        items_df,
        sizes=collect_set("item_size"),
        windows=F.sum(col("length") - size + 1),
    )
    sizes = sorted(stats["sizes"]) or [1]
    num_entries = (stats["windows"] or 1) * BLOCKS * len(probe_masks(rules.radius))
    num_shards = math.ceil(num_entries / rules.index_entries)

    words_df = (
        repartition_if_needed(docs.select("doc_id", *row_key(), "text"))
        .withColumn("words", _words(col("text")))
        .drop("text")
    )
    probes_df = _explode_window_keys(words_df, sizes, stride)
    shards = (
        items_df.filter(pmod("item", lit(num_shards)) == shard_id)
        for shard_id in range(num_shards)
    )
    leaks_df = reduce(
        DataFrame.union,
        [
            settle(_find_verified_leaks(probes_df, shard_df, sizes, rules))
            for shard_df in shards
        ],
    )
    best_start = min_by("first_word", struct(-col("similarity"), "first_word")).alias(
        "first_word"
    )
    return leaks_df.groupBy("doc_id", *ROW_KEY, "item_id").agg(
        best_start, F.max("similarity").alias("similarity")
    )


def _weight_benchmark_items(
    benchmark: DataFrame, rules: ContaminationConfig
) -> DataFrame:
    """Return each ``item`` with its ``words``, word count ``length``, shingle ``weights`` and ``total`` weight.

    ``quote`` is a lower bound on the number of words in a passage that leaks the item.
    """
    words_df = benchmark.select(
        "item_id", _words(col("text")).alias("words")
    ).distinct()
    items_df = words_df.withColumns(
        {"item": xxhash64("item_id", "words"), "length": F.size("words")}
    )
    items_df = settle(items_df.filter(col("length") >= rules.shingle_words))
    distinct_shingles = array_distinct(_shingles(col("words"), rules.shingle_words))
    shingles_df = items_df.select("item", explode(distinct_shingles).alias("shingle"))
    doc_freq_df = settle(shingles_df.groupBy("shingle").agg(count("*").alias("items")))
    # Use integer weights so that totals do not depend on summation order.
    idf = F.round(1000 * log1p(items_df.count() / col("items"))).cast("long")
    weights = map_from_entries(collect_list(struct("shingle", idf))).alias("weights")
    per_item_df = (
        lookup_join(shingles_df, doc_freq_df, ["shingle"], "items")
        .groupBy("item")
        .agg(weights, F.sum(idf).alias("total"))
    )
    weighted_df = settle(
        items_df.join(per_item_df, "item").withColumn("quote", _min_match_words(rules))
    )
    release(items_df, doc_freq_df)
    return weighted_df


def _min_match_words(rules: ContaminationConfig) -> Column:
    """Return the word count needed to meet the similarity threshold if the top-weighted shingles were adjacent."""

    def accumulate(acc: Column, weight: Column) -> Column:
        updated = struct(
            (acc["weight"] + weight).alias("weight"),
            (acc["shingles"] + 1).alias("shingles"),
        )
        return when(acc["weight"] / col("total") < rules.similarity, updated).otherwise(
            acc
        )

    initial = struct(lit(0).cast("long").alias("weight"), lit(0).alias("shingles"))
    min_shingles = aggregate(
        sort_array(map_values("weights"), asc=False), initial, accumulate
    )["shingles"]
    return greatest(min_shingles, lit(1)) + rules.shingle_words - 1


def _explode_window_keys(
    words_df: DataFrame, sizes: list[int], stride: int
) -> DataFrame:
    """Explode the sliding windows over ``words`` into one row per ``start``, ``size`` and block ``key``."""
    hashed_df = words_df.withColumn(
        "hashes", transform("words", lambda word: xxhash64(word))
    )
    last_start = greatest(F.size("hashes") - sizes[0], lit(0))
    windows_df = hashed_df.withColumn(
        "start", explode(sequence(lit(0), last_start, lit(stride)))
    )
    keys = block_keys(col("size"), col("fingerprint"))
    return with_fingerprints(windows_df, sizes).withColumn("key", explode(keys))


def _find_verified_leaks(
    probes_df: DataFrame,
    items_df: DataFrame,
    sizes: list[int],
    rules: ContaminationConfig,
) -> DataFrame:
    """Find and verify leaks of the given items. The index is broadcast, so only candidates are shuffled."""
    item_windows_df = _explode_window_keys(items_df, sizes, 1).filter(
        (col("size") == col("item_size"))
        & (col("start") + col("size") <= col("length"))
    )
    index_df = item_windows_df.withColumn(
        "flip", explode(lit(probe_masks(rules.radius)))
    ).select(
        col("key").bitwiseXOR(col("flip")).alias("item_key"),
        col("fingerprint").alias("item_fingerprint"),
        col("start").alias("item_start"),
        "item",
        "length",
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("item_fingerprint")))
    matches_df = probes_df.join(
        broadcast(index_df),
        (col("key") == col("item_key")) & (distance <= rules.radius),
    )

    # Pad the passage on both sides to allow for inserted words.
    margin = ceil(col("length") / 10).cast("int")
    begin = greatest(col("start") - col("item_start") - margin, lit(0))
    passage = F.slice("words", begin + 1, col("length") + 2 * margin)
    # All windows and blocks of one copy yield the same passage, so deduplicate to verify it only once.
    candidates_df = matches_df.groupBy(
        "doc_id", *ROW_KEY, "item", passage.alias("passage")
    ).agg(F.min(begin).alias("begin"))

    shingles = _shingles(col("passage"), rules.shingle_words)
    shared_shingles = array_intersect(shingles, map_keys("weights"))
    weight = aggregate(
        shared_shingles,
        lit(0).cast("long"),
        lambda acc, shingle: acc + col("weights")[shingle],
    )
    first_word = col("begin") + array_position(shingles, get(shared_shingles, 0)) - 1
    scored_df = candidates_df.join(
        broadcast(items_df.select("item", "item_id", "weights", "total")), "item"
    ).select(
        "doc_id",
        *ROW_KEY,
        "item_id",
        first_word.alias("first_word"),
        (weight / col("total")).alias("similarity"),
    )
    return scored_df.filter(col("similarity") >= rules.similarity)


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD), 0)


def _shingles(words: Column, size: int) -> Column:
    """Return the shingles of ``size`` words, or a single shingle of all the words if there are fewer."""
    starts = sequence(lit(1), greatest(F.size(words) - size + 1, lit(1)))
    return transform(starts, lambda start: array_join(F.slice(words, start, size), " "))
