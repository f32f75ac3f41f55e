"""Term frequency comparisons across corpus shards. Input lines require a ``shard`` column."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    ln,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from lexitally.functions.terms import frequency_sort_keys, score_sort_keys
from lexitally.functions.tokens import SIGN_INCLUDED_RULES, TokenRules
from lexitally.operators.corpus.counts import tagged_counts, word_counts
from lexitally.operators.corpus.report import DEFAULT_REPORT_SPEC, ReportSpec
from lexitally.plans.joins import LookupSize, lookup_join
from lexitally.plans.scratch import materialize, summarize
from lexitally.plans.top_k import top_k

_COUNTS_PER_TASK = 1_000_000


def top_terms_per_shard(
    lines: DataFrame, spec: ReportSpec = DEFAULT_REPORT_SPEC
) -> DataFrame:
    """Return the top terms per shard and tag, with their ``corpus_cnt`` across all shards."""
    counts = materialize(tagged_counts(lines, spec.window, spec.rules, ["shard"]))
    keys = ["shard", "tag"]
    top_terms = materialize(
        top_k(
            _top_k_candidates(counts, spec.k, keys),
            spec.k,
            frequency_sort_keys(),
            keys,
            rank="term_rank",
        )
    )
    totals = (
        counts.join(top_terms, "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("cnt").alias("corpus_cnt"))
    )
    return top_terms.join(totals, "term").select(
        "shard", "tag", "term_rank", "term", "cnt", "corpus_cnt"
    )


def shard_keywords(
    lines: DataFrame, k: int = 20, rules: TokenRules = SIGN_INCLUDED_RULES
) -> DataFrame:
    """Return the ``k`` most over-represented words per shard, by log-likelihood against all other shards."""
    counts = materialize(word_counts(lines, rules, ["shard"], name="word"))
    shard_sizes = materialize(_shard_sizes(counts))
    cnt, other_cnt, size, other_size = map(
        col, ("cnt", "other_cnt", "size", "other_size")
    )
    pooled_rate = (cnt + other_cnt) / (size + other_size)
    score = 2 * (
        _times_log_ratio(cnt, size * pooled_rate)
        + _times_log_ratio(other_cnt, other_size * pooled_rate)
    )
    scored = (
        lookup_join(counts, shard_sizes, ["shard"], "size")
        .withColumn("other_cnt", F.sum("cnt").over(Window.partitionBy("word")) - cnt)
        .withColumn("other_size", shard_sizes.agg(F.sum("size")).scalar() - size)
        # Cast to decimal because these products overflow 64-bit integers on a large corpus.
        .filter(
            cnt.cast("decimal(19)") * other_size > other_cnt.cast("decimal(19)") * size
        )
        .select("shard", "word", "cnt", "other_cnt", score.alias("score"))
    )
    return top_k(
        scored, k, score_sort_keys("score", 6, "word"), ["shard"], rank="word_rank"
    )


def shard_divergence(
    lines: DataFrame, rules: TokenRules = SIGN_INCLUDED_RULES, block: int = 256
) -> DataFrame:
    """Compute the pairwise Jensen-Shannon divergence, in bits, between the shards' word distributions.

    Shards with no words in common have divergence 1, and each shared word reduces it. The result matrix is
    split into tiles of ``block`` by ``block`` shards. Each task aggregates one tile over a hash bucket of
    words, which avoids generating a row per word and shard pair.
    """
    counts = materialize(word_counts(lines, rules, ["shard"], name="word"))
    shard_sizes = counts.groupBy("shard").agg(
        F.sum("cnt").alias("size"), count("*").alias("words")
    )
    shards = materialize(
        shard_sizes.withColumn("place", row_number().over(Window.orderBy("shard")) - 1)
    )
    lookup_size = LookupSize.of(shards, "words")
    shard_block = floor(col("place") / block)
    other_block = col("other_block")
    max_block_rows = (
        summarize(
            shards.groupBy(shard_block).agg(F.sum("words").alias("words")),
            words=F.max("words"),
        )["words"]
        or 1
    )

    def aggregate_tile(key: tuple, table: pa.Table) -> pa.Table:
        row_range, col_range = (
            range(lookup_size.entries)[index.as_py() * block :][:block]
            for index in key[:2]
        )
        return _compute_tile_overlaps(table, row_range, col_range)

    block_ids = explode(sequence(lit(0), lit((lookup_size.entries - 1) // block)))
    word_probs = (
        lookup_join(counts, shards, ["shard"], "words", size=lookup_size)
        .withColumn("other_block", block_ids)
        .select(
            least(shard_block, other_block).alias("row"),
            greatest(shard_block, other_block).alias("column"),
            pmod(
                xxhash64("word"), lit(math.ceil(2 * max_block_rows / _COUNTS_PER_TASK))
            ).alias("slice"),
            "word",
            "place",
            (col("cnt") / col("size")).alias("share"),
        )
    )
    pairs = (
        word_probs.groupBy("row", "column", "slice")
        .applyInArrow(
            aggregate_tile, "a bigint, b bigint, shared bigint, overlap double"
        )
        .groupBy("a", "b")
        .agg(
            F.sum("shared").alias("shared_words"),
            greatest(1 - F.sum("overlap"), lit(0.0)).alias("divergence"),
        )
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            shards.select(
                col("place").alias(side), col("shard").alias(f"shard_{side}")
            ),
            side,
        )
    return pairs.select("shard_a", "shard_b", "shared_words", "divergence")


def _compute_tile_overlaps(
    table: pa.Table, row_range: range, col_range: range
) -> pa.Table:
    """For each shard pair in a tile, count shared words in ``table`` and sum the reduction in divergence."""

    def entropy_term(prob: np.ndarray) -> np.ndarray:
        return -prob * np.log2(prob)

    table = table.sort_by([("word", "ascending"), ("place", "ascending")])
    word_ids = (
        table["word"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    shard_ids = table["place"].to_numpy()
    probs = table["share"].to_numpy()
    # Sort-merge self-join on word: match each row in the first block with later rows in the second block.
    left = np.flatnonzero(shard_ids < row_range.stop)
    min_right_shard = np.maximum(shard_ids[left] + 1, col_range.start)
    right = np.searchsorted(
        word_ids * col_range.stop + shard_ids,
        word_ids[left] * col_range.stop + min_right_shard,
    )
    word_ids = np.append(word_ids, -1)
    shared = np.zeros((len(row_range), len(col_range)), np.int64)
    overlap = np.zeros((len(row_range), len(col_range)))
    while len(matches := np.flatnonzero(word_ids[left] == word_ids[right])):
        left, right = left[matches], right[matches]
        cells = (shard_ids[left] - row_range.start, shard_ids[right] - col_range.start)
        p = probs[left]
        q = probs[right]
        np.add.at(shared, cells, 1)
        np.add.at(
            overlap,
            cells,
            (entropy_term(p) + entropy_term(q) - entropy_term(p + q)) / 2,
        )
        right += 1
    a, b = np.nonzero(np.less.outer(row_range, col_range))
    return pa.table(
        {
            "a": a + row_range.start,
            "b": b + col_range.start,
            "shared": shared[a, b],
            "overlap": overlap[a, b],
        }
    )


def _top_k_candidates(counts: DataFrame, k: int, by: Sequence[str]) -> DataFrame:
    """Keep rows at or above their group's k-th highest count, to avoid sorting the long tail of rare terms."""
    num_higher_terms = F.sum("count").over(
        Window.partitionBy(*by).orderBy(desc("cnt"))
    ) - col("count")
    thresholds = (
        counts.groupBy(*by, "cnt")
        .count()
        .withColumn("ahead", num_higher_terms)
        .groupBy(*by)
        .agg(
            F.min(when(col("ahead") < k, col("cnt"))).alias("floor"),
            F.sum("count").alias("terms"),
        )
    )
    return lookup_join(counts, materialize(thresholds), by, "terms").filter(
        col("cnt") >= col("floor")
    )


def _shard_sizes(counts: DataFrame) -> DataFrame:
    """Return the total word occurrences per ``shard`` as ``size``."""
    return counts.groupBy("shard").agg(F.sum("cnt").alias("size"))


def _times_log_ratio(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * ln(observed / expected)).otherwise(0.0)
