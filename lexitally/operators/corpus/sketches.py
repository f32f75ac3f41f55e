"""Approximate counts from sketches whose size does not grow with the vocabulary."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from lexitally.functions.draws import hash_uniform
from lexitally.functions.terms import pair_term, term_tag
from lexitally.functions.tokens import SIGN_INCLUDED_RULES, WORD, TokenRules
from lexitally.operators.corpus.counts import (
    count_by,
    explode_report_terms,
    word_counts,
)
from lexitally.operators.corpus.cumulative import fill_missing_steps_and_tags
from lexitally.operators.corpus.pairs import (
    DEFAULT_WINDOW,
    forward_pairs,
    filter_pairs_by_kind,
)
from lexitally.sources.shards import ShardList

# 2^15 registers: at most 32 kB per sketch, with a standard error of about 0.6%.
HLL_REGISTER_BITS = 15

# With this many buckets, each task merges at most about a thousand sketches for up to a million input splits.
_MERGE_BUCKETS = 1024


def distinct_term_sketches(
    lines: DataFrame,
    window: int = DEFAULT_WINDOW,
    rules: TokenRules = SIGN_INCLUDED_RULES,
) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of the terms per ``shard`` and ``tag``."""
    return (
        explode_report_terms(lines, window, rules, ["shard"])
        .groupBy("shard", term_tag(col("term")).alias("tag"))
        .agg(hll_sketch_agg("term", HLL_REGISTER_BITS).alias("sketch"))
    )


def estimate_distinct_terms(sketches: DataFrame, shards: Sequence[str]) -> DataFrame:
    """Return an ``estimate`` of the distinct term count per ``tag`` across the given shards."""
    return (
        sketches.filter(col("shard").isin(*shards))
        .groupBy("tag")
        .agg(_union_estimate())
    )


def estimate_vocabulary_growth(sketches: DataFrame, shards: ShardList) -> DataFrame:
    """Return an ``estimate`` of the cumulative distinct term count per ``step`` and ``tag``, including zeros."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("tag").orderBy("step")
    )
    step_sketches = fill_missing_steps_and_tags(shards.with_step(sketches), shards)
    return step_sketches.select(
        "step", "tag", hll_sketch_estimate(cumulative_sketch).alias("estimate")
    )


def heavy_word_pairs(
    lines: DataFrame,
    inverse_support: int = 10_000,
    window: int = DEFAULT_WINDOW,
    rules: TokenRules = SIGN_INCLUDED_RULES,
) -> DataFrame:
    """Return heavy-hitter word pairs whose count ``estimate`` exceeds ``total_pairs / inverse_support``.

    There are no false negatives. Estimates never undercount and overcount by at most half the threshold, so
    no pair below half the threshold is returned. Each task builds one frequent-items sketch (Misra-Gries),
    and the sketches are merged in two stages so that no single task receives them all.
    """
    # A sketch with m slots has an error of at most 3.5 N / m, and Spark allocates more slots than tracked items.
    max_items_tracked = lit(7 * inverse_support)
    term = pair_term("first_token", "second_token")
    partial_sketches = (
        filter_pairs_by_kind(
            forward_pairs(lines.select("line"), window, rules), WORD, WORD
        )
        .select(
            term.alias("term"), (spark_partition_id() % _MERGE_BUCKETS).alias("branch")
        )
        .groupBy("branch")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("term"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("pairs"),
        )
    )
    # Group by a constant so that a corpus without pairs produces no rows instead of an unusable sketch.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("pairs").alias("total_pairs"),
    )
    top_pairs = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * inverse_support)
    )
    estimates = merged_sketch.select(
        inline(top_pairs).alias("term", "estimate"), "total_pairs"
    )
    return estimates.filter(col("estimate") > col("total_pairs") / inverse_support)


@dataclass(frozen=True)
class CountMin:
    """A Count-Min sketch of word frequencies, stored as a ``cell, cnt`` table of at most ``width * depth`` rows.

    Estimates never undercount. With N words in the corpus, the probability of overcounting by more than e
    is at most ``(N / (e * width)) ** depth``: about 0.1% for ``e = N / 100000`` at the default size.
    """

    width: int = 1 << 19
    depth: int = 4

    def summarize(
        self, lines: DataFrame, rules: TokenRules = SIGN_INCLUDED_RULES
    ) -> DataFrame:
        """Build the sketch of a corpus. Sketches with the same dimensions can be merged with ``add_counts``."""
        words = lines.select(explode(rules.words("line")).alias("word"))
        return count_by(words.select(self._cells()), "cell")

    def estimate(
        self,
        sketch: DataFrame,
        lines: DataFrame,
        rules: TokenRules = SIGN_INCLUDED_RULES,
    ) -> DataFrame:
        """Return each distinct ``word`` in ``lines`` with an ``estimate`` of its count in the sketched corpus."""
        return (
            lines.select(explode(rules.words("line")).alias("word"))
            .distinct()
            .select("word", self._cells())
            .join(sketch, "cell", "left")
            .groupBy("word")
            .agg(F.min(coalesce("cnt", lit(0))).alias("estimate"))
        )

    def _cells(self) -> Column:
        cells = [
            row * self.width + pmod(xxhash64("word", lit(row)), self.width)
            for row in range(self.depth)
        ]
        return explode(array(*cells)).alias("cell")


def sampled_word_counts(
    lines: DataFrame,
    key_columns: Sequence[str],
    fraction: float = 0.1,
    seed: int = 0,
    rules: TokenRules = SIGN_INCLUDED_RULES,
) -> DataFrame:
    """Return an ``estimate`` of each word's count from a random ``fraction`` of the lines.

    Lines are sampled by hashing ``key_columns``, so row order and task retries do not change the sample.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    sample = lines.filter(hash_uniform(seed, *key_columns) <= fraction)
    estimate = F.round(col("cnt") / fraction).cast("bigint")
    return word_counts(sample, rules, name="word").select(
        "word", estimate.alias("estimate")
    )


def _union_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate")
