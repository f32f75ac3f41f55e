"""Cumulative results for every prefix of a shard list, computed in one pass over the text.

The input needs a ``shard`` column; unlisted shards are ignored. Running totals are sparse: a term has a row
only at the steps whose shard contains it. Per-step metrics are cumulative sums of deltas, and only the rows
that can appear in a report are forward-filled to the steps in between.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from lexitally.functions.terms import (
    NUMBER_WORD_PAIRS,
    TAGS,
    WORD_PAIRS,
    WORDS,
    frequency_sort_keys,
    term_tag,
)
from lexitally.functions.tokens import SIGN_INCLUDED_RULES, TokenRules
from lexitally.operators.corpus.counts import (
    count_by,
    explode_report_terms,
    word_counts,
)
from lexitally.operators.corpus.pairs import DEFAULT_WINDOW
from lexitally.operators.corpus.report import (
    RANK_PARTITION_COLUMNS,
    DEFAULT_REPORT_SPEC,
    ReportSpec,
    explode_by_task,
)
from lexitally.plans.joins import broadcast_limit
from lexitally.plans.scratch import materialize
from lexitally.plans.top_k import top_k
from lexitally.sources.shards import ShardList


def cumulative_reports(
    lines: DataFrame, shards: ShardList, spec: ReportSpec = DEFAULT_REPORT_SPEC
) -> DataFrame:
    """Build the frequency report for every step, as ``step, task, term, cnt``."""
    entries = explode_by_task(
        _reportable_totals(lines, shards, spec), spec, ["place", "until"]
    )
    return shards.place_as_step(
        _running_top_k(entries, spec.k, RANK_PARTITION_COLUMNS, shards).select(
            "place", "task", "term", "cnt"
        )
    )


def cumulative_summary(
    lines: DataFrame,
    file_counts: DataFrame,
    shards: ShardList,
    spec: ReportSpec = DEFAULT_REPORT_SPEC,
) -> DataFrame:
    """Return each step's ``label``, number of input ``files`` and task sizes, without building the reports.

    ``file_counts`` has the columns ``shard, files``.
    """
    tag = col("tag")
    is_new = col("previous_cnt") == 0
    deltas = (
        _reportable_totals(lines, shards, spec)
        .groupBy("place")
        .agg(
            F.sum(when(tag == WORDS, _term_count_delta(spec.target))).alias("task1"),
            F.sum(when(tag == WORD_PAIRS, _term_count_delta(spec.target))).alias(
                "task2"
            ),
            count_if((tag == WORDS) & is_new).alias("task3"),
            count_if((tag == NUMBER_WORD_PAIRS) & is_new).alias("task4"),
        )
    )
    sizes = {
        task: F.sum(task).over(Window.orderBy("step"))
        for task in deltas.drop("place").columns
    }
    sizes |= {task: least(sizes[task], lit(spec.k)) for task in ("task3", "task4")}
    steps = shards.places.join(deltas, "place", "left").fillna(0).withColumns(sizes)
    step_totals = steps.select(
        "step", *sizes, sum(map(col, sizes)).alias("total_lines")
    )
    return labelled_summary(step_totals, file_counts, shards)


def labelled_summary(
    sizes: DataFrame, file_counts: DataFrame, shards: ShardList
) -> DataFrame:
    """Return each step's ``label``, cumulative input ``files`` and task ``sizes``, filling missing sizes with zero."""
    running_window = Window.orderBy("step")
    label = array_join(collect_list("shard").over(running_window), "_").alias("label")
    steps = (
        shards.table.join(file_counts, "shard", "left")
        .join(sizes, "step", "left")
        .fillna(0)
    )
    return steps.select(
        "step",
        label,
        F.sum("files").over(running_window).alias("files"),
        *sizes.drop("step").columns,
    )


def direct_file_counts(listing: DataFrame) -> DataFrame:
    """Count the top-level ``files`` of each ``shard`` in a listing, including empty and hidden files."""
    return (
        listing.filter(~col("file_name").contains("/"))
        .groupBy("shard")
        .agg(F.count("*").alias("files"))
    )


def vocabulary_growth(
    lines: DataFrame,
    shards: ShardList,
    window: int = DEFAULT_WINDOW,
    rules: TokenRules = SIGN_INCLUDED_RULES,
) -> DataFrame:
    """Compute ``occurrences``, distinct ``terms``, ``singletons`` and ``new_terms`` for every step and tag."""
    deltas = (
        _running_totals(_term_counts(lines, shards, window, rules), shards)
        .groupBy("place", "tag")
        .agg(
            F.sum(col("cnt") - col("previous_cnt")).alias("occurrences"),
            F.sum(_term_count_delta(1)).alias("singletons"),
            count_if(col("previous_cnt") == 0).alias("new_terms"),
        )
    )
    running_window = Window.partitionBy("tag").orderBy("step")
    return fill_missing_steps_and_tags(shards.place_as_step(deltas), shards).select(
        "step",
        "tag",
        F.sum("occurrences").over(running_window).alias("occurrences"),
        F.sum("new_terms").over(running_window).alias("terms"),
        F.sum("singletons").over(running_window).alias("singletons"),
        "new_terms",
    )


def top_word_rank_changes(
    lines: DataFrame,
    shards: ShardList,
    k: int = 100,
    rules: TokenRules = SIGN_INCLUDED_RULES,
) -> DataFrame:
    """Return each step's top ``k`` words with their previous count and rank, even if that was outside the top ``k``."""
    totals = materialize(
        _running_totals(word_counts(shards.with_place(lines), rules, ["place"]), shards)
    )
    top_totals = _running_top_k(
        totals.withColumn("counted_at", col("place")), k, [], shards
    )
    previous_cnt = when(
        col("place") == col("counted_at"), col("previous_cnt")
    ).otherwise(col("cnt"))
    top_words = materialize(
        top_totals.withColumn("previous_cnt", previous_cnt).withColumnRenamed(
            "term", "word"
        )
    )
    ranked = top_words.join(
        _previous_ranks(totals, top_words, k * shards.size, shards),
        ["place", "word"],
        "left",
    )
    rank = col("rank").cast("bigint").alias("word_rank")
    return shards.place_as_step(
        ranked.select("place", "word", "cnt", rank, "previous_cnt", "previous_rank")
    )


def fill_missing_steps_and_tags(metrics: DataFrame, shards: ShardList) -> DataFrame:
    """Add a row of zeros for each ``step, tag`` missing from ``metrics``."""
    steps = shards.table.select("step", explode(lit(list(TAGS))).alias("tag"))
    return steps.join(metrics, ["step", "tag"], "left").fillna(0)


def _term_counts(
    lines: DataFrame, shards: ShardList, window: int, rules: TokenRules
) -> DataFrame:
    return count_by(
        explode_report_terms(shards.with_place(lines), window, rules, ["place"]),
        "term",
        "place",
    )


def _reportable_totals(
    lines: DataFrame, shards: ShardList, spec: ReportSpec
) -> DataFrame:
    """Compute running totals, pruning the many word pairs that are too rare in every shard to reach the target."""
    counts = materialize(_term_counts(lines, shards, spec.window, spec.rules))
    is_word_pair = term_tag(col("term")) == WORD_PAIRS
    candidate_pairs = counts.filter(
        (col("cnt") >= math.ceil(spec.target / max(shards.size, 1))) & is_word_pair
    )
    pair_counts = counts.join(
        materialize(candidate_pairs.select("term")), "term", "left_semi"
    )
    return _running_totals(
        counts.filter(~is_word_pair).unionByName(pair_counts), shards
    )


def _running_totals(counts: DataFrame, shards: ShardList) -> DataFrame:
    """Convert ``term, place, cnt`` to a running ``cnt`` with its ``previous_cnt`` and valid-``until`` position."""
    total = F.sum("cnt").over(Window.partitionBy("term").orderBy("place"))
    columns = {
        "cnt": total,
        "previous_cnt": total - col("cnt"),
        "until": _valid_until_position("term", shards),
    }
    return counts.withColumns(columns).withColumn("tag", term_tag(col("term")))


def _valid_until_position(key: str, shards: ShardList) -> Column:
    """Return the position just before the next row with the same key, or the last position if there is none."""
    return (
        lead("place", default=shards.size).over(
            Window.partitionBy(key).orderBy("place")
        )
        - 1
    )


def _term_count_delta(count: int) -> Column:
    """Return the change (+1, 0 or -1) a running total makes to the number of terms with exactly this ``count``."""
    return (col("cnt") == count).cast("int") - (col("previous_cnt") == count).cast(
        "int"
    )


def _running_top_k(
    totals: DataFrame, k: int, by: Sequence[str], shards: ShardList
) -> DataFrame:
    """Return the top ``k`` totals of each group at every shard position (``place``), with their ``rank``.

    Totals never decrease, so a row outside the top ``k`` cannot re-enter it. Rows are pruned at their first
    position and again at the start of each block of positions, before the rest are exploded to single positions.
    """
    for block_size in (math.isqrt(shards.size) + 1, 1):
        blocks = explode(
            sequence(floor(col("place") / block_size), floor(col("until") / block_size))
        )
        block_start = (col("block") * block_size).cast("int")
        clipped_range = {
            "place": greatest("place", block_start),
            "until": least("until", block_start + (block_size - 1)),
        }
        totals = (
            top_k(totals, k, frequency_sort_keys(), ["place", *by])
            .withColumn("block", blocks)
            .withColumns(clipped_range)
        )
    return top_k(totals, k, frequency_sort_keys(), ["place", *by], rank="rank")


def _previous_ranks(
    totals: DataFrame, top_words: DataFrame, max_top_rows: int, shards: ShardList
) -> DataFrame:
    """Compute ``previous_rank`` per ``place, word`` of ``top_words``, counting higher-ranked words to avoid a sort."""
    lookup_keys = top_words.select(
        (col("place") - 1).alias("before"), col("previous_cnt").alias("cnt"), "word"
    )
    if max_top_rows <= broadcast_limit(top_words.sparkSession):
        lookup_keys = broadcast(lookup_keys)
    ranks_within_ties = (
        totals.join(lookup_keys, "cnt")
        .filter(
            col("before").between(col("place"), col("until"))
            & (col("term") <= col("word"))
        )
        .groupBy("before", "cnt", "word")
        .count()
    )

    # n occurrences yield fewer than sqrt(2n) distinct counts per position, which keeps this histogram small.
    histogram_deltas = totals.select(
        "place", expr("stack(2, cnt, 1, previous_cnt, -1) AS (cnt, words)")
    )
    num_words = (
        F.sum(F.sum("words"))
        .over(Window.partitionBy("cnt").orderBy("place"))
        .alias("words")
    )
    histogram = (
        histogram_deltas.groupBy("place", "cnt")
        .agg(num_words, _valid_until_position("cnt", shards).alias("until"))
        .filter(col("words") > 0)
        .withColumn("before", explode(sequence("place", "until")))
        .withColumn(
            "above",
            F.sum("words").over(Window.partitionBy("before").orderBy(desc("cnt")))
            - col("words"),
        )
    )
    rank = (col("above") + col("count")).alias("previous_rank")
    return ranks_within_ties.join(histogram, ["before", "cnt"]).select(
        (col("before") + 1).alias("place"), "word", rank
    )
