"""The four-task frequency report: ``task, term, cnt``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, explode, when

from lexitally.functions.terms import (
    NUMBER_WORD_PAIRS,
    WORD_PAIRS,
    WORDS,
    frequency_sort_keys,
)
from lexitally.functions.tokens import SIGN_INCLUDED_RULES, TokenRules
from lexitally.operators.corpus.counts import tagged_counts
from lexitally.operators.corpus.pairs import DEFAULT_WINDOW
from lexitally.plans.top_k import top_k

# The labels of the four tasks.
EXACT_WORDS = "TASK1"
EXACT_WORD_PAIRS = "TASK2"
TOP_WORDS = "TASK3"
TOP_NUMBER_WORD_PAIRS = "TASK4"
TASKS = (EXACT_WORDS, EXACT_WORD_PAIRS, TOP_WORDS, TOP_NUMBER_WORD_PAIRS)

# Columns that partition the output of ``explode_by_task`` for top-k ranking.
RANK_PARTITION_COLUMNS = ("task", "_alone")


@dataclass(frozen=True)
class ReportSpec:
    """Report settings: the exact-count target, top-k size, pair window and tokenization rules."""

    target: int = 1000
    k: int = 100
    window: int = DEFAULT_WINDOW
    rules: TokenRules = SIGN_INCLUDED_RULES

    def __post_init__(self) -> None:
        if min(self.target, self.k, self.window) < 1:
            raise ValueError("target, k and window must each be at least 1")


DEFAULT_REPORT_SPEC = ReportSpec()


def frequency_report(
    lines: DataFrame, spec: ReportSpec = DEFAULT_REPORT_SPEC, by: Sequence[str] = ()
) -> DataFrame:
    """Report words and word pairs with exactly the target count, plus the top words and number:word pairs."""
    return report_from_counts(
        tagged_counts(lines, spec.window, spec.rules, by), spec, by
    )


def report_from_counts(
    counts: DataFrame, spec: ReportSpec = DEFAULT_REPORT_SPEC, by: Sequence[str] = ()
) -> DataFrame:
    """Build the report from tagged counts in a single pass, without caching."""
    return top_k(
        explode_by_task(counts, spec, by),
        spec.k,
        frequency_sort_keys(),
        [*by, *RANK_PARTITION_COLUMNS],
    ).drop("_alone")


def explode_by_task(
    counts: DataFrame, spec: ReportSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Explode each tagged count into one row per ``task`` it is eligible for.

    This lets all four tasks share one top-k over ``RANK_PARTITION_COLUMNS``. In the exact-count tasks, each
    term has its own partition and is always kept; in the top-k tasks, terms are ranked within the task.
    """
    tag = col("tag")
    matches_target = col("cnt") == spec.target
    exact_task = when(tag == WORDS, EXACT_WORDS).when(
        tag == WORD_PAIRS, EXACT_WORD_PAIRS
    )
    top_task = when(tag == WORDS, TOP_WORDS).when(
        tag == NUMBER_WORD_PAIRS, TOP_NUMBER_WORD_PAIRS
    )
    return (
        counts.filter(matches_target | (tag != WORD_PAIRS))
        .select(
            *by,
            explode(array(when(matches_target, exact_task), top_task)).alias("task"),
            "term",
            "cnt",
        )
        .filter(col("task").isNotNull())
        .withColumn(
            "_alone", when(col("task").isin(EXACT_WORDS, EXACT_WORD_PAIRS), col("term"))
        )
    )


def report_summary(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return row counts per task as ``task1`` to ``task4``, including zeros, and their sum as ``total_lines``."""
    task_counts = [count_if(col("task") == task).alias(task.lower()) for task in TASKS]
    return report.groupBy(*by).agg(*task_counts, count("task").alias("total_lines"))
