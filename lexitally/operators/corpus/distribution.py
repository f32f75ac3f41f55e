"""Term frequency distribution statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from lexitally.functions.terms import frequency_sort_keys
from lexitally.functions.tokens import SIGN_INCLUDED_RULES, TokenRules
from lexitally.operators.corpus.counts import word_counts
from lexitally.plans.running import running_totals


def frequency_spectrum(tagged_counts: DataFrame) -> DataFrame:
    """For each tag and count, return the number of ``terms``, cumulative ``terms_at_least`` and ``first_term``.

    n occurrences yield fewer than sqrt(2n) distinct counts, which keeps the window partitions small.
    """
    running_window = Window.partitionBy("tag").orderBy(desc("cnt"))
    return (
        tagged_counts.groupBy("tag", "cnt")
        .agg(count("*").alias("terms"), F.min("term").alias("first_term"))
        .select(
            "tag",
            "cnt",
            "terms",
            F.sum("terms").over(running_window).alias("terms_at_least"),
            "first_term",
        )
    )


def word_rank_coverage(
    lines: DataFrame, rules: TokenRules = SIGN_INCLUDED_RULES
) -> DataFrame:
    """Return each word's ``word_rank`` and ``coverage``, the cumulative share of word occurrences up to that rank."""
    counts = word_counts(lines, rules, name="word").withColumn("words", lit(1))
    return running_totals(counts, ["words", "cnt"], frequency_sort_keys("word")).select(
        "word",
        "cnt",
        col("words_running").alias("word_rank"),
        (col("cnt_running") / col("cnt_total")).alias("coverage"),
    )
