"""Inverted index, TF-IDF keywords and concordance. Input lines require ``file_id`` and ``line_no`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    ln,
    posexplode,
)

from lexitally.functions.terms import score_sort_keys
from lexitally.functions.tokens import SIGN_INCLUDED_RULES, TokenRules
from lexitally.operators.corpus.counts import word_counts
from lexitally.operators.corpus.tokens import token_contexts
from lexitally.plans.joins import LookupSize, broadcast_limit, lookup_join
from lexitally.plans.scratch import materialize
from lexitally.plans.top_k import top_k


def word_file_index(
    lines: DataFrame, rules: TokenRules = SIGN_INCLUDED_RULES
) -> DataFrame:
    """Return ``cnt``, ``line_count`` and ``first_line_no`` per word and file, with the word's ``file_count``."""
    # Explode each line's words followed by its distinct words, so one aggregation counts occurrences and lines.
    exploded_words = posexplode(concat("words", array_distinct("words"))).alias(
        "place", "word"
    )
    postings = (
        lines.select("file_id", "line_no", rules.words("line").alias("words"))
        .withColumn("occurrences", array_size("words"))
        .select("file_id", "line_no", "occurrences", exploded_words)
        .groupBy("word", "file_id")
        .agg(
            count_if(col("place") < col("occurrences")).alias("cnt"),
            count_if(col("place") >= col("occurrences")).alias("line_count"),
            F.min("line_no").alias("first_line_no"),
        )
    )
    return _with_file_count(materialize(postings))


def file_keywords(
    lines: DataFrame, k: int = 5, rules: TokenRules = SIGN_INCLUDED_RULES
) -> DataFrame:
    """Return the top ``k`` words per file by TF-IDF ``score``. Files without words are excluded from the IDF."""
    postings = materialize(word_counts(lines, rules, ["file_id"], name="word"))
    total_files = postings.agg(count_distinct("file_id")).scalar()
    scored = _with_file_count(postings).withColumn(
        "score", col("cnt") * ln(total_files / col("file_count"))
    )
    return top_k(
        scored, k, score_sort_keys("score", 6, "word"), ["file_id"], rank="word_rank"
    )


def exact_count_concordance(
    lines: DataFrame,
    target: int = 1000,
    width: int = 2,
    rules: TokenRules = SIGN_INCLUDED_RULES,
) -> DataFrame:
    """Return every occurrence of words whose count equals ``target``, with ``width`` context tokens per side."""
    left_offsets = {f"left_{distance}": -distance for distance in range(width, 0, -1)}
    right_offsets = {f"right_{distance}": distance for distance in range(1, width + 1)}
    frequent_words = materialize(
        word_counts(lines, rules, name="token").filter(col("cnt") >= target)
    )
    matches_target = col("cnt") == target
    contexts = token_contexts(
        lines.select("file_id", "line_no", "line"), left_offsets | right_offsets, rules
    )
    lookup_size = LookupSize.of(frequent_words.filter(matches_target), "cnt")
    if lookup_size.entries <= broadcast_limit(lines.sparkSession):
        occurrences = lookup_join(
            contexts,
            frequent_words.filter(matches_target),
            ["token"],
            "cnt",
            size=lookup_size,
        )
    else:
        # Include words above the target count so the join can detect skewed keys, then filter them out.
        occurrences = lookup_join(contexts, frequent_words, ["token"], "cnt").filter(
            matches_target
        )
    return occurrences.select(
        "file_id",
        "line_no",
        "pos",
        col("token").alias("word"),
        concat_ws(" ", *left_offsets).alias("left_context"),
        concat_ws(" ", *right_offsets).alias("right_context"),
    )


def _with_file_count(postings: DataFrame) -> DataFrame:
    file_counts = postings.groupBy("word").agg(count("*").alias("file_count"))
    return lookup_join(postings, materialize(file_counts), ["word"], "file_count")
