"""Association measures for co-occurring tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log2, substring

from lexitally.functions.terms import frequency_sort_keys, pair_term
from lexitally.functions.tokens import (
    NUMBER,
    SIGN_INCLUDED_RULES,
    SIGN_EXCLUDED_RULES,
    WORD,
    TokenRules,
)
from lexitally.functions.values import is_full_match
from lexitally.operators.corpus.counts import count_by
from lexitally.operators.corpus.pairs import (
    DEFAULT_WINDOW,
    adjacent_pairs,
    estimate_pair_count,
    forward_pairs,
    filter_pairs_by_kind,
)
from lexitally.plans.joins import lookup_join
from lexitally.plans.packed import packed_counts
from lexitally.plans.scratch import materialize
from lexitally.plans.top_k import top_k

# Matches the years 1000 to 2099, with an optional sentence-ending period.
YEAR_PATTERN = r"(?:1[0-9]|20)[0-9]{2}\.?"


def next_token_probabilities(
    lines: DataFrame, rules: TokenRules = SIGN_EXCLUDED_RULES
) -> DataFrame:
    """Compute the conditional ``probability`` of the second token given the first, for each adjacent pair."""
    counts = materialize(
        count_by(adjacent_pairs(lines, rules), "first_token", "second_token")
    )
    return _with_total(counts, "first_token", "followed", counts).select(
        "first_token",
        "second_token",
        "cnt",
        (col("cnt") / col("followed")).alias("probability"),
    )


def collocation_scores(
    lines: DataFrame,
    min_count: int = 5,
    window: int = DEFAULT_WINDOW,
    rules: TokenRules = SIGN_INCLUDED_RULES,
) -> DataFrame:
    """Score word pairs by pointwise mutual information in bits (``pmi``) and the ``dice`` coefficient.

    Pairs below ``min_count`` are excluded from the output, but still count toward their words' totals.
    """
    pairs = filter_pairs_by_kind(forward_pairs(lines, window, rules), WORD, WORD)
    counts = materialize(
        count_by(
            pairs,
            col("first_token").alias("first_word"),
            col("second_token").alias("second_word"),
        )
    )
    frequent_pairs = counts.filter(col("cnt") >= min_count)
    frequent_pairs = _with_total(frequent_pairs, "first_word", "as_first", counts)
    frequent_pairs = _with_total(frequent_pairs, "second_word", "as_second", counts)
    cnt, first_total, second_total = map(col, ("cnt", "as_first", "as_second"))
    total_pairs = counts.agg(F.sum("cnt")).scalar()
    return frequent_pairs.select(
        "first_word",
        "second_word",
        "cnt",
        log2(
            cnt.cast("double")
            * total_pairs
            / (first_total.cast("double") * second_total)
        ).alias("pmi"),
        (2 * cnt / (first_total + second_total)).alias("dice"),
    )


def top_neighbors(stripes: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent neighbours in each stripe, with their ``share`` of the stripe's total."""
    top = _top_with_total(stripes.filter(col("cnt") > 0), "token", "neighbor", k)
    return top.select(
        "token",
        "neighbor_rank",
        "neighbor",
        "cnt",
        (col("cnt") / col("total")).alias("share"),
    )


def pair_distance_profile(
    lines: DataFrame,
    window: int = 5,
    min_count: int = 5,
    rules: TokenRules = SIGN_INCLUDED_RULES,
) -> DataFrame:
    """Count word pairs, pivoted by distance into ``d1``, ``d2``, etc. A fixed phrase occurs at a single distance."""
    distances = range(1, window + 1)
    distance_flags = [
        (col("distance") == distance).alias(f"d{distance}") for distance in distances
    ]
    pairs = filter_pairs_by_kind(forward_pairs(lines, window, rules), WORD, WORD)
    occurrences = pairs.select(
        pair_term("first_token", "second_token").alias("term"), *distance_flags
    )
    return packed_counts(
        occurrences, ["term"], estimate_pair_count(lines, window), min_count
    )


def top_words_per_year(
    lines: DataFrame,
    k: int = 5,
    window: int = DEFAULT_WINDOW,
    rules: TokenRules = SIGN_INCLUDED_RULES,
) -> DataFrame:
    """Return the ``k`` words that most often follow each year, with the year's total pair count as ``year_total``."""
    pairs = filter_pairs_by_kind(forward_pairs(lines, window, rules), NUMBER, WORD)
    counts = count_by(
        pairs.filter(is_full_match(col("first_token"), YEAR_PATTERN)),
        substring("first_token", 1, 4).try_cast("int").alias("year_no"),
        col("second_token").alias("word"),
    )
    return _top_with_total(counts, "year_no", "word", k).select(
        "year_no", "word_rank", "word", "cnt", col("total").alias("year_total")
    )


def _with_total(
    df: DataFrame, join_key: str, name: str, counts: DataFrame
) -> DataFrame:
    """Add a column ``name`` with the sum of ``cnt`` in ``counts`` for each row's join key."""
    totals = counts.groupBy(join_key).agg(F.sum("cnt").alias(name))
    return lookup_join(df, materialize(totals), [join_key], name)


def _top_with_total(
    counts: DataFrame, group_col: str, item_col: str, k: int
) -> DataFrame:
    """Return each group's top ``k`` items and its ``total``. The join follows the top-k filter to avoid skew."""
    top = top_k(
        counts, k, frequency_sort_keys(item_col), [group_col], rank=f"{item_col}_rank"
    )
    return top.join(
        counts.groupBy(group_col).agg(F.sum("cnt").alias("total")), group_col
    )
