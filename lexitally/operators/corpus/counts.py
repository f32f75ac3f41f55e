"""Term count tables with the schema ``term, cnt``.

Each takes one pass over the text and one shuffle. Thanks to map-side partial aggregation, even
the most frequent term shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when

from lexitally.functions.terms import TAGS, frequency_sort_keys, pair_term, term_tag
from lexitally.functions.tokens import (
    NUMBER,
    SIGN_INCLUDED_RULES,
    SIGN_EXCLUDED_RULES,
    WORD,
    TokenRules,
    is_word,
)
from lexitally.operators.corpus.pairs import (
    DEFAULT_WINDOW,
    adjacent_pairs,
    estimate_pair_count,
    forward_pairs,
    forward_offsets,
    filter_pairs_by_kind,
)
from lexitally.operators.corpus.tokens import token_contexts
from lexitally.plans.packed import packed_counts
from lexitally.plans.top_k import top_k


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count the rows for each key, as ``cnt``."""
    return df.groupBy(*keys).agg(count("*").alias("cnt"))


def add_counts(counts: DataFrame) -> DataFrame:
    """Sum ``cnt``, grouping by all other columns."""
    keys = [column for column in counts.columns if column != "cnt"]
    return counts.groupBy(*keys).agg(F.sum("cnt").alias("cnt"))


def token_counts(
    lines: DataFrame, rules: TokenRules = SIGN_EXCLUDED_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each word and number."""
    return count_by(
        lines.select(*by, explode(rules.tokens("line")).alias("term")), *by, "term"
    )


def word_counts(
    lines: DataFrame,
    rules: TokenRules = SIGN_INCLUDED_RULES,
    by: Sequence[str] = (),
    name: str = "term",
) -> DataFrame:
    """Count the occurrences of each word. ``name`` is the output column that holds the word."""
    return count_by(
        lines.select(*by, explode(rules.words("line")).alias(name)), *by, name
    )


def adjacent_pair_counts(
    lines: DataFrame, rules: TokenRules = SIGN_EXCLUDED_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each ordered pair of adjacent tokens (bigram)."""
    return _count_pairs(adjacent_pairs(lines, rules), by)


def token_and_pair_counts(
    lines: DataFrame, rules: TokenRules = SIGN_EXCLUDED_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the union of ``token_counts`` and ``adjacent_pair_counts`` in a single pass."""
    terms = explode(array("token", pair_term("token", "following"))).alias("term")
    occurrences = token_contexts(lines, {"following": 1}, rules).select(*by, terms)
    return count_by(occurrences.filter(col("term").isNotNull()), *by, "term")


def word_pair_counts(
    lines: DataFrame,
    window: int = DEFAULT_WINDOW,
    rules: TokenRules = SIGN_INCLUDED_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the pairs in which a word is followed by a word within ``window`` tokens."""
    return _count_pairs(
        filter_pairs_by_kind(forward_pairs(lines, window, rules), WORD, WORD), by
    )


def number_word_pair_counts(
    lines: DataFrame,
    window: int = DEFAULT_WINDOW,
    rules: TokenRules = SIGN_INCLUDED_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the pairs in which a number is followed by a word within ``window`` tokens."""
    return _count_pairs(
        filter_pairs_by_kind(forward_pairs(lines, window, rules), NUMBER, WORD), by
    )


def explode_report_terms(
    lines: DataFrame,
    window: int = DEFAULT_WINDOW,
    rules: TokenRules = SIGN_INCLUDED_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Explode lines into one ``term`` row per occurrence of a word, word:word pair or number:word pair."""
    offsets = forward_offsets(window)
    token = col("token")
    pairs = [
        when(is_word(col(context_col)), pair_term(token, context_col))
        for context_col in offsets
    ]
    terms = explode(array(when(is_word(token), token), *pairs)).alias("term")
    contexts = token_contexts(lines.select(*by, "line"), offsets, rules)
    return contexts.select(*by, terms).filter(col("term").isNotNull())


def tagged_counts(
    lines: DataFrame,
    window: int = DEFAULT_WINDOW,
    rules: TokenRules = SIGN_INCLUDED_RULES,
    by: Sequence[str] = (),
    packed: bool = False,
) -> DataFrame:
    """Count words, word:word pairs and number:word pairs, as ``tag, term, cnt``.

    The tag can be derived from the term, so it is added after aggregation to reduce the shuffle size.
    ``packed`` gives the same counts using far less disk, at the cost of an extra scan and a pass through Arrow.
    """
    terms = explode_report_terms(lines, window, rules, by)
    keys = [*by, "term"]
    counts = (
        packed_counts(terms, keys, estimate_pair_count(lines, window))
        if packed
        else count_by(terms, *keys)
    )
    return counts.select(*by, term_tag(col("term")).alias("tag"), "term", "cnt")


def filter_by_tag(counts: DataFrame, tag: str) -> DataFrame:
    """Filter tagged counts to a single tag and drop the ``tag`` column."""
    if tag not in TAGS:
        raise ValueError(f"a tag is one of {', '.join(TAGS)}, not {tag}")
    return counts.filter(col("tag") == tag).drop("tag")


def terms_with_count(counts: DataFrame, target: int) -> DataFrame:
    """Return the terms that occur exactly ``target`` times."""
    return counts.filter(col("cnt") == target)


def top_terms(counts: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent terms, breaking ties by term in ascending byte order."""
    return top_k(counts, k, frequency_sort_keys())


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum term counts across shards. ``shard_count`` is the number of shards that contain the term."""
    return counts.groupBy("term").agg(
        F.sum("cnt").alias("cnt"), count("*").alias("shard_count")
    )


def _count_pairs(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    return count_by(pairs, *by, pair_term("first_token", "second_token").alias("term"))
