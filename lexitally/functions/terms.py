"""Column expressions for terms, the unit of counting: a token or a pair formatted as ``first:second``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asc, col, concat, desc, floor, lit, when

from lexitally.functions.tokens import is_number

# Tags for the three term types in a report.
WORDS = "W"
WORD_PAIRS = "PWW"
NUMBER_WORD_PAIRS = "PNW"
TAGS = (WORDS, WORD_PAIRS, NUMBER_WORD_PAIRS)

PAIR_SEPARATOR = ":"


def pair_term(first: Column | str, second: Column | str) -> Column:
    """Return ``first:second``, or null if either token is null."""
    return concat(first, lit(PAIR_SEPARATOR), second)


def is_pair(term: Column) -> Column:
    """Return whether a term is a pair rather than a single token."""
    return term.contains(PAIR_SEPARATOR)


def term_tag(term: Column) -> Column:
    """Return the tag for a term, which must be a word or a pair ending in a word."""
    return (
        when(~is_pair(term), WORDS)
        .when(is_number(term), NUMBER_WORD_PAIRS)
        .otherwise(WORD_PAIRS)
    )


def frequency_sort_keys(term_col: str = "term") -> list[Column]:
    """Return sort keys for descending ``cnt``, breaking ties by the full term in byte order."""
    return [desc("cnt"), asc(term_col)]


def score_sort_keys(score_col: str, decimals: int, term_col: str) -> list[Column]:
    """Return sort keys for descending score, breaking ties by term.

    Scores are rounded to ``decimals`` places so that floating-point noise cannot reorder terms.
    """
    # Spark's built-in rounding converts through a decimal string, which would cost more than the sort.
    return [floor(col(score_col) * 10**decimals + 0.5).desc(), asc(term_col)]
