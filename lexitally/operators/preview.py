"""Previews of the first few rows of a table. Each uses an explicit sort order so that results are deterministic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from lexitally.functions.terms import frequency_sort_keys
from lexitally.functions.tokens import SIGN_INCLUDED_RULES, TokenRules
from lexitally.operators.corpus.report import TOP_NUMBER_WORD_PAIRS, TOP_WORDS
from lexitally.operators.corpus.tokens import typed_tokens
from lexitally.plans.top_k import top_k


def preview_rows(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """Return the first ``n`` rows."""
    return top_k(df, n, order_by)


def preview_lines(lines: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """Return the first ``n`` lines as ``idx, line``, numbered from 1. Null lines become empty strings."""
    return top_k(lines, n, order_by, rank="idx").select(
        "idx", coalesce("line", lit("")).alias("line")
    )


def preview_tokens(
    lines: DataFrame,
    order_by: Sequence[str],
    n: int = 20,
    rules: TokenRules = SIGN_INCLUDED_RULES,
) -> DataFrame:
    """Return the first ``n`` tokens as ``idx, kind, token``, numbered from 1."""
    # The first n tokens fall within the first n lines that contain a token, so only those need tokenizing.
    first_lines = top_k(lines.filter(rules.has_token("line")), n, order_by)
    first_tokens = top_k(
        typed_tokens(first_lines, rules), n, [*order_by, "pos"], rank="idx"
    )
    return first_tokens.select("idx", "kind", "token")


def preview_report(report: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` words and the top ``n`` number-word pairs from a report."""
    top_lists = report.filter(col("task").isin(TOP_WORDS, TOP_NUMBER_WORD_PAIRS))
    return top_k(top_lists, n, frequency_sort_keys(), ["task"])
