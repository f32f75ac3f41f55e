"""Corpus tokenization, with line and token count metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    octet_length,
    posexplode,
)

from lexitally.functions.tokens import (
    SIGN_INCLUDED_RULES,
    SIGN_EXCLUDED_RULES,
    TokenRules,
    is_number,
    is_word,
    token_kind,
    pieces,
)
from lexitally.functions.values import is_full_match
from lexitally.plans.scratch import summarize

# Metric names.
TOTAL_LINES = "TOTAL_LINES"
VALID_WORD_TOKENS = "VALID_WORD_TOKENS"
VALID_NUMBER_TOKENS = "VALID_NUMBER_TOKENS"


def raw_tokens(lines: DataFrame) -> DataFrame:
    """Return all unfiltered tokens as ``pos, token``. ``pos`` is zero-based within each line."""
    return lines.select("*", posexplode(pieces("line")).alias("pos", "token")).drop(
        "line"
    )


def valid_tokens(
    lines: DataFrame, rules: TokenRules = SIGN_INCLUDED_RULES
) -> DataFrame:
    """Return valid tokens as ``pos, token``. Positions are assigned after filtering."""
    return lines.select(
        "*", posexplode(rules.tokens("line")).alias("pos", "token")
    ).drop("line")


def typed_tokens(
    lines: DataFrame, rules: TokenRules = SIGN_INCLUDED_RULES
) -> DataFrame:
    """Return valid tokens as ``pos, token, kind``."""
    return valid_tokens(lines, rules).withColumn("kind", token_kind(col("token")))


def word_tokens(lines: DataFrame, rules: TokenRules = SIGN_INCLUDED_RULES) -> DataFrame:
    """Return words as ``pos, token``, where ``pos`` is the position among all valid tokens in the line."""
    return valid_tokens(lines, rules).filter(is_word(col("token")))


def number_tokens(
    lines: DataFrame, rules: TokenRules = SIGN_INCLUDED_RULES
) -> DataFrame:
    """Return numbers as ``pos, token``, where ``pos`` is the position among all valid tokens in the line."""
    return valid_tokens(lines, rules).filter(is_number(col("token")))


def numbers_by_sign_rule(lines: DataFrame) -> DataFrame:
    """Return raw tokens that are valid numbers under at least one sign rule.

    ``sign_counted`` flags those valid when the length includes the sign, and ``sign_free`` when it does not.
    """
    token = col("token")
    return (
        raw_tokens(lines)
        .withColumnRenamed("pos", "piece_pos")
        .filter(is_number(token))
        .withColumn(
            "sign_counted", is_full_match(token, SIGN_INCLUDED_RULES.number_pattern)
        )
        .withColumn(
            "sign_free", is_full_match(token, SIGN_EXCLUDED_RULES.number_pattern)
        )
        .filter(col("sign_counted") | col("sign_free"))
    )


def token_contexts(
    lines: DataFrame, offsets: Mapping[str, int], rules: TokenRules
) -> DataFrame:
    """Return tokens as ``pos, token``, plus one column per offset with the token at that relative position.

    ``{"before": -1, "after": 1}`` adds both neighbors. Offsets beyond the line boundaries yield null.
    Zipping shifted copies of the token array avoids a shuffle and is linear in the line length.
    """
    tokens = col("_tokens")
    shifted = [_shift(tokens, offset).alias(name) for name, offset in offsets.items()]
    contexts = posexplode(arrays_zip(tokens.alias("token"), *shifted)).alias(
        "pos", "_context"
    )
    passthrough_columns = [column for column in lines.columns if column != "line"]
    return (
        lines.select(*passthrough_columns, rules.tokens("line").alias("_tokens"))
        .select(*passthrough_columns, contexts)
        .select(*passthrough_columns, "pos", "_context.*")
    )


def text_bytes(lines: DataFrame) -> int:
    """Return the total text size in bytes, used to partition work. Scans the lines without tokenizing them."""
    return summarize(lines, size=F.sum(octet_length("line")))["size"] or 0


def line_totals(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count lines per group as ``TOTAL_LINES``, including blank lines."""
    return lines.groupBy(*by).agg(count("*").alias(TOTAL_LINES))


def token_totals(
    lines: DataFrame, rules: TokenRules = SIGN_INCLUDED_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``VALID_WORD_TOKENS`` and ``VALID_NUMBER_TOKENS`` counts for each group that has tokens."""
    return (
        valid_tokens(lines, rules)
        .groupBy(*by)
        .agg(
            count_if(is_word(col("token"))).alias(VALID_WORD_TOKENS),
            count_if(is_number(col("token"))).alias(VALID_NUMBER_TOKENS),
        )
    )


def as_metrics(totals: DataFrame) -> DataFrame:
    """Sum each column and unpivot to ``name, value`` rows, including zeros."""
    sums = totals.agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in totals.columns]
    )
    return sums.unpivot([], totals.columns, "name", "value")


def line_count(lines: DataFrame) -> DataFrame:
    """Return the number of lines as one ``name, value`` row."""
    return as_metrics(line_totals(lines))


def token_kind_totals(
    lines: DataFrame, rules: TokenRules = SIGN_INCLUDED_RULES
) -> DataFrame:
    """Return the word and number token counts as two ``name, value`` rows."""
    return as_metrics(token_totals(lines, rules))


def _shift(tokens: Column, offset: int) -> Column:
    if offset >= 0:
        return F.slice(tokens, offset + 1, array_size(tokens))
    padding = array_repeat(lit(None).cast("string"), -offset)
    return F.slice(concat(padding, tokens), 1, array_size(tokens))
