"""Token co-occurrence pairs. Distance is measured in tokens, and pairs never cross line boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, posexplode, struct

from lexitally.functions.tokens import (
    NUMBER,
    SIGN_INCLUDED_RULES,
    SIGN_EXCLUDED_RULES,
    WORD,
    TokenRules,
    token_kind,
)
from lexitally.operators.corpus.tokens import text_bytes, token_contexts

# Number of following tokens that each token is paired with.
DEFAULT_WINDOW = 2

# Approximate bytes of prose per token, given that short words are filtered out.
_BYTES_PER_TOKEN = 16


def forward_offsets(window: int) -> dict[str, int]:
    """Return the ``token_contexts`` offsets for the next ``window`` tokens."""
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    return {f"ahead_{distance}": distance for distance in range(1, window + 1)}


def estimate_pair_count(lines: DataFrame, window: int) -> int:
    """Estimate the row count of ``forward_pairs`` from the text size alone."""
    return text_bytes(lines) * window // _BYTES_PER_TOKEN


def adjacent_pairs(
    lines: DataFrame, rules: TokenRules = SIGN_EXCLUDED_RULES
) -> DataFrame:
    """Pair each token with the next one, regardless of kind, as ``pos, first_token, second_token``."""
    contexts = token_contexts(lines, {"second_token": 1}, rules)
    return contexts.withColumnRenamed("token", "first_token").filter(
        col("second_token").isNotNull()
    )


def forward_pairs(
    lines: DataFrame,
    window: int = DEFAULT_WINDOW,
    rules: TokenRules = SIGN_INCLUDED_RULES,
) -> DataFrame:
    """Pair each token with each of the next ``window`` tokens.

    The output columns are ``pos, distance, first_token, first_kind, second_token, second_kind``.
    """
    offsets = forward_offsets(window)
    passthrough_columns = [column for column in lines.columns if column != "line"]
    return (
        token_contexts(lines, offsets, rules)
        .select("*", posexplode(array(*offsets)).alias("_between", "second_token"))
        .filter(col("second_token").isNotNull())
        .select(
            *passthrough_columns,
            "pos",
            (col("_between") + 1).alias("distance"),
            col("token").alias("first_token"),
            token_kind(col("token")).alias("first_kind"),
            "second_token",
            token_kind(col("second_token")).alias("second_kind"),
        )
    )


def filter_pairs_by_kind(
    pairs: DataFrame, first_kind: str, second_kind: str
) -> DataFrame:
    """Keep the forward pairs where a ``first_kind`` token precedes a ``second_kind`` token."""
    if not {first_kind, second_kind} <= {WORD, NUMBER}:
        raise ValueError(
            f"a kind is {WORD} or {NUMBER}, got {first_kind} and {second_kind}"
        )
    return pairs.filter(
        (col("first_kind") == first_kind) & (col("second_kind") == second_kind)
    )


def neighbors(lines: DataFrame, rules: TokenRules = SIGN_EXCLUDED_RULES) -> DataFrame:
    """Return the neighbors ``before`` and ``after`` each token as ``pos, side, token, neighbor``.

    A single-token line produces one row with side ``none`` and a null neighbor.
    """
    before, after = col("_before"), col("_after")
    neighbor_structs = array(
        _neighbor_struct("before", before, before.isNotNull()),
        _neighbor_struct("after", after, after.isNotNull()),
        _neighbor_struct("none", after, before.isNull() & after.isNull()),
    )
    passthrough_columns = [column for column in lines.columns if column != "line"]
    return (
        token_contexts(lines, {"_before": -1, "_after": 1}, rules)
        .select("*", inline(neighbor_structs))
        .filter(col("applies"))
        .select(*passthrough_columns, "pos", "side", "token", "neighbor")
    )


def _neighbor_struct(name: str, neighbor: Column, condition: Column) -> Column:
    return struct(
        lit(name).alias("side"), neighbor.alias("neighbor"), condition.alias("applies")
    )
