"""The co-occurrence matrix. A token's *stripe* counts the tokens directly before and after it.

A frequent token can have most of the vocabulary as neighbors, so stripes are stored in long format, one row
per entry: ``token, neighbor, cnt``. An empty stripe is a placeholder row with neighbor ``''`` and count 0.
Only ``format_stripes`` collects a whole stripe into a single row, as the stripes file format requires.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    greatest,
    inline,
    least,
    lit,
    replace,
    sort_array,
    struct,
    when,
)

from lexitally.functions.tokens import SIGN_EXCLUDED_RULES, TokenRules
from lexitally.operators.corpus.counts import count_by
from lexitally.operators.corpus.tokens import token_contexts

NO_NEIGHBOR = ""
STRIPE_SCHEMA = "token string, neighbor string, cnt bigint"


def neighbor_counts(
    lines: DataFrame, rules: TokenRules = SIGN_EXCLUDED_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Return additive stripe entries, including an empty entry for any token that appears alone on a line.

    The matrix is symmetric, so only one triangle is counted and shuffled, and then mirrored.
    """
    token = col("token")
    neighbor = col("neighbor")
    cnt = col("cnt")
    next_token = coalesce("following", lit(NO_NEIGHBOR))
    contexts = token_contexts(lines.select(*by, "line"), {"following": 1}, rules)
    lower_triangle = count_by(
        contexts.filter(col("following").isNotNull() | (col("pos") == 0)),
        *by,
        greatest(token, next_token).alias("token"),
        least(token, next_token).alias("neighbor"),
    )
    entries = when(neighbor == NO_NEIGHBOR, array(_entry(token, neighbor, cnt * 0)))
    return lower_triangle.select(
        *by, inline(entries.otherwise(symmetric_entries(token, neighbor, cnt)))
    )


def symmetric_entries(token: Column, neighbor: Column, cnt: Column) -> Column:
    """Build both stripe entries for tokens adjacent ``cnt`` times, or one doubled entry if they are equal."""
    mirrored = array(_entry(token, neighbor, cnt), _entry(neighbor, token, cnt))
    return when(token == neighbor, array(_entry(token, token, cnt * 2))).otherwise(
        mirrored
    )


def stripes(
    lines: DataFrame, rules: TokenRules = SIGN_EXCLUDED_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Return the stripe of every token, including empty stripes."""
    return drop_redundant_empty_entries(neighbor_counts(lines, rules, by), by)


def merge_stripes(entries: DataFrame) -> DataFrame:
    """Sum stripe entries across shards. ``shard_count`` is the number of shards containing the entry."""
    merged = entries.groupBy("token", "neighbor").agg(
        F.sum("cnt").alias("cnt"), count_if(col("cnt") > 0).alias("shard_count")
    )
    return drop_redundant_empty_entries(merged)


def drop_redundant_empty_entries(
    entries: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Keep a token's empty entry only if the token has no other entries."""
    measures = [
        column for column in entries.columns if column not in (*by, "token", "neighbor")
    ]
    empty_entries = (
        entries.groupBy(*by, "token")
        .agg(
            lit(NO_NEIGHBOR).alias("neighbor"),
            *[F.max(measure).alias(measure) for measure in measures],
        )
        .filter(col("cnt") == 0)
    )
    return entries.filter(col("cnt") > 0).unionByName(empty_entries)


def format_stripes(entries: DataFrame) -> DataFrame:
    """Return one row per ``token``, with its ``stripe`` as `` neighbor:count`` items sorted by neighbor.

    Neighbors are first sorted and formatted in sections by initial character. This mitigates skew by spreading
    a frequent token over many tasks, so the final aggregation only concatenates a few dozen strings. Sections
    are range-partitioned by token, so the result can be sorted by token without shuffling whole stripes.
    """
    # Use "!" as a placeholder for the colon: it sorts before any token character, so items sort as plain strings.
    item = when(col("cnt") > 0, concat(lit(" "), "neighbor", lit("!"), "cnt"))
    sections = entries.groupBy("token", F.ascii("neighbor")).agg(
        _concat_sorted(item).alias("section")
    )
    stripe = replace(_concat_sorted(col("section")), lit("!"), lit(":"))
    return (
        sections.repartitionByRange("token")
        .groupBy("token")
        .agg(stripe.alias("stripe"))
    )


def _entry(token: Column, neighbor: Column, cnt: Column) -> Column:
    return struct(token.alias("token"), neighbor.alias("neighbor"), cnt.alias("cnt"))


def _concat_sorted(text: Column) -> Column:
    return array_join(sort_array(collect_list(text)), "")
