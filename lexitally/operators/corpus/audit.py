"""Data quality checks for a corpus and its tokenization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    when,
)

from lexitally.functions.tokens import (
    NUMBER_CHARACTER,
    SIGN_INCLUDED_RULES,
    SIGN_EXCLUDED_RULES,
    WORD_CHARACTER,
    TokenRules,
)
from lexitally.functions.values import is_blank, is_full_match
from lexitally.operators.corpus.counts import count_by
from lexitally.operators.corpus.tokens import raw_tokens, token_contexts


def corpus_file_audit(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Return line and byte statistics per ``file_id``, with a ``status`` of ``ok``, ``unlisted`` or ``no_lines``."""
    line = col("line")
    file_stats = lines.groupBy("file_id").agg(
        count("*").alias("line_count"),
        count_if(line.isNull()).alias("null_lines"),
        count_if(line.isNotNull() & is_blank(line)).alias("blank_lines"),
        F.sum(octet_length(line)).alias("text_bytes"),
        F.max(octet_length(line)).cast("bigint").alias("longest_bytes"),
    )
    status = (
        when(col("listed").isNull(), "unlisted")
        .when(col("line_count").isNull(), "no_lines")
        .otherwise("ok")
    )
    return (
        listing.select("file_id", lit(True).alias("listed"))
        .join(file_stats, "file_id", "full")
        .select("file_id", status.alias("status"), *file_stats.columns[1:])
        .fillna(0)
    )


def dropped_token_profile(
    lines: DataFrame, rules: TokenRules = SIGN_INCLUDED_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Count the raw tokens accepted as words and numbers, and those dropped for each reason."""
    # Aggregate first, so that the regexes run only once per distinct raw token.
    return (
        count_by(raw_tokens(lines), *by, "token")
        .groupBy(*by, _classify_piece(col("token"), rules).alias("outcome"))
        .agg(F.sum("cnt").alias("occurrences"), count("*").alias("distinct_pieces"))
        .withColumn(
            "share",
            col("occurrences") / F.sum("occurrences").over(Window.partitionBy(*by)),
        )
    )


def result_sizes(
    lines: DataFrame, rules: TokenRules = SIGN_EXCLUDED_RULES
) -> DataFrame:
    """Compute the sizes of the token counts, adjacent pair counts and stripes per ``shard``, including zeros.

    Tokens and stripes are counted from separate rows in a single pass. The job fails if a shard's stripe
    count differs from its distinct token count.
    """
    has_entries = col("entries") > 0
    occurs_alone = col("alone")
    sizes = (
        _sizes_by_token(lines, rules)
        .groupBy("shard")
        .agg(
            count_if(col("occurrences") > 0).alias("token_rows"),
            F.sum("occurrences").alias("token_total"),
            F.sum("pair_rows").alias("pair_rows"),
            F.sum("pair_total").alias("pair_total"),
            count_if(has_entries | occurs_alone).alias("stripe_rows"),
            F.sum("entries").alias("stripe_entries"),
            count_if(~has_entries & occurs_alone).alias("empty_stripes"),
        )
    )
    all_shard_sizes = (
        lines.select("shard").distinct().join(sizes, "shard", "left").fillna(0)
    )
    return validate_stripe_counts(all_shard_sizes).drop("stripe_rows")


def validate_stripe_counts(sizes: DataFrame) -> DataFrame:
    """Return ``sizes`` with a runtime assertion that ``stripe_rows`` equals ``token_rows`` for every shard."""
    message = format_string(
        "shard %s has %d stripes for %d tokens", "shard", "stripe_rows", "token_rows"
    )
    return sizes.filter(
        assert_true(col("stripe_rows") == col("token_rows"), message).isNull()
    )


def _sizes_by_token(lines: DataFrame, rules: TokenRules) -> DataFrame:
    """Compute each token's contribution to its shard's sizes. A pair is attributed to the token that sorts first."""
    token, following, neighbor, low, high = map(
        col, ("token", "following", "partner", "low", "high")
    )
    # One row per unordered pair of adjacent tokens, plus one row per token with a null ``high``.
    edges = (
        token_contexts(lines.select("shard", "line"), {"following": 1}, rules)
        .select(
            "*", posexplode(array(lit(None), following)).alias("distance", "partner")
        )
        .filter((col("distance") == 0) | neighbor.isNotNull())
        .groupBy(
            "shard",
            least(token, neighbor).alias("low"),
            when(neighbor.isNotNull(), greatest(token, neighbor)).alias("high"),
        )
        .agg(
            count("*").alias("cnt"),
            count_if(token > neighbor).alias("falling"),
            bool_or((col("pos") == 0) & following.isNull()).alias("alone"),
        )
    )
    cnt = col("cnt")
    descending_cnt = col("falling")
    owns_pair = (token == low) & high.isNotNull()
    return (
        edges.withColumn(
            "token", explode(when(high != low, array(low, high)).otherwise(array(low)))
        )
        .groupBy("shard", "token")
        .agg(
            F.sum(when(high.isNull(), cnt)).alias("occurrences"),
            F.sum(
                when(
                    owns_pair,
                    (descending_cnt > 0).cast("int")
                    + (descending_cnt < cnt).cast("int"),
                )
            ).alias("pair_rows"),
            F.sum(when(owns_pair, cnt)).alias("pair_total"),
            count(high).alias("entries"),
            bool_or("alone").alias("alone"),
        )
    )


def _classify_piece(raw_token: Column, rules: TokenRules) -> Column:
    patterns = {
        "word": rules.word_pattern,
        "number": rules.number_pattern,
        "word_with_dot": rf"{rules.word_pattern}\.+",
        "word_length": f"{WORD_CHARACTER}+",
        "number_length": f"-?{NUMBER_CHARACTER}+",
    }
    matches = [
        when(is_full_match(raw_token, pattern), outcome)
        for outcome, pattern in patterns.items()
    ]
    return coalesce(*matches, lit("mixed"))
