"""Frequent phrase (n-gram) mining."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_or,
    broadcast,
    call_function,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    pmod,
    regexp_replace,
    sequence,
    split,
    xxhash64,
)

from lexitally.functions.tokens import SIGN_EXCLUDED_RULES, TokenRules
from lexitally.operators.corpus.counts import add_counts, count_by
from lexitally.operators.corpus.pairs import adjacent_pairs, forward_offsets
from lexitally.operators.corpus.tokens import token_contexts
from lexitally.plans.joins import broadcast_limit, lookup_join
from lexitally.plans.scratch import materialize


def frequent_phrases(
    lines: DataFrame,
    min_count: int = 10,
    max_tokens: int = 8,
    rules: TokenRules = SIGN_EXCLUDED_RULES,
) -> DataFrame:
    """Return all phrases of two to ``max_tokens`` tokens that occur at least ``min_count`` times.

    A phrase is ``maximal`` unless a longer phrase in the result contains it.

    Uses Apriori pruning: a phrase can only be frequent if its subphrases are. All bigrams are counted, then
    trigrams whose bigrams may both be frequent, then longer phrases that start with a frequent trigram.
    """
    if max_tokens < 2:
        raise ValueError(f"a phrase has at least two tokens, not {max_tokens}")

    def filter_frequent(counts: DataFrame) -> DataFrame:
        return materialize(counts.filter(col("cnt") >= min_count))

    bigram = concat_ws(" ", "first_token", "second_token").alias("phrase")
    phrases = bigrams = filter_frequent(count_by(adjacent_pairs(lines, rules), bigram))
    if max_tokens > 2:
        candidates = _candidate_phrases(lines, bigrams, max_tokens, rules)
        trigrams = filter_frequent(count_by(candidates, "phrase"))
        long_phrases = filter_frequent(
            _count_long_prefixes(
                lookup_join(candidates, trigrams, ["phrase"], "cnt").drop("cnt")
            )
        )
        phrases = bigrams.unionByName(trigrams).unionByName(long_phrases)
    return _mark_maximal(
        phrases.select(
            "phrase", _token_count(col("phrase")).alias("token_count"), "cnt"
        )
    )


def _candidate_phrases(
    lines: DataFrame, bigrams: DataFrame, max_tokens: int, rules: TokenRules
) -> DataFrame:
    """Return each candidate trigram as ``phrase``, with the longest n-gram starting there as ``run``.

    Frequent bigrams are looked up in a broadcast blocked Bloom filter, which has no false negatives.
    Its block count is capped at the broadcast limit, regardless of the number of bigrams.
    """
    offsets = forward_offsets(max_tokens - 1)
    token_columns = ["token", *offsets]
    output_columns = [
        concat_ws(" ", *token_columns[:3]).alias("phrase"),
        concat_ws(" ", *token_columns).alias("run"),
    ]
    candidates = token_contexts(lines.select("line"), offsets, rules).filter(
        col(token_columns[2]).isNotNull()
    )
    num_blocks = broadcast_limit(lines.sparkSession)
    block, mask = _bloom_block_and_mask(col("phrase"), num_blocks)
    bloom_filter = broadcast(
        bigrams.groupBy(block.alias("block")).agg(bit_or(mask).alias("set_bits"))
    )
    for bigram_columns in (token_columns[0:2], token_columns[1:3]):
        block, mask = _bloom_block_and_mask(concat_ws(" ", *bigram_columns), num_blocks)
        probed = candidates.withColumns({"block": block, "bits": mask}).join(
            bloom_filter, "block"
        )
        candidates = probed.filter("bits & set_bits = bits").select(*token_columns)
    return materialize(candidates.select(*output_columns))


def _bloom_block_and_mask(phrase: Column, num_blocks: int) -> tuple[Column, Column]:
    """Return the index of a phrase's 64-bit Bloom filter block and a bit mask built from three hashes."""
    phrase_hash = xxhash64(phrase)
    one = lit(1).cast("long")
    masks = [
        call_function("shiftleft", one, pmod(F.hash(phrase_hash, lit(salt)), 64))
        for salt in range(3)
    ]
    return pmod(phrase_hash, num_blocks), masks[0].bitwiseOR(masks[1]).bitwiseOR(
        masks[2]
    )


def _count_long_prefixes(candidates: DataFrame) -> DataFrame:
    """Count the prefixes of each ``run`` that have four or more tokens."""
    length = _token_count(col("run"))
    prefixes = (
        count_by(candidates.filter(length > 3), "run")
        .withColumn("length", explode(sequence(lit(4), length)))
        .select(expr("substring_index(run, ' ', length)").alias("phrase"), "cnt")
    )
    return add_counts(prefixes)


def _mark_maximal(phrases: DataFrame) -> DataFrame:
    """Flag phrases that are not contained in a longer phrase as ``maximal``.

    Any contained phrase is also a prefix or suffix of a phrase one token longer, so only those are checked.
    """
    prefix_and_suffix = array(
        regexp_replace("phrase", " [^ ]+$", ""), regexp_replace("phrase", "^[^ ]+ ", "")
    )
    non_maximal = (
        phrases.filter(col("token_count") > 2)
        .select(explode(prefix_and_suffix).alias("phrase"), lit(False).alias("maximal"))
        .distinct()
    )
    return phrases.join(non_maximal, "phrase", "left").fillna({"maximal": True})


def _token_count(phrase: Column) -> Column:
    return array_size(split(phrase, " "))
