"""Skew-tolerant joins between a large DataFrame and a lookup table with one row per join key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lexitally.plans.scratch import summarize

# Config key for the maximum number of lookup entries to broadcast. The default amounts to tens of megabytes.
BROADCAST_LIMIT_KEY = "spark.lexitally.broadcastEntries"
DEFAULT_BROADCAST_ENTRIES = 500_000


class LookupSize(NamedTuple):
    """An upper bound on the number of entries in a lookup table, and their total weight."""

    entries: int
    weight: float

    @classmethod
    def of(cls, lookup_df: DataFrame, weight_column: str) -> LookupSize:
        """Compute the size of a lookup table, so it can be reused across joins."""
        return cls(
            **summarize(lookup_df, entries=count("*"), weight=F.sum(weight_column))
        )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of lookup entries to broadcast. Larger lookups require a shuffle join."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_ENTRIES)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so nulls match as they do in ``groupBy``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    weight_column: str,
    keep_unmatched: bool = False,
    size: LookupSize | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that is unique on ``keys``.

    ``lookup_df`` should be materialized and narrow, and its ``weight_column`` should increase with key
    frequency. It is counted unless ``size`` is given, and broadcast if it is within the broadcast limit.

    Otherwise, only hot keys with more than ``1 / limit`` of the total weight are broadcast, which keeps
    their number below the limit. Rows that match a hot key are salted, so they are spread evenly in the
    shuffle join that handles the remaining keys.
    """
    limit = broadcast_limit(df.sparkSession)
    size = size or LookupSize.of(lookup_df, weight_column)
    if size.entries <= limit:
        return null_safe_join(
            df, broadcast(lookup_df), keys, "left" if keep_unmatched else "inner"
        )

    packed_df = lookup_df.select(
        *keys, struct(*lookup_df.drop(*keys).columns).alias("_entry")
    )
    hot_df = packed_df.filter(
        col("_entry")[weight_column] > size.weight / limit
    ).withColumnRenamed("_entry", "_hot")
    key_hash = xxhash64(*keys)
    salted_hash = xxhash64(*keys, spark_partition_id())
    salted_df = null_safe_join(df, broadcast(hot_df), keys, "left").withColumn(
        "_route", when(col("_hot").isNull(), key_hash).otherwise(salted_hash)
    )
    joined_df = null_safe_join(
        salted_df, packed_df.withColumn("_route", key_hash), ["_route", *keys], "left"
    )
    resolved_df = joined_df.withColumn("_entry", coalesce("_hot", "_entry"))
    return resolved_df.filter(col("_entry").isNotNull() | keep_unmatched).select(
        *df.columns, "_entry.*"
    )


def split_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    weight_column: str,
    size: LookupSize | None = None,
) -> DataFrame:
    """Perform a ``lookup_join`` on materialized input that is cheaper to scan twice than to shuffle.

    Rows with hot keys use a broadcast join. Only rows with rare keys are shuffled.
    """
    limit = broadcast_limit(df.sparkSession)
    size = size or LookupSize.of(lookup_df, weight_column)
    if size.entries <= limit:
        return lookup_join(df, lookup_df, keys, weight_column, size=size)
    hot_df = lookup_df.filter(col(weight_column) > size.weight / limit)
    unmatched_df = null_safe_join(
        df, broadcast(hot_df.select(*keys)), keys, "left_anti"
    )
    return null_safe_join(df, broadcast(hot_df), keys).union(
        null_safe_join(unmatched_df, lookup_df, keys)
    )
