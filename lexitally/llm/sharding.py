"""Stable shard assignment using jump consistent hashing (Lamping and Veach, 2014)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct, xxhash64

from lexitally.llm.frames import pack_row, settle
from lexitally.plans.running import running_totals
from lexitally.plans.scratch import release

# The multiplier of the published algorithm's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each unsigned 64-bit key to a shard in about ``ln(num_shards)`` jumps, without a lookup table."""
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    while len(active):
        keys = keys * _MULTIPLIER + np.uint64(1)
        targets = (
            (shard_ids[active] + 1.0) * (2.0**31 / ((keys >> 33) + 1.0))
        ).astype(np.int64)
        in_range = targets < num_shards
        active, keys = active[in_range], keys[in_range]
        shard_ids[active] = targets[in_range]
    return shard_ids


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return a key's zero-based shard id, which depends only on its value and type. Null is a valid key."""
    if not 0 < num_shards < 2**31:
        raise ValueError(f"shards must be a positive 32-bit number, not {num_shards}")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return jump_hash_udf(xxhash64(key))


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, the zero-based row number within the shard in key order.

    Rows with the same key share a shard and are ordered by the tie-breaker columns ``ties``, which also spread
    a hot key across tasks. Duplicate rows each get their own slot. No single task numbers an entire shard.
    """
    sort_key = struct(
        *[col(name).alias(f"by_{index}") for index, name in enumerate([key, *ties])]
    ).alias("place")
    row = pack_row(df, without=("shard", "slot"))
    sharded_df = settle(
        df.select(
            row,
            shard_for_key(key, num_shards).alias("shard"),
            sort_key,
            lit(1).alias("one"),
        )
    )
    numbered_df = running_totals(sharded_df, ["one"], ["place"], by=["shard"])
    release(sharded_df)
    return numbered_df.select("row.*", "shard", (col("one_running") - 1).alias("slot"))


def find_moved_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that are reassigned when shards are appended, each with its new ``shard``.

    Rows only move to the new shards, never between existing ones.
    """
    if new_num_shards < num_shards:
        raise ValueError("shards can only be appended")
    return df.withColumn("shard", shard_for_key(key, new_num_shards)).filter(
        col("shard") >= num_shards
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard. Large shards are written by multiple tasks."""
    df.withColumn("shard", shard_for_key(key, num_shards)).hint(
        "rebalance", "shard"
    ).write.partitionBy("shard").parquet(path)
