"""Poisson bootstrap confidence interval for the difference between two group means.

Resample weights are derived from a hash of each row's unique key, so they are deterministic across reruns
and task retries. All resamples are computed in a single pass: each task multiplies blocks of rows by
their weights, and only the partial sums are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    percentile,
    stddev,
    try_divide,
    when,
    xxhash64,
)

from lexitally.operators.records.comparison import TwoGroups

_SUM_COLUMNS = ["size_a", "size_b", "sum_a", "sum_b"]

# Small enough for a block's weight matrix to fit in the CPU cache.
_ROWS_PER_BLOCK = 256

# SplitMix64 constants: the state increment and the (shift, multiplier) pair for each mixing round.
_SPLITMIX_GAMMA = 0x9E3779B97F4A7C15
_SPLITMIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))

_Batches = Iterator[pa.RecordBatch]


def bootstrap_gap(
    df: DataFrame,
    groups: TwoGroups,
    key_column: str,
    resamples: int = 400,
    confidence: float = 0.95,
    min_group_size: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Return the ``difference`` in means with its bootstrap ``std_error``, ``ci_low`` and ``ci_high``.

    The result is empty if either group has fewer than ``min_group_size`` values.
    """
    indicators = [col(group).isNotNull().cast("double") for group in "ab"]
    values = [coalesce(group, lit(0.0)) for group in "ab"]
    size_a, size_b, sum_a, sum_b = map(F.sum, _SUM_COLUMNS)
    mean_diff = try_divide(sum_a, size_a) - try_divide(sum_b, size_b)
    mean_diffs_df = (
        groups.values(df, keep=[key_column])
        .select(xxhash64(lit(seed), key_column), *indicators, *values)
        .toDF("seed", *_SUM_COLUMNS)
        .mapInArrow(
            _make_resample_sums_fn(resamples),
            ", ".join(
                ["resample bigint", *(f"{name} double" for name in _SUM_COLUMNS)]
            ),
        )
        .groupBy("resample")
        .agg(mean_diff.alias("gap"), least(size_a, size_b).alias("smaller_size"))
    )
    is_original = col("resample") == 0
    resampled_diff = when(~is_original, col("gap"))
    return (
        mean_diffs_df.agg(
            F.max(when(is_original, col("smaller_size"))).alias("smaller_size"),
            F.max(when(is_original, col("gap"))).alias("difference"),
            stddev(resampled_diff).alias("std_error"),
            percentile(resampled_diff, (1 - confidence) / 2).alias("ci_low"),
            percentile(resampled_diff, (1 + confidence) / 2).alias("ci_high"),
        )
        .filter(col("smaller_size") >= min_group_size)
        .drop("smaller_size")
    )


def _make_resample_sums_fn(resamples: int) -> Callable[[_Batches], _Batches]:
    """Build a ``mapInArrow`` function that computes weighted sums per resample. Resample 0 is unweighted."""
    # Each Poisson(1) draw uses 16 random bits, so one 64-bit value covers four resamples.
    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(count) for count in range(16)]
    )
    poisson_lookup = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    state_offsets = np.arange(math.ceil(resamples / 4), dtype=np.uint64) * np.uint64(
        _SPLITMIX_GAMMA
    )

    def draw_weights(seeds: np.ndarray) -> np.ndarray:
        bits = seeds.view(np.uint64)[:, None] + state_offsets
        for shift, multiplier in _SPLITMIX_ROUNDS:
            bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(multiplier)
        return poisson_lookup[bits.view(np.uint16)[:, :resamples]].astype(float)

    def sum_batches(batches: _Batches) -> _Batches:
        sums = np.zeros((len(_SUM_COLUMNS), resamples + 1))
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BLOCK):
                seeds, *columns = (
                    column.to_numpy()
                    for column in batch.slice(start, _ROWS_PER_BLOCK).columns
                )
                sums[:, 0] += np.sum(columns, axis=1)
                sums[:, 1:] += np.array(columns) @ draw_weights(seeds)
        yield pa.record_batch(
            [np.arange(resamples + 1), *sums], names=["resample", *_SUM_COLUMNS]
        )

    return sum_batches
