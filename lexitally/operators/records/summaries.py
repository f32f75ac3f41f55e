"""Grouped summaries with subtotals: row count, mean of one column and imputed median of another."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    grouping_id,
    lit,
    try_divide,
)

from lexitally.functions.values import DEFAULT_AGE, finite_or_null, or_default
from lexitally.operators.records.imputation import MEDIAN_PERCENTILES
from lexitally.operators.records.quantiles import histogram_quantiles

_ADDITIVE_COLUMNS = ("weight", "amount", "amounts")


def group_average(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return the ``average`` of each group's finite values, or null if it has none."""
    return df.groupBy(*by).agg(avg(finite_or_null(col(column))).alias("average"))


def additive_summary(
    df: DataFrame,
    by: Sequence[str],
    mean_of: str,
    median_of: str,
    default: float = DEFAULT_AGE,
) -> DataFrame:
    """Build a histogram of ``median_of`` with the sum and count of ``mean_of``. Supports streaming input."""
    amount = finite_or_null(col(mean_of))
    return df.groupBy(
        *by, or_default(col(median_of), default).cast("double").alias("value")
    ).agg(
        count("*").alias("weight"),
        coalesce(F.sum(amount), lit(0.0)).alias("amount"),
        count(amount).alias("amounts"),
    )


def summary_cube(summary_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, ``average`` and ``median_value`` from an additive summary for every subset of ``by``.

    ``rolled_up`` is a bitmask of the columns not grouped by, with the last column as the least significant bit.
    """
    grouping_sets = [
        [*keys, "value"]
        for size in range(len(by) + 1)
        for keys in combinations(by, size)
    ]
    histogram_df = summary_df.groupingSets(grouping_sets, "value", *by).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *[F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS],
    )
    return histogram_quantiles(
        histogram_df, MEDIAN_PERCENTILES, ["rolled_up", *by], sums=["amount", "amounts"]
    ).select(
        "rolled_up",
        *by,
        col("value_count").alias("row_count"),
        try_divide("amount", "amounts").alias("average"),
        col("value").alias("median_value"),
    )
