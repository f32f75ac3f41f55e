"""Exact and approximate quantiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from lexitally.plans.running import running_totals

DEFAULT_PERCENTILES = (25, 50, 75, 90, 99)


def histogram(df: DataFrame, value: Column, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each non-null ``value`` per group, as ``weight``."""
    values_df = df.select(*by, value.cast("double").alias("value")).filter(
        col("value").isNotNull()
    )
    return values_df.groupBy(*by, "value").agg(count("*").alias("weight"))


def exact_quantiles(
    df: DataFrame,
    value: Column,
    percents: Sequence[int] = DEFAULT_PERCENTILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``value_count`` and exact quantile ``value`` for each non-empty group and ``pct``."""
    return histogram_quantiles(histogram(df, value, by), percents, by)


def histogram_quantiles(
    histogram_df: DataFrame,
    percents: Sequence[int],
    by: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles from a ``value, weight`` histogram, along with group totals of the ``sums`` columns.

    Each quantile is linearly interpolated at position ``(n - 1) * pct / 100`` of the sorted values.
    Spark's built-in exact percentile collects a group's distinct values in one buffer. This uses running
    totals to find the two values around the position instead, so it scales to high-cardinality groups.
    """
    if not all(0 <= pct <= 100 for pct in percents):
        raise ValueError(f"percents lie from 0 to 100, got {percents}")
    # Positions are scaled by 100 so that they remain integers.
    position = (col("weight_total") - 1) * col("pct")
    last_position = (col("weight_running") - 1) * 100
    first_position = last_position - (col("weight") - 1) * 100
    bounds_df = (
        running_totals(histogram_df, ["weight", *sums], ["value"], by)
        .withColumn("pct", explode(lit(list(percents))))
        .filter((position > first_position - 100) & (position < last_position + 100))
        .groupBy(*by, "pct")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.max("weight_total").alias("weight_total"),
            *[F.max(f"{column}_total").alias(column) for column in sums],
        )
    )
    low = col("low")
    high = col("high")
    fraction = position % 100 / 100
    value = when(low == high, low).otherwise(low * (1 - fraction) + high * fraction)
    return bounds_df.select(
        *by,
        "pct",
        col("weight_total").alias("value_count"),
        value.alias("value"),
        *sums,
    )


def approx_quantiles(
    df: DataFrame,
    measures: Mapping[str, Column],
    percents: Sequence[int] = DEFAULT_PERCENTILES,
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the exact ``value_count`` and a quantile ``estimate`` per group, non-empty ``measure`` and ``pct``.

    Each estimate is an input value with a relative rank error of at most ``1 / accuracy``. This takes a
    single pass, with one mergeable sketch per group and measure.
    """
    values_df = df.select(
        *by, *[value.cast("double").alias(name) for name, value in measures.items()]
    )
    estimates = percentile_approx("value", [pct / 100 for pct in percents], accuracy)
    return (
        values_df.unpivot(list(by), list(measures), "measure", "value")
        .filter(col("value").isNotNull())
        .groupBy(*by, "measure")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .select(
            *by,
            "measure",
            get(lit(list(percents)), "place").alias("pct"),
            "value_count",
            "estimate",
        )
    )
