"""Numeric imputation and exact medians of imputed columns. Both null and NaN count as missing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pandas_udf,
    shiftright,
    when,
)
from pyspark.sql.types import DoubleType

from lexitally.functions.values import DEFAULT_AGE, is_missing, or_default
from lexitally.operators.records.quantiles import (
    exact_quantiles,
    histogram,
    histogram_quantiles,
)
from lexitally.plans.joins import lookup_join
from lexitally.plans.running import running_totals
from lexitally.plans.scratch import materialize

MEDIAN_PERCENTILES = (50,)


def fill_missing(
    table: DataFrame, column: str, default: float = DEFAULT_AGE, flag: str | None = None
) -> DataFrame:
    """Replace missing values in ``column`` with ``default``, optionally adding an indicator column named ``flag``."""
    flag_columns = {flag: is_missing(col(column))} if flag else {}
    return table.withColumns({column: or_default(col(column), default), **flag_columns})


def imputed_median(
    table: DataFrame, column: str, default: float = DEFAULT_AGE, by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact ``median_value`` per group, imputing missing values with ``default``.

    Without ``by``, the result always has one row, with a null median if the input is empty.
    """
    medians_df = exact_quantiles(
        table, or_default(col(column), default), MEDIAN_PERCENTILES, by
    )
    return _as_median_rows(medians_df, by)


@pandas_udf(DoubleType())
def weighted_median(values: pd.Series, weights: pd.Series) -> float:
    """Compute the exact median of ``values`` with frequency ``weights``, as an aggregate UDF for ``agg``.

    Each group is loaded into a single task, so apply ``trim_around_median`` first if groups may be large.
    """
    sort_order = np.argsort(values.to_numpy())
    cum_weights = np.cumsum(weights.to_numpy()[sort_order])
    median_indices = np.searchsorted(
        cum_weights, [(cum_weights[-1] - 1) // 2, cum_weights[-1] // 2], side="right"
    )
    return float(values.to_numpy()[sort_order[median_indices]].mean())


def trim_around_median(
    histogram_df: DataFrame, by: Sequence[str] = (), margin: int = 100
) -> DataFrame:
    """Trim each group's ``value, weight`` histogram to ``margin`` observations on either side of its median."""
    total_weight = col("weight_total")
    cum_weight = col("weight_running")
    trim_count = shiftright(total_weight - 1, 1) - margin
    weight = least(cum_weight, total_weight - trim_count) - greatest(
        cum_weight - col("weight"), trim_count
    )
    trimmed_df = running_totals(histogram_df, ["weight"], ["value"], by).select(
        *by, "value", weight.alias("weight")
    )
    return trimmed_df.where(col("weight") > 0)


def imputed_median_udaf(
    table: DataFrame, column: str, default: float = DEFAULT_AGE, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``imputed_median`` by applying the ``weighted_median`` UDAF to each group's trimmed histogram."""
    trimmed_df = trim_around_median(
        histogram(table, or_default(col(column), default), by), by
    )
    return _as_median_rows(
        trimmed_df.groupBy(*by).agg(weighted_median("value", "weight").alias("value")),
        by,
    )


def imputed_and_known_median(
    table: DataFrame, column: str, default: float = DEFAULT_AGE, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count``, ``missing_count``, ``median_value`` and ``known_median`` per group.

    ``known_median`` excludes missing values, so it shows how much imputation shifts ``median_value``.
    """
    value, is_filled = col(column), col("_filled")
    variants_df = table.withColumn("_filled", explode(lit([True, False]))).where(
        is_filled | ~is_missing(value)
    )
    medians_df = exact_quantiles(
        variants_df, or_default(value, default), MEDIAN_PERCENTILES, [*by, "_filled"]
    )
    value_count = col("value_count")
    return medians_df.groupBy(*by).agg(
        F.max(value_count).alias("row_count"),
        F.sum(when(is_filled, value_count).otherwise(-value_count)).alias(
            "missing_count"
        ),
        F.max(when(is_filled, col("value"))).alias("median_value"),
        F.max(when(~is_filled, col("value"))).alias("known_median"),
    )


def above_median(
    table: DataFrame, column: str, default: float = DEFAULT_AGE, by: Sequence[str] = ()
) -> DataFrame:
    """Return rows whose imputed value is strictly above their group's median, adding it as ``median_value``."""
    value = or_default(col(column), default)
    medians_df = exact_quantiles(table, value, MEDIAN_PERCENTILES, by).select(
        *by, col("value_count").alias("_rows"), col("value").alias("median_value")
    )
    if by:
        with_median_df = lookup_join(table, materialize(medians_df), by, "_rows").drop(
            "_rows"
        )
    else:
        with_median_df = table.withColumn(
            "median_value", medians_df.select("median_value").scalar()
        )
    return with_median_df.where(value > col("median_value"))


def fill_from_group_medians(
    table: DataFrame,
    column: str,
    levels: Mapping[str, Sequence[str]],
    default: float = DEFAULT_AGE,
) -> DataFrame:
    """Return only the rows with a missing value, imputed with the median of their group's known values.

    ``levels`` maps level names to grouping keys, in fallback order. The ``basis`` column names the first
    level with known values for the row, or ``default`` if there is none. Null keys never match.
    """
    value = col(column)
    medians_df = materialize(
        _medians_by_level(table.where(~is_missing(value)), column, levels)
    )
    missing_df = table.where(is_missing(value))
    for basis, keys in levels.items():
        level_medians_df = medians_df.where(col("basis") == basis).select(
            *keys, col("value_count").alias("_rows"), col("value").alias(f"_{basis}")
        )
        missing_df = lookup_join(
            missing_df, level_medians_df, keys, "_rows", keep_unmatched=True
        ).drop("_rows")
    median_columns = {basis: col(f"_{basis}") for basis in levels}
    basis_labels = [
        when(median.isNotNull(), basis) for basis, median in median_columns.items()
    ]
    return missing_df.withColumns(
        {
            column: coalesce(*median_columns.values(), lit(default)),
            "basis": coalesce(*basis_labels, lit("default")),
        }
    ).select(*table.columns, "basis")


def _medians_by_level(
    known_df: DataFrame, column: str, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the medians for all levels in a single sort, labeling each level in ``basis``."""
    histograms = [
        histogram(known_df.dropna(subset=list(keys)), col(column), keys).withColumn(
            "basis", lit(basis)
        )
        for basis, keys in levels.items()
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), histograms
    )
    return histogram_quantiles(
        combined_df, MEDIAN_PERCENTILES, combined_df.drop("value", "weight").columns
    )


def _as_median_rows(medians_df: DataFrame, by: Sequence[str]) -> DataFrame:
    if by:
        return medians_df.select(*by, col("value").alias("median_value"))
    return medians_df.agg(F.max("value").alias("median_value"))
