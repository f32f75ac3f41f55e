"""Statistical comparisons of a numeric column between two groups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from lexitally.functions.values import finite_or_null
from lexitally.plans.running import running_totals


@dataclass(frozen=True)
class TwoGroups:
    """Two samples to compare: the finite values of ``column`` where ``by`` equals ``a`` and where it equals ``b``."""

    by: str
    column: str
    a: int | str
    b: int | str

    def values(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the samples as columns ``a`` and ``b``. In each row, the other group's column is null."""
        value = finite_or_null(col(self.column)).cast("double")
        group = col(self.by)
        return df.filter(value.isNotNull() & group.isin(self.a, self.b)).select(
            *keep,
            when(group == self.a, value).alias("a"),
            when(group == self.b, value).alias("b"),
        )


def compare_group_averages(df: DataFrame, groups: TwoGroups) -> DataFrame:
    """Return one row with the group sizes, the means, their ``difference`` and ``ratio``, and Welch's ``t_value``.

    Undefined statistics are null.
    """
    difference = avg("a") - avg("b")
    variance = try_divide(var_samp("a"), count("a")) + try_divide(
        var_samp("b"), count("b")
    )
    return groups.values(df).agg(
        count("a").alias("n_a"),
        count("b").alias("n_b"),
        avg("a").alias("avg_a"),
        avg("b").alias("avg_b"),
        difference.alias("difference"),
        try_divide(avg("a"), avg("b")).alias("ratio"),
        try_divide(difference, sqrt(variance)).alias("t_value"),
    )


def rank_test(df: DataFrame, groups: TwoGroups) -> DataFrame:
    """Return one row with the Mann-Whitney ``u_value``, group a's ``superiority`` and a tie-corrected ``z_value``.

    A running total counts the ``b`` values below each ``a`` value, which avoids a pairwise comparison.
    """
    value_counts_df = (
        groups.values(df)
        .groupBy(coalesce("a", "b").alias("value"))
        .agg(count("a").alias("in_a"), count("b").alias("in_b"))
    )
    tie_count = (col("in_a") + col("in_b")).cast("double")
    totals_df = running_totals(value_counts_df, ["in_b"], ["value"]).agg(
        F.sum("in_a").alias("n_a"),
        F.sum("in_b").alias("n_b"),
        F.sum(col("in_a") * (col("in_b_running") - col("in_b") / 2)).alias("u_value"),
        F.sum(tie_count * tie_count * tie_count - tie_count).alias("ties"),
        count("*").alias("distinct_values"),
    )
    n = (col("n_a") + col("n_b")).cast("double")
    num_pairs = col("n_a").cast("double") * col("n_b")
    variance = num_pairs / 12 * (n + 1 - try_divide("ties", n * (n - 1)))
    z_value = try_divide(col("u_value") - num_pairs / 2, sqrt(variance))
    return totals_df.fillna(0).select(
        "n_a",
        "n_b",
        "u_value",
        try_divide("u_value", num_pairs).alias("superiority"),
        # The variance is zero when all values are equal, but floating-point error can make it nonzero.
        when(col("distinct_values") > 1, z_value).alias("z_value"),
    )


def stratified_gap(
    df: DataFrame, groups: TwoGroups, by: str, stratum: str
) -> DataFrame:
    """Return the difference in means per ``by``, both overall (``raw_gap``) and stratified (``adjusted_gap``).

    Strata that contain both groups are weighted by ``n_a * n_b / (n_a + n_b)``. Rows with null keys are dropped.
    """
    n_a, n_b = col("n_a"), col("n_b")
    weight = n_a.cast("double") * n_b / (n_a + n_b)
    stratum_diff = try_divide("sum_a", n_a) - try_divide("sum_b", n_b)
    raw_diff = try_divide(F.sum("sum_a"), F.sum(n_a)) - try_divide(
        F.sum("sum_b"), F.sum(n_b)
    )
    return (
        groups.values(df.dropna(subset=[by, stratum]), keep=[by, stratum])
        .groupBy(by, stratum)
        .agg(
            count("a").alias("n_a"),
            count("b").alias("n_b"),
            F.sum("a").alias("sum_a"),
            F.sum("b").alias("sum_b"),
        )
        .groupBy(by)
        .agg(
            count(stratum_diff).alias("strata"),
            raw_diff.alias("raw_gap"),
            try_divide(F.sum(weight * stratum_diff), F.sum(weight)).alias(
                "adjusted_gap"
            ),
        )
    )
