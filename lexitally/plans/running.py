"""Running totals over arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
)

from lexitally.plans.joins import null_safe_join
from lexitally.plans.scratch import materialize


def running_totals(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_running`` (inclusive cumulative sum) and ``<column>_total`` (group total) for each column.

    A regular window would sort each group in a single task. Instead, rows are range-partitioned, summed
    within each partition, and offset by the totals of the preceding partitions. The summed columns must
    be non-null. Pre-aggregate rows that tie on ``order_by``, since ties land in the same partition.
    """
    # Range boundaries are sampled, so materialize to give both reads below the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    keys = [*by, "_range"]
    joined_df = null_safe_join(
        partitioned_df,
        broadcast(_sums_across_ranges(partitioned_df, columns, by)),
        keys,
        "left",
    )
    # Hash partitioning would send several ranges to one task and leave others idle.
    joined_df = joined_df.repartitionById(
        max(len(partitioned_df.inputFiles()), 1), "_range"
    )

    range_window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for column in columns:
        sums[f"{column}_running"] = F.sum(column).over(running_window) + coalesce(
            f"_before_{column}", lit(0)
        )
        sums[f"{column}_total"] = coalesce(
            f"_all_{column}", F.sum(column).over(full_window)
        )
    return joined_df.withColumns(sums).select(*df.columns, *sums)


def _sums_across_ranges(
    partitioned_df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return offsets and totals for groups that span multiple range partitions (at most two rows per partition)."""
    group_window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        partitioned_df.groupBy(*by, "_range")
        .agg(*[F.sum(column).alias(column) for column in columns])
        .select(
            *by,
            "_range",
            count("*").over(full_window).alias("_ranges"),
            *[
                F.sum(column).over(preceding_window).alias(f"_before_{column}")
                for column in columns
            ],
            *[
                F.sum(column).over(full_window).alias(f"_all_{column}")
                for column in columns
            ],
        )
        .filter(col("_ranges") > 1)
        .drop("_ranges")
    )
