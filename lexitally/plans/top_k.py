"""Top-k rows per group, without shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from lexitally.session import SHUFFLE_PARTITIONS


def top_k(
    df: DataFrame,
    k: int,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    rank: str | None = None,
) -> DataFrame:
    """Return the top ``k`` rows per group, adding a 1-based row number column named ``rank`` if given.

    A group's task receives at most ``k`` rows per partition. Spark applies this limit before the shuffle
    when ``k`` is within its window group limit threshold; a larger ``k`` is pre-filtered on salted groups.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    conf = df.sparkSession.conf
    if not by:
        df = df.orderBy(*order_by).limit(k)
        return (
            df.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)))
            if rank
            else df
        )
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(xxhash64(*df.columns), int(conf.get(SHUFFLE_PARTITIONS)))
        df = _filter_by_rank(df, k, order_by, [*by, salt]).drop("_rank")
    ranked_df = _filter_by_rank(df, k, order_by, by)
    return (
        ranked_df.withColumnRenamed("_rank", rank) if rank else ranked_df.drop("_rank")
    )


def _filter_by_rank(
    df: DataFrame, k: int, order_by: Sequence[Column | str], by: Sequence[Column | str]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("_rank", row_number).filter(col("_rank") <= k)
