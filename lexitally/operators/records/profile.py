"""Per-column profiling of missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    isnan,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField


def missing_value_profile(df: DataFrame) -> DataFrame:
    """Return ``row_count``, ``null_count``, ``void_count`` and ``distinct_count`` per ``column_name``.

    ``void_count`` counts NaNs and strings that are empty or contain only spaces. ``distinct_count`` is
    exact and excludes those values and nulls. All columns are profiled in a single pass.
    """
    value = col("value")
    is_nan_or_blank = col("void")
    count = col("count")
    profile_df = (
        df.select(inline(array(*map(_profile_struct, df.schema.fields))))
        .groupBy("column_name", "value", "void")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count)).alias("null_count"),
            F.sum(when(is_nan_or_blank, count)).alias("void_count"),
            count_if(value.isNotNull() & ~is_nan_or_blank).alias("distinct_count"),
        )
    )
    column_names_df = df.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(df.columns))
    )
    return (
        column_names_df.toDF("column_name")
        .join(profile_df, "column_name", "left")
        .fillna(0)
    )


def _profile_struct(field: StructField) -> Column:
    value = col(field.name)
    is_nan_or_blank = lit(False)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
        value, is_nan_or_blank = value + 0.0, isnan(value)
    elif isinstance(field.dataType, StringType):
        is_nan_or_blank = trim(value) == ""
    return struct(
        lit(field.name).alias("column_name"),
        value.cast("string").alias("value"),
        is_nan_or_blank.alias("void"),
    )
