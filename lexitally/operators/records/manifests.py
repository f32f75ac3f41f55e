"""Validation of passenger manifests stored as a table of CSV lines: ``manifest_id, line_no, line``.

Line 1 of each manifest is its header. No check requires a manifest's lines to be in the same partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, when
from pyspark.sql.types import StructType

from lexitally.functions.values import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    is_blank,
    is_full_match,
)
from lexitally.sources.csv_files import MANIFEST_HEADER, split_record, typed_columns
from lexitally.sources.tables import SCHEMAS

OK = "ok"

# Ordered from narrowest to widest: each type can be widened to any later one.
_TYPES = ["int", "bigint", "double", "string"]

_DOUBLE_PATTERN = f"NaN|{DECIMAL_PATTERN}"
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'


def infer_csv_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each manifest and ``column_name``, and count its non-null values as ``filled``."""
    data_line = when((col("line_no") != 1) & ~is_blank(col("line")), col("line"))
    column_stats_df = (
        lines_df.select(
            "manifest_id", split_record(data_line, MANIFEST_HEADER).alias("record")
        )
        .select("manifest_id", "record.*")
        .unpivot("manifest_id", list(MANIFEST_HEADER), "column_name", "field")
        .groupBy("manifest_id", "column_name")
        .agg(
            count("field").alias("filled"),
            F.max(_narrowest_type_index(col("field"))).alias("width"),
        )
    )
    inferred_type = coalesce(get(lit(_TYPES), "width"), lit("string"))
    return column_stats_df.select(
        "manifest_id", "column_name", "filled", inferred_type.alias("inferred_type")
    )


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines after the header with a ``status``: ``ok`` or the first rejection reason."""
    line, record = col("line"), col("record")
    record_pattern = (
        f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(MANIFEST_HEADER) - 1}}}"
    )
    status = (
        when(is_blank(line), "blank")
        .when(line == ",".join(MANIFEST_HEADER), "header")
        .when(~is_full_match(line, record_pattern), "malformed")
        .when(~record["Survived"].isin("0", "1"), "bad_survived")
        .when(~is_full_match(record["Age"], _DOUBLE_PATTERN), "bad_age")
        .when(~is_full_match(record["Fare"], _DOUBLE_PATTERN), "bad_fare")
        .otherwise(OK)
    )
    return (
        lines_df.filter(col("line_no") > 1)
        .withColumn("record", split_record(line, MANIFEST_HEADER))
        .select(*lines_df.columns, status.alias("status"))
    )


def parse_passengers(lines_df: DataFrame) -> DataFrame:
    """Parse manifest lines into rows with the passengers schema."""
    records_df = lines_df.select(
        split_record(col("line"), MANIFEST_HEADER).alias("record")
    )
    fields = [col("record")[name] for name in MANIFEST_HEADER]
    return records_df.select(
        *typed_columns(fields, StructType.fromDDL(SCHEMAS["passengers"]))
    )


def _narrowest_type_index(field: Column) -> Column:
    """Return the index in ``_TYPES`` of the narrowest type that fits ``field``, or null if the field is null."""
    is_integer = is_full_match(field, INTEGER_PATTERN)
    return (
        when(is_integer & field.try_cast("int").isNotNull(), _TYPES.index("int"))
        .when(is_integer & field.try_cast("bigint").isNotNull(), _TYPES.index("bigint"))
        .when(is_full_match(field, _DOUBLE_PATTERN), _TYPES.index("double"))
        .when(field.isNotNull(), _TYPES.index("string"))
    )
