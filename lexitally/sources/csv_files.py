"""Readers for CSV files with a header row, and the passenger manifest layout."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    get,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from lexitally.functions.values import try_cast_strict
from lexitally.sources.paths import Paths, split_paths
from lexitally.sources.text import FILE_ORDER_COLUMNS, build_file_order_columns

# Passenger manifest header. Its fields map to the columns of the passengers table by position.
MANIFEST_HEADER = (
    "PassengerId",
    "VoyageId",
    "Survived",
    "Class",
    "Name",
    "Sex",
    "Age",
    "Relatives",
    "Fare",
    "Port",
)

# Quotes inside a quoted field are escaped by doubling. Missing fields become null and extra fields are ignored.
_DIALECT = {"escape": '"', "mode": "PERMISSIVE"}

# A delimiter of Unicode noncharacters with quoting disabled makes Spark return each record verbatim.
# Disabling enforceSchema makes it reject files with a mismatched header.
_WHOLE_LINE_OPTIONS = {"sep": "\uffff\ufffe", "quote": "", "enforceSchema": False}

# The first pattern matches a comma and the field after it; an unclosed quote extends to the end of the line.
# The second matches a quoted field with no embedded quotes.
_FIELD_PATTERN = r',((?:"[^"]*+(?:""[^"]*+)*+)?[^,]*+)'
_SIMPLE_QUOTED_PATTERN = r'\A"([^"]*+)"?\z'


def scan_csv(
    spark: SparkSession,
    paths: Paths,
    schema: StructType | str | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read CSV files with a header, inferring the schema if none is given. ``options`` are passed to Spark."""
    reader_options = {"header": True, "inferSchema": schema is None, **options}
    return spark.read.options(**reader_options).csv(split_paths(paths), schema=schema)


def scan_typed_csv(spark: SparkSession, paths: Paths, schema: str) -> DataFrame:
    """Read CSV files and cast their fields to ``schema`` by position.

    Malformed records are kept: a field that fails to cast becomes null without affecting the other fields.
    """
    target_schema = StructType.fromDDL(schema)
    raw_df = scan_csv(spark, paths, _string_schema(target_schema.names), **_DIALECT)
    return raw_df.select(
        *typed_columns([col(name) for name in target_schema.names], target_schema)
    )


def scan_named_columns(
    spark: SparkSession, paths: Paths, column_types: Mapping[str, DataType]
) -> DataFrame:
    """Read all CSV columns, preceded by ``FILE_ORDER_COLUMNS``. The read fails if the files' headers differ.

    Columns are strings unless listed in ``column_types``. A field with embedded quotes is returned
    verbatim, including any enclosing quotes.
    """
    raw_df = scan_csv(spark, paths, inferSchema=False, **_WHOLE_LINE_OPTIONS)
    names = next(csv.reader(raw_df.columns), None)
    if not names or len({name.lower() for name in names}) < len(names):
        raise ValueError(
            f"the CSV files need a header that names each column once: {paths}"
        )
    line = concat(lit(","), col("`{}`".format(raw_df.columns[0].replace("`", "``"))))
    records = raw_df.select(
        *build_file_order_columns(),
        regexp_extract_all(line, lit(_FIELD_PATTERN)).alias("fields"),
    )
    unquoted_fields = [
        _strip_quotes(get("fields", i)).alias(f"field_{i}") for i in range(len(names))
    ]
    types_by_name = {
        name.lower(): data_type for name, data_type in column_types.items()
    }
    schema = StructType(
        [
            StructField(name or "_", types_by_name.get(name.lower(), StringType()))
            for name in names
        ]
    )
    fields = [nullif(f"field_{i}", lit("")) for i in range(len(names))]
    return records.select(*FILE_ORDER_COLUMNS, *unquoted_fields).select(
        *FILE_ORDER_COLUMNS, *typed_columns(fields, schema)
    )


def split_record(line: Column, names: Sequence[str]) -> Column:
    """Parse a CSV line into a struct of string fields. Empty fields become null."""
    return from_csv(line, _string_schema(names).toDDL(), _DIALECT)


def typed_columns(columns: Sequence[Column], schema: StructType) -> list[Column]:
    """Cast and alias string columns to match ``schema`` by position."""
    return [
        try_cast_strict(column, field.dataType).alias(field.name)
        for column, field in zip(columns, schema.fields, strict=True)
    ]


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _strip_quotes(field: Column) -> Column:
    return when(
        field.startswith('"'), regexp_replace(field, _SIMPLE_QUOTED_PATTERN, "$1")
    ).otherwise(field)
