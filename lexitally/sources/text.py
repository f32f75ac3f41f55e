"""Read text files as a corpus.

Lines end at CRLF, CR or LF, and a file's byte order mark is dropped. Files and folders whose names
start with an underscore or a dot are skipped. A file matched by several paths is read once, and a path
that matches nothing raises an error.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    ltrim,
    monotonically_increasing_id,
    replace,
    row_number,
    split,
    substr,
    url_decode,
    when,
)

from lexitally.session import bind_to_session, recommended_settings, clone_session
from lexitally.sources.filesystem import Location, escape_glob
from lexitally.sources.paths import Paths, list_direct_files, expand_paths

# Sort keys that restore the original file order of scanned lines.
FILE_ORDER_COLUMNS = ("file_path", "split_start", "line_order")


def scan_text(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines from the given files and folders, excluding subfolders."""
    return _select_lines_with_file_order(_read_files(spark, paths, recursive=False))


def scan_text_recursive(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines from the given files and folders, including all subfolders."""
    return _select_lines_with_file_order(_read_files(spark, paths, recursive=True))


def read_numbered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read a folder as ``file_path`` (relative to ``root``), ``line_no`` (1-based per file) and ``line``.

    Each split of a large file is numbered by its own task, then offset by the line count of the preceding
    splits. Only files with multiple splits are read a second time to compute these offsets.
    """
    raw_df = _read_files(spark, [Location(spark, root).pattern], recursive=True)
    split_keys = ["file_path", "split_start"]
    preceding_splits = (
        Window.partitionBy("file_path")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        _select_lines_with_file_order(
            raw_df.filter(col("_metadata.file_size") > _get_min_split_bytes(spark))
        )
        .groupBy(*split_keys)
        .count()
        .select(
            *split_keys, F.sum("count").over(preceding_splits).alias("lines_before")
        )
    )
    return (
        _select_lines_with_file_order(raw_df)
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(*split_keys).orderBy("line_order")),
        )
        .join(offsets, split_keys, "left")
        .select(
            get_relative_file_path(spark, root).alias("file_path"),
            (col("place") + coalesce("lines_before", lit(0))).alias("line_no"),
            "line",
        )
    )


def build_file_order_columns() -> list[Column]:
    """Build the ``FILE_ORDER_COLUMNS`` expressions, which must be selected directly from a file source."""
    exprs = [
        _decode_file_path(),
        col("_metadata.file_block_start"),
        monotonically_increasing_id(),
    ]
    return [
        expr.alias(name) for expr, name in zip(exprs, FILE_ORDER_COLUMNS, strict=True)
    ]


def get_relative_file_path(spark: SparkSession, root: str) -> Column:
    """Return a scan's ``file_path`` relative to the ancestor folder ``root``."""
    scheme, _, folder = str(Location(spark, root)).partition(":")
    path_without_scheme = ltrim(substr("file_path", lit(len(scheme) + 2)), lit("/"))
    return substr(
        path_without_scheme, lit(len(f"{folder.rstrip('/')}/".lstrip("/")) + 1)
    )


def build_visible_path_filter(paths: list[str]) -> Column:
    """Build a filter for files at or under the fully qualified ``paths``, excluding hidden names below those paths.

    Spark pushes this filter down to the file listing, so excluded files are never opened.
    """
    prefix_pattern = "|".join(
        re.escape(path.partition(":")[2].strip("/")) for path in paths
    )
    return _decode_file_path().rlike(
        rf"\A[^/]*+/*(?:{prefix_pattern})(?:/[^_./][^/]*+)*+\z"
    )


def explode_document_lines(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Explode each document into one row per ``line``, keeping the other columns."""
    return documents.withColumn("line", explode(split(text_col, r"\r\n|\r|\n"))).drop(
        text_col
    )


def _read_files(spark: SparkSession, paths: Paths, recursive: bool) -> DataFrame:
    files, folders = expand_paths(spark, paths)
    input_paths = files + (
        folders
        if recursive
        else [path for folder in folders for path in list_direct_files(spark, folder)]
    )
    reader = clone_session(spark, recommended_settings(spark)).read
    df = bind_to_session(
        reader.text(
            [escape_glob(path) for path in input_paths], recursiveFileLookup=True
        ),
        spark,
    )
    # Spark already skips hidden names, except those that look like a partition, such as ``_key=value``.
    needs_path_filter = recursive and _has_rows(
        df.filter(_decode_file_path().rlike("/_[^/]*="))
    )
    return (
        df.filter(build_visible_path_filter(input_paths)) if needs_path_filter else df
    )


def _has_rows(df: DataFrame) -> bool:
    # take(1) stops at the first non-empty split, whereas isEmpty would launch a task for every split.
    return bool(df.select().take(1))


def _select_lines_with_file_order(df: DataFrame) -> DataFrame:
    return df.select(*build_file_order_columns(), col("value").alias("line"))


def _decode_file_path() -> Column:
    # Spark returns the path as a URI, where a plus sign is a literal and must not be decoded as a space.
    uri = col("_metadata.file_path")
    return when(
        uri.contains("%"), url_decode(replace(uri, lit("+"), lit("%2B")))
    ).otherwise(uri)


def _get_min_split_bytes(spark: SparkSession) -> int:
    """Return the size in bytes up to which Spark never splits a file."""
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    config_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.files.openCostInBytes",
    )
    return min(to_bytes(spark.conf.get(key)) for key in config_keys)
