"""Streaming file sources. Files must be added to the input directory atomically, for example by a rename."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from lexitally.sources.filesystem import Location, escape_glob
from lexitally.sources.tables import SCHEMAS
from lexitally.sources.text import build_visible_path_filter

_BATCH_BYTES_PER_CORE = 512 * 2**20


def read_table_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet directory or file at ``path`` using the declared schema of table ``name``."""
    source = Location(spark, path)
    # A file stream requires a directory or glob, so wrap a single file's name in braces to make it a glob.
    path_glob = (
        f"{source.parent.pattern}/{{{escape_glob(source.name)}}}"
        if source.is_file()
        else source.pattern
    )
    return (
        _file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(path_glob)
    )


def read_text_stream(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the text files under ``root`` recursively, skipping hidden paths."""
    source = Location(spark, root)
    raw_df = _file_stream_reader(spark, files_per_batch).text(
        source.pattern, recursiveFileLookup=True
    )
    return raw_df.filter(build_visible_path_filter([str(source)])).select(
        col("value").alias("line")
    )


def _file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files modified more than a week before the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    # Process a backlog in micro-batches sized to the cluster. Completed batches survive a restart.
    return reader.option(
        "maxBytesPerTrigger",
        _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )
