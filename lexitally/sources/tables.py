"""Parquet table schemas and I/O. Tables in a data folder are stored at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.sources.filesystem import escape_glob

SCHEMAS = {
    "shards": "shard string, step int",
    "corpus_files": "file_id bigint, shard string, file_name string",
    "corpus_lines": "file_id bigint, line_no bigint, shard string, line string",
    "raw_files": "file_path string, file_text string",
    "documents": "doc_id bigint, text string, lang string",
    "line_feed": "message_id bigint, written_at timestamp, sent_at timestamp, line string",
    "line_edits": (
        "edit_id bigint, file_id bigint, line_no bigint, edited_at timestamp, deleted boolean, line string"
    ),
    "passengers": (
        "passenger_id bigint, voyage_id bigint, survived int, travel_class int, name string, sex string, "
        "age double, relatives int, fare double, port string"
    ),
    "manifest_lines": "manifest_id bigint, line_no bigint, line string",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data folder using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``corpus_lines`` table with enough partitions to tokenize it on all cores."""
    return repartition_if_needed(read_table(spark, data_dir, "corpus_lines"))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def repartition_if_needed(df: DataFrame, splits_per_core: int = 1) -> DataFrame:
    """Repartition a scan to the default parallelism if it has too few splits to use all cores.

    Tokenizing costs far more than reading, so the shuffle pays off for small inputs. Large inputs are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < parallelism * splits_per_core
        else df
    )
