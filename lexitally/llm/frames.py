"""DataFrame helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from lexitally.plans.joins import lookup_join
from lexitally.plans.scratch import materialize
from lexitally.session import clone_session

ROW_KEY = ["doc", "variant"]

_MAX_DOC_ID = 2**63 - 1

# Spark normally keeps shuffle files until garbage collection triggers their cleanup, so steps that
# shuffle text would accumulate several copies of the corpus on disk.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def settle(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and delete its shuffle files immediately."""
    return materialize(table, clone_session(table.sparkSession, _STEP_SETTINGS))


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns, which join results back to documents even with duplicate or null ids.

    ``doc`` is the id, with nulls mapped to the maximum long. ``variant`` is a hash that distinguishes texts
    with the same id.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("doc"),
        F.hash("text").alias("variant"),
    ]


def pack_row(table: DataFrame, without: Collection[str] = ()) -> Column:
    """Pack the columns not in ``without`` into a ``row`` struct to avoid name collisions with temporary columns."""
    escaped_names = [
        name.replace("`", "``") for name in table.columns if name.lower() not in without
    ]
    return struct(*[col(f"`{name}`") for name in escaped_names]).alias("row")


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``ROW_KEY`` is not in ``excluded_df`` (an anti join)."""
    keys_df = settle(excluded_df.groupBy(*ROW_KEY).agg(count("*").alias("times")))
    joined_df = lookup_join(
        docs.select(*row_key(), pack_row(docs)),
        keys_df,
        ROW_KEY,
        "times",
        keep_unmatched=True,
    )
    return joined_df.filter(col("times").isNull()).select("row.*")
