"""Line-level edits to a corpus and the resulting incremental count updates.

An edit has the schema ``edit_id, file_id, line_no, edited_at, deleted, line``. Edits to the same line are
resolved by latest ``edited_at``, with ties broken by highest ``edit_id``. A line that was never edited has
the same schema, with a null ``edited_at`` and ``edit_id``, so any edit supersedes it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc_nulls_last, inline, lit, struct, when

from lexitally.operators.corpus.counts import add_counts
from lexitally.plans.top_k import top_k

LINE_KEY = ["file_id", "line_no"]

# A counting operator such as ``word_counts`` or ``tagged_counts``, called as ``count_fn(lines, by=columns)``.
CountFn = Callable[..., DataFrame]


def lines_as_edits(lines: DataFrame) -> DataFrame:
    """Convert corpus lines to the edit schema."""
    return lines.select(
        lit(None).cast("bigint").alias("edit_id"),
        *LINE_KEY,
        lit(None).cast("timestamp").alias("edited_at"),
        lit(False).alias("deleted"),
        "line",
    )


def latest_versions(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each line. Deletions are kept as tombstones so older edits cannot restore a line."""
    return top_k(
        edits, 1, [desc_nulls_last("edited_at"), desc_nulls_last("edit_id")], LINE_KEY
    )


def effective_edits(latest_edits: DataFrame, current_versions: DataFrame) -> DataFrame:
    """Return the edits that supersede the current version of their line, with the replaced text as ``old_line``."""
    version = struct("edited_at", "edit_id")
    old_versions = current_versions.select(
        *LINE_KEY, version.alias("old_version"), _text().alias("old_line")
    )
    return (
        latest_edits.join(old_versions, LINE_KEY, "left")
        .filter(col("old_version").isNull() | (version > col("old_version")))
        .drop("old_version")
    )


def compute_count_deltas(edits: DataFrame, count_fn: CountFn) -> DataFrame:
    """Compute the net change in each ``cnt`` from the output of ``effective_edits``, tokenizing only edited lines."""
    signed_lines = array(
        struct(lit(1).alias("sign"), _text().alias("line")),
        struct(lit(-1).alias("sign"), col("old_line").alias("line")),
    )
    counts = count_fn(edits.select(inline(signed_lines)), by=["sign"])
    return net_counts(counts.withColumn("cnt", col("cnt") * col("sign")).drop("sign"))


def net_counts(counts: DataFrame) -> DataFrame:
    """Sum positive and negative counts, and drop the terms that net to zero."""
    return add_counts(counts).filter(col("cnt") != 0)


def _text() -> Column:
    return when(~col("deleted"), col("line"))
