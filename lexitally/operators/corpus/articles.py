"""Article segmentation. An article runs from one ``<doc `` line of a file up to, but not including, the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lead,
    lit,
    posexplode_outer,
    when,
)

from lexitally.functions.tokens import (
    SIGN_INCLUDED_RULES,
    TokenRules,
    is_number,
    is_word,
)
from lexitally.operators.corpus.tokens import text_bytes

ARTICLE_START_MARKER = "<doc "

BLOCK_LINES = 20_000
_BLOCK_KEY = ["file_id", "_block"]

# A task holds one count per article and token, which takes many times more memory than the input text.
TASK_BYTES = 8_000_000


def with_article_start(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Add the ``start_line_no`` of each line's article, and drop the lines before a file's first article.

    Files are partitioned into blocks of ``block_lines`` line numbers, so a huge file is spread across many tasks.
    Only one row per block is needed to carry the current article forward to the next block.
    """
    return _partition_into_blocks(lines, block_lines).drop("_block", "_crosses")


def article_token_totals(
    lines: DataFrame,
    rules: TokenRules = SIGN_INCLUDED_RULES,
    block_lines: int = BLOCK_LINES,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Compute each article's ``line_count``, occurrences of ``words`` and ``numbers``, and ``distinct_words``.

    Articles are aggregated within their block's partition; tokens are shuffled only for articles that span blocks.
    Each task processes about ``task_bytes`` of text, so its memory use does not grow with the corpus.
    """
    num_partitions = max(
        text_bytes(lines) // task_bytes + 1,
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    article_key = ["file_id", "start_line_no"]
    token = col("token")
    cnt = col("cnt")
    # Count each line once: at its first token, or at the null placeholder if it has no tokens.
    block_counts = (
        _partition_into_blocks(
            lines.select("file_id", "line_no", "line"), block_lines, num_partitions
        )
        .select("*", posexplode_outer(rules.tokens("line")).alias("pos", "token"))
        .groupBy(*article_key, "_block", "_crosses", "token")
        .agg(
            count("token").alias("cnt"),
            count_if(coalesce("pos", lit(0)) == 0).alias("lines"),
        )
    )
    partial_totals = block_counts.groupBy(
        *article_key, when(col("_crosses"), token).alias("_crossing_token")
    ).agg(
        F.sum("lines").alias("line_count"),
        F.sum(when(is_word(token), cnt).otherwise(0)).alias("words"),
        F.sum(when(is_number(token), cnt).otherwise(0)).alias("numbers"),
        count_if(is_word(token)).alias("distinct_words"),
    )
    return partial_totals.groupBy(*article_key).agg(
        *[F.sum(name).alias(name) for name in ("line_count", "words", "numbers")],
        F.sum(
            coalesce(is_word(col("_crossing_token")).cast("bigint"), "distinct_words")
        ).alias("distinct_words"),
    )


def _partition_into_blocks(
    lines: DataFrame, block_lines: int, num_partitions: int | None = None
) -> DataFrame:
    """Add ``_block``, the article's ``start_line_no``, and a ``_crosses`` flag for articles that may span blocks."""
    article_start = col("_opening")
    marked_lines = lines.withColumns(
        {
            "_block": floor(col("line_no") / block_lines),
            "_opening": when(
                col("line").startswith(ARTICLE_START_MARKER), col("line_no")
            ),
        }
    )
    file_window = Window.partitionBy("file_id").orderBy("_block")
    block_boundaries = (
        marked_lines.groupBy(*_BLOCK_KEY)
        .agg(F.max(article_start).alias("_opening"))
        .select(
            *_BLOCK_KEY,
            F.max(article_start)
            .over(file_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_entering"),
            when(lead("_block").over(file_window).isNotNull(), article_start).alias(
                "_leaving"
            ),
        )
    )
    partitioned_lines = (
        marked_lines.repartition(num_partitions, *_BLOCK_KEY)
        if num_partitions
        else marked_lines
    )
    return (
        partitioned_lines.withColumn(
            "_opening",
            F.max(article_start).over(
                Window.partitionBy(*_BLOCK_KEY).orderBy("line_no")
            ),
        )
        .join(block_boundaries, _BLOCK_KEY)
        .select(
            *lines.columns,
            "_block",
            coalesce(article_start, "_entering").alias("start_line_no"),
            (article_start.isNull() | article_start.eqNullSafe(col("_leaving"))).alias(
                "_crosses"
            ),
        )
        .filter(col("start_line_no").isNotNull())
    )
