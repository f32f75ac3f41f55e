"""Queries that merge stored results and update them incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lexitally.jobs import merges
from lexitally.jobs.edit_upserts import IncrementalCorpus
from lexitally.jobs.shard_upserts import ShardCounts
from lexitally.plans.scratch import scratch_path
from lexitally.queries.sql import EDITED_LINES, SIGN_FREE_NUMBER, with_corpus_ctes
from lexitally.sources.shards import ShardList, read_shard_list
from lexitally.sources.tables import read_corpus, read_table


def merge_stripes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored per-shard stripe tables into the co-occurrence matrix of the corpus."""
    shard_tables = merges.shard_stripes_job(
        read_corpus(spark, data_dir), scratch_path(spark)
    )
    return merges.merge_stripes_job(spark, shard_tables, scratch_path(spark))


MERGE_STRIPES_SQL = with_corpus_ctes(
    """
SELECT token, neighbor, count(*) AS cnt, count(DISTINCT shard) AS shard_count FROM sides GROUP BY ALL
UNION ALL
SELECT DISTINCT token, '', 0, 0 FROM tokens ANTI JOIN sides USING (token)
""",
    SIGN_FREE_NUMBER,
)


def merge_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge per-shard count files into corpus-wide token and adjacent-pair counts."""
    paths_by_family = merges.shard_count_files_job(
        read_corpus(spark, data_dir), scratch_path(spark)
    )
    token_counts_df, pair_counts_df = (
        merges.merge_count_files_job(spark, paths, scratch_path(spark)).select(
            lit(family).alias("family"), "*"
        )
        for family, paths in paths_by_family.items()
    )
    return token_counts_df.union(pair_counts_df)


MERGE_COUNT_FILES_SQL = with_corpus_ctes(
    """
SELECT 'token' AS family, token AS term, count(*) AS cnt, count(DISTINCT shard) AS shard_count
FROM tokens GROUP BY token
UNION ALL
SELECT 'pair', term, count(*), count(DISTINCT shard) FROM pairs GROUP BY term
""",
    SIGN_FREE_NUMBER,
    window=1,
)


def upsert_shard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stored count table after two upserts: the first half of the shard list, then the full list."""
    lines_df = read_corpus(spark, data_dir)
    shards = read_shard_list(spark, data_dir)
    table = ShardCounts(spark, scratch_path(spark))
    table.add(
        lines_df,
        ShardList(shards.places.filter(col("place") < shards.size // 2).drop("place")),
    )
    table.add(lines_df, shards)
    return table.counts()


UPSERT_SHARD_COUNTS_SQL = with_corpus_ctes("""
SELECT tag, term, count(*) AS cnt, min(step) AS first_step, max(step) AS last_step
FROM terms JOIN shards USING (shard) GROUP BY ALL
""")


def upsert_edited_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the line edits to a stored corpus and its counts, and return the terms whose totals changed."""
    corpus = IncrementalCorpus(spark, scratch_path(spark))
    corpus.load(read_corpus(spark, data_dir))
    return corpus.apply(read_table(spark, data_dir, "line_edits"))


UPSERT_EDITED_COUNTS_SQL = with_corpus_ctes(
    """
SELECT tag, term, count(*) FILTER (NOT edited) AS old_cnt, count(*) FILTER (edited) AS new_cnt
FROM terms GROUP BY ALL HAVING old_cnt <> new_cnt
""",
    lines=f"SELECT false AS edited, line FROM corpus_lines UNION ALL SELECT true, line FROM ({EDITED_LINES})",
)
