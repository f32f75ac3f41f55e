"""Queries for cumulative corpus statistics and comparisons between shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.jobs.cumulative import cumulative_summary_job
from lexitally.operators.corpus import cumulative, shard_comparison
from lexitally.plans.scratch import scratch_path
from lexitally.queries.sql import PREFIX_LINES, with_corpus_ctes, build_report_sql
from lexitally.sources.shards import read_shard_list
from lexitally.sources.tables import read_corpus, read_table


def cumulative_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four-task report for every prefix of the shard list."""
    return cumulative.cumulative_reports(
        read_corpus(spark, data_dir), read_shard_list(spark, data_dir)
    )


CUMULATIVE_REPORTS_SQL = with_corpus_ctes(build_report_sql("step"), lines=PREFIX_LINES)


def cumulative_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input file count and per-task row counts at each step, and write them to a TSV file."""
    file_counts = cumulative.direct_file_counts(
        read_table(spark, data_dir, "corpus_files")
    )
    summary = cumulative.cumulative_summary(
        read_corpus(spark, data_dir), file_counts, read_shard_list(spark, data_dir)
    )
    return cumulative_summary_job(summary, f"{scratch_path(spark)}/summary.tsv")


CUMULATIVE_SUMMARY_SQL = f"""
SELECT step,
    (SELECT string_agg(shard, '_' ORDER BY step) FROM shards WHERE step <= upto.step) AS label,
    (SELECT count(*) FROM corpus_files JOIN shards USING (shard)
        WHERE step <= upto.step AND NOT contains(file_name, '/')) AS files,
    count(*) FILTER (task = 'TASK1') AS task1, count(*) FILTER (task = 'TASK2') AS task2,
    count(*) FILTER (task = 'TASK3') AS task3, count(*) FILTER (task = 'TASK4') AS task4,
    count(task) AS total_lines
FROM shards upto LEFT JOIN ({CUMULATIVE_REPORTS_SQL}) USING (step)
GROUP BY step
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative counts of distinct words and pairs as shards are added."""
    return cumulative.vocabulary_growth(
        read_corpus(spark, data_dir), read_shard_list(spark, data_dir)
    )


VOCABULARY_GROWTH_SQL = with_corpus_ctes(
    """
SELECT step, tag, coalesce(sum(cnt), 0)::BIGINT AS occurrences, count(term) AS terms,
    count(*) FILTER (cnt = 1) AS singletons,
    count(term) - lag(count(term), 1, 0) OVER (PARTITION BY tag ORDER BY step) AS new_terms
FROM (SELECT step, unnest(['W', 'PWW', 'PNW']) AS tag FROM shards)
LEFT JOIN (SELECT step, tag, term, count(*) AS cnt FROM terms GROUP BY ALL) USING (step, tag)
GROUP BY step, tag
""",
    lines=PREFIX_LINES,
)


def top_word_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 words at each cumulative step, with their count and rank at the previous step."""
    return cumulative.top_word_rank_changes(
        read_corpus(spark, data_dir), read_shard_list(spark, data_dir)
    )


TOP_WORD_RANK_CHANGES_SQL = with_corpus_ctes(
    """
SELECT *, lag(cnt, 1, 0) OVER history AS previous_cnt, lag(word_rank) OVER history AS previous_rank
FROM (
    SELECT step, word, count(*) AS cnt,
        row_number() OVER (PARTITION BY step ORDER BY count(*) DESC, word) AS word_rank
    FROM words GROUP BY step, word
)
WINDOW history AS (PARTITION BY word ORDER BY step)
QUALIFY word_rank <= 100
""",
    lines=PREFIX_LINES,
)


def top_terms_per_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 terms per shard and tag, with their corpus-wide counts."""
    return shard_comparison.top_terms_per_shard(read_corpus(spark, data_dir))


TOP_TERMS_PER_SHARD_SQL = with_corpus_ctes("""
SELECT shard, tag, (row_number() OVER (PARTITION BY shard, tag ORDER BY cnt DESC, term))::INT AS term_rank,
    term, cnt, (sum(cnt) OVER (PARTITION BY tag, term))::BIGINT AS corpus_cnt
FROM (SELECT shard, tag, term, count(*) AS cnt FROM terms GROUP BY ALL)
QUALIFY term_rank <= 100
""")


def shard_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most overrepresented words in each shard, ranked by log-likelihood."""
    return shard_comparison.shard_keywords(read_corpus(spark, data_dir))


SHARD_KEYWORDS_SQL = with_corpus_ctes("""
WITH counts AS (
    SELECT shard, word, count(*) AS a, sum(count(*)) OVER (PARTITION BY word) - count(*) AS b,
        sum(count(*)) OVER (PARTITION BY shard) AS size, sum(count(*)) OVER () AS total
    FROM words GROUP BY shard, word
), scored AS (
    SELECT shard, word, a AS cnt, b::BIGINT AS other_cnt,
        2 * a * ln(a / (size * (a + b) / total))
            + CASE WHEN b > 0 THEN 2 * b * ln(b / ((total - size) * (a + b) / total)) ELSE 0 END AS score
    FROM counts WHERE a * (total - size) > b * size
)
SELECT *, (row_number() OVER (PARTITION BY shard ORDER BY round(score, 6) DESC, word))::INT AS word_rank
FROM scored QUALIFY word_rank <= 20
""")


def shard_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon divergence between the word distributions of each pair of shards."""
    return shard_comparison.shard_divergence(read_corpus(spark, data_dir))


SHARD_DIVERGENCE_SQL = with_corpus_ctes("""
WITH shares AS (
    SELECT shard, word, count(*) / sum(count(*)) OVER (PARTITION BY shard) AS share FROM words GROUP BY shard, word
)
SELECT least(own.shard, rival.shard) AS shard_a, greatest(own.shard, rival.shard) AS shard_b,
    count(other.share) // 2 AS shared_words,
    sum(own.share * log2(2 * own.share / (own.share + coalesce(other.share, 0)))) / 2 AS divergence
FROM shares own
JOIN (SELECT DISTINCT shard FROM shares) rival ON own.shard <> rival.shard
LEFT JOIN shares other ON other.shard = rival.shard AND other.word = own.word
GROUP BY ALL
""")
