"""Queries for the four-task frequency report and its underlying frequency distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import preview
from lexitally.operators.corpus import distribution, report
from lexitally.operators.corpus.counts import tagged_counts
from lexitally.queries.sql import with_corpus_ctes, build_report_sql
from lexitally.sources.tables import read_corpus, read_table, repartition_if_needed
from lexitally.sources.text import explode_document_lines


def frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words and word pairs that occur exactly 1000 times, plus the top 100 words and number:word pairs."""
    return report.frequency_report(read_corpus(spark, data_dir))


FREQUENCY_REPORT_SQL = with_corpus_ctes(build_report_sql())


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the report rows per task."""
    return report.report_summary(frequency_report(spark, data_dir))


REPORT_SUMMARY_SQL = f"""
SELECT count(*) FILTER (task = 'TASK1') AS task1, count(*) FILTER (task = 'TASK2') AS task2,
    count(*) FILTER (task = 'TASK3') AS task3, count(*) FILTER (task = 'TASK4') AS task4,
    count(*) AS total_lines
FROM ({FREQUENCY_REPORT_SQL})
"""


def preview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of each top-k list in the report."""
    return preview.preview_report(frequency_report(spark, data_dir))


PREVIEW_REPORT_SQL = (
    f"{with_corpus_ctes(build_report_sql(k=10))} WHERE task IN ('TASK3', 'TASK4')"
)


def document_reports_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report per language in the documents table, with a target count of 10 and top-50 lists."""
    # Document lengths vary by up to 1000x, so a single partition per core would cause task skew.
    documents = repartition_if_needed(
        read_table(spark, data_dir, "documents"), splits_per_core=2
    )
    return report.frequency_report(
        explode_document_lines(documents), report.ReportSpec(target=10, k=50), ["lang"]
    )


DOCUMENT_REPORTS_BY_LANGUAGE_SQL = with_corpus_ctes(
    build_report_sql("lang", target=10, k=50),
    lines=r"SELECT lang, unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line FROM documents",
)


def frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms at each frequency, giving the exact-count tasks' result sizes for all targets at once."""
    return distribution.frequency_spectrum(tagged_counts(read_corpus(spark, data_dir)))


FREQUENCY_SPECTRUM_SQL = with_corpus_ctes("""
SELECT tag, cnt, count(*) AS terms,
    (sum(count(*)) OVER (PARTITION BY tag ORDER BY cnt DESC))::BIGINT AS terms_at_least, min(term) AS first_term
FROM (SELECT tag, term, count(*) AS cnt FROM terms GROUP BY ALL)
GROUP BY tag, cnt
""")


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency and compute the cumulative share of word occurrences at each rank."""
    return distribution.word_rank_coverage(read_corpus(spark, data_dir))


WORD_RANK_COVERAGE_SQL = with_corpus_ctes("""
SELECT word, cnt, row_number() OVER ranks AS word_rank, sum(cnt) OVER ranks / sum(cnt) OVER () AS coverage
FROM (SELECT word, count(*) AS cnt FROM words GROUP BY ALL)
WINDOW ranks AS (ORDER BY cnt DESC, word)
""")
