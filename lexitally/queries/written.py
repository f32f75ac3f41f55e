"""Queries that write each type of result file and read its lines back verbatim."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators.corpus import tokens
from lexitally.operators.corpus.stripes import neighbor_counts, format_stripes
from lexitally.plans.scratch import scratch_path
from lexitally.queries import counts, inspection, reports
from lexitally.queries.sql import SIGN_FREE_NUMBER, STRIPE_ENTRIES, with_corpus_ctes
from lexitally.sources import result_files
from lexitally.sources.tables import read_corpus

STRIPE_TEXTS_SQL = with_corpus_ctes(
    f"""
SELECT token, string_agg(if(cnt > 0, ' ' || neighbor || ':' || cnt, ''), '' ORDER BY neighbor) AS stripe
FROM ({STRIPE_ENTRIES}) GROUP BY token
""",
    SIGN_FREE_NUMBER,
)


def count_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus word counts and return the output lines."""
    return _write_and_read_lines(
        result_files.write_counts, counts.word_counts(spark, data_dir)
    )


COUNT_FILE_LINES_SQL = (
    f"SELECT concat_ws(chr(9), term, cnt) AS line FROM ({counts.WORD_COUNTS_SQL})"
)


def stripe_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus co-occurrence stripes and return the output lines."""
    stripes = format_stripes(neighbor_counts(read_corpus(spark, data_dir)))
    return _write_and_read_lines(result_files.write_stripes, stripes)


STRIPE_FILE_LINES_SQL = (
    f"SELECT concat_ws(chr(9), token, stripe) AS line FROM ({STRIPE_TEXTS_SQL})"
)


def report_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus frequency report and return the output lines."""
    return _write_and_read_lines(
        result_files.write_report, reports.frequency_report(spark, data_dir)
    )


REPORT_FILE_LINES_SQL = f"SELECT concat_ws(chr(9), task, term, cnt) AS line FROM ({reports.FREQUENCY_REPORT_SQL})"


def metric_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus line, word and number totals to a metrics file and return the output lines."""
    metrics = inspection.line_count(spark, data_dir).union(
        inspection.token_kind_totals(spark, data_dir)
    )
    metric_names = [
        tokens.TOTAL_LINES,
        tokens.VALID_WORD_TOKENS,
        tokens.VALID_NUMBER_TOKENS,
    ]
    return _write_and_read_lines(
        partial(result_files.write_metrics, names=metric_names), metrics
    )


METRIC_FILE_LINES_SQL = f"""
SELECT name || '=' || value AS line
FROM (({inspection.LINE_COUNT_SQL}) UNION ALL ({inspection.TOKEN_KIND_TOTALS_SQL}))
"""


def _write_and_read_lines(
    write_fn: Callable[[DataFrame, str], None], df: DataFrame
) -> DataFrame:
    path = scratch_path(df.sparkSession)
    write_fn(df, path)
    return df.sparkSession.read.text(path).toDF("line")
