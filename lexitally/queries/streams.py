"""Queries that run the streaming jobs on a table's files until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.plans.scratch import scratch_path
from lexitally.queries.sql import (
    EDITED_LINES,
    FEED_LINES,
    FILLED_AGE,
    SIGN_FREE_NUMBER,
    STRIPE_ENTRIES,
    with_corpus_ctes,
    build_report_sql,
)
from lexitally.sources.feeds import read_table_stream
from lexitally.sources.tables import read_corpus, get_table_path
from lexitally.streaming.counts import StripeStream
from lexitally.streaming.daily import DailyTopWordStream
from lexitally.streaming.edits import EditedWordCountStream
from lexitally.streaming.milestones import MilestoneStream
from lexitally.streaming.passengers import PassengerStatisticsStream
from lexitally.streaming.report import ReportStream


def stream_frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four-task report from the line feed, deduplicating messages."""
    return ReportStream(spark, scratch_path(spark)).catch_up(
        _read_stream(spark, data_dir, "line_feed")
    )


STREAM_FREQUENCY_REPORT_SQL = with_corpus_ctes(build_report_sql(), lines=FEED_LINES)


def stream_stripes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence matrix of the line feed."""
    return StripeStream(spark, scratch_path(spark)).catch_up(
        _read_stream(spark, data_dir, "line_feed")
    )


STREAM_STRIPES_SQL = with_corpus_ctes(STRIPE_ENTRIES, SIGN_FREE_NUMBER, FEED_LINES)


def stream_daily_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line feed's top 100 words per day, excluding messages that are late or have no event time."""
    return DailyTopWordStream(spark, scratch_path(spark)).catch_up(
        _read_stream(spark, data_dir, "line_feed")
    )


STREAM_DAILY_TOP_WORDS_SQL = with_corpus_ctes(
    """
SELECT written_on, (row_number() OVER (PARTITION BY written_on ORDER BY count(*) DESC, word))::INT AS word_rank,
    word, count(*) AS cnt
FROM words GROUP BY written_on, word QUALIFY word_rank <= 100
""",
    lines=f"""
SELECT make_timestamp(epoch_us(written_at))::DATE AS written_on, line
FROM ({FEED_LINES}) WHERE epoch_us(sent_at) - epoch_us(written_at) <= 3600000000
""",
)


def stream_word_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event time of each word's 10th, 100th and 1000th occurrence in the line feed."""
    return MilestoneStream(spark, scratch_path(spark)).catch_up(
        _read_stream(spark, data_dir, "line_feed")
    )


STREAM_WORD_MILESTONES_SQL = with_corpus_ctes(
    """
SELECT word, (row_number() OVER (PARTITION BY word ORDER BY written_at, message_id))::INT AS milestone,
    written_at AS reached_at, message_id
FROM words WHERE written_at IS NOT NULL QUALIFY milestone IN (10, 100, 1000)
""",
    lines=FEED_LINES,
)


def stream_edited_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus word counts after applying the stream of line edits."""
    job = EditedWordCountStream(spark, scratch_path(spark))
    job.load(read_corpus(spark, data_dir))
    return job.catch_up(_read_stream(spark, data_dir, "line_edits"))


STREAM_EDITED_WORD_COUNTS_SQL = with_corpus_ctes(
    "SELECT word, count(*) AS cnt FROM words GROUP BY ALL", lines=EDITED_LINES
)


def stream_passenger_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average fare and median imputed age by survival status over the passenger stream."""
    job = PassengerStatisticsStream(spark, scratch_path(spark))
    return job.catch_up(_read_stream(spark, data_dir, "passengers"))


STREAM_PASSENGER_STATISTICS_SQL = f"""
SELECT survived, count(*) AS passenger_count, avg(fare) FILTER (isfinite(fare)) AS average_fare,
    median({FILLED_AGE}) AS median_age, (SELECT median({FILLED_AGE}) FROM passengers) AS overall_median_age
FROM passengers GROUP BY survived
"""


def _read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table_stream(spark, get_table_path(data_dir, name), name)
