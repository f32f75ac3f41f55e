"""Tests that streaming results match batch results regardless of micro-batch boundaries or restarts."""

import os

import pyarrow.parquet as pq
import pytest

from lexitally.operators.corpus.report import ReportSpec
from lexitally.queries import streams
from lexitally.sources.feeds import read_table_stream, read_text_stream
from lexitally.sources.tables import SCHEMAS, read_table, get_table_path
from lexitally.streaming.counts import StripeStream, TokenCountStream
from lexitally.streaming.daily import DailyTopWordStream
from lexitally.streaming.edits import EditedWordCountStream
from lexitally.streaming.milestones import MilestoneStream
from lexitally.streaming.passengers import PassengerStatisticsStream
from lexitally.streaming.report import ReportStream
from tests.brute_force import as_dict, rows
from tests.comparison import assert_matches_sql
from tests.made_up import MIDNIGHT, make_arrow_table, write_tree
from tests.stops import stop_after_update, stop_before_commit

DAY_BEFORE = MIDNIGHT.replace(day=1)


class FileStreamSource:
    """A directory-backed streaming source for one table, read one file per micro-batch."""

    def __init__(self, spark, input_dir, name):
        input_dir.mkdir()
        self.stream = read_table_stream(spark, str(input_dir), name, files_per_batch=1)
        self._folder = input_dir
        self._schema = SCHEMAS[name]

    def put(self, batch):
        batch = (
            make_arrow_table(self._schema, batch) if isinstance(batch, list) else batch
        )
        pq.write_table(batch, self._folder / "_arriving")
        (self._folder / "_arriving").rename(
            self._folder / f"{len(os.listdir(self._folder))}.parquet"
        )


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "in", "line_feed")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def make_message(message_id, line, timestamp=MIDNIGHT):
    return message_id, timestamp, timestamp, line


@pytest.mark.parametrize(
    ("job_type", "name", "sql"),
    [
        (ReportStream, "line_feed", streams.STREAM_FREQUENCY_REPORT_SQL),
        (StripeStream, "line_feed", streams.STREAM_STRIPES_SQL),
        (DailyTopWordStream, "line_feed", streams.STREAM_DAILY_TOP_WORDS_SQL),
        (MilestoneStream, "line_feed", streams.STREAM_WORD_MILESTONES_SQL),
        (EditedWordCountStream, "line_edits", streams.STREAM_EDITED_WORD_COUNTS_SQL),
        (
            PassengerStatisticsStream,
            "passengers",
            streams.STREAM_PASSENGER_STATISTICS_SQL,
        ),
    ],
    ids=["report", "stripes", "daily", "milestones", "edits", "passengers"],
)
def test_stream_processes_input_exactly_once_across_restarts(
    spark, odd_tables, tmp_path, folder, job_type, name, sql
):
    def create_job():
        job = job_type(spark, folder)
        if job_type is EditedWordCountStream:
            job.load(read_table(spark, odd_tables, "corpus_lines"))
        return job

    source = FileStreamSource(spark, tmp_path / "in", name)
    input_table = pq.read_table(get_table_path(odd_tables, name))
    batch_1, batch_2, batch_3 = (
        input_table.take(list(range(start, len(input_table), 3))) for start in range(3)
    )
    source.put(batch_1)
    create_job().catch_up(source.stream)
    source.put(batch_2)
    with stop_before_commit():
        create_job().catch_up(source.stream)
    job = create_job()
    with stop_after_update(job):
        job.catch_up(source.stream)
    source.put(batch_3)
    assert_matches_sql(create_job().catch_up(source.stream), sql, odd_tables)


def test_token_count_stream_discovers_new_files_recursively(spark, tmp_path, folder):
    root = write_tree(
        tmp_path / "in", {"a": "census 2011", "_k=v": "hidden", "x/.swap": "hidden"}
    )
    stream_df = read_text_stream(spark, root, files_per_batch=1)
    job = TokenCountStream(spark, folder)
    with stop_after_update(job):
        job.catch_up(stream_df)
    assert as_dict(job.catch_up(stream_df)) == {"census": 1, "2011": 1}

    write_tree(tmp_path / "in", {"x/y/ancient": "CENSUS\rpeople", "b": "census"})
    os.utime(f"{root}/x/y/ancient", (10**9, 10**9))
    assert as_dict(TokenCountStream(spark, folder).catch_up(stream_df)) == {
        "census": 3,
        "2011": 1,
        "people": 1,
    }


def test_report_adds_and_removes_terms_as_counts_change(spark, feed, folder):
    job = ReportStream(spark, folder, ReportSpec(target=2, k=1))
    feed.put(
        [
            make_message(1, "census people"),
            make_message(2, "census people"),
            make_message(3, "rising"),
        ]
    )
    exact_count_rows = [
        ("TASK1", "census", 2),
        ("TASK1", "people", 2),
        ("TASK2", "census:people", 2),
    ]
    assert rows(job.catch_up(feed.stream)) == [
        *exact_count_rows,
        ("TASK3", "census", 2),
    ]

    feed.put([make_message(1, "census people"), make_message(4, "census people")])
    feed.put([make_message(message_id, "rising") for message_id in (5, 6, 7)])
    assert rows(job.catch_up(feed.stream)) == [("TASK3", "rising", 4)]


def test_empty_stripe_is_removed_when_token_gains_neighbor(spark, feed, folder):
    job = StripeStream(spark, folder)
    query = job.start(feed.stream, interval="100 milliseconds")
    try:
        feed.put([make_message(1, "solitary")])
        query.processAllAvailable()
        assert rows(job.result()) == [("solitary", "", 0)]
        feed.put([make_message(2, "solitary 2011")])
        query.processAllAvailable()
        assert rows(job.result()) == [("2011", "solitary", 1), ("solitary", "2011", 1)]
    finally:
        query.stop()


def test_overwrites_only_changed_partitions_and_quarantines_late_messages_once(
    spark, feed, folder
):
    job = DailyTopWordStream(spark, folder, k=1)
    late = (8, DAY_BEFORE, MIDNIGHT, "belated")
    undated = (9, None, MIDNIGHT, "undated")
    feed.put(
        [
            make_message(1, "friday", DAY_BEFORE),
            make_message(2, "saturday"),
            late,
            undated,
        ]
    )
    job.catch_up(feed.stream)
    unchanged_file = f"{folder}/rankings/written_on=2024-03-01/part-00000.parquet"
    original_mtime = os.stat(unchanged_file).st_mtime_ns

    feed.put([make_message(3, "weekend weekend"), late])
    assert rows(job.catch_up(feed.stream)) == [
        (DAY_BEFORE.date(), 1, "friday", 1),
        (MIDNIGHT.date(), 1, "weekend", 2),
    ]
    assert os.stat(unchanged_file).st_mtime_ns == original_mtime
    assert rows(job.set_aside().select("message_id", "line")) == [
        (8, "belated"),
        (9, "undated"),
    ]


def test_late_message_moves_milestone_earlier(spark, feed, folder):
    job = MilestoneStream(spark, folder, milestones=(2, 3))
    feed.put([make_message(message_id, "census") for message_id in range(1, 6)])
    assert rows(job.catch_up(feed.stream).drop("reached_at")) == [
        ("census", 2, 2),
        ("census", 3, 3),
    ]
    feed.put([make_message(9, "census census", DAY_BEFORE)])
    assert rows(job.catch_up(feed.stream).drop("reached_at")) == [
        ("census", 2, 9),
        ("census", 3, 1),
    ]


@pytest.mark.parametrize(
    "job_type", [ReportStream, StripeStream, DailyTopWordStream, MilestoneStream]
)
def test_feed_streams_use_rocksdb_state_store_by_default(spark, feed, folder, job_type):
    feed.put([make_message(1, "census counted")])
    query = job_type(spark, folder).start(feed.stream)
    query.awaitTermination()
    operators = query.lastProgress.stateOperators
    assert operators and all(
        "rocksdbSstFileSize" in operator.customMetrics for operator in operators
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
