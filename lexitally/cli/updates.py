"""Subcommands for incremental and streaming updates. Rerun with the same state directory to resume."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from lexitally.cli.command import DATA_DIR, ROOT, SHARDS, Argument, Command
from lexitally.jobs.edit_upserts import IncrementalCorpus
from lexitally.jobs.shard_upserts import ShardCounts
from lexitally.sources.feeds import read_table_stream, read_text_stream
from lexitally.sources.shards import scan_shards
from lexitally.sources.tables import read_corpus, read_table, get_table_path
from lexitally.streaming.counts import StripeStream, TokenCountStream
from lexitally.streaming.daily import DailyTopWordStream
from lexitally.streaming.edits import EditedWordCountStream
from lexitally.streaming.milestones import MilestoneStream
from lexitally.streaming.passengers import PassengerStatisticsStream
from lexitally.streaming.report import ReportStream

# Maps each streaming job name to its class and its source table in the data directory.
_TABLE_STREAMS = {
    "report": (ReportStream, "line_feed"),
    "stripes": (StripeStream, "line_feed"),
    "daily-top-words": (DailyTopWordStream, "line_feed"),
    "milestones": (MilestoneStream, "line_feed"),
    "edited-word-counts": (EditedWordCountStream, "line_edits"),
    "passenger-statistics": (PassengerStatisticsStream, "passengers"),
}

_FOLDER = Argument("folder", "folder that holds the job's state; reuse it to continue")
_INTERVAL = Argument(
    "--interval", "keep running and look for input this often, such as '1 minute'"
)
_JOB = Argument(
    "--job", "the result to keep current", required=True, choices=_TABLE_STREAMS
)


def _add_shards(spark: SparkSession, options: Namespace) -> None:
    """Add the listed shards to a stored count table as new steps, skipping those already applied."""
    shard_counts = ShardCounts(spark, options.folder)
    batch = shard_counts.next_steps(options.shards)
    shard_names = list(batch.folders.values())
    shard_counts.add(scan_shards(spark, options.root, shard_names), batch)
    print(f"ADDED_SHARDS={','.join(shard_names)}")


def _apply_edits(spark: SparkSession, options: Namespace) -> None:
    """Apply the line_edits table to a stored copy of corpus_lines and its counts."""
    corpus = IncrementalCorpus(spark, options.folder)
    corpus.load(read_corpus(spark, options.data_dir))
    print(
        f"CHANGED_TERMS={corpus.apply(read_table(spark, options.data_dir, 'line_edits')).count()}"
    )


def _watch_tokens(spark: SparkSession, options: Namespace) -> None:
    """Update token counts as text files arrive in a directory tree."""
    job = TokenCountStream(spark, options.folder)
    job.start(
        read_text_stream(spark, options.root), options.interval
    ).awaitTermination()


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates its result as files arrive in its source table."""
    job_class, table_name = _TABLE_STREAMS[options.job]
    job = job_class(spark, options.folder)
    if isinstance(job, EditedWordCountStream):
        job.load(read_corpus(spark, options.data_dir))
    source = read_table_stream(
        spark, get_table_path(options.data_dir, table_name), table_name
    )
    job.start(source, options.interval).awaitTermination()


COMMANDS = {
    "add-shards": Command(_add_shards, ROOT, SHARDS, _FOLDER),
    "apply-edits": Command(_apply_edits, DATA_DIR, _FOLDER),
    "watch-tokens": Command(_watch_tokens, ROOT, _FOLDER, _INTERVAL),
    "stream": Command(_run_stream, DATA_DIR, _FOLDER, _INTERVAL, _JOB),
}
