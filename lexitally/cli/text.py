"""Subcommands that read text files and write result files."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from lexitally.cli.command import (
    INPUTS,
    OUTPUT,
    ROOT,
    SHARDS,
    WINDOW,
    Argument,
    Command,
    K,
    make_path_command,
)
from lexitally.functions.tokens import (
    SIGN_INCLUDED_RULES,
    SIGN_EXCLUDED_RULES,
    TokenRules,
)
from lexitally.jobs import cumulative, merges, text_files
from lexitally.operators.corpus.cumulative import labelled_summary
from lexitally.operators.corpus.report import (
    DEFAULT_REPORT_SPEC,
    ReportSpec,
    report_summary,
)
from lexitally.sources.shards import ShardList, count_shard_files

_TARGET = Argument(
    "--target",
    "count that the exact tasks look for",
    type=int,
    default=DEFAULT_REPORT_SPEC.target,
)


def _write_report(spark: SparkSession, options: Namespace) -> None:
    """Write the four-task frequency report for the input directory trees."""
    text_files.frequency_report_job(
        spark, options.inputs, options.output, _spec(options)
    )


def _write_report_from_globs(spark: SparkSession, options: Namespace) -> None:
    """Write the report for files matching glob patterns, excluding a number's sign from its length."""
    text_files.frequency_report_from_globs_job(
        spark, options.inputs, options.output, _spec(options, SIGN_EXCLUDED_RULES)
    )


def _write_cumulative_reports(spark: SparkSession, options: Namespace) -> None:
    """Write a report for each prefix of a shard list, plus summary.tsv. Reruns overwrite the output."""
    shards = ShardList.of(spark, options.shards)
    reports_df = cumulative.cumulative_reports_job(
        spark, options.root, shards, options.output, _spec(options)
    )
    file_counts = count_shard_files(spark, options.root, options.shards)
    summary_df = labelled_summary(
        report_summary(reports_df, ["step"]), file_counts, shards
    )
    cumulative.cumulative_summary_job(summary_df, f"{options.output}/summary.tsv")


def _load_tree(spark: SparkSession, options: Namespace) -> None:
    """Load a directory tree into a Parquet table of numbered lines."""
    text_files.load_text_tree_job(spark, options.root, options.output)


def _spec(options: Namespace, rules: TokenRules = SIGN_INCLUDED_RULES) -> ReportSpec:
    return ReportSpec(options.target, options.k, options.window, rules)


COMMANDS = {
    "report": Command(_write_report, INPUTS, OUTPUT, _TARGET, K, WINDOW),
    "report-globs": Command(
        _write_report_from_globs, INPUTS, OUTPUT, _TARGET, K, WINDOW
    ),
    "cumulative": Command(
        _write_cumulative_reports, ROOT, SHARDS, OUTPUT, _TARGET, K, WINDOW
    ),
    "token-counts": make_path_command(text_files.token_count_job),
    "pair-counts": make_path_command(text_files.adjacent_pair_count_job),
    "stripes": make_path_command(text_files.stripes_job),
    "stripe-table": make_path_command(text_files.stripe_table_job),
    "line-count": make_path_command(text_files.line_count_job),
    "token-totals": make_path_command(text_files.token_totals_job),
    "load-tree": Command(_load_tree, ROOT, OUTPUT),
    "merge-counts": make_path_command(merges.merge_count_files_job),
    "merge-stripes": make_path_command(merges.merge_stripes_job),
}
