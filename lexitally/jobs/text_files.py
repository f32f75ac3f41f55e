"""Jobs that read text files and write result files.

``inputs`` is a comma-separated string or a sequence of paths. Each job fails before reading any input if
``output`` already exists, and returns the data it wrote. ``show`` is a callback for user-facing messages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, format_string

from lexitally.functions.terms import frequency_sort_keys
from lexitally.functions.tokens import (
    SIGN_INCLUDED_RULES,
    SIGN_EXCLUDED_RULES,
    TokenRules,
)
from lexitally.operators.corpus import tokens
from lexitally.operators.corpus.counts import adjacent_pair_counts, token_counts
from lexitally.operators.corpus.report import (
    DEFAULT_REPORT_SPEC,
    TASKS,
    TOP_NUMBER_WORD_PAIRS,
    TOP_WORDS,
    ReportSpec,
    frequency_report,
    report_summary,
)
from lexitally.operators.corpus.stripes import neighbor_counts, format_stripes, stripes
from lexitally.operators.preview import preview_lines, preview_report, preview_tokens
from lexitally.plans.scratch import materialize
from lexitally.sources import result_files
from lexitally.sources.filesystem import escape_glob, require_new_path
from lexitally.sources.paths import Paths
from lexitally.sources.tables import write_table
from lexitally.sources.text import (
    FILE_ORDER_COLUMNS,
    read_numbered_lines,
    scan_text,
    scan_text_recursive,
)

ShowFn = Callable[[str], None]

SIGN_EXCLUDED_REPORT = ReportSpec(rules=SIGN_EXCLUDED_RULES)

PREVIEW_LINES = 10
PREVIEW_TOKENS = 20


def frequency_report_job(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    spec: ReportSpec = DEFAULT_REPORT_SPEC,
    show: ShowFn = print,
) -> DataFrame:
    """Scan inputs recursively, write the four-task report, and show per-task row counts and both top-N previews."""
    require_new_path(spark, output)
    result_files.write_report(
        frequency_report(scan_text_recursive(spark, inputs), spec), output
    )
    report_df = result_files.read_report(spark, [escape_glob(output)])

    task_counts = report_summary(report_df).first()
    for task in TASKS:
        show(f"{task}_COUNT={task_counts[task.lower()]}")
    top_rows = preview_report(report_df, n=10).orderBy(*frequency_sort_keys()).take(20)
    for task in (TOP_WORDS, TOP_NUMBER_WORD_PAIRS):
        show(
            "\n".join(
                [
                    f"{task}_PREVIEW",
                    *("\t".join(map(str, row)) for row in top_rows if row.task == task),
                ]
            )
        )
    return report_df


def frequency_report_from_globs_job(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    spec: ReportSpec = SIGN_EXCLUDED_REPORT,
) -> DataFrame:
    """Write the four-task report for the given directories or globs, without recursing into subdirectories."""
    require_new_path(spark, output)
    result_files.write_report(frequency_report(scan_text(spark, inputs), spec), output)
    return result_files.read_report(spark, [escape_glob(output)])


def token_count_job(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    rules: TokenRules = SIGN_EXCLUDED_RULES,
) -> DataFrame:
    """Write the count of every word and number."""
    require_new_path(spark, output)
    result_files.write_counts(token_counts(scan_text(spark, inputs), rules), output)
    return result_files.read_counts(spark, [escape_glob(output)])


def adjacent_pair_count_job(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    rules: TokenRules = SIGN_EXCLUDED_RULES,
) -> DataFrame:
    """Write the count of every ordered pair of adjacent tokens."""
    require_new_path(spark, output)
    result_files.write_counts(
        adjacent_pair_counts(scan_text(spark, inputs), rules), output
    )
    return result_files.read_counts(spark, [escape_glob(output)])


def stripes_job(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    rules: TokenRules = SIGN_EXCLUDED_RULES,
) -> DataFrame:
    """Write the co-occurrence stripe of every token, including empty stripes."""
    require_new_path(spark, output)
    result_files.write_stripes(
        format_stripes(neighbor_counts(scan_text(spark, inputs), rules)), output
    )
    return result_files.read_stripes(spark, [escape_glob(output)])


def stripe_table_job(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    rules: TokenRules = SIGN_EXCLUDED_RULES,
) -> DataFrame:
    """Write the stripe entries as a Parquet table, which can be merged and has no limit on stripe size."""
    require_new_path(spark, output)
    return write_table(stripes(scan_text(spark, inputs), rules), output)


def line_count_job(
    spark: SparkSession, inputs: Paths, output: str, show: ShowFn = print
) -> DataFrame:
    """Sanity-check recursive loading: write ``TOTAL_LINES`` and show it with the first ten lines."""
    require_new_path(spark, output)
    per_file_df = materialize(
        tokens.line_totals(scan_text_recursive(spark, inputs), ["file_path"])
    )
    preview_df = preview_lines(
        _read_leading_files(per_file_df, PREVIEW_LINES),
        FILE_ORDER_COLUMNS,
        PREVIEW_LINES,
    )
    return _write_totals(per_file_df, output, show).union(
        _show_numbered(preview_df, "LINE", col("line"), show)
    )


def token_totals_job(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    rules: TokenRules = SIGN_INCLUDED_RULES,
    show: ShowFn = print,
) -> DataFrame:
    """Sanity-check tokenization: write the word and number totals and show them with the first 20 tokens."""
    require_new_path(spark, output)
    per_file_df = materialize(
        tokens.token_totals(scan_text_recursive(spark, inputs), rules, ["file_path"])
    )
    preview_df = preview_tokens(
        _read_leading_files(per_file_df, PREVIEW_TOKENS),
        FILE_ORDER_COLUMNS,
        PREVIEW_TOKENS,
        rules,
    )
    value_col = concat_ws("\t", "kind", "token")
    return _write_totals(per_file_df, output, show).union(
        _show_numbered(preview_df, "TOKEN", value_col, show)
    )


def load_text_tree_job(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Load a directory tree into a Parquet table with columns ``file_path, line_no, line``."""
    require_new_path(spark, output)
    return write_table(read_numbered_lines(spark, root), output)


def _read_leading_files(per_file_df: DataFrame, preview_size: int) -> DataFrame:
    """Read only the first files whose totals reach ``preview_size``, to avoid a second full scan."""
    paths, running_total = [], 0
    for path, *totals in per_file_df.orderBy("file_path").take(preview_size):
        if running_total < preview_size:
            paths.append(escape_glob(path))
            running_total += sum(totals)
    return scan_text(per_file_df.sparkSession, paths)


def _write_totals(per_file_df: DataFrame, output: str, show: ShowFn) -> DataFrame:
    """Sum the per-file totals, write and show them as ``NAME=value`` lines, and return them cast to strings."""
    totals_df = per_file_df.drop("file_path")
    result_files.write_metrics(tokens.as_metrics(totals_df), output, totals_df.columns)
    metrics_df = result_files.read_metrics(
        per_file_df.sparkSession, [escape_glob(output)]
    )
    for name, value in metrics_df.take(len(totals_df.columns)):
        show(f"{name}={value}")
    return metrics_df.withColumn("value", col("value").cast("string"))


def _show_numbered(
    preview_df: DataFrame, prefix: str, value_col: Column, show: ShowFn
) -> DataFrame:
    """Collect a small preview, show its rows as ``PREFIX_n=value`` lines, and return them as a DataFrame."""
    label_col = format_string(f"{prefix}_%d", "idx")
    numbered_df = materialize(
        preview_df.select("idx", label_col.alias("name"), value_col.alias("value"))
    )
    for _, name, text in sorted(numbered_df.collect()):
        show(f"{name}={text}")
    return numbered_df.drop("idx")
