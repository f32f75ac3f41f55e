"""Jobs that compute cumulative results over a corpus's shards. Reruns overwrite previous output."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators.corpus.cumulative import cumulative_reports
from lexitally.operators.corpus.report import DEFAULT_REPORT_SPEC, ReportSpec
from lexitally.plans.scratch import materialize
from lexitally.sources.result_files import replace_step_reports, overwrite_tsv
from lexitally.sources.shards import ShardList, scan_shards

# Maximum directory name length, in bytes, on local file systems and HDFS.
_MAX_FOLDER_NAME_LENGTH = 255


def cumulative_reports_job(
    spark: SparkSession,
    root: str,
    shards: ShardList,
    output: str,
    spec: ReportSpec = DEFAULT_REPORT_SPEC,
) -> DataFrame:
    """Read the shards under ``root`` and write a report for each prefix of the list to ``output/AA_AB_...``.

    Raises ``ValueError`` before reading any input if the joined shard names exceed the directory name
    limit. ``cumulative_reports`` itself has no such limit.
    """
    names = list(shards.folders.values())
    if len("_".join(names).encode()) > _MAX_FOLDER_NAME_LENGTH:
        raise ValueError(
            f"the joined shard names pass the {_MAX_FOLDER_NAME_LENGTH} bytes that a folder name may have"
        )
    reports_df = materialize(
        cumulative_reports(scan_shards(spark, root, names), shards, spec)
    )
    replace_step_reports(
        reports_df,
        output,
        dict(zip(shards.folders, accumulate(names, "{}_{}".format), strict=True)),
    )
    return reports_df


def cumulative_summary_job(summary_df: DataFrame, output_file: str) -> DataFrame:
    """Write the per-step summary to a single TSV file and return it."""
    summary_df = materialize(summary_df)
    overwrite_tsv(summary_df, output_file, order="step")
    return summary_df
