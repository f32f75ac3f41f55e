"""Readers and writers for the result file formats.

========  ===============================================================
counts    ``term<TAB>count``, sorted by term
stripes   ``token<TAB>``, then `` neighbor:count`` for each neighbor
report    ``task<TAB>term<TAB>count``, sorted by task, count (desc), term
metrics   ``NAME=value``
========  ===============================================================

Counts and stripes are written in parallel and are globally sorted when their part files are read in name order.
``write_*`` fails if the path exists. ``replace_*`` moves a fully staged file over the previous one, so
an interrupted run leaves the previous result readable, and other files are never modified.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    concat_ws,
    get,
    lit,
    raise_error,
    split,
    when,
)

from lexitally.functions.terms import frequency_sort_keys
from lexitally.sources.filesystem import Location, require_new_path, staging_folder
from lexitally.sources.paths import Paths, split_paths

# File names for single-file output and for the completion marker of a new output folder.
SINGLE_FILE = "part-00000"
SUCCESS_MARKER = "_SUCCESS"


def write_counts(counts: DataFrame, path: str) -> None:
    """Write ``term, cnt`` rows as count files."""
    counts.orderBy("term").select(join_with_tabs("term", "cnt")).write.text(path)


def read_counts(spark: SparkSession, paths: Paths) -> DataFrame:
    """Count files as ``term, cnt``. Terms stay text, and a malformed line fails the run."""
    return _read_fields(spark, paths, r"[^\t]+\t[0-9]+", term="string", cnt="bigint")


def write_stripes(stripes: DataFrame, path: str) -> None:
    """Write ``token, stripe`` rows as stripe files."""
    stripes.orderBy("token").select(join_with_tabs("token", "stripe")).write.text(path)


def read_stripes(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read stripe files as ``token, stripe``."""
    return _read_fields(
        spark, paths, r"[^\t]+\t[^\t]*", token="string", stripe="string"
    )


def write_report(report: DataFrame, path: str) -> None:
    """Write a report as a single file in a new folder."""
    require_new_path(report.sparkSession, path)
    replace_report(report, path)
    (Location(report.sparkSession, path) / SUCCESS_MARKER).make_empty_file()


def replace_report(report: DataFrame, path: str) -> None:
    """Write a report as a single file in a folder, overwriting any previous report."""
    _overwrite_text_file(
        _format_report_lines(report.repartition(1)),
        Location(report.sparkSession, path) / SINGLE_FILE,
    )


def replace_step_reports(
    reports: DataFrame, root: str, folders: Mapping[int, str]
) -> None:
    """Write the report for each ``step`` to that step's folder under ``root``, in a single Spark job."""
    target = Location(reports.sparkSession, root)
    with staging_folder(target) as staging:
        staged_reports = staging / "reports"
        _format_report_lines(reports.repartition("step"), ["step"]).write.partitionBy(
            "step"
        ).text(str(staged_reports))
        for step, folder in folders.items():
            _get_or_create_part_file(staged_reports / f"step={step}").move_onto(
                target / folder / SINGLE_FILE
            )


def read_report(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read report files as ``task, term, cnt``."""
    return _read_fields(
        spark,
        paths,
        r"[^\t]+\t[^\t]+\t[0-9]+",
        task="string",
        term="string",
        cnt="bigint",
    )


def write_metrics(metrics: DataFrame, path: str, names: Sequence[str]) -> None:
    """Write ``name, value`` rows as a single file in a new folder, in the order of ``names``."""
    require_new_path(metrics.sparkSession, path)
    sorted_df = metrics.repartition(1).sortWithinPartitions(
        array_position(lit(list(names)), col("name"))
    )
    folder = Location(metrics.sparkSession, path)
    _overwrite_text_file(
        sorted_df.select(concat_ws("=", "name", "value")), folder / SINGLE_FILE
    )
    (folder / SUCCESS_MARKER).make_empty_file()


def read_metrics(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read metric files as ``name, value``."""
    return _read_fields(
        spark, paths, "[^=]+=[0-9]+", "=", name="string", value="bigint"
    )


def overwrite_tsv(df: DataFrame, path: str, order: str) -> None:
    """Overwrite the TSV file at ``path`` with a summary table, including a header row."""
    target = Location(df.sparkSession, path)
    with staging_folder(target.parent) as staging:
        df.repartition(1).sortWithinPartitions(order).write.csv(
            str(staging / "tsv"), sep="\t", header=True
        )
        _get_or_create_part_file(staging / "tsv").move_onto(target)


def overwrite_summary(df: DataFrame, path: str) -> None:
    """Write a summary table as a single Parquet file in a folder, overwriting any previous summary."""
    target = Location(df.sparkSession, path)
    with staging_folder(target) as staging:
        df.repartition(1).write.parquet(str(staging / "table"))
        _get_or_create_part_file(staging / "table").move_onto(
            target / f"{SINGLE_FILE}.parquet"
        )


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the Parquet partitions present in ``df``, writing one file per partition."""
    target = Location(df.sparkSession, path)
    with staging_folder(target) as staging:
        staged_table = staging / "table"
        df.repartition(partition_col).write.partitionBy(partition_col).parquet(
            str(staged_table)
        )
        for name in list_partition_names(staged_table, partition_col):
            _get_or_create_part_file(staged_table / name).move_onto(
                target / name / f"{SINGLE_FILE}.parquet"
            )


def list_partition_names(table_dir: Location, partition_col: str) -> list[str]:
    """List the ``column=value`` folder names of a partitioned table."""
    return [name for name in table_dir.names() if name.startswith(f"{partition_col}=")]


def join_with_tabs(*columns: str) -> Column:
    """Concatenate the columns into a tab-separated ``value`` column."""
    return concat_ws("\t", *columns).alias("value")


def _format_report_lines(
    report: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    sorted_df = report.sortWithinPartitions(
        *partition_cols, "task", *frequency_sort_keys()
    )
    return sorted_df.select(*partition_cols, join_with_tabs("task", "term", "cnt"))


def _overwrite_text_file(lines: DataFrame, target: Location) -> None:
    with staging_folder(target.parent) as staging:
        lines.write.text(str(staging / "text"))
        _get_or_create_part_file(staging / "text").move_onto(target)


def _get_or_create_part_file(folder: Location) -> Location:
    """Return the folder's only part file, creating an empty one if Spark wrote none."""
    part_files = [name for name in folder.names() if name.startswith("part-")]
    if len(part_files) > 1:
        raise RuntimeError(
            f"expected one file in {folder}; is spark.sql.files.maxRecordsPerFile set?"
        )
    if not part_files:
        (folder / SINGLE_FILE).make_empty_file()
    return folder / (part_files[0] if part_files else SINGLE_FILE)


def _read_fields(
    spark: SparkSession,
    paths: Paths,
    line_pattern: str,
    separator: str = "\t",
    /,
    **column_types: str,
) -> DataFrame:
    """Parse lines into the declared columns. A line that does not match ``line_pattern`` raises an error."""
    line = col("value")
    validated_line = when(line.rlike(rf"\A{line_pattern}\z"), line).otherwise(
        raise_error(concat(lit("malformed line in a result file: "), line))
    )
    fields = spark.read.text(split_paths(paths)).select(
        split(validated_line, separator).alias("fields")
    )
    return fields.select(
        *[
            get("fields", index).cast(dtype).alias(name)
            for index, (name, dtype) in enumerate(column_types.items())
        ]
    )
