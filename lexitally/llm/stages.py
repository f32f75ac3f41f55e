"""A resumable pipeline that checkpoints each completed stage, so a failed run loses at most one stage of work."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from lexitally.llm.queries import read
from lexitally.plans.scratch import scratch_scope
from lexitally.sources.filesystem import Location, require_new_path, staging_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Written once all of a stage's files are in place. Object stores move files one by one, including Spark's _SUCCESS.
_FINISHED = "_FINISHED"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Apply named stages to ``documents`` and return their results, keyed by folder name in ``output_dir``.

    A rerun resumes after the last completed stage, so different input needs a different ``output_dir``. Nothing
    is overwritten: if a pending stage's folder already exists, the run fails before doing any work.
    """
    root = Location(spark, output_dir)
    folders = [
        root / "-".join([str(number), *name.split()])
        for number, (name, _) in enumerate(stages, 1)
    ]
    completed = list(takewhile(lambda folder: (folder / _FINISHED).exists(), folders))
    for folder in folders[len(completed) :]:
        require_new_path(spark, str(folder))

    docs = read(spark, data_dir, "documents")
    results = {}
    for (_, stage), folder in zip(stages, folders, strict=True):
        if folder not in completed:
            with scratch_scope():
                _commit_stage(stage(spark, docs, data_dir), folder)
        docs = results[folder.name] = spark.read.parquet(folder.pattern)
    return results


def _commit_stage(df: DataFrame, folder: Location) -> None:
    with staging_folder(folder.parent) as staging:
        staged_path = staging / "table"
        df.write.parquet(str(staged_path), compression="zstd")
        staged_path.move_onto(folder)
    (folder / _FINISHED).make_empty_file()
