"""Collect shuffle and output metrics for a block of code from Spark's status store."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with stage metrics when the block exits.

    ``shuffled_rows``, ``shuffled_bytes`` and ``written_rows`` are summed across stages.
    ``rows_per_task`` is the highest per-stage average of shuffle records read per task.
    """
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        sid
        for jid in tracker.getJobIdsForGroup(job_group)
        for sid in tracker.getJobInfo(jid).stageIds
    }:
        if tracker.getStageInfo(stage_id) is None:
            continue
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics["shuffled_rows"] += stage.shuffleWriteRecords()
        metrics["shuffled_bytes"] += stage.shuffleWriteBytes()
        metrics["written_rows"] += stage.outputRecords()
        metrics["rows_per_task"] = max(
            metrics["rows_per_task"],
            stage.shuffleReadRecords() / max(stage.numTasks(), 1),
        )
