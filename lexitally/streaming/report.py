"""Streaming job that maintains the four-task report for a line feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lexitally.functions.terms import WORD_PAIRS, term_tag
from lexitally.operators.corpus.counts import tagged_counts
from lexitally.operators.corpus.report import (
    DEFAULT_REPORT_SPEC,
    ReportSpec,
    report_from_counts,
)
from lexitally.sources.result_files import read_report, replace_report
from lexitally.streaming.base import StreamJob, deduplicate_messages


class ReportStream(StreamJob):
    """Overwrites the report file in ``folder/report`` after each batch.

    Spark keeps the totals in state and emits those updated by each batch. Totals never decrease, so the next report
    can only contain updated terms or terms from the previous report. A batch never scans all the totals.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, spec: ReportSpec = DEFAULT_REPORT_SPEC
    ) -> None:
        super().__init__(spark, folder)
        self._spec = spec

    def prepare(self, source: DataFrame) -> DataFrame:
        totals = tagged_counts(
            deduplicate_messages(source), self._spec.window, self._spec.rules
        )
        return totals.filter(
            (col("tag") != WORD_PAIRS) | (col("cnt") >= self._spec.target)
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        candidates = (
            batch.select("term", "cnt")
            .union(self.result().select("term", "cnt"))
            .groupBy("term")
            .agg(F.max("cnt").alias("cnt"))
            .withColumn("tag", term_tag(col("term")))
        )
        replace_report(
            report_from_counts(candidates, self._spec), str(self.folder / "report")
        )

    def result(self) -> DataFrame:
        report_dir = self.folder / "report"
        return read_report(
            self.spark, [report_dir.pattern] if report_dir.exists() else []
        )
