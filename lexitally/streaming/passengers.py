"""Fare and age statistics for a stream of passenger records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lexitally.functions.values import DEFAULT_AGE
from lexitally.operators.records.summaries import additive_summary, summary_cube
from lexitally.plans.scratch import materialize
from lexitally.sources.result_files import overwrite_summary
from lexitally.streaming.base import StreamJob

_STATISTICS_SCHEMA = "survived int, passenger_count bigint, average_fare double, median_age double, overall_median_age double"


class PassengerStatisticsStream(StreamJob):
    """Overwrites the ``folder/statistics`` table after each batch, with one row per ``survived`` value.

    Medians are not additive, but histograms are. Spark keeps one state row per outcome and age instead of
    the raw records, and exact medians are computed from that histogram.
    """

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, folder: str, default_age: float = DEFAULT_AGE
    ) -> None:
        super().__init__(spark, folder)
        self._default_age = default_age

    def prepare(self, source: DataFrame) -> DataFrame:
        return additive_summary(
            source,
            ["survived"],
            mean_of="fare",
            median_of="age",
            default=self._default_age,
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        cube = materialize(summary_cube(batch, ["survived"]))
        is_grand_total = col("rolled_up") == 1
        statistics = cube.filter(~is_grand_total).select(
            "survived",
            col("row_count").alias("passenger_count"),
            col("average").alias("average_fare"),
            col("median_value").alias("median_age"),
            cube.filter(is_grand_total)
            .select("median_value")
            .scalar()
            .alias("overall_median_age"),
        )
        overwrite_summary(statistics, str(self.folder / "statistics"))

    def result(self) -> DataFrame:
        return self._published("statistics", _STATISTICS_SCHEMA)
