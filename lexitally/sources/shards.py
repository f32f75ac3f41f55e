"""The ordered list of corpus shards (folders) that a cumulative run adds one at a time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, row_number, substring_index

from lexitally.plans.joins import LookupSize, lookup_join
from lexitally.sources.filesystem import Location, escape_glob
from lexitally.sources.tables import read_table
from lexitally.sources.text import get_relative_file_path, scan_text_recursive


class ShardList:
    """A ``table`` of ``shard, step`` with one row per shard. Steps increase in the order that shards are added."""

    def __init__(self, table: DataFrame) -> None:
        self.table = table

    @classmethod
    def of(
        cls, spark: SparkSession, names: Sequence[str], first_step: int = 1
    ) -> ShardList:
        """Create a shard list that assigns consecutive steps to ``names``."""
        if len(set(names)) < len(names):
            raise ValueError("each shard must be listed once")
        steps = pa.array(range(first_step, first_step + len(names)), pa.int32())
        return cls(
            spark.createDataFrame(
                pa.table({"shard": pa.array(names, pa.string()), "step": steps})
            )
        )

    @cached_property
    def size(self) -> int:
        return self.table.count()

    @cached_property
    def folders(self) -> dict[int, str]:
        """Shard names keyed and ordered by step. Collected only by jobs that must pass folder paths to Spark."""
        return dict(sorted(self.table.select("step", "shard").collect()))

    @property
    def places(self) -> DataFrame:
        """The shard table with ``place``, a zero-based index that is contiguous even if steps have gaps."""
        return self.table.withColumn(
            "place", row_number().over(Window.orderBy("step")) - 1
        )

    def with_step(self, df: DataFrame) -> DataFrame:
        """Join on ``shard`` to add ``step``, dropping rows from unlisted shards."""
        return self._joined(df, self.table, "shard")

    def with_place(self, df: DataFrame) -> DataFrame:
        """Join on ``shard`` to add the ``place`` index, dropping rows from unlisted shards."""
        return self._joined(df, self.places.drop("step"), "shard")

    def place_as_step(self, df: DataFrame) -> DataFrame:
        """Replace the ``place`` index with the corresponding ``step``."""
        return self._joined(df, self.places.drop("shard"), "place").select(
            "step", *df.drop("place").columns
        )

    def _joined(self, df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
        weighted_df = lookup_df.withColumn("_weight", lit(1))
        return lookup_join(
            df,
            weighted_df,
            [join_key],
            "_weight",
            size=LookupSize(self.size, self.size),
        ).drop("_weight")


def read_shard_list(spark: SparkSession, data_dir: str) -> ShardList:
    """Read the shard list from the ``shards`` table."""
    return ShardList(read_table(spark, data_dir, "shards"))


def scan_shards(spark: SparkSession, root: str, names: Sequence[str]) -> DataFrame:
    """Recursively read the named shard folders under ``root`` as ``shard, line``."""
    root_pattern = Location(spark, root).pattern
    lines = scan_text_recursive(
        spark, [f"{root_pattern}/{escape_glob(name)}" for name in names]
    )
    return lines.select(
        substring_index(get_relative_file_path(spark, root), "/", 1).alias("shard"),
        "line",
    )


def count_shard_files(
    spark: SparkSession, root: str, names: Sequence[str]
) -> DataFrame:
    """Count the ``files`` directly in each ``shard`` folder, including empty and hidden files."""
    root_dir = Location(spark, root)
    counts = [(name, len((root_dir / name).listing().files)) for name in names]
    return spark.createDataFrame(counts, "shard string, files bigint")
