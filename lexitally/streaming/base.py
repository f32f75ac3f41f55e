"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lexitally.plans.scratch import cached, scratch_scope
from lexitally.session import (
    ADAPTIVE_EXECUTION,
    bind_to_session,
    recommended_settings,
    clone_session,
    using_settings,
)
from lexitally.sources.filesystem import Location


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and results in one ``folder``.

    Starting a job on the same folder resumes it from the checkpoint. Spark then replays the in-flight
    batch, so ``update`` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)

    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations, whose state is managed by Spark."""
        return source

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one prepared micro-batch to the stored results."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``1 minute``), or with ``availableNow`` if omitted.

        State is stored on disk in RocksDB unless the session configures another state store. The query runs in a
        cloned session, so access it through the returned handle rather than the caller's ``spark.streams``.
        """
        source = bind_to_session(
            source, clone_session(self.spark, recommended_settings(self.spark))
        )
        prepared = self.prepare(source)
        return (
            prepared.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(self.folder / "checkpoint"))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self._handle if prepared is source else self._handle_stateful)
            .start()
        )

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the result."""
        self.start(source).awaitTermination()
        return self.result()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.update(batch, batch_id)

    def _handle_stateful(self, batch: DataFrame, batch_id: int) -> None:
        # Spark only updates its state when the batch is evaluated, so evaluate it fully and exactly once.
        with cached(batch):
            batch.count()
            # Spark disables adaptive execution for stateful queries, but the remaining batch work benefits from it.
            with using_settings(
                batch.sparkSession,
                {ADAPTIVE_EXECUTION: self.spark.conf.get(ADAPTIVE_EXECUTION)},
            ):
                self._handle(batch, batch_id)

    def _published(self, name: str, schema: str) -> DataFrame:
        """Read a Parquet table from the job's folder, or return an empty DataFrame if it does not exist yet."""
        table_dir = self.folder / name
        return self.spark.read.schema(schema).parquet(
            *([table_dir.pattern] if table_dir.exists() else [])
        )


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate a feed by ``message_id``.

    Duplicates can arrive arbitrarily late, so there is no watermark and Spark keeps every ``message_id`` in state.
    Spark shuffles all duplicates of a message to one task, so each Arrow batch is deduplicated first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["message_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        ["message_id"]
    )
