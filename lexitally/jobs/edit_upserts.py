"""Incrementally maintain a stored corpus and its counts as lines are upserted and deleted."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from lexitally.operators.corpus.counts import tagged_counts
from lexitally.operators.corpus.edits import (
    LINE_KEY,
    CountFn,
    compute_count_deltas,
    effective_edits,
    latest_versions,
    net_counts,
    lines_as_edits,
)
from lexitally.plans.scratch import materialize
from lexitally.sources.store import Store, StoredTable
from lexitally.sources.tables import SCHEMAS

_LINES_TABLE = StoredTable(
    "lines", SCHEMAS["line_edits"], latest_versions, tuple(LINE_KEY)
)
_DEFAULT_COUNTER = partial(tagged_counts, packed=True)


class IncrementalCorpus:
    """Corpus lines and their counts (computed by ``count_fn``), updated atomically in a single commit.

    Each line records the edit that produced it and is only overwritten by a later edit. Updates are
    therefore idempotent and order-independent, and an interrupted run can safely be retried.
    """

    def __init__(
        self, spark: SparkSession, path: str, count_fn: CountFn = _DEFAULT_COUNTER
    ) -> None:
        empty_df = count_fn(spark.range(0).select(lit("").alias("line")))
        self._counter = count_fn
        # Put the term before its tag, because joins sort fastest on a high-cardinality leading key.
        self._term = empty_df.drop("cnt").columns[::-1]
        self._counts = StoredTable(
            "counts",
            empty_df.schema.toNullable().toDDL(),
            net_counts,
            tuple(self._term),
        )
        self._store = Store(spark, path, [_LINES_TABLE, self._counts])

    def load(self, lines: DataFrame) -> None:
        """Store the initial corpus and its counts. Does nothing if the store is already initialized."""
        if self._store.version < 0:
            self._store.commit(
                0,
                {
                    _LINES_TABLE: lines_as_edits(lines),
                    self._counts: self._counter(lines),
                },
                in_place=True,
            )

    def apply(self, edits: DataFrame) -> DataFrame:
        """Apply edits and return the terms whose counts changed, with ``old_cnt`` and ``new_cnt``."""
        if self._store.version < 0:
            raise RuntimeError("load the corpus before applying edits")
        latest_df = materialize(latest_versions(edits))
        effective_df = materialize(
            effective_edits(
                latest_df, self._store.read(_LINES_TABLE, latest_df.select(*LINE_KEY))
            )
        )
        deltas_df = materialize(compute_count_deltas(effective_df, self._counter))
        old_counts_df = self._store.read(self._counts, deltas_df.select(*self._term))
        if not effective_df.isEmpty():
            self._store.commit(
                self._store.version + 1,
                {_LINES_TABLE: effective_df, self._counts: deltas_df},
            )

        old_cnt = coalesce("old_cnt", lit(0))
        return deltas_df.join(
            old_counts_df.withColumnRenamed("cnt", "old_cnt"), self._term, "left"
        ).select(
            *deltas_df.drop("cnt").columns,
            old_cnt.alias("old_cnt"),
            (old_cnt + col("cnt")).alias("new_cnt"),
        )

    def lines(self) -> DataFrame:
        """Return the current corpus as ``file_id, line_no, line``."""
        return (
            self._store.read(_LINES_TABLE)
            .filter(~col("deleted"))
            .select(*LINE_KEY, "line")
        )

    def counts(self) -> DataFrame:
        """Return the current counts, excluding terms whose count dropped to zero."""
        return self._store.read(self._counts)
