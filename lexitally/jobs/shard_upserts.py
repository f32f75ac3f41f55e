"""Incrementally update a stored count table as new shards arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lexitally.functions.terms import term_tag
from lexitally.functions.tokens import SIGN_INCLUDED_RULES, TokenRules
from lexitally.operators.corpus.counts import explode_report_terms
from lexitally.operators.corpus.pairs import DEFAULT_WINDOW
from lexitally.plans.scratch import materialize, summarize
from lexitally.sources.shards import ShardList
from lexitally.sources.store import Store, StoredTable


def _merge_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("term").agg(
        F.sum("cnt").alias("cnt"),
        F.min("first_step").alias("first_step"),
        F.max("last_step").alias("last_step"),
    )


_TOTALS_TABLE = StoredTable(
    "counts", "term string, cnt bigint, first_step int, last_step int", _merge_totals
)
_APPLIED_SHARDS_TABLE = StoredTable(
    "shards", "shard string, step int", lambda rows: rows
)


class ShardCounts:
    """Tagged counts to which each shard is added exactly once, without reprocessing earlier shards.

    A batch's counts and its list of applied shards are committed atomically, so an interrupted run
    writes either both or neither.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window: int = DEFAULT_WINDOW,
        rules: TokenRules = SIGN_INCLUDED_RULES,
    ) -> None:
        self._spark = spark
        self._store = Store(spark, path, [_TOTALS_TABLE, _APPLIED_SHARDS_TABLE])
        self._window = window
        self._rules = rules

    def pending(self, batch: ShardList) -> ShardList:
        """Return the shards in a batch that have not been applied yet."""
        return ShardList(
            materialize(batch.table.join(self.applied_shards(), "shard", "left_anti"))
        )

    def next_steps(self, names: Sequence[str]) -> ShardList:
        """Return the pending shards in ``names``, numbered consecutively after the highest stored step."""
        last_step = summarize(self.applied_shards(), step=F.max("step"))["step"] or 0
        pending_shards = self.pending(ShardList.of(self._spark, names))
        return ShardList(
            pending_shards.places.select(
                "shard", (col("place") + (last_step + 1)).alias("step")
            )
        )

    def add(self, lines: DataFrame, batch: ShardList) -> None:
        """Upsert counts for the batch's pending shards.

        Their step numbers must not already be in use, and ``lines`` must have a ``shard`` column.
        """
        pending_shards = self.pending(batch)
        if not pending_shards.size:
            return
        conflict = (
            self.applied_shards()
            .join(pending_shards.table, "step", "left_semi")
            .first()
        )
        if conflict:
            raise ValueError(
                f"step {conflict.step} is already taken by shard {conflict.shard}"
            )
        occurrences_df = explode_report_terms(
            pending_shards.with_step(lines), self._window, self._rules, ["step"]
        )
        totals_df = occurrences_df.groupBy("term").agg(
            count("*").alias("cnt"),
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
        )
        self._store.commit(
            self._store.version + 1,
            {_TOTALS_TABLE: totals_df, _APPLIED_SHARDS_TABLE: pending_shards.table},
        )

    def counts(self) -> DataFrame:
        """Return ``tag, term, cnt``, plus the ``first_step`` and ``last_step`` in which each term occurs."""
        return self._store.read(_TOTALS_TABLE).select(
            term_tag(col("term")).alias("tag"), "*"
        )

    def applied_shards(self) -> DataFrame:
        """Return ``shard, step`` for every shard applied so far."""
        return self._store.read(_APPLIED_SHARDS_TABLE)
