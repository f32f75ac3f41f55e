"""Track when the running count of each word in a line feed reaches each milestone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, explode, row_number, struct

from lexitally.functions.tokens import SIGN_INCLUDED_RULES, TokenRules
from lexitally.plans.scratch import materialize
from lexitally.plans.top_k import top_k
from lexitally.sources.store import Store, StoredTable
from lexitally.streaming.base import StreamJob, deduplicate_messages

_EVENT_ORDER = ["reached_at", "message_id"]

# A late message can only move a milestone earlier, so the earliest row is the current one.
_MILESTONES_TABLE = StoredTable(
    "milestones",
    "word string, milestone int, reached_at timestamp, message_id bigint",
    lambda df: top_k(df, 1, _EVENT_ORDER, ["word", "milestone"]),
    key=("word",),
)


class MilestoneStream(StreamJob):
    """Maintains ``word, milestone, reached_at, message_id`` by event time, correcting for late messages.

    Late data can only push an occurrence beyond the final milestone further past it. Only a word's
    earliest occurrences up to that milestone need to be stored, however frequent the word is.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        milestones: Sequence[int] = (10, 100, 1000),
        rules: TokenRules = SIGN_INCLUDED_RULES,
    ) -> None:
        super().__init__(spark, folder)
        self._milestones = list(milestones)
        self._rules = rules
        self._occurrences = StoredTable(
            "occurrences",
            "word string, reached_at timestamp, message_id bigint",
            self._earliest,
            key=("word",),
        )
        self._store = Store(
            spark, str(self.folder / "store"), [self._occurrences, _MILESTONES_TABLE]
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return deduplicate_messages(source.filter(col("written_at").isNotNull()))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self._store.version:
            return
        word = explode(self._rules.words("line"))
        occurrences = batch.select(word, "written_at", "message_id").toDF(
            "word", *_EVENT_ORDER
        )
        new_occurrences = materialize(
            self._before_last_milestone(materialize(self._earliest(occurrences)))
        )
        affected_words = materialize(new_occurrences.select("word").distinct())
        milestones_df = (
            self._store.read(self._occurrences, affected_words)
            .unionByName(new_occurrences)
            .withColumn(
                "milestone",
                row_number().over(Window.partitionBy("word").orderBy(*_EVENT_ORDER)),
            )
            .filter(col("milestone").isin(self._milestones))
        )
        updates_df = milestones_df.join(
            self._store.read(_MILESTONES_TABLE, affected_words),
            milestones_df.columns,
            "left_anti",
        )
        self._store.commit(
            batch_id,
            {self._occurrences: new_occurrences, _MILESTONES_TABLE: updates_df},
        )

    def result(self) -> DataFrame:
        return self._store.read(_MILESTONES_TABLE)

    def _earliest(self, occurrences: DataFrame) -> DataFrame:
        return top_k(occurrences, max(self._milestones), _EVENT_ORDER, ["word"])

    def _before_last_milestone(self, occurrences: DataFrame) -> DataFrame:
        """Drop occurrences at or after a word's final milestone to avoid reprocessing words they cannot affect."""
        event_key = struct(*_EVENT_ORDER)
        final_milestones = self._store.read(_MILESTONES_TABLE, occurrences).filter(
            col("milestone") == max(self._milestones)
        )
        joined_df = occurrences.join(
            final_milestones.select("word", event_key.alias("last")), "word", "left"
        )
        return joined_df.filter(col("last").isNull() | (event_key < col("last"))).drop(
            "last"
        )
