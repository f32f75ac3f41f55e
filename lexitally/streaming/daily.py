"""Daily top-k word rankings for a line feed, by event time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when

from lexitally.functions.terms import frequency_sort_keys
from lexitally.functions.tokens import SIGN_INCLUDED_RULES, TokenRules
from lexitally.functions.values import utc_date
from lexitally.operators.corpus.counts import add_counts, word_counts
from lexitally.plans.scratch import materialize, summarize
from lexitally.plans.top_k import top_k
from lexitally.sources.result_files import overwrite_partitions
from lexitally.sources.store import Store, StoredTable
from lexitally.sources.tables import SCHEMAS
from lexitally.streaming.base import StreamJob, deduplicate_messages

_COUNTS_TABLE = StoredTable(
    "counts", "written_on date, word string, cnt bigint", add_counts
)
_QUARANTINE_TABLE = StoredTable(
    "set_aside", SCHEMAS["line_feed"], lambda messages: messages
)


class DailyTopWordStream(StreamJob):
    """Maintains the ``folder/rankings`` table, partitioned by UTC date, overwriting the partitions that change.

    A message is quarantined if it is missing a timestamp or was sent more than ``max_delay`` after it was written.
    This check depends only on the message itself, whereas a watermark would depend on arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int = 100,
        max_delay: timedelta = timedelta(hours=1),
        rules: TokenRules = SIGN_INCLUDED_RULES,
    ) -> None:
        super().__init__(spark, folder)
        self._k = k
        self._max_delay = max_delay
        self._rules = rules
        self._store = Store(
            spark, str(self.folder / "store"), [_COUNTS_TABLE, _QUARANTINE_TABLE]
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        delay = unix_micros("sent_at") - unix_micros("written_at")
        event_date = when(
            delay <= self._max_delay // timedelta(microseconds=1),
            utc_date(col("written_at")),
        )
        return deduplicate_messages(source).withColumn("written_on", event_date)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        event_date = col("written_on")
        on_time_df = batch.filter(event_date.isNotNull())
        quarantined_df = batch.filter(event_date.isNull())
        if batch_id > self._store.version:
            counts = word_counts(on_time_df, self._rules, ["written_on"], name="word")
            self._store.commit(
                batch_id, {_COUNTS_TABLE: counts, _QUARANTINE_TABLE: quarantined_df}
            )

        dates = materialize(on_time_df.select(event_date).distinct())
        # The date filter is logically redundant, but lets Parquet statistics skip commits for older dates.
        totals = self._store.read(_COUNTS_TABLE, matching=dates).filter(
            event_date >= summarize(dates, day=F.min(event_date))["day"]
        )
        rankings = top_k(
            totals,
            self._k,
            frequency_sort_keys("word"),
            ["written_on"],
            rank="word_rank",
        )
        overwrite_partitions(rankings, str(self.folder / "rankings"), "written_on")

    def result(self) -> DataFrame:
        rankings = self._published(
            "rankings", "word_rank int, word string, cnt bigint, written_on date"
        )
        return rankings.select("written_on", "word_rank", "word", "cnt")

    def set_aside(self) -> DataFrame:
        """Return the deduplicated messages quarantined for being late or missing a timestamp."""
        return self._store.read(_QUARANTINE_TABLE)
