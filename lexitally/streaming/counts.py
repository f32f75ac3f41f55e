"""Streaming jobs that incrementally update count tables with each batch's counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.functions.tokens import SIGN_EXCLUDED_RULES, TokenRules
from lexitally.operators.corpus.counts import add_counts, token_counts
from lexitally.operators.corpus.stripes import (
    STRIPE_SCHEMA,
    neighbor_counts,
    drop_redundant_empty_entries,
)
from lexitally.sources.store import Store, StoredTable
from lexitally.streaming.base import StreamJob, deduplicate_messages

_COUNTS_TABLE = StoredTable("counts", "term string, cnt bigint", add_counts)
_STRIPES_TABLE = StoredTable("stripes", STRIPE_SCHEMA, add_counts)


class TokenCountStream(StreamJob):
    """Maintains ``term, cnt`` totals for all words and numbers in a stream of lines."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: TokenRules = SIGN_EXCLUDED_RULES
    ) -> None:
        super().__init__(spark, folder)
        self._rules = rules
        self._store = Store(spark, str(self.folder / "store"), [_COUNTS_TABLE])

    def update(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self._store.version:
            self._store.commit(
                batch_id, {_COUNTS_TABLE: token_counts(batch, self._rules)}
            )

    def result(self) -> DataFrame:
        return self._store.read(_COUNTS_TABLE)


class StripeStream(StreamJob):
    """Maintains the co-occurrence stripes of a line feed as ``token, neighbor, cnt``."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: TokenRules = SIGN_EXCLUDED_RULES
    ) -> None:
        super().__init__(spark, folder)
        self._rules = rules
        self._store = Store(spark, str(self.folder / "store"), [_STRIPES_TABLE])

    def prepare(self, source: DataFrame) -> DataFrame:
        return deduplicate_messages(source).select("line")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self._store.version:
            self._store.commit(
                batch_id, {_STRIPES_TABLE: neighbor_counts(batch, self._rules)}
            )

    def result(self) -> DataFrame:
        return drop_redundant_empty_entries(self._store.read(_STRIPES_TABLE))
