"""Incremental corpus word counts, updated from a stream of edits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lexitally.functions.tokens import SIGN_INCLUDED_RULES, TokenRules
from lexitally.jobs.edit_upserts import IncrementalCorpus
from lexitally.operators.corpus.counts import word_counts
from lexitally.streaming.base import StreamJob


class EditedWordCountStream(StreamJob):
    """Maintains ``word, cnt`` as upserts and deletes arrive in any order. Call ``load`` with the corpus first."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: TokenRules = SIGN_INCLUDED_RULES
    ) -> None:
        super().__init__(spark, folder)
        count_fn = partial(word_counts, rules=rules, name="word")
        self._corpus = IncrementalCorpus(spark, str(self.folder / "store"), count_fn)

    def load(self, lines: DataFrame) -> None:
        """Store and count the initial corpus. A resumed job keeps its existing corpus."""
        self._corpus.load(lines)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self._corpus.apply(batch)

    def result(self) -> DataFrame:
        return self._corpus.counts()
