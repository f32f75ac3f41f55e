"""Precomputed lookup tables, laid out to minimize the data scanned by later queries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lexitally.functions.tokens import SIGN_INCLUDED_RULES, TokenRules
from lexitally.operators.corpus import sketches
from lexitally.operators.corpus.counts import (
    filter_by_tag,
    tagged_counts,
    terms_with_count,
    top_terms,
)
from lexitally.operators.corpus.index import word_file_index
from lexitally.operators.corpus.pairs import DEFAULT_WINDOW
from lexitally.sources.filesystem import escape_glob
from lexitally.sources.shards import ShardList


@dataclass(frozen=True)
class CountTable:
    """Term counts for a corpus, partitioned by tag. Any report can be derived from this table."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls,
        lines: DataFrame,
        path: str,
        window: int = DEFAULT_WINDOW,
        rules: TokenRules = SIGN_INCLUDED_RULES,
    ) -> CountTable:
        tagged_counts(lines, window, rules).write.partitionBy("tag").parquet(path)
        return cls(lines.sparkSession, path)

    def read(self) -> DataFrame:
        """Read all counts as ``tag, term, cnt``."""
        counts_df = self.spark.read.schema(
            "term string, cnt bigint, tag string"
        ).parquet(escape_glob(self.path))
        return counts_df.select("tag", "term", "cnt")

    def with_count(self, tag: str, target: int) -> DataFrame:
        """Return the terms with the given tag that occur exactly ``target`` times."""
        return terms_with_count(filter_by_tag(self.read(), tag), target)

    def top(self, tag: str, k: int) -> DataFrame:
        """Return the ``k`` most frequent terms with the given tag."""
        return top_terms(filter_by_tag(self.read(), tag), k)


@dataclass(frozen=True)
class WordIndex:
    """Inverted index from each word to the files that contain it.

    The table is sorted by word so that lookups can skip most data using Parquet statistics. It is
    range-partitioned by word and file, which spreads a frequent word's postings across several part files.
    """

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls, lines: DataFrame, path: str, rules: TokenRules = SIGN_INCLUDED_RULES
    ) -> WordIndex:
        word_file_index(lines, rules).orderBy("word", "file_id").write.parquet(path)
        return cls(lines.sparkSession, path)

    def read(self) -> DataFrame:
        """Read all postings."""
        return self.spark.read.parquet(escape_glob(self.path))

    def find(self, *words: str) -> DataFrame:
        """Return the postings for the given words."""
        return self.read().filter(col("word").isin(*[word.lower() for word in words]))


@dataclass(frozen=True)
class TermSketches:
    """Bounded-size cardinality sketches, one per shard and tag, for sizing a full run on any set of shards."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls,
        lines: DataFrame,
        path: str,
        window: int = DEFAULT_WINDOW,
        rules: TokenRules = SIGN_INCLUDED_RULES,
    ) -> TermSketches:
        sketches.distinct_term_sketches(lines, window, rules).write.parquet(path)
        return cls(lines.sparkSession, path)

    def estimate(self, shards: Sequence[str]) -> DataFrame:
        """Return an ``estimate`` of the distinct term count per ``tag`` across the given shards."""
        return sketches.estimate_distinct_terms(self._read(), shards)

    def growth(self, shards: ShardList) -> DataFrame:
        """Estimate the cumulative distinct term count per ``tag`` at each ``step`` of a shard list."""
        return sketches.estimate_vocabulary_growth(self._read(), shards)

    def _read(self) -> DataFrame:
        return self.spark.read.parquet(escape_glob(self.path))


@dataclass(frozen=True)
class WordSketch:
    """Count-min sketch of a corpus's word frequencies. Its size is independent of the vocabulary size."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls, lines: DataFrame, path: str, rules: TokenRules = SIGN_INCLUDED_RULES
    ) -> WordSketch:
        sketches.CountMin().summarize(lines, rules).write.parquet(path)
        return cls(lines.sparkSession, path)

    def estimate(
        self, lines: DataFrame, rules: TokenRules = SIGN_INCLUDED_RULES
    ) -> DataFrame:
        """Return each distinct ``word`` in ``lines`` with an upper-bound ``estimate`` of its corpus count."""
        return sketches.CountMin().estimate(
            self.spark.read.parquet(escape_glob(self.path)), lines, rules
        )
