"""The co-occurrence stripes of a corpus, represented as a graph with numeric vertex ids."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    when,
    xxhash64,
)

from lexitally.functions.tokens import SIGN_EXCLUDED_RULES, TokenRules, is_word
from lexitally.operators.corpus.counts import count_by
from lexitally.operators.corpus.stripes import symmetric_entries
from lexitally.operators.corpus.tokens import token_contexts
from lexitally.plans.joins import LookupSize, split_lookup_join
from lexitally.plans.scratch import materialize, summarize
from lexitally.session import with_small_splits


class TokenGraph:
    """A token graph with ``id, token, cnt`` vertices and ``source, target, weight`` edges in both directions.

    Both are computed in one pass over the text and materialized, so they are cheap to reuse.

    Joins and iterations are much cheaper on integers than on strings. Each id is a 64-bit hash of the token,
    so edges get their endpoint ids without a join. On a hash collision, the graph is rebuilt with a seed
    verified to be collision-free for all tokens in the text.
    """

    def __init__(
        self, lines: DataFrame, rules: TokenRules = SIGN_EXCLUDED_RULES
    ) -> None:
        self.tokens, self._links = _tokens_and_links(lines, rules, seed=0)
        seed = next(seed for seed in count() if not _has_collisions(self.tokens, seed))
        if seed:
            self.tokens, self._links = _tokens_and_links(lines, rules, seed)

    def words(self, min_count: int = 1) -> DataFrame:
        """Return ``id, word, cnt`` for the word vertices that occur at least ``min_count`` times."""
        words = self.tokens.filter(is_word(col("token")) & (col("cnt") >= min_count))
        return words.withColumnRenamed("token", "word")

    def edges(self) -> DataFrame:
        """Return all edges, one per stripe entry."""
        return _links_to_edges(self._links)

    def word_edges(self, min_weight: int = 1) -> DataFrame:
        """Return the edges between distinct words. Numbers occupy a token position but get no edges."""
        return _links_to_edges(
            self._links.filter(col("joins_words") & (col("cnt") >= min_weight))
        )


def with_endpoint_totals(edges: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``source_total`` and ``target_total`` to materialized edges from an ``id, total`` table.

    Edges with an endpoint missing from ``totals`` are dropped.
    """
    size = LookupSize.of(totals.toDF("id", "total"), "total")
    for endpoint in ("source", "target"):
        edges = split_lookup_join(
            edges,
            totals.toDF(endpoint, f"{endpoint}_total"),
            [endpoint],
            f"{endpoint}_total",
            size=size,
        )
    return edges


def token_id(token: Column, seed: int) -> Column:
    """Hash a token to its vertex id."""
    return xxhash64(lit(seed), token)


def _tokens_and_links(
    lines: DataFrame, rules: TokenRules, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Count tokens (``id, token, cnt``) and unordered pairs of adjacent ids (``low, high, joins_words, cnt``)."""
    token = col("token")
    next_token = col("following")
    is_link = col("is_link")
    occurrences = (
        token_contexts(lines.select("line"), {"following": 1}, rules)
        .withColumns({"own": token_id(token, seed), "next": token_id(next_token, seed)})
        .withColumn("is_link", explode(lit([False, True])))
        .filter(~is_link | next_token.isNotNull())
    )
    counts = materialize(
        count_by(
            occurrences,
            when(~is_link, token).alias("token"),
            when(is_link, least("own", "next")).otherwise(col("own")).alias("low"),
            when(is_link, greatest("own", "next")).alias("high"),
            (
                is_link & is_word(token) & is_word(next_token) & (token != next_token)
            ).alias("joins_words"),
        ),
        with_small_splits(lines.sparkSession),
    )
    tokens = counts.filter(token.isNotNull()).select(
        col("low").alias("id"), "token", "cnt"
    )
    return materialize(tokens), counts.filter(col("high").isNotNull()).drop("token")


def _links_to_edges(links: DataFrame) -> DataFrame:
    entries = symmetric_entries(col("low"), col("high"), col("cnt"))
    return links.select(inline(entries)).toDF("source", "target", "weight")


def _has_collisions(tokens: DataFrame, seed: int) -> bool:
    return summarize(
        tokens, clash=count_distinct(token_id(col("token"), seed)) < F.count("*")
    )["clash"]
