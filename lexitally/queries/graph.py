"""Queries on the structure of the co-occurrence graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators.graph import (
    centrality,
    communities,
    components,
    core,
    similarity,
    thesaurus,
)
from lexitally.queries.sql import SIGN_FREE_NUMBER, with_corpus_ctes
from lexitally.sources.tables import read_corpus


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the top 100 words, return the ten closest words by cosine similarity of neighbor counts."""
    return similarity.similar_words(read_corpus(spark, data_dir))


SIMILAR_WORDS_SQL = with_corpus_ctes(
    """
WITH counts AS (
    SELECT word AS token, count(*) AS cnt FROM words GROUP BY ALL
), stripes AS (
    SELECT token, neighbor, count(*) AS weight, sqrt(sum(count(*) * count(*)) OVER (PARTITION BY token)) AS norm
    FROM sides GROUP BY token, neighbor
), cosines AS (
    SELECT own.token AS word, other.token AS other_word,
        sum(own.weight * other.weight) / (own.norm * other.norm) AS cosine
    FROM stripes own JOIN stripes other ON own.neighbor = other.neighbor AND own.token <> other.token
    WHERE own.token IN (SELECT token FROM counts ORDER BY cnt DESC, token LIMIT 100)
        AND other.token IN (SELECT token FROM counts WHERE cnt >= 10)
    GROUP BY own.token, other.token, own.norm, other.norm
)
SELECT *, (row_number() OVER (PARTITION BY word ORDER BY round(cosine, 9) DESC, other_word))::INT AS other_rank
FROM cosines QUALIFY other_rank <= 10
""",
    SIGN_FREE_NUMBER,
)


def approx_similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a thesaurus of five approximate nearest neighbors for each word that occurs at least ten times."""
    return thesaurus.approx_similar_words(read_corpus(spark, data_dir))


def token_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each token in the weighted co-occurrence graph."""
    return centrality.token_centrality(read_corpus(spark, data_dir))


def collocation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of words linked by strong collocations."""
    return components.collocation_clusters(read_corpus(spark, data_dir))


COLLOCATION_CLUSTERS_SQL = with_corpus_ctes(
    """
WITH RECURSIVE counts AS (
    SELECT word, count(*) AS cnt FROM words GROUP BY ALL
), links AS MATERIALIZED (
    SELECT token, neighbor
    FROM sides JOIN counts own ON own.word = token JOIN counts other ON other.word = neighbor
    WHERE token <> neighbor
    GROUP BY token, neighbor, own.cnt, other.cnt
    HAVING count(*) >= 3 AND 10 * count(*) >= greatest(own.cnt, other.cnt)
), reach AS (
    SELECT token AS word, token AS reached FROM links
    UNION
    SELECT word, neighbor FROM reach JOIN links ON reached = token
)
SELECT word, min(reached) AS cluster_word, count(*) AS cluster_size FROM reach GROUP BY word
""",
    SIGN_FREE_NUMBER,
)


def cooccurrence_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core for k = 5: the words with at least five distinct neighbors within the core."""
    return core.cooccurrence_core(read_corpus(spark, data_dir))


def word_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each word to a community in the co-occurrence graph."""
    return communities.word_communities(read_corpus(spark, data_dir))
