"""Co-occurrence stripes and token association measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators.corpus import association, phrases
from lexitally.operators.corpus.stripes import neighbor_counts, stripes
from lexitally.queries.sql import SIGN_FREE_NUMBER, STRIPE_ENTRIES, with_corpus_ctes
from lexitally.sources.tables import read_corpus


def stripe_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurrence matrix, with one row per entry and one per empty stripe."""
    return stripes(read_corpus(spark, data_dir))


STRIPE_ENTRIES_SQL = with_corpus_ctes(STRIPE_ENTRIES, SIGN_FREE_NUMBER)


def top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent neighbors of each token."""
    return association.top_neighbors(neighbor_counts(read_corpus(spark, data_dir)))


TOP_NEIGHBORS_SQL = with_corpus_ctes(
    """
SELECT token, (row_number() OVER (PARTITION BY token ORDER BY count(*) DESC, neighbor))::INT AS neighbor_rank,
    neighbor, count(*) AS cnt, count(*) / sum(count(*)) OVER (PARTITION BY token) AS share
FROM sides GROUP BY token, neighbor QUALIFY neighbor_rank <= 5
""",
    SIGN_FREE_NUMBER,
)


def next_token_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conditional probability of each token given the previous token."""
    return association.next_token_probabilities(read_corpus(spark, data_dir))


NEXT_TOKEN_PROBABILITIES_SQL = with_corpus_ctes(
    """
SELECT first_token, second_token, count(*) AS cnt,
    count(*) / sum(count(*)) OVER (PARTITION BY first_token) AS probability
FROM pairs GROUP BY first_token, second_token
""",
    SIGN_FREE_NUMBER,
    window=1,
)


def collocation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score word pairs by pointwise mutual information (PMI) and Dice coefficient."""
    return association.collocation_scores(read_corpus(spark, data_dir))


COLLOCATION_SCORES_SQL = with_corpus_ctes("""
SELECT first_token AS first_word, second_token AS second_word, cnt,
    log2(cnt * total / (as_first * as_second)) AS pmi, 2 * cnt / (as_first + as_second) AS dice
FROM (
    SELECT first_token, second_token, count(*) AS cnt, sum(count(*)) OVER () AS total,
        sum(count(*)) OVER (PARTITION BY first_token) AS as_first,
        sum(count(*)) OVER (PARTITION BY second_token) AS as_second
    FROM pairs WHERE first_kind = 'WORD' AND second_kind = 'WORD' GROUP BY first_token, second_token
)
WHERE cnt >= 5
""")


def pair_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word pairs by distance, up to five tokens, to distinguish fixed phrases from loose associations."""
    return association.pair_distance_profile(read_corpus(spark, data_dir))


PAIR_DISTANCE_PROFILE_SQL = with_corpus_ctes(
    """
SELECT term, count(*) AS cnt, count(*) FILTER (distance = 1) AS d1, count(*) FILTER (distance = 2) AS d2,
    count(*) FILTER (distance = 3) AS d3, count(*) FILTER (distance = 4) AS d4,
    count(*) FILTER (distance = 5) AS d5
FROM pairs WHERE first_kind = 'WORD' AND second_kind = 'WORD' GROUP BY term HAVING cnt >= 5
""",
    window=5,
)


def top_words_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five words that most often follow each year token."""
    return association.top_words_per_year(read_corpus(spark, data_dir))


TOP_WORDS_PER_YEAR_SQL = with_corpus_ctes("""
SELECT year_no, (row_number() OVER (PARTITION BY year_no ORDER BY cnt DESC, word))::INT AS word_rank,
    word, cnt, (sum(cnt) OVER (PARTITION BY year_no))::BIGINT AS year_total
FROM (
    SELECT try_cast(first_token[:4] AS INT) AS year_no, second_token AS word, count(*) AS cnt
    FROM pairs WHERE regexp_full_match(first_token, '[0-9]{4}[.]?') AND second_kind = 'WORD' GROUP BY ALL
)
WHERE year_no BETWEEN 1000 AND 2099 QUALIFY word_rank <= 5
""")


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find n-grams of up to eight tokens that occur at least ten times, and flag the maximal ones."""
    return phrases.frequent_phrases(read_corpus(spark, data_dir))


FREQUENT_PHRASES_SQL = with_corpus_ctes(
    """
WITH runs AS (
    SELECT list(token) OVER (PARTITION BY file_id, line_no ORDER BY pos ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING) AS run
    FROM tokens
), frequent AS (
    SELECT run[:n] AS run, count(*) AS cnt FROM (SELECT run, unnest(range(2, len(run) + 1)) AS n FROM runs)
    GROUP BY ALL HAVING cnt >= 10
), contained AS (
    SELECT run[i:j] AS run
    FROM (SELECT *, unnest(range(i + 1, len(run) + 1)) AS j FROM (SELECT run, unnest(range(1, 8)) AS i FROM frequent))
    WHERE j - i + 1 < len(run)
)
SELECT array_to_string(run, ' ') AS phrase, len(run)::INT AS token_count, cnt,
    run NOT IN (SELECT run FROM contained) AS maximal
FROM frequent
""",
    SIGN_FREE_NUMBER,
)
