"""Corpus count tables and the individual report queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.functions.terms import NUMBER_WORD_PAIRS
from lexitally.jobs.lookup_tables import CountTable
from lexitally.operators.corpus import counts
from lexitally.operators.corpus.report import DEFAULT_REPORT_SPEC
from lexitally.plans.scratch import scratch_path
from lexitally.queries.sql import SIGN_FREE_NUMBER, with_corpus_ctes
from lexitally.sources.tables import read_corpus


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word and number."""
    return counts.token_counts(read_corpus(spark, data_dir))


TOKEN_COUNTS_SQL = with_corpus_ctes(
    "SELECT token AS term, count(*) AS cnt FROM tokens GROUP BY ALL", SIGN_FREE_NUMBER
)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word."""
    return counts.word_counts(read_corpus(spark, data_dir))


WORD_COUNTS_SQL = with_corpus_ctes(
    "SELECT word AS term, count(*) AS cnt FROM words GROUP BY ALL"
)


def adjacent_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each ordered pair of adjacent tokens."""
    return counts.adjacent_pair_counts(read_corpus(spark, data_dir))


ADJACENT_PAIR_COUNTS_SQL = with_corpus_ctes(
    "SELECT term, count(*) AS cnt FROM pairs GROUP BY ALL", SIGN_FREE_NUMBER, window=1
)


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word:word pair at most two tokens apart."""
    return counts.word_pair_counts(read_corpus(spark, data_dir))


WORD_PAIR_COUNTS_SQL = with_corpus_ctes(
    "SELECT term, count(*) AS cnt FROM terms WHERE tag = 'PWW' GROUP BY ALL"
)


def number_word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each number:word pair at most two tokens apart."""
    return counts.number_word_pair_counts(read_corpus(spark, data_dir))


NUMBER_WORD_PAIR_COUNTS_SQL = with_corpus_ctes(
    "SELECT term, count(*) AS cnt FROM terms WHERE tag = 'PNW' GROUP BY ALL"
)


def tagged_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the table of all word, word:word and number:word counts."""
    return CountTable.build(read_corpus(spark, data_dir), scratch_path(spark)).read()


TAGGED_COUNTS_SQL = with_corpus_ctes(
    "SELECT tag, term, count(*) AS cnt FROM terms GROUP BY ALL"
)


def stored_number_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the number:word tag from the stored count table."""
    return counts.filter_by_tag(tagged_counts(spark, data_dir), NUMBER_WORD_PAIRS)


STORED_NUMBER_WORD_PAIRS_SQL = NUMBER_WORD_PAIR_COUNTS_SQL


def words_with_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that occur exactly 1000 times."""
    return counts.terms_with_count(
        word_counts(spark, data_dir), DEFAULT_REPORT_SPEC.target
    )


WORDS_WITH_COUNT_SQL = f"{WORD_COUNTS_SQL} WHERE cnt = 1000"


def word_pairs_with_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word:word pairs that occur exactly 1000 times."""
    return counts.terms_with_count(
        word_pair_counts(spark, data_dir), DEFAULT_REPORT_SPEC.target
    )


WORD_PAIRS_WITH_COUNT_SQL = f"{WORD_PAIR_COUNTS_SQL} WHERE cnt = 1000"


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words."""
    return counts.top_terms(word_counts(spark, data_dir), DEFAULT_REPORT_SPEC.k)


TOP_WORDS_SQL = f"{WORD_COUNTS_SQL} ORDER BY cnt DESC, term LIMIT 100"


def top_number_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent number:word pairs."""
    return counts.top_terms(
        number_word_pair_counts(spark, data_dir), DEFAULT_REPORT_SPEC.k
    )


TOP_NUMBER_WORD_PAIRS_SQL = (
    f"{NUMBER_WORD_PAIR_COUNTS_SQL} ORDER BY cnt DESC, term LIMIT 100"
)
