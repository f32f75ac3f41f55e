"""Queries for raw tokens, typed tokens, pairs and neighbors in the corpus, keyed by ``file_id`` and ``line_no``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.functions.tokens import NUMBER, WORD
from lexitally.operators.corpus import pairs, tokens
from lexitally.queries.sql import (
    SIGN_COUNTED_NUMBER,
    SIGN_FREE_NUMBER,
    with_corpus_ctes,
)
from lexitally.sources.tables import read_corpus


def raw_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lowercased tokens before filtering."""
    return tokens.raw_tokens(_read_keyed_lines(spark, data_dir))


RAW_TOKENS_SQL = with_corpus_ctes("SELECT file_id, line_no, pos, token FROM pieces")


def typed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid token with its position and kind."""
    return tokens.typed_tokens(_read_keyed_lines(spark, data_dir))


TYPED_TOKENS_SQL = with_corpus_ctes(
    "SELECT file_id, line_no, pos, token, kind FROM tokens"
)


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word with its position among the line's valid tokens."""
    return tokens.word_tokens(_read_keyed_lines(spark, data_dir))


WORD_TOKENS_SQL = with_corpus_ctes(
    "SELECT file_id, line_no, pos, word AS token FROM words"
)


def number_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return number tokens, flagging whether each is valid with and without the sign counted toward its length."""
    return tokens.numbers_by_sign_rule(_read_keyed_lines(spark, data_dir))


NUMBER_TOKENS_SQL = with_corpus_ctes(f"""
SELECT file_id, line_no, pos AS piece_pos, token,
    regexp_full_match(token, '{SIGN_COUNTED_NUMBER}') AS sign_counted,
    regexp_full_match(token, '{SIGN_FREE_NUMBER}') AS sign_free
FROM pieces WHERE sign_counted OR sign_free
""")


def adjacent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each token with the next token on the same line."""
    return pairs.adjacent_pairs(_read_keyed_lines(spark, data_dir))


ADJACENT_PAIRS_SQL = with_corpus_ctes(
    "SELECT file_id, line_no, pos, first_token, second_token FROM pairs",
    SIGN_FREE_NUMBER,
    window=1,
)


def forward_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each token with each of the next two tokens, including their kinds and distance."""
    return pairs.forward_pairs(_read_keyed_lines(spark, data_dir))


FORWARD_PAIRS_SQL = with_corpus_ctes(
    "SELECT file_id, line_no, pos, distance, first_token, first_kind, second_token, second_kind FROM pairs"
)


def number_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward pairs in which a number is followed by a word."""
    return pairs.filter_pairs_by_kind(forward_pairs(spark, data_dir), NUMBER, WORD)


NUMBER_WORD_PAIRS_SQL = (
    f"{FORWARD_PAIRS_SQL} WHERE first_kind = 'NUMBER' AND second_kind = 'WORD'"
)


def token_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous and next token for each occurrence, keeping tokens that have no neighbors."""
    return pairs.neighbors(_read_keyed_lines(spark, data_dir))


TOKEN_NEIGHBORS_SQL = with_corpus_ctes(
    """
SELECT file_id, line_no, pos, coalesce(side, 'none') AS side, token, neighbor
FROM tokens LEFT JOIN sides USING (file_id, line_no, pos, token)
""",
    SIGN_FREE_NUMBER,
)


def neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``token, neighbor`` rows that are aggregated into stripes."""
    return token_neighbors(spark, data_dir).select("token", "neighbor")


NEIGHBORS_SQL = f"SELECT token, neighbor FROM ({TOKEN_NEIGHBORS_SQL})"


def _read_keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("file_id", "line_no", "line")
