"""Sanity checks for corpus ingestion and tokenization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import preview
from lexitally.operators.corpus import articles, audit, tokens
from lexitally.queries.sql import (
    SIGN_COUNTED_NUMBER,
    SIGN_FREE_NUMBER,
    WORD,
    with_corpus_ctes,
)
from lexitally.sources.tables import read_corpus, read_table

CORPUS_ORDER = ("shard", "file_id", "line_no")


def line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all lines, including blank and unreadable ones."""
    return tokens.line_count(read_table(spark, data_dir, "corpus_lines"))


LINE_COUNT_SQL = "SELECT 'TOTAL_LINES' AS name, count(*) AS value FROM corpus_lines"


def token_kind_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total counts of word tokens and number tokens."""
    return tokens.token_kind_totals(read_corpus(spark, data_dir))


TOKEN_KIND_TOTALS_SQL = with_corpus_ctes("""
SELECT 'VALID_WORD_TOKENS' AS name, count(*) AS value FROM tokens WHERE kind = 'WORD'
UNION ALL
SELECT 'VALID_NUMBER_TOKENS', count(*) FROM tokens WHERE kind = 'NUMBER'
""")


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten lines."""
    return preview.preview_lines(
        read_table(spark, data_dir, "corpus_lines"), CORPUS_ORDER
    )


PREVIEW_LINES_SQL = """
SELECT (row_number() OVER (ORDER BY shard, file_id, line_no))::INT AS idx, coalesce(line, '') AS line
FROM corpus_lines QUALIFY idx <= 10
"""


def preview_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 tokens."""
    return preview.preview_tokens(
        read_table(spark, data_dir, "corpus_lines"), CORPUS_ORDER
    )


PREVIEW_TOKENS_SQL = with_corpus_ctes("""
SELECT (row_number() OVER (ORDER BY shard, file_id, line_no, pos))::INT AS idx, kind, token
FROM tokens QUALIFY idx <= 20
""")


def corpus_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the file listing with the loaded lines to find empty, unlisted, unreadable and oversized input."""
    files_df, lines_df = (
        read_table(spark, data_dir, name) for name in ("corpus_files", "corpus_lines")
    )
    return audit.corpus_file_audit(files_df, lines_df)


CORPUS_FILE_AUDIT_SQL = r"""
SELECT file_id,
    CASE WHEN count(file_name) = 0 THEN 'unlisted' WHEN count(line_no) = 0 THEN 'no_lines' ELSE 'ok' END AS status,
    count(line_no) AS line_count,
    count(line_no) - count(line) AS null_lines,
    count(*) FILTER (regexp_full_match(line, '[ \t]*')) AS blank_lines,
    coalesce(sum(strlen(line)), 0)::BIGINT AS text_bytes,
    coalesce(max(strlen(line)), 0) AS longest_bytes
FROM corpus_files FULL JOIN corpus_lines USING (file_id)
GROUP BY file_id
"""


def dropped_token_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the accepted and dropped tokens in each shard, including the drop reasons."""
    return audit.dropped_token_profile(read_corpus(spark, data_dir), by=["shard"])


DROPPED_TOKEN_PROFILE_SQL = with_corpus_ctes(f"""
SELECT shard,
    CASE WHEN regexp_full_match(token, '{WORD}') THEN 'word'
        WHEN regexp_full_match(token, '{SIGN_COUNTED_NUMBER}') THEN 'number'
        WHEN regexp_full_match(token, '{WORD}[.]+') THEN 'word_with_dot'
        WHEN regexp_full_match(token, '[a-z-]+') THEN 'word_length'
        WHEN regexp_full_match(token, '-?[0-9.]+') THEN 'number_length'
        ELSE 'mixed' END AS outcome,
    count(*) AS occurrences, count(DISTINCT token) AS distinct_pieces,
    count(*) / sum(count(*)) OVER (PARTITION BY shard) AS share
FROM pieces GROUP BY shard, outcome
""")


def result_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes of each shard's token counts, pair counts and stripes, to cross-check the three."""
    return audit.result_sizes(read_corpus(spark, data_dir))


RESULT_SIZES_SQL = with_corpus_ctes(
    """
SELECT shard,
    (SELECT count(DISTINCT token) FROM tokens WHERE shard = s.shard) AS token_rows,
    (SELECT count(*) FROM tokens WHERE shard = s.shard) AS token_total,
    (SELECT count(DISTINCT term) FROM pairs WHERE shard = s.shard) AS pair_rows,
    (SELECT count(*) FROM pairs WHERE shard = s.shard) AS pair_total,
    (SELECT count(DISTINCT (token, neighbor)) FROM sides WHERE shard = s.shard) AS stripe_entries,
    (SELECT count(DISTINCT token) FROM tokens WHERE shard = s.shard)
        - (SELECT count(DISTINCT token) FROM sides WHERE shard = s.shard) AS empty_stripes
FROM (SELECT DISTINCT shard FROM corpus_lines) s
""",
    SIGN_FREE_NUMBER,
    window=1,
)


def article_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and tokens in each article."""
    return articles.article_token_totals(read_table(spark, data_dir, "corpus_lines"))


ARTICLE_TOKEN_TOTALS_SQL = with_corpus_ctes(
    """
SELECT file_id, start_line_no, count(DISTINCT line_no) AS line_count,
    count(*) FILTER (kind = 'WORD') AS words, count(*) FILTER (kind = 'NUMBER') AS numbers,
    count(DISTINCT token) FILTER (kind = 'WORD') AS distinct_words
FROM kept LEFT JOIN tokens USING (file_id, line_no, start_line_no)
WHERE start_line_no IS NOT NULL GROUP BY ALL
""",
    lines="""
SELECT file_id, line_no, line,
    max(line_no) FILTER (starts_with(line, '<doc ')) OVER (PARTITION BY file_id ORDER BY line_no) AS start_line_no
FROM corpus_lines
""",
)
