"""Queries that locate words by file and line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.jobs.lookup_tables import WordIndex
from lexitally.operators.corpus import index
from lexitally.plans.scratch import scratch_path
from lexitally.queries.sql import with_corpus_ctes
from lexitally.sources.tables import read_corpus


def word_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the word-to-file inverted index, which traces counts to their source files."""
    return WordIndex.build(read_corpus(spark, data_dir), scratch_path(spark)).read()


WORD_FILE_INDEX_SQL = with_corpus_ctes("""
SELECT word, file_id, count(*) AS cnt, count(DISTINCT line_no) AS line_count, min(line_no) AS first_line_no,
    count(*) OVER (PARTITION BY word) AS file_count
FROM words GROUP BY word, file_id
""")


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five words in each file by TF-IDF."""
    return index.file_keywords(read_corpus(spark, data_dir))


FILE_KEYWORDS_SQL = with_corpus_ctes("""
WITH counts AS (
    SELECT file_id, word, count(*) AS cnt, count(*) OVER (PARTITION BY word) AS file_count
    FROM words GROUP BY file_id, word
), scored AS (
    SELECT *, cnt * ln((SELECT count(DISTINCT file_id) FROM counts) / file_count) AS score FROM counts
)
SELECT *, (row_number() OVER (PARTITION BY file_id ORDER BY round(score, 6) DESC, word))::INT AS word_rank
FROM scored QUALIFY word_rank <= 5
""")


def exact_count_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence, with its context, of the words that occur exactly 1000 times."""
    return index.exact_count_concordance(read_corpus(spark, data_dir))


EXACT_COUNT_CONCORDANCE_SQL = with_corpus_ctes("""
SELECT file_id, line_no, pos, token AS word,
    concat_ws(' ', lag(token, 2) OVER in_line, lag(token, 1) OVER in_line) AS left_context,
    concat_ws(' ', lead(token, 1) OVER in_line, lead(token, 2) OVER in_line) AS right_context
FROM tokens
WINDOW in_line AS (PARTITION BY file_id, line_no ORDER BY pos)
QUALIFY kind = 'WORD' AND count(*) OVER (PARTITION BY token) = 1000
""")
