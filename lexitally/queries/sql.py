"""Common table expressions (CTEs) for the DuckDB reference queries.

Tokenization is implemented independently here (split, then match) so that the queries validate the
Spark code rather than duplicate its logic.
"""

from __future__ import annotations

WORD = "[a-z-]{6,24}"
SIGN_COUNTED_NUMBER = "[0-9.]{4,16}|-[0-9.]{3,15}"
SIGN_FREE_NUMBER = "-?[0-9.]{4,16}"

# One row per line for each cumulative step that includes its shard.
PREFIX_LINES = """
SELECT upto.step, line FROM corpus_lines JOIN shards own USING (shard) JOIN shards upto ON own.step <= upto.step
"""

FEED_LINES = "SELECT DISTINCT * FROM line_feed"

EDITED_LINES = """
SELECT line FROM corpus_lines ANTI JOIN line_edits USING (file_id, line_no)
UNION ALL
SELECT line FROM line_edits
QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY edited_at DESC, edit_id DESC) = 1 AND NOT deleted
"""

FILLED_AGE = "CASE WHEN age IS NULL OR isnan(age) THEN 23 ELSE age END"


def with_corpus_ctes(
    query: str,
    number_pattern: str = SIGN_COUNTED_NUMBER,
    lines: str = "SELECT * FROM corpus_lines",
    window: int = 2,
) -> str:
    """Wrap ``query`` with the following occurrence-level CTEs, each retaining the other columns of ``lines``:

    - ``pieces``: pos, token
    - ``tokens``: pos, token, kind
    - ``words``: pos, word
    - ``pairs``: pos, distance, first_token, first_kind, second_token, second_kind, term
    - ``terms``: tag, term
    - ``sides``: pos, token, side, neighbor
    """
    return f"""
WITH split AS (
    SELECT * EXCLUDE (line),
        list_filter(regexp_split_to_array(lower(line), '[^a-z0-9.-]+'), lambda p: p <> '') AS ps
    FROM ({lines})
), kept AS (
    SELECT * EXCLUDE (ps), list_filter(ps, lambda p: regexp_full_match(p, '{WORD}|{number_pattern}')) AS ts FROM split
), pieces AS (
    SELECT * EXCLUDE (ps), (generate_subscripts(ps, 1) - 1)::INT AS pos, unnest(ps) AS token FROM split
), tokens AS (
    SELECT *, {_token_kind_sql("token")} AS kind
    FROM (SELECT * EXCLUDE (ts), (generate_subscripts(ts, 1) - 1)::INT AS pos, unnest(ts) AS token FROM kept)
), words AS (
    SELECT * EXCLUDE (token, kind), token AS word FROM tokens WHERE kind = 'WORD'
), pairs AS (
    SELECT *, {_token_kind_sql("first_token")} AS first_kind, {_token_kind_sql("second_token")} AS second_kind,
        first_token || ':' || second_token AS term
    FROM (
        SELECT * EXCLUDE (ts, gap), (generate_subscripts(ts, 1) - 1)::INT AS pos, gap::INT AS distance,
            unnest(ts) AS first_token, unnest(ts[gap + 1:]) AS second_token
        FROM (SELECT *, unnest(range(1, {window + 1})) AS gap FROM kept)
    )
    WHERE second_token IS NOT NULL
), terms AS (
    SELECT * EXCLUDE (word), 'W' AS tag, word AS term FROM words
    UNION ALL BY NAME
    SELECT *, if(first_kind = 'WORD', 'PWW', 'PNW') AS tag FROM pairs WHERE second_kind = 'WORD'
), sides AS (
    SELECT *, first_token AS token, 'after' AS side, second_token AS neighbor FROM pairs WHERE distance = 1
    UNION ALL
    SELECT * REPLACE (pos + 1 AS pos), second_token, 'before', first_token FROM pairs WHERE distance = 1
)
SELECT * FROM ({query})
"""


def build_report_sql(group_column: str = "", target: int = 1000, k: int = 100) -> str:
    """Build the SQL for the four-task report over ``terms``, optionally grouped by ``group_column``."""
    group = f"{group_column}, " if group_column else ""
    return f"""
WITH ranked AS (
    SELECT {group}tag, term, count(*) AS cnt,
        row_number() OVER (PARTITION BY {group}tag ORDER BY count(*) DESC, term) AS place
    FROM terms GROUP BY {group}tag, term
)
SELECT {group}'TASK1' AS task, term, cnt FROM ranked WHERE tag = 'W' AND cnt = {target}
UNION ALL SELECT {group}'TASK2', term, cnt FROM ranked WHERE tag = 'PWW' AND cnt = {target}
UNION ALL SELECT {group}'TASK3', term, cnt FROM ranked WHERE tag = 'W' AND place <= {k}
UNION ALL SELECT {group}'TASK4', term, cnt FROM ranked WHERE tag = 'PNW' AND place <= {k}
"""


STRIPE_ENTRIES = """
SELECT token, neighbor, count(*) AS cnt FROM sides GROUP BY ALL
UNION ALL
SELECT DISTINCT token, '', 0 FROM tokens ANTI JOIN sides USING (token)
"""


def _token_kind_sql(token_column: str) -> str:
    return f"if(regexp_full_match({token_column}, '{WORD}'), 'WORD', 'NUMBER')"
