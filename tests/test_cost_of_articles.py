"""Tests for task size when computing per-article token totals."""

from lexitally.operators.corpus.articles import article_token_totals
from tests.brute_force import rows
from tests.traffic import traffic


def test_rows_per_task_stay_bounded_as_corpus_grows(spark):
    line_expr = (
        "if(id % 50 = 0, '<doc census 2011 census', 'text census 2011 census') AS line"
    )
    for num_files in (40, 120):
        lines_df = spark.range(50 * num_files).selectExpr(
            "id DIV 50 AS file_id", "id % 50 + 1 AS line_no", line_expr
        )
        with traffic(spark) as metrics:
            actual = rows(article_token_totals(lines_df, task_bytes=2300))
        assert actual == [(file_id, 1, 50, 100, 50, 1) for file_id in range(num_files)]
        assert 0 < metrics["rows_per_task"] <= 200
