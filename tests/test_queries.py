"""Tests that compare each built-in query with its DuckDB SQL on typical, edge-case and empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from lexitally.plans.joins import BROADCAST_LIMIT_KEY
from lexitally.plans.scratch import scratch_scope
from lexitally.queries import all_queries
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since each is a series of small jobs that leaves most cores idle."""

    def compare(data_dir, name):
        with scratch_scope():
            assert_matches_sql(
                QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir
            )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            (case["tables"], case["name"]): pool.submit(
                compare, request.getfixturevalue(case["tables"]), case["name"]
            )
            for case in selected_cases
        }


@pytest.mark.parametrize("name", [name for name, sql in SQL_STATEMENTS.items() if sql])
@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize(
    "name",
    [
        "above_voyage_median",
        "collocation_clusters",
        "collocation_scores",
        "exact_count_concordance",
        "file_keywords",
        "frequent_phrases",
        "group_median_imputation",
        "shard_keywords",
        "similar_words",
        "top_terms_per_shard",
    ],
)
def test_query_matches_reference_sql_above_broadcast_limit(
    spark, odd_tables, settings, name
):
    settings({BROADCAST_LIMIT_KEY: 3, "spark.sql.autoBroadcastJoinThreshold": -1})
    assert_matches_sql(
        QUERIES[name](spark, odd_tables), SQL_STATEMENTS[name], odd_tables
    )


@pytest.mark.parametrize(
    "name", [name for name, sql in SQL_STATEMENTS.items() if not sql]
)
def test_query_without_reference_sql_handles_empty_tables(spark, empty_tables, name):
    result = QUERIES[name](spark, empty_tables)
    if name == "approx_distinct_terms":
        assert [row.estimate for row in result.collect()] == [0] * 6
    else:
        assert result.collect() == []
