"""Tests for the shared query plan helpers and the physical plans that the main operators rely on."""

from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import col, count, desc, spark_partition_id

from lexitally.plans import scratch, tall
from lexitally.plans.joins import BROADCAST_LIMIT_KEY, lookup_join
from lexitally.plans.running import running_totals
from lexitally.plans.scratch import (
    materialize,
    scratch_scope,
    shared_root,
    replace_materialized,
)
from lexitally.plans.sparse import SparseMatrix
from lexitally.plans.top_k import top_k
from lexitally.queries import all_queries
from lexitally.session import ADAPTIVE_EXECUTION
from lexitally.sources.filesystem import Location
from lexitally.sources.tables import write_table
from tests.brute_force import as_dict, rows

# A third of the rows have key 0, and some have a null key.
SKEWED_ROWS = [
    (0 if n % 3 == 0 else None if n % 11 == 0 else n % 20, n) for n in range(600)
]


@pytest.fixture
def skewed(table):
    return table("key int, n int", SKEWED_ROWS)


def capture_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("threshold", [1000, 2])
def test_top_k_per_group(skewed, settings, threshold):
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    expected = {
        (key, rank): n
        for key in {key for key, _ in SKEWED_ROWS}
        for rank, n in enumerate(
            [n for row_key, n in reversed(SKEWED_ROWS) if row_key == key][:5], 1
        )
    }
    assert (
        as_dict(
            top_k(skewed, 5, [desc("n")], ["key"], rank="rank").select(
                "key", "rank", "n"
            )
        )
        == expected
    )


@pytest.mark.parametrize("k", [1, 1000])
def test_top_k_applies_partial_limit_before_shuffle(spark, capsys, k):
    df = spark.range(5000).withColumn("key", col("id") % 2)
    plan = capture_query_plan(top_k(df, k, ["id"], ["key"]), capsys)
    assert plan.index("Exchange") < plan.index(f"row_number(), {k}, Partial")


@pytest.mark.parametrize("limit", [1, 15, 100])
@pytest.mark.parametrize("keep_unmatched", [False, True])
def test_lookup_join_is_null_safe_above_and_below_broadcast_limit(
    skewed, settings, limit, keep_unmatched
):
    settings({BROADCAST_LIMIT_KEY: limit})
    lookup_df = skewed.filter("key IS NULL OR key <> 7").groupBy("key").count()
    key_counts = as_dict(lookup_df)
    expected = {
        (key, n): key_counts.get(key)
        for key, n in SKEWED_ROWS
        if keep_unmatched or key in key_counts
    }
    assert (
        as_dict(lookup_join(skewed, lookup_df, ["key"], "count", keep_unmatched))
        == expected
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, settings):
    settings(
        {
            BROADCAST_LIMIT_KEY: 10,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    df = spark.range(0, 30_000, numPartitions=100).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    joined = lookup_join(df, df.groupBy("key").count(), ["key"], "count")
    partition_sizes = as_dict(joined.groupBy(spark_partition_id()).count()).values()
    assert (len(partition_sizes), sum(partition_sizes)) == (8, 30_000)
    assert max(partition_sizes) < 6_000


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_across_range_partitions(skewed, settings, by):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    expected = []
    for group in {key for key, _ in SKEWED_ROWS} if by else [None]:
        values = [n for key, n in reversed(SKEWED_ROWS) if not by or key == group]
        expected += [
            (n, cumsum, sum(values))
            for n, cumsum in zip(values, accumulate(values), strict=True)
        ]
    assert rows(running_totals(skewed, ["n"], [desc("n")], by).drop("key")) == sorted(
        expected
    )


def test_running_totals_distribute_hot_key_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id % 50) AS key")
    totals = running_totals(df, ["id"], ["id"], ["key"])
    partition_sizes = as_dict(
        totals.groupBy(spark_partition_id()).agg(count("id_running"))
    ).values()
    assert (len(partition_sizes), sum(partition_sizes)) == (8, 30_000)
    assert max(partition_sizes) < 5_000


@pytest.mark.parametrize("min_slice_entries", [1, 10_000])
def test_sparse_product_with_and_without_sliced_rows(table, min_slice_entries):
    rng = np.random.default_rng(0)
    dense = rng.random((60, 60)) * (rng.random((60, 60)) < 0.03)
    vectors = rng.random((60, 2))
    dense[0] = rng.random(60)
    entries = [
        (int(i), int(j), dense[i, j]) for i, j in zip(*dense.nonzero(), strict=True)
    ]
    matrix = SparseMatrix(
        table("source int, target int, weight double", entries),
        min_slice_entries=min_slice_entries,
    )
    block = table(
        "id int, x0 double, x1 double",
        [(i, *vector) for i, vector in enumerate(vectors)],
    )
    with matrix.resident() as resident:
        product = np.array(rows(resident.times(block, ["x0", "x1"])))
    np.testing.assert_allclose(product[:, 1:], dense.T @ vectors)


def test_iteration_recovers_from_loss_of_cached_blocks(spark, table):
    cycle_edges = table(
        "source int, target int, weight double",
        [(n, (n + 1) % 5, 2.0) for n in range(5)],
    )
    vector = table("id int, x0 double", [(0, 1.0)])
    with SparseMatrix(cycle_edges).resident() as matrix:
        for _ in range(3):
            vector = materialize(matrix.times(vector, ["x0"]))
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
    assert rows(vector) == [(3, 8.0)]


def test_resident_matrix_preserves_caller_session_config(spark, table):
    with SparseMatrix(
        table("source int, target int, weight double", [(0, 1, 2.0)])
    ).resident() as matrix:
        product = matrix.times(table("id int, x0 double", [(0, 1.0)]), ["x0"])
        assert product.sparkSession.conf.get(ADAPTIVE_EXECUTION) == "false"
        assert (
            spark.conf.get(ADAPTIVE_EXECUTION),
            spark.conf.get("spark.sql.shuffle.partitions"),
        ) == ("true", "8")


def test_replace_materialized_deletes_only_the_previous_scratch_table(spark, tmp_path):
    source = write_table(spark.range(3), str(tmp_path / "given"))
    first = replace_materialized(source, source.selectExpr("id + 1 AS id"))
    files = first.inputFiles()
    second = replace_materialized(first, first.selectExpr("id * 2 AS id"))
    assert (rows(source), rows(second)) == ([(0,), (1,), (2,)], [(2,), (4,), (6,)])
    assert not any(Location(spark, file).exists() for file in files)


def test_non_negative_solution_satisfies_kkt_conditions(table):
    rng = np.random.default_rng(0)
    basis = rng.random((20, 3))
    targets = rng.normal(size=(40, 3))
    block = table(
        "id int, x0 double, x1 double, x2 double",
        [(n, *row) for n, row in enumerate(targets)],
    )
    solution = np.array(rows(tall.solve_non_negative(block, basis.T @ basis)))[:, 1:]
    gradient = solution @ basis.T @ basis - targets
    assert (
        solution.min() == 0
        and gradient.min() > -1e-4
        and np.abs(solution * gradient).max() < 1e-4
    )


def test_tall_matrix_products(table):
    rng = np.random.default_rng(0)
    values = rng.random((50, 3))
    local_matrix = rng.random((3, 2))
    block = table(
        "id int, x0 double, x1 double, x2 double",
        [(i, *row) for i, row in enumerate(values)],
    )
    np.testing.assert_allclose(tall.gram(block, 3), values.T @ values)
    np.testing.assert_allclose(
        np.array(rows(tall.transform(block, local_matrix)))[:, 1:],
        values @ local_matrix,
    )


def test_scratch_tables_use_shared_root_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
    root = Path(urlparse(shared_root(spark)).path)
    assert root in file.parents
    assert root.exists()
    assert not file.exists()


def test_shared_root_requires_checkpoint_dir_on_a_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(fake_spark)


@pytest.mark.parametrize(
    "name",
    [
        "frequency_report",
        "cumulative_reports",
        "forward_pairs",
        "token_neighbors",
        "word_pair_counts",
    ],
)
def test_query_tokenizes_once_and_uses_no_python_udfs(
    spark, tiny_tables, capsys, monkeypatch, name
):
    monkeypatch.setattr(
        scratch, "write_table", lambda df, path: df.explain() or write_table(df, path)
    )
    plan = capture_query_plan(all_queries()[name](spark, tiny_tables), capsys)
    assert plan.count("regexp_extract_all") == 1
    assert "Python" not in plan


def test_report_reads_only_the_line_column(spark, tiny_tables, capsys):
    assert "ReadSchema: struct<line:string>" in capture_query_plan(
        all_queries()["frequency_report"](spark, tiny_tables), capsys
    )
