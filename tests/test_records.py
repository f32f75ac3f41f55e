"""Tests for record statistics, with expected values computed by hand or with NumPy."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from lexitally.operators.records import bootstrap, comparison, imputation, quantiles
from lexitally.queries import fares
from lexitally.sources.tables import read_table
from tests import brute_force
from tests.brute_force import as_dict, rows
from tests.made_up import INFINITY, NAN

GROUPS = comparison.TwoGroups(by="side", column="paid", a="x", b="y")


@pytest.mark.parametrize(
    "median", [imputation.imputed_median, imputation.imputed_median_udaf]
)
@pytest.mark.parametrize(
    ("ages", "expected"),
    [
        ([20.0, 38.0, None, 0.5, None, 10.0], 21.5),
        ([1.0, NAN, 50.0], 23.0),
        ([INFINITY, INFINITY, 1.0], INFINITY),
        ([-INFINITY, 1.0], -INFINITY),
        ([], None),
    ],
)
def test_imputed_median(table, median, ages, expected):
    assert rows(median(table("age double", [(age,) for age in ages]), "age")) == [
        (expected,)
    ]


def test_median_udaf_input_is_trimmed_for_high_cardinality_groups(table):
    large_group = [(2, age) for age in range(5000)]
    ages = table(
        "deck int, age int",
        [(1, 1), (1, 2), (1, 9), (1, None), (None, 4), *large_group, *[(2, 0)] * 1000],
    )
    assert as_dict(imputation.imputed_median_udaf(ages, "age", 5, ["deck"])) == {
        1: 3.5,
        None: 4.0,
        2: 1999.5,
    }
    value_counts = (
        ages.filter("deck = 2").groupBy("age").count().toDF("value", "weight")
    )
    assert rows(imputation.trim_around_median(value_counts, margin=1)) == [
        (1998, 1),
        (1999, 1),
        (2000, 1),
        (2001, 1),
    ]


def test_weighted_median_works_as_a_standalone_aggregate(table):
    fares_df = table("fare double, tickets int", [(9.0, 1), (1.0, 3), (5.0, 2)])
    assert rows(fares_df.agg(imputation.weighted_median("fare", "tickets"))) == [(3.0,)]


def test_fill_missing_preserves_dtype_and_is_idempotent(table):
    filled = imputation.fill_missing(
        table("age int", [(None,), (-1,)]), "age", flag="imputed"
    )
    assert filled.dtypes == [("age", "int"), ("imputed", "boolean")]
    assert (
        rows(filled)
        == rows(imputation.fill_missing(filled, "age"))
        == [(-1, False), (23, True)]
    )


def test_exact_quantiles_of_groups_that_span_partitions(table, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = np.random.default_rng(0)
    percentiles = [0, 1, 33, 50, 99, 100]
    values = {
        "wide": rng.normal(size=2000),
        "tied": rng.integers(0, 4, 1001) / 2,
        "one": [3.0],
        "two": [1.0, 2.0],
    }
    records = table(
        "kind string, x double",
        [(kind, float(x)) for kind, xs in values.items() for x in xs],
    )
    actual = as_dict(
        quantiles.exact_quantiles(records, col("x"), percentiles, ["kind"])
    )
    expected = {
        (kind, pct, len(xs)): np.percentile(xs, pct)
        for kind, xs in values.items()
        for pct in percentiles
    }
    assert actual == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize(
    ("paid", "averages", "ranks"),
    [
        ([("x", 1.0)], (1, 0, 1.0, None, None, None, None), (1, 0, 0.0, None, None)),
        (
            [("x", 2.0), ("y", 0.0)],
            (1, 1, 2.0, 0.0, 2.0, None, None),
            (1, 1, 1.0, 1.0, 1.0),
        ),
        (
            [("x", 0.1), ("y", 0.1)] * 2,
            (2, 2, 0.1, 0.1, 0.0, 1.0, None),
            (2, 2, 2.0, 0.5, None),
        ),
    ],
)
def test_undefined_statistics_are_null(table, paid, averages, ranks):
    records = table(
        "side string, paid double",
        [*paid, ("z", 1.0), ("x", NAN), ("y", INFINITY), (None, 1.0)],
    )
    assert rows(comparison.compare_group_averages(records, GROUPS)) == [averages]
    assert rows(comparison.rank_test(records, GROUPS)) == [ranks]


def finite_fares(passengers):
    fare_values = np.array([row["fare"] for row in passengers], dtype=float)
    return fare_values[np.isfinite(fare_values)]


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_bootstrap_matches_numpy_resampling(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rng = np.random.default_rng(0)
    passengers = brute_force.load(data_dir, "passengers")
    a, b = (
        finite_fares([row for row in passengers if row["survived"] == outcome])
        for outcome in (1, 0)
    )
    mean_diffs = [
        rng.choice(a, len(a)).mean() - rng.choice(b, len(b)).mean() for _ in range(4000)
    ]
    std_error = np.sqrt(a.var() / len(a) + b.var() / len(b))

    (actual,) = fares.fare_gap_bootstrap(spark, data_dir).collect()
    assert actual.difference == pytest.approx(a.mean() - b.mean())
    assert actual.std_error == pytest.approx(std_error, rel=0.15)
    assert [actual.ci_low, actual.ci_high] == pytest.approx(
        np.percentile(mean_diffs, [2.5, 97.5]), abs=0.5 * std_error
    )
    repartitioned = read_table(spark, data_dir, "passengers").repartition(5)
    assert bootstrap.bootstrap_gap(
        repartitioned, fares.SURVIVOR_FARES, "passenger_id"
    ).first() == pytest.approx(actual)


def test_bootstrap_converges_to_analytic_standard_error(table):
    data = [(n, "xy"[n % 2], float(n * n % 101)) for n in range(1000)]
    std_error = np.sqrt(
        sum(np.var([row[2] for row in data[group::2]]) / 500 for group in (0, 1))
    )
    actual = bootstrap.bootstrap_gap(
        table("n int, side string, paid double", data), GROUPS, "n", resamples=10_001
    )
    difference, *stats = actual.first()
    assert stats == pytest.approx(
        [std_error, difference - 1.96 * std_error, difference + 1.96 * std_error],
        rel=0.05,
    )


@pytest.mark.parametrize(("smaller", "expected_rows"), [(29, 0), (30, 1)])
def test_bootstrap_requires_thirty_rows_per_group(table, smaller, expected_rows):
    data = [(n, "x" if n < smaller else "y", float(n)) for n in range(100)]
    records = table("n int, side string, paid double", data)
    assert bootstrap.bootstrap_gap(records, GROUPS, "n").count() == expected_rows


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_approximate_quantiles_are_within_rank_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    passengers = brute_force.load(data_dir, "passengers")
    actual = fares.approx_passenger_quantiles(spark, data_dir).collect()
    assert len(actual) == len({row["travel_class"] for row in passengers}) * 2 * 5
    for travel_class, measure, pct, value_count, estimate in actual:
        group = [row for row in passengers if row["travel_class"] == travel_class]
        ages = np.nan_to_num(
            np.array([row["age"] for row in group], dtype=float), nan=23
        )
        values = ages if measure == "age" else finite_fares(group)
        assert value_count == len(values)
        assert estimate in values
        assert (values < estimate).sum() <= len(values) * (pct + 0.1) / 100 + 1
        assert (values <= estimate).sum() >= len(values) * (pct - 0.1) / 100 - 1
