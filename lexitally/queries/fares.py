"""Statistical comparisons of survivor and non-survivor fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, nullif, trim

from lexitally.functions.values import DEFAULT_AGE, finite_or_null, or_default
from lexitally.operators.records import bootstrap, comparison, quantiles, summaries
from lexitally.queries.sql import FILLED_AGE
from lexitally.sources.tables import read_table

SURVIVOR_FARES = comparison.TwoGroups(by="survived", column="fare", a=1, b=0)

_FARES = """
SELECT *, if(survived = 1, fare, NULL) AS a, if(survived = 0, fare, NULL) AS b
FROM passengers WHERE isfinite(fare) AND survived IN (0, 1)
"""


def average_fare_by_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average fare per survival outcome."""
    return summaries.group_average(
        read_table(spark, data_dir, "passengers"), ["survived"], "fare"
    )


AVERAGE_FARE_BY_SURVIVAL_SQL = "SELECT survived, avg(fare) FILTER (isfinite(fare)) AS average FROM passengers GROUP BY ALL"


def compare_fare_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the average fares of survivors and non-survivors with Welch's t-test."""
    return comparison.compare_group_averages(
        read_table(spark, data_dir, "passengers"), SURVIVOR_FARES
    )


COMPARE_FARE_AVERAGES_SQL = f"""
SELECT count(a) AS n_a, count(b) AS n_b, avg(a) AS avg_a, avg(b) AS avg_b, avg_a - avg_b AS difference,
    avg_a / nullif(avg_b, 0) AS ratio,
    difference / nullif(sqrt(var_samp(a) / n_a + var_samp(b) / n_b), 0) AS t_value
FROM ({_FARES})
"""


def fare_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the two average fares, their difference and their ratio."""
    return compare_fare_averages(spark, data_dir).select(
        "avg_a", "avg_b", "difference", "ratio"
    )


FARE_GAP_SQL = (
    f"SELECT avg_a, avg_b, difference, ratio FROM ({COMPARE_FARE_AVERAGES_SQL})"
)


def fare_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare survivor and non-survivor fares with the Mann-Whitney U test, which is robust to outliers."""
    return comparison.rank_test(
        read_table(spark, data_dir, "passengers"), SURVIVOR_FARES
    )


FARE_RANK_TEST_SQL = f"""
WITH ranked AS (
    SELECT a, b, rank() OVER (ORDER BY fare) AS lowest, count(*) OVER (PARTITION BY fare) AS tied FROM ({_FARES})
), sums AS (
    SELECT count(a) AS n_a, count(b) AS n_b, count(*) AS n, sum(tied * tied - 1) AS ties,
        coalesce(sum(lowest + (tied - 1) / 2) FILTER (a IS NOT NULL), 0) - n_a * (n_a + 1) / 2 AS u_value
    FROM ranked
)
SELECT n_a, n_b, u_value, u_value / nullif(n_a * n_b, 0) AS superiority,
    (u_value - n_a * n_b / 2) / nullif(sqrt(n_a * n_b / 12 * (n + 1 - ties / nullif(n * (n - 1), 0))), 0) AS z_value
FROM sums
"""


def stratified_fare_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fare gap between survivors and non-survivors per travel class, stratified by voyage."""
    passengers_df = read_table(spark, data_dir, "passengers")
    gaps_df = comparison.stratified_gap(
        passengers_df, SURVIVOR_FARES, by="travel_class", stratum="voyage_id"
    )
    return gaps_df.withColumnRenamed("strata", "voyages")


STRATIFIED_FARE_GAP_SQL = f"""
SELECT travel_class, count(gap) AS voyages, raw_gap, sum(gap * weight) / nullif(sum(weight), 0) AS adjusted_gap
FROM (
    SELECT travel_class, avg(a) - avg(b) AS gap, count(a) * count(b) / count(*) AS weight
    FROM ({_FARES}) WHERE voyage_id IS NOT NULL GROUP BY travel_class, voyage_id
) JOIN (
    SELECT travel_class, avg(a) - avg(b) AS raw_gap FROM ({_FARES}) WHERE voyage_id IS NOT NULL GROUP BY ALL
) USING (travel_class)
GROUP BY travel_class, raw_gap
"""


def fare_gap_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the fare gap."""
    return bootstrap.bootstrap_gap(
        read_table(spark, data_dir, "passengers"), SURVIVOR_FARES, "passenger_id"
    )


def fare_survival_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average fare and imputed median age by survival, class and port, with all subtotals."""
    by = ["survived", "travel_class", "port"]
    normalized_port = nullif(lower(trim("port")), lit(""))
    passengers_df = read_table(spark, data_dir, "passengers").withColumn(
        "port", normalized_port
    )
    cube_df = summaries.summary_cube(
        summaries.additive_summary(passengers_df, by, mean_of="fare", median_of="age"),
        by,
    )
    return cube_df.toDF(
        "rolled_up", *by, "passenger_count", "average_fare", "median_age"
    )


FARE_SURVIVAL_CUBE_SQL = f"""
SELECT grouping(survived, travel_class, port)::INT AS rolled_up, survived, travel_class, port,
    count(*) AS passenger_count, avg(fare) FILTER (isfinite(fare)) AS average_fare,
    median({FILLED_AGE}) AS median_age
FROM (SELECT * REPLACE (nullif(lower(trim(port, ' ')), '') AS port) FROM passengers)
GROUP BY CUBE (survived, travel_class, port) HAVING count(*) > 0
"""


def fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact fare quantiles, including the median, per survival outcome."""
    passengers_df = read_table(spark, data_dir, "passengers")
    quantiles_df = quantiles.exact_quantiles(
        passengers_df, finite_or_null(col("fare")), by=["survived"]
    )
    return quantiles_df.toDF("survived", "pct", "fare_count", "fare")


FARE_QUANTILES_SQL = """
SELECT survived, unnest([25, 50, 75, 90, 99]) AS pct, count(*) AS fare_count,
    unnest(quantile_cont(fare, [0.25, 0.5, 0.75, 0.9, 0.99])) AS fare
FROM passengers WHERE isfinite(fare) GROUP BY survived
"""


def approx_passenger_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age and fare quantiles per travel class in bounded memory."""
    measures = {
        "age": or_default(col("age"), DEFAULT_AGE),
        "fare": finite_or_null(col("fare")),
    }
    return quantiles.approx_quantiles(
        read_table(spark, data_dir, "passengers"), measures, by=["travel_class"]
    )
