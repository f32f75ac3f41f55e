"""Missing-value profiling, age imputation and median age queries on the passenger table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import preview
from lexitally.operators.records import imputation, profile
from lexitally.queries.sql import FILLED_AGE
from lexitally.sources.tables import read_table


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 passengers by ID."""
    return preview.preview_rows(
        read_table(spark, data_dir, "passengers"), ["passenger_id"]
    )


PREVIEW_ROWS_SQL = "SELECT * FROM passengers ORDER BY passenger_id LIMIT 20"


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values in each column to help decide what to impute."""
    return profile.missing_value_profile(read_table(spark, data_dir, "passengers"))


_INVALID_VALUE_PREDICATES = {
    **dict.fromkeys(
        ["passenger_id", "voyage_id", "survived", "travel_class", "relatives"], "false"
    ),
    **{column: f"trim({column}, ' ') = ''" for column in ("name", "sex", "port")},
    **{column: f"isnan({column})" for column in ("age", "fare")},
}

MISSING_VALUE_PROFILE_SQL = "UNION ALL".join(f"""
SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
    count(*) FILTER ({is_invalid}) AS void_count, count(DISTINCT {column}) FILTER (NOT ({is_invalid})) AS distinct_count
FROM passengers
""" for column, is_invalid in _INVALID_VALUE_PREDICATES.items())


def filled_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full passenger table with missing ages set to the default age."""
    return imputation.fill_missing(read_table(spark, data_dir, "passengers"), "age")


FILLED_PASSENGERS_SQL = f"SELECT * REPLACE ({FILLED_AGE} AS age) FROM passengers"


def fill_missing_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages, flag the imputed rows and select the analysis columns."""
    imputed_df = imputation.fill_missing(
        read_table(spark, data_dir, "passengers"), "age", flag="imputed"
    )
    return imputed_df.select(
        "passenger_id", "name", "survived", "age", "fare", "imputed"
    )


FILL_MISSING_AGES_SQL = f"""
SELECT passenger_id, name, survived, {FILLED_AGE} AS age, fare, age IS NULL OR isnan(age) AS imputed
FROM passengers
"""


def imputed_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median age, imputing missing ages with the default."""
    return imputation.imputed_median(read_table(spark, data_dir, "passengers"), "age")


IMPUTED_MEDIAN_SQL = f"SELECT median({FILLED_AGE}) AS median_value FROM passengers"


def imputed_median_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imputed median age per travel class using the pandas UDAF."""
    return imputation.imputed_median_udaf(
        read_table(spark, data_dir, "passengers"), "age", by=["travel_class"]
    )


IMPUTED_MEDIAN_BY_CLASS_SQL = f"SELECT travel_class, median({FILLED_AGE}) AS median_value FROM passengers GROUP BY ALL"


def imputed_median_by_voyage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median age per voyage, both with imputation and over non-missing ages only."""
    passengers_df = read_table(spark, data_dir, "passengers")
    medians_df = imputation.imputed_and_known_median(
        passengers_df, "age", by=["voyage_id"]
    )
    return medians_df.toDF(
        "voyage_id", "passenger_count", "missing_ages", "median_age", "known_median_age"
    )


IMPUTED_MEDIAN_BY_VOYAGE_SQL = f"""
SELECT voyage_id, count(*) AS passenger_count, count(*) FILTER (age IS NULL OR isnan(age)) AS missing_ages,
    median({FILLED_AGE}) AS median_age, median(age) FILTER (NOT isnan(age)) AS known_median_age
FROM passengers GROUP BY ALL
"""


def above_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and fare of passengers older than the imputed median age."""
    return imputation.above_median(
        read_table(spark, data_dir, "passengers"), "age"
    ).select("name", "fare")


ABOVE_MEDIAN_SQL = (
    f"SELECT name, fare FROM passengers WHERE {FILLED_AGE} > ({IMPUTED_MEDIAN_SQL})"
)


def above_voyage_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passengers older than the imputed median age of their voyage."""
    above_median_df = imputation.above_median(
        read_table(spark, data_dir, "passengers"), "age", by=["voyage_id"]
    )
    above_median_df = above_median_df.withColumnRenamed("median_value", "median_age")
    return above_median_df.select(
        "passenger_id", "voyage_id", "name", "fare", "median_age"
    )


ABOVE_VOYAGE_MEDIAN_SQL = f"""
SELECT passenger_id, voyage_id, name, fare, median({FILLED_AGE}) OVER (PARTITION BY voyage_id) AS median_age
FROM passengers QUALIFY {FILLED_AGE} > median_age
"""


def group_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the voyage-and-class median, falling back to the class median, then the default."""
    levels = {"voyage_class": ["voyage_id", "travel_class"], "class": ["travel_class"]}
    imputed_df = imputation.fill_from_group_medians(
        read_table(spark, data_dir, "passengers"), "age", levels
    )
    return imputed_df.select("passenger_id", "age", "basis")


GROUP_MEDIAN_IMPUTATION_SQL = """
WITH known AS (SELECT * FROM passengers WHERE NOT isnan(age))
SELECT passenger_id, coalesce(near, wide, 23) AS age,
    CASE WHEN near IS NOT NULL THEN 'voyage_class' WHEN wide IS NOT NULL THEN 'class' ELSE 'default' END AS basis
FROM passengers
LEFT JOIN (SELECT voyage_id, travel_class, median(age) AS near FROM known GROUP BY ALL)
    USING (voyage_id, travel_class)
LEFT JOIN (SELECT travel_class, median(age) AS wide FROM known GROUP BY ALL) USING (travel_class)
WHERE passengers.age IS NULL OR isnan(passengers.age)
"""
