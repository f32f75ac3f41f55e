"""Jobs that load, validate and analyse passenger data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from lexitally.functions.values import DEFAULT_AGE, or_default
from lexitally.operators.preview import preview_rows
from lexitally.operators.records.imputation import imputed_median
from lexitally.operators.records.manifests import OK, classify_lines, parse_passengers
from lexitally.operators.records.summaries import group_average
from lexitally.plans.scratch import materialize
from lexitally.sources.csv_files import (
    MANIFEST_HEADER,
    scan_named_columns,
    scan_typed_csv,
)
from lexitally.sources.filesystem import require_new_path
from lexitally.sources.paths import Paths
from lexitally.sources.tables import SCHEMAS, write_table
from lexitally.sources.text import FILE_ORDER_COLUMNS


@dataclass(frozen=True)
class PassengerAnalysis:
    """The imputed median age, passengers above it (``Name, Fare``) and average fares (``Survived, average``)."""

    median_age: float | None
    older: DataFrame
    average_fares: DataFrame

    def to_table(self) -> DataFrame:
        """Union the results as ``result, name, survived, value``, where ``result`` is median, older or average."""
        null_name = lit(None).cast("string")
        null_survived = lit(None).cast("int")
        single_row_df = self.older.sparkSession.range(0, 1, numPartitions=1)
        return (
            single_row_df.select(
                lit("median"),
                null_name,
                null_survived,
                lit(self.median_age).cast("double"),
            )
            .union(self.older.select(lit("older"), "Name", null_survived, "Fare"))
            .union(
                self.average_fares.select(
                    lit("average"), null_name, "Survived", "average"
                )
            )
            .toDF("result", "name", "survived", "value")
        )


def passenger_analysis_job(
    spark: SparkSession,
    inputs: Paths,
    default_age: float = DEFAULT_AGE,
    show: Callable[[str], None] = print,
) -> PassengerAnalysis:
    """Analyse passenger CSV files and show the results, with 20-row previews of the loaded and older passengers.

    All files must share a header that includes Name, Survived, Age and Fare, in any order. Extra columns are allowed.
    """
    data_types = [field.dataType for field in StructType.fromDDL(SCHEMAS["passengers"])]
    # Materialize so the CSV is parsed only once for the three results and their previews.
    passengers_df = materialize(
        scan_named_columns(
            spark, inputs, dict(zip(MANIFEST_HEADER, data_types, strict=True))
        )
    )
    median_age = imputed_median(passengers_df, "Age", default_age).first().median_value
    older_df = passengers_df.filter(
        or_default(col("Age"), default_age) > lit(median_age)
    )
    average_fares_df = group_average(passengers_df, ["Survived"], "Fare")

    show(f"Loaded passengers\n{_format_first_rows(passengers_df, FILE_ORDER_COLUMNS)}")
    show(f"Median age: {median_age}")
    show(
        f"Older than the median\n{_format_first_rows(older_df.select(*FILE_ORDER_COLUMNS, 'Name', 'Fare'), FILE_ORDER_COLUMNS)}"
    )
    show(
        f"Average fare by survival\n{_format_first_rows(average_fares_df, ['Survived'])}"
    )
    return PassengerAnalysis(
        median_age, older_df.select("Name", "Fare"), average_fares_df
    )


def load_passenger_csv_job(
    spark: SparkSession, inputs: Paths, output: str
) -> DataFrame:
    """Load manifest files into a typed Parquet table, keeping malformed records with nulls."""
    require_new_path(spark, output)
    return write_table(scan_typed_csv(spark, inputs, SCHEMAS["passengers"]), output)


def validate_passenger_csv_job(lines: DataFrame, output: str) -> DataFrame:
    """Write valid manifest lines to the typed table ``output/passengers`` and the rest to ``output/quarantine``.

    Returns the ``status`` of each ``manifest_id, line_no``.
    """
    require_new_path(lines.sparkSession, output)
    classified_df = materialize(classify_lines(lines))
    is_valid = col("status") == OK
    write_table(
        parse_passengers(classified_df.filter(is_valid)), f"{output}/passengers"
    )
    write_table(classified_df.filter(~is_valid), f"{output}/quarantine")
    return classified_df.drop("line")


def _format_first_rows(df: DataFrame, order_by: Sequence[str], n: int = 20) -> str:
    preview_df = preview_rows(df, order_by, n).drop(*FILE_ORDER_COLUMNS)
    rows = [preview_df.columns, *preview_df.take(n)]
    return "\n".join(
        "\t".join("" if value is None else str(value) for value in row) for row in rows
    )
