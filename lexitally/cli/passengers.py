"""Subcommands for passenger data."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from lexitally.cli.command import (
    DATA_DIR,
    INPUTS,
    OUTPUT,
    Argument,
    Command,
    make_path_command,
)
from lexitally.functions.values import DEFAULT_AGE
from lexitally.jobs import passengers
from lexitally.models.linear import LinearModel
from lexitally.models.passengers import fit_survival, score_survival
from lexitally.sources.filesystem import require_new_path
from lexitally.sources.tables import read_table

_DEFAULT_AGE = Argument(
    "--default-age", "age assumed where it is missing", type=float, default=DEFAULT_AGE
)
_MODEL = Argument("model", "folder that fit-survival wrote")


def _analyse_passengers(spark: SparkSession, options: Namespace) -> None:
    """Show the imputed median age, the older passengers and the average fare by survival of CSV files."""
    passengers.passenger_analysis_job(spark, options.inputs, options.default_age)


def _validate_passengers(spark: SparkSession, options: Namespace) -> None:
    """Split the manifest_lines table into typed passenger records and quarantined rows."""
    passengers.validate_passenger_csv_job(
        read_table(spark, options.data_dir, "manifest_lines"), options.output
    )


def _fit_survival(spark: SparkSession, options: Namespace) -> None:
    """Fit the survival model on the passengers table, then save and print its weights."""
    require_new_path(spark, options.output)
    model = fit_survival(read_table(spark, options.data_dir, "passengers"))
    if model is None:
        raise ValueError("the passengers must include both survivors and others")
    model.save(spark, options.output)
    for name, weight in model.weights.items():
        print(f"{name}={weight}")


def _score_survival(spark: SparkSession, options: Namespace) -> None:
    """Write each passenger's survival probability as predicted by a saved model."""
    model = LinearModel.load(spark, options.model)
    score_survival(
        read_table(spark, options.data_dir, "passengers"), model
    ).write.parquet(options.output)


COMMANDS = {
    "passengers": Command(_analyse_passengers, INPUTS, _DEFAULT_AGE),
    "load-passengers": make_path_command(passengers.load_passenger_csv_job),
    "validate-passengers": Command(_validate_passengers, DATA_DIR, OUTPUT),
    "fit-survival": Command(_fit_survival, DATA_DIR, OUTPUT),
    "score-survival": Command(_score_survival, _MODEL, DATA_DIR, OUTPUT),
}
