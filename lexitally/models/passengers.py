"""Survival prediction and age imputation models for passenger records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, log1p, lower, trim, when

from lexitally.functions.values import DEFAULT_AGE, finite_or_null, is_missing
from lexitally.models.linear import (
    INTERCEPT,
    LinearModel,
    fit_least_squares,
    fit_logistic,
)

# Ages outside this range are sentinel values such as -1 and 999.
VALID_AGE_RANGE = (0, 120)


def fit_survival(passengers: DataFrame) -> LinearModel | None:
    """Fit a logistic regression model for ``survived``. Return None unless both classes are present."""
    return fit_logistic(
        passengers.filter(col("survived").isin(0, 1)),
        survival_features(),
        col("survived"),
    )


def score_survival(passengers: DataFrame, model: LinearModel) -> DataFrame:
    """Return the survival ``probability`` for each ``passenger_id``."""
    return passengers.select(
        "passenger_id", model.probability(survival_features()).alias("probability")
    )


def predict_missing_ages(passengers: DataFrame) -> DataFrame:
    """Return ``predicted_age`` for passengers with a missing age, or the default if no passenger has a valid age."""
    age = col("age")
    model = fit_least_squares(
        passengers.filter(age.between(*VALID_AGE_RANGE)), age_features(), age
    )
    predicted_age = (model or LinearModel({INTERCEPT: DEFAULT_AGE})).margin(
        age_features()
    )
    return passengers.filter(is_missing(age)).select(
        "passenger_id", predicted_age.alias("predicted_age")
    )


def age_features() -> dict[str, Column]:
    """Return the feature columns for the age model, filling missing or invalid values with 0."""
    fare = finite_or_null(col("fare"))
    features = {
        "female": lower(trim("sex")) == "female",
        "first_class": col("travel_class") == 1,
        "second_class": col("travel_class") == 2,
        "relatives": col("relatives"),
        "log_fare": when(fare >= 0, log1p(fare)),
    }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }


def survival_features() -> dict[str, Column]:
    """Return the feature columns for the survival model: the age model's features plus age in decades."""
    age = when(col("age").between(*VALID_AGE_RANGE), col("age")).otherwise(DEFAULT_AGE)
    return {**age_features(), "decades": age / 10}
