"""Linear and logistic regression with L2 regularization on all weights except the intercept.

Both are fitted with Newton's method. Each iteration is one aggregation over the training data that returns the
gradient and Hessian, a few dozen values. Least squares needs one iteration and logistic regression only a few,
whereas a quasi-Newton solver would need many more passes over the data to reach the same precision.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, lit, log1p

from lexitally.plans.scratch import cached
from lexitally.sources.filesystem import escape_glob

INTERCEPT = "intercept"

# Maps (margin, label) to the loss and its first and second derivatives with respect to the margin.
Loss = Callable[[Column, Column], tuple[Column, Column, Column]]


@dataclass(frozen=True)
class LinearModel:
    """A linear model with weights keyed by feature name, plus an ``intercept`` entry."""

    weights: Mapping[str, float]

    def margin(self, features: Mapping[str, Column]) -> Column:
        """Return the weighted sum of the features plus the intercept."""
        terms = [
            features[name] * weight
            for name, weight in self.weights.items()
            if name != INTERCEPT
        ]
        return sum(terms, lit(float(self.weights[INTERCEPT])))

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the probability of the positive class (label 1) under a logistic model."""
        return _sigmoid(self.margin(features))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as a single-row Parquet table."""
        weights = [
            lit(float(weight)).alias(name) for name, weight in self.weights.items()
        ]
        spark.range(0, 1, numPartitions=1).select(*weights).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        return cls(spark.read.parquet(escape_glob(path)).first().asDict())


def fit_least_squares(
    training: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    penalty: float = 1.0,
) -> LinearModel | None:
    """Fit ridge regression, minimizing ``squared error + penalty * ||weights||^2``. Return None for empty input."""
    if training.isEmpty():
        return None
    objective = _Objective(
        _examples(training, features, label), _half_squared_error, penalty
    )
    return objective.model(objective.at(np.zeros(len(features) + 1)).newton_step)


def fit_logistic(
    training: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    penalty: float = 1.0,
    max_passes: int = 100,
) -> LinearModel | None:
    """Fit logistic regression, minimizing ``log loss + penalty / 2 * ||weights||^2``.

    Labels must be 0 or 1. Returns None unless both classes are present, since the intercept would diverge.
    """
    with cached(_examples(training, features, label)) as examples:
        if examples.select("label").distinct().count() < 2:
            return None
        objective = _Objective(examples, _log_loss, penalty)
        weights, step_size = np.zeros(len(features) + 1), 1.0
        state = objective.at(weights)
        for _ in range(max_passes):
            if state.promised_gain <= 1e-12 * state.value:
                return objective.model(weights + state.newton_step)
            trial_weights = weights + step_size * state.newton_step
            trial_state = objective.at(trial_weights)
            if trial_state.value <= state.value * (1 + 1e-10):
                weights, state, step_size = trial_weights, trial_state, 1.0
            else:
                step_size /= 2
    raise RuntimeError(f"logistic regression did not converge in {max_passes} passes")


@dataclass(frozen=True)
class _NewtonState:
    """The objective value, Newton step and predicted decrease in the objective at a given weight vector."""

    value: float
    newton_step: np.ndarray
    promised_gain: float


class _Objective:
    """The total training loss plus the L2 penalty, as a function of the weights."""

    def __init__(self, examples: DataFrame, loss: Loss, penalty: float) -> None:
        self._examples = examples
        self._loss = loss
        self._features = {
            name: col(name) for name in examples.columns if name != "label"
        }
        inputs = [lit(1.0), *self._features.values()]
        self._penalties = np.array([0.0] + [penalty] * len(self._features))
        self._upper = np.triu_indices(len(inputs))
        self._sums = [
            F.sum("loss"),
            array(*[F.sum(col("slope") * x) for x in inputs]),
            array(
                *[
                    F.sum(col("bend") * inputs[i] * inputs[j])
                    for i, j in zip(*self._upper, strict=True)
                ]
            ),
        ]

    def model(self, weights: np.ndarray) -> LinearModel:
        return LinearModel(
            dict(zip([INTERCEPT, *self._features], weights.tolist(), strict=True))
        )

    def at(self, weights: np.ndarray) -> _NewtonState:
        loss, first_derivative, second_derivative = self._loss(
            col("margin"), col("label")
        )
        total_loss, gradient, hessian_upper = (
            self._examples.withColumn(
                "margin", self.model(weights).margin(self._features)
            )
            .withColumns(
                {"loss": loss, "slope": first_derivative, "bend": second_derivative}
            )
            .agg(*self._sums)
            .first()
        )
        hessian = np.zeros((len(weights), len(weights)))
        hessian[self._upper] = hessian.T[self._upper] = hessian_upper
        gradient = np.array(gradient) + self._penalties * weights
        step = -np.linalg.solve(hessian + np.diag(self._penalties), gradient)
        return _NewtonState(
            total_loss + self._penalties @ weights**2 / 2, step, -gradient @ step / 2
        )


def _examples(
    training: DataFrame, features: Mapping[str, Column], label: Column
) -> DataFrame:
    columns = {**features, "label": label}
    return training.select(
        *[column.cast("double").alias(name) for name, column in columns.items()]
    )


def _half_squared_error(margin: Column, label: Column) -> tuple[Column, Column, Column]:
    error = margin - label
    return error * error / 2, error, lit(1.0)


def _log_loss(margin: Column, label: Column) -> tuple[Column, Column, Column]:
    softplus = greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin)))
    return (
        softplus - label * margin,
        _sigmoid(margin) - label,
        _sigmoid(margin) * _sigmoid(-margin),
    )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))
