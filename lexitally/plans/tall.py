"""Tall-and-skinny matrices: one row per ``id``, with a few dozen columns ``x0``, ``x1`` and so on.

The rows stay distributed. Only ``width`` by ``width`` matrices are ever held on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

_REGULARIZATION = 1e-6


def axis_columns(width: int) -> list[str]:
    """Return the value column names of a tall matrix."""
    return [f"x{axis}" for axis in range(width)]


def gram(df: DataFrame, width: int) -> np.ndarray:
    """Compute the Gram matrix ``X.T @ X`` by aggregating per-partition partial sums."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            columns = np.array([column.to_numpy() for column in batch.columns])
            total += columns @ columns.T
        yield pa.record_batch({"cell": np.arange(total.size), "part": total.ravel()})

    partials_df = df.select(*axis_columns(width)).mapInArrow(
        compute_partial_sums, "cell bigint, part double"
    )
    cells = (
        partials_df.groupBy("cell")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    return (
        cells["total"].to_numpy().reshape(width, width)
        if len(cells)
        else np.zeros((width, width))
    )


def transform(df: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Right-multiply the tall matrix by a small local matrix."""
    return _map_columns(df, *matrix.shape, lambda columns: matrix.T @ columns)


def solve_non_negative(df: DataFrame, gram_matrix: np.ndarray) -> DataFrame:
    """For each row ``b``, find the ``x >= 0`` that minimizes ``x @ gram_matrix @ x - 2 * b @ x``.

    Solves non-negative least squares by block principal pivoting (Kim and Park, 2011): solve for the passive set
    (the variables assumed positive), then swap all infeasible variables, or only the last one if their count has
    stopped decreasing. The algorithm terminates with the exact solution.
    """
    width = len(gram_matrix)
    # Scale to a unit diagonal and regularize so the system stays solvable with unused or linearly dependent axes.
    scale = np.sqrt(np.where(np.diag(gram_matrix) > 0, np.diag(gram_matrix), 1))
    system = gram_matrix / np.outer(scale, scale) + _REGULARIZATION * np.eye(width)

    def solve_batch(targets: np.ndarray) -> np.ndarray:
        b = targets.T / scale
        solution, pending = np.zeros_like(b), np.arange(len(b))
        passive, min_infeasible = b @ np.linalg.inv(system) > 0, np.full(
            len(b), width + 1
        )
        while len(pending):
            masked = np.where(
                passive[:, :, None] & passive[:, None, :], system, np.eye(width)
            )
            x = solution[pending] = np.linalg.solve(masked, (b * passive)[:, :, None])[
                :, :, 0
            ]
            infeasible = np.where(
                passive, x, x @ system - b
            ) < -_REGULARIZATION * np.abs(b).max(axis=1, keepdims=True)
            count = infeasible.sum(axis=1)
            passive ^= infeasible & (
                (count < min_infeasible)[:, None]
                | (infeasible.cumsum(axis=1) == count[:, None])
            )
            min_infeasible = np.minimum(min_infeasible, count)
            pending, b, passive, min_infeasible = (
                array[count > 0] for array in (pending, b, passive, min_infeasible)
            )
        return (np.maximum(solution, 0) / scale).T

    return _map_columns(df, width, width, solve_batch)


def _map_columns(
    df: DataFrame, width: int, new_width: int, func: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``n`` rows, mapping a ``(width, n)`` array to ``(new_width, n)``."""
    names = axis_columns(new_width)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, *columns = batch.columns
            mapped = func(np.array([column.to_numpy() for column in columns]))
            yield pa.record_batch([ids, *mapped], names=["id", *names])

    schema = StructType(
        [df.schema["id"], *[StructField(name, DoubleType()) for name in names]]
    )
    return df.select("id", *axis_columns(width)).mapInArrow(map_batches, schema)
