"""Tests for the shuffle cost of fitting word vectors."""

import numpy as np

from lexitally.models.word_vectors import compute_dominant_subspace
from tests.brute_force import rows
from tests.traffic import traffic


def test_vectors_are_not_shuffled_per_iteration(spark):
    matrix_size = 20_000
    diagonal_df = spark.range(matrix_size).selectExpr(
        "id AS source", "id AS target", "if(id < 2, 100D, 1D) AS weight"
    )
    with traffic(spark) as metrics:
        basis_df = compute_dominant_subspace(
            diagonal_df, spark.range(matrix_size), 2, 0.01
        )
    leading_block = np.array(rows(basis_df))[:2, 1:]
    np.testing.assert_allclose(leading_block.T @ leading_block, np.eye(2), atol=1e-6)
    assert matrix_size <= metrics["shuffled_rows"] < 3 * matrix_size
