"""Dense word vectors: the top singular vectors of the positive pointwise mutual information (PPMI) matrix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, ln

from lexitally.functions.draws import hash_uniform
from lexitally.functions.tokens import SIGN_EXCLUDED_RULES, TokenRules
from lexitally.operators.graph.token_graph import TokenGraph, with_endpoint_totals
from lexitally.plans.scratch import materialize, release, replace_materialized
from lexitally.plans.sparse import SparseMatrix
from lexitally.plans.tall import axis_columns, gram, transform

# Extra dimensions included in the iteration to speed up convergence of the last requested ones.
_OVERSAMPLING_DIMENSIONS = 8

# Gram matrix eigenvalues at or below this fraction of the largest are treated as zero.
_RANK_CUTOFF = 1e-12


def fit_word_vectors(
    lines: DataFrame,
    dimensions: int = 16,
    min_count: int = 10,
    tolerance: float = 0.01,
    rules: TokenRules = SIGN_EXCLUDED_RULES,
) -> DataFrame:
    """Fit a ``vector`` for each ``word`` that occurs at least ``min_count`` times.

    Stacked as rows, the vectors have orthonormal columns, so ``dimensions`` is capped at the vocabulary size.
    """
    graph = TokenGraph(lines, rules)
    vocabulary = materialize(graph.words(min_count))
    edges = with_endpoint_totals(graph.edges(), vocabulary.select("id", "cnt")).select(
        "source", "target", "weight"
    )
    basis = compute_dominant_subspace(
        _positive_pmi(materialize(edges)),
        vocabulary.select("id"),
        dimensions,
        tolerance,
    )
    vector = array(*basis.columns[1:]).cast("array<double>")
    return vocabulary.join(basis, "id").select("word", vector.alias("vector"))


def compute_dominant_subspace(
    entries: DataFrame, ids: DataFrame, dimensions: int, tolerance: float
) -> DataFrame:
    """Compute an orthonormal basis for the dominant subspace of a symmetric sparse matrix.

    Uses randomised subspace iteration. Each iteration multiplies a block of vectors by the matrix twice.
    Stops when the relative increase in the sum of the top squared singular values is within ``tolerance``.
    """
    num_rows = ids.count()
    dimensions, width = min(dimensions, num_rows), min(
        dimensions + _OVERSAMPLING_DIMENSIONS, num_rows
    )
    if not dimensions:
        return ids
    block = product = _with_random_axes(ids, 0, width)
    energies: list[float] = []
    with SparseMatrix(entries, width=width, symmetric=True).resident() as matrix:
        # The random initial block is not orthonormal, so the convergence check ignores the first iteration.
        while width and (
            len(energies) < 3 or energies[-1] - energies[-2] > tolerance * energies[-1]
        ):
            intermediate = materialize(matrix.times(block, axis_columns(width)))
            product = replace_materialized(
                product, matrix.times(intermediate, axis_columns(width))
            )
            release(intermediate)
            eigenvalues, eigenvectors = np.linalg.eigh(gram(product, width))
            nonzero_indices = np.flatnonzero(
                eigenvalues > _RANK_CUTOFF * eigenvalues[-1]
            )[::-1]
            norms, width = np.sqrt(eigenvalues[nonzero_indices]), len(nonzero_indices)
            block = transform(product, eigenvectors[:, nonzero_indices] / norms)
            energies.append(norms[:dimensions].sum())
    return _complete_basis(
        ids.join(block, "id", "left").fillna(0.0), min(width, dimensions), dimensions
    )


def _positive_pmi(edges: DataFrame) -> DataFrame:
    """Weight the edges by pointwise mutual information and keep those with a positive weight."""
    totals = materialize(
        edges.groupBy("source").agg(F.sum("weight").cast("double").alias("total"))
    )
    observed = col("weight") * totals.agg(F.sum("total")).scalar()
    pmi = ln(observed / (col("source_total") * col("target_total")))
    scored = with_endpoint_totals(edges, totals).select(
        "source", "target", pmi.alias("weight")
    )
    return materialize(scored.filter(col("weight") > 0))


def _complete_basis(block: DataFrame, rank: int, dimensions: int) -> DataFrame:
    """Keep the first ``rank`` basis vectors, padding to ``dimensions`` with random orthonormal ones if needed."""
    basis = block.select("id", *axis_columns(rank))
    if rank == dimensions:
        return basis
    padded = materialize(_with_random_axes(basis, rank, dimensions))
    return transform(
        padded, np.linalg.inv(np.linalg.cholesky(gram(padded, dimensions)).T)
    )


def _with_random_axes(block: DataFrame, start: int, width: int) -> DataFrame:
    axis_cols = axis_columns(width)
    return block.withColumns(
        {
            axis_cols[axis]: hash_uniform(axis, "id") - 0.5
            for axis in range(start, width)
        }
    )
