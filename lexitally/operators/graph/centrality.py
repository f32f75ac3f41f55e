"""PageRank on the weighted neighbor graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, get, lit, try_divide, when

from lexitally.functions.tokens import SIGN_EXCLUDED_RULES, TokenRules
from lexitally.operators.graph.token_graph import TokenGraph
from lexitally.plans.scratch import materialize, summarize, replace_materialized
from lexitally.plans.sparse import SparseMatrix

# Number of iterations between convergence checks.
_STEPS_PER_CYCLE = 9


def token_centrality(
    lines: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    max_cycles: int = 100,
    rules: TokenRules = SIGN_EXCLUDED_RULES,
) -> DataFrame:
    """Compute the PageRank ``score`` per ``token`` to a relative ``tolerance``. Scores are positive and sum to 1.

    With probability ``damping``, the random walk follows an edge weighted by co-occurrence count. Otherwise,
    or from a dangling vertex, it teleports to a random token. Teleportation is uniform, so the scores are the
    normalized solution of ``x = 1 + damping * inflow(x)``.

    The graph is undirected, so the transition matrix has real eigenvalues. This allows Chebyshev step sizes,
    which need a third as many passes over the edges as plain power iteration.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be from 0 to below 1, not {damping}")
    graph = TokenGraph(lines, rules)
    # Add a null-weight self-loop to each vertex to carry its state through the aggregation.
    entries = graph.edges().union(graph.tokens.select("id", "id", lit(None)))
    totals = entries.groupBy("source").agg(F.sum("weight"), count("*"))
    vertices = materialize(totals.toDF("id", "strength", "length"))

    step_sizes = [
        1 / (1 + damping * math.cos(math.pi * (step + 0.5) / _STEPS_PER_CYCLE))
        for step in range(_STEPS_PER_CYCLE)
    ]
    contraction_factor = abs(
        math.prod(1 - step_size * (1 - damping) for step_size in step_sizes)
    )
    state = _initial_scores(vertices, damping)
    with SparseMatrix(
        entries, vertices.select("id", "length"), symmetric=True
    ).resident() as matrix:
        for _ in range(max_cycles):
            state = _run_cycle(matrix, state, step_sizes, damping)
            stats = summarize(
                state,
                total=F.sum("x"),
                change=F.max(F.abs(try_divide("before", "x") - 1)),
            )
            if (stats["change"] or 0) * contraction_factor / (
                1 - contraction_factor
            ) <= tolerance:
                return graph.tokens.join(state, "id").select(
                    "token", (col("x") / stats["total"]).alias("score")
                )
    raise RuntimeError(f"centrality did not converge in {max_cycles} cycles")


def _initial_scores(vertices: DataFrame, damping: float) -> DataFrame:
    """Initialize scores from vertex strength, which is roughly proportional to inflow on an undirected graph."""
    inflow = col("strength") / vertices.agg(avg("strength")).scalar() / (1 - damping)
    return vertices.select(
        "id", "strength", (1 + damping * coalesce(inflow, lit(0.0))).alias("x")
    )


def _run_cycle(
    matrix: SparseMatrix, state: DataFrame, step_sizes: list[float], damping: float
) -> DataFrame:
    """Apply ``x += step_size * (1 + damping * inflow(x) - x)`` per step, saving the initial ``x`` as ``before``.

    Each step is a single sum over a vertex's incoming entries. The step counter is stored in a column so that
    all steps reuse the same generated code. Each new state is materialized and the previous one is released.
    """
    x = col("x")
    is_state_entry = col("weight").isNull()
    step_size = get(lit(step_sizes), col("step").cast("int"))
    contributions = {
        "sent": step_size * damping * x / col("strength"),
        "kept": step_size + (1 - step_size) * x,
    }
    state_columns = {
        "strength": col("strength"),
        "before": col("before"),
        "step": col("step") + 1,
    }
    messages = {
        name: when(is_state_entry, value) for name, value in state_columns.items()
    }
    messages["x"] = coalesce(col("weight") * col("sent"), "kept")
    vertices = state.withColumns({"before": x, "step": lit(0)})
    for _ in step_sizes:
        vertices = state = replace_materialized(
            state, matrix.gather(vertices.withColumns(contributions), messages)
        )
    return state
