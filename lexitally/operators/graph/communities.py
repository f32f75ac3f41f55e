"""Community detection on the word co-occurrence graph, using a parallel variant of the Louvain method.

Label propagation would collapse the whole graph around a few hub words. Modularity avoids this because it
only rewards edge weight in excess of what the word frequencies predict.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, max_by, struct, when

from lexitally.functions.draws import hash_uniform
from lexitally.functions.tokens import SIGN_EXCLUDED_RULES, TokenRules
from lexitally.operators.graph.token_graph import TokenGraph
from lexitally.plans.joins import LookupSize, lookup_join, split_lookup_join
from lexitally.plans.scratch import (
    materialize,
    release,
    summarize,
    replace_materialized,
)
from lexitally.plans.sparse import SparseMatrix
from lexitally.session import bind_to_session

# Fraction of vertices allowed to move per iteration. If all moved at once, neighbours would keep swapping labels.
_MOVE_FRACTION = 0.7


def word_communities(
    lines: DataFrame, tolerance: float = 1e-3, rules: TokenRules = SIGN_EXCLUDED_RULES
) -> DataFrame:
    """Return each ``word`` with its ``cnt``, ``community`` and ``community_size`` (number of words).

    Each community is named after its most frequent word. Isolated words form singleton communities.
    """
    graph = TokenGraph(lines, rules)
    members = materialize(
        graph.words()
        .join(louvain(graph.word_edges(), tolerance), "id", "left")
        .select("word", "cnt", coalesce("label", "id").alias("label"))
    )
    most_frequent = F.min(struct(-col("cnt"), "word"))["word"]
    communities = members.groupBy("label").agg(
        most_frequent.alias("community"), F.count("*").alias("community_size")
    )
    return lookup_join(
        members, materialize(communities), ["label"], "community_size"
    ).drop("label")


def louvain(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Return the community ``label`` of each vertex ``id``.

    ``edges`` must be materialized and contain ``source, target, weight`` in both directions.

    At each level, vertices move to the neighbouring community with the highest modularity gain until the total
    potential gain is at most ``tolerance``. Each community is then contracted into a single vertex.
    The algorithm stops at the first level where no vertex moves.
    """
    level = _LouvainLevel(edges.select("source", "target", "weight"))
    memberships = []
    while level.size.entries and (coarsened := level.coarsen(tolerance)):
        level.free()
        membership, level = coarsened
        memberships.append((membership, level.size))

    labels = materialize(bind_to_session(level.singletons(), edges.sparkSession))
    level.free()
    for membership, size in reversed(memberships):
        children = membership.select("id", "strength", col("label").alias("parent"))
        parents = labels.toDF("parent", "parent_strength", "label")
        labeled = lookup_join(
            bind_to_session(children, edges.sparkSession),
            parents,
            ["parent"],
            "parent_strength",
            size=size,
        )
        labels = replace_materialized(labels, labeled.select("id", "strength", "label"))
        release(membership)
    return labels.drop("strength")


class _LabelEvaluation(NamedTuple):
    """A materialized ``id, strength, label, best_label`` assignment and its metrics.

    ``modularity`` excludes self-loops, which moves do not affect. ``promise`` is the total potential gain,
    assuming each vertex moves on its own. ``keenest`` is the id of the vertex with the largest gain.
    """

    state: DataFrame
    modularity: float
    promise: float
    keenest: int


class _LouvainLevel:
    """A graph whose vertices are the communities found so far. Self-loops hold the intra-community weight."""

    def __init__(self, edges: DataFrame) -> None:
        is_self_loop = col("source") == col("target")
        self._edges = edges
        self._links = edges.filter(~is_self_loop)
        self._vertices = materialize(
            edges.groupBy(col("source").alias("id")).agg(
                F.sum("weight").alias("strength"),
                F.sum(when(is_self_loop, col("weight")).otherwise(0)).alias("inside"),
                count_if(~is_self_loop).alias("degree"),
            )
        )
        self.size = LookupSize.of(self._vertices, "strength")

    def free(self) -> None:
        release(self._edges, self._vertices)

    def singletons(self) -> DataFrame:
        """Return ``id, strength, label`` with each vertex in its own community."""
        return self._vertices.select("id", "strength", col("id").alias("label"))

    def coarsen(self, tolerance: float) -> tuple[DataFrame, _LouvainLevel] | None:
        """Run the local moving phase. Return ``id, strength, label`` and the next level, or None if nothing moved."""
        row_lengths = self._vertices.select("id", col("degree") + 1)
        with SparseMatrix(
            self._ballots(), row_lengths, symmetric=True
        ).resident() as matrix:
            best = initial = self._rate(matrix, self.singletons())
            move_fraction, iterations = _MOVE_FRACTION, count()
            while best.promise > tolerance:
                should_move = (hash_uniform(next(iterations), "id") < move_fraction) | (
                    col("id") == best.keenest
                )
                label = (
                    when(should_move, col("best_label"))
                    .otherwise(col("label"))
                    .alias("label")
                )
                candidate = self._rate(
                    matrix, best.state.select("id", "strength", label)
                )
                # Simultaneous moves can cancel out. If so, retry with fewer: a single move is guaranteed to improve.
                if candidate.modularity > best.modularity + 1e-15:
                    best, candidate = candidate, best
                else:
                    move_fraction /= 2
                release(candidate.state)
            if best is initial:
                release(initial.state)
                return None
            edges = materialize(
                self._edges_between_labels(
                    matrix, best.state.select("id", "strength", "label")
                )
            )
        return best.state, _LouvainLevel(edges)

    def _ballots(self) -> DataFrame:
        """Return the non-loop edges with ``target_strength``, plus a zero-weight self-loop for each vertex.

        Messages sent along these edges carry everything a vertex needs to choose a label, avoiding another join.
        """
        strengths = self._vertices.select("id", "strength").toDF(
            "target", "target_strength"
        )
        neighbor_edges = split_lookup_join(
            self._links, strengths, ["target"], "target_strength", size=self.size
        )
        return neighbor_edges.union(
            self._vertices.select("id", "id", lit(0), "strength")
        )

    def _votes(self, matrix: SparseMatrix, state: DataFrame) -> DataFrame:
        """Sum the edge weight (``attachment``) from each vertex to each adjacent label, with the label's ``volume``."""
        volumes = state.groupBy("label").agg(F.sum("strength").alias("volume"))
        senders = split_lookup_join(
            state.drop("strength"), volumes, ["label"], "volume", size=self.size
        )
        terms = {
            "attachment": col("weight"),
            "own": (col("source") == col("target")).cast("int"),
        }
        messages = matrix.gather(senders, terms, ["label", "volume", "target_strength"])
        return messages.withColumnRenamed("target_strength", "strength").withColumn(
            "own", col("own") > 0
        )

    def _rate(self, matrix: SparseMatrix, state: DataFrame) -> _LabelEvaluation:
        """Evaluate the current assignment and find the label with the highest modularity gain for each vertex."""
        is_current = col("own")
        strength = col("strength")
        total_weight = self.size.weight
        volume_excluding_self = col("volume") - when(is_current, strength).otherwise(0)
        score = col("attachment") - strength / total_weight * volume_excluding_self
        # Break ties deterministically, preferring the current label.
        tie_breaker = (
            when(is_current, 2).otherwise(hash_uniform("label")) * strength * 1e-9
        )
        scored = materialize(
            self._votes(matrix, state)
            .groupBy("id", "strength")
            .agg(
                max_by("label", is_current).alias("label"),
                max_by("label", score + tie_breaker).alias("best_label"),
                max_by(score, is_current).alias("fit"),
                max_by(score, score + tie_breaker).alias("best_fit"),
            )
        )
        gain = col("best_fit") - col("fit")
        metrics = summarize(
            scored,
            modularity=F.sum(col("fit") - strength / total_weight * strength)
            / total_weight,
            promise=2 * F.sum(gain) / total_weight,
            keenest=max_by("id", struct(gain, "id")),
        )
        return _LabelEvaluation(scored, **metrics)

    def _edges_between_labels(
        self, matrix: SparseMatrix, state: DataFrame
    ) -> DataFrame:
        incoming = matrix.gather(state, {"weight": col("weight")}, ["label"]).toDF(
            "id", "source", "weight"
        )
        targets = state.withColumnRenamed("label", "target")
        label_edges = split_lookup_join(
            incoming, targets, ["id"], "strength", size=self.size
        )
        self_loops = self._vertices.join(state, "id").select("label", "label", "inside")
        edges = (
            label_edges.select("source", "target", "weight")
            .union(self_loops)
            .filter(col("weight") > 0)
        )
        return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
