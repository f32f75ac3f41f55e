"""The k-core of the word graph."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, pmod, xxhash64

from lexitally.functions.tokens import SIGN_EXCLUDED_RULES, TokenRules
from lexitally.operators.graph.token_graph import TokenGraph, with_endpoint_totals
from lexitally.plans.joins import LookupSize, lookup_join
from lexitally.plans.scratch import materialize, release, replace_materialized

# Vertices with a degree below this multiple of k are low-degree: cascading removals are likely to reach them.
_LOW_DEGREE_FACTOR = 4


def cooccurrence_core(
    lines: DataFrame, k: int = 5, rules: TokenRules = SIGN_EXCLUDED_RULES
) -> DataFrame:
    """Return ``word, core_degree, degree`` for the largest subgraph in which every word has degree at least ``k``."""
    graph = TokenGraph(lines, rules)
    core = k_core(graph.word_edges().select("source", "target"), k)
    return core.join(graph.words(), "id").select("word", "core_degree", "degree")


def k_core(edges: DataFrame, k: int, edges_per_task: int = 2_000_000) -> DataFrame:
    """Return ``id, core_degree, degree`` for each vertex in the k-core.

    ``edges`` must be materialized and contain ``source, target`` in both directions.

    Each round peels the low-degree vertices to convergence, since their adjacency lists are a small part of the
    graph. Only then are the edges of removed vertices dropped and all degrees recomputed. Rounds repeat until
    no degree is below ``k``.
    """
    degrees = initial_degrees = materialize(_degrees(edges))
    remaining_edges = edges.select("source", "target")
    while not degrees.where(col("degree") < k).isEmpty():
        is_low_degree = col("degree") < _LOW_DEGREE_FACTOR * k
        remaining_low_degree = _peel(
            remaining_edges, degrees.where(is_low_degree), k, edges_per_task
        )
        remaining_vertices = degrees.where(~is_low_degree).union(
            remaining_low_degree.select("id", "degree")
        )
        remaining_edges = replace_materialized(
            remaining_edges,
            with_endpoint_totals(remaining_edges, remaining_vertices).select(
                "source", "target"
            ),
        )
        release(
            remaining_low_degree, *([] if degrees is initial_degrees else [degrees])
        )
        degrees = materialize(_degrees(remaining_edges))
    return degrees.withColumnRenamed("degree", "core_degree").join(
        initial_degrees, "id"
    )


def _degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("source").alias("id")).agg(count("*").alias("degree"))


def _peel(
    edges: DataFrame, low_degree_vertices: DataFrame, k: int, edges_per_task: int
) -> DataFrame:
    """Return the low-degree vertices that keep at least ``k`` neighbours, assuming all other vertices remain."""

    def peel_partition(partition: pa.Table) -> pa.Table:
        return _peel_locally(partition, k)

    size = LookupSize.of(low_degree_vertices, "degree")
    partition_id = pmod(xxhash64("id"), lit(math.ceil(size.weight / edges_per_task)))
    out_edges = lookup_join(
        edges.withColumnRenamed("source", "id"),
        low_degree_vertices,
        ["id"],
        "degree",
        size=size,
    )
    remaining = out_edges.groupBy("id", "degree").agg(
        collect_list("target").alias("neighbors")
    )
    while True:
        partials = remaining.groupBy(partition_id).applyInArrow(
            peel_partition, remaining.schema.toNullable()
        )
        updated = partials.groupBy("id").agg(
            F.sum("degree").alias("degree"), F.max("neighbors").alias("neighbors")
        )
        remaining = replace_materialized(
            remaining, updated.where(col("neighbors").isNotNull())
        )
        if remaining.where(col("degree") < k).isEmpty():
            return remaining


def _peel_locally(partition: pa.Table, k: int) -> pa.Table:
    """Iteratively remove vertices with a degree below ``k`` from one partition.

    Return the remaining vertices, plus negative degree deltas (with null ``neighbors``) for affected vertices
    outside the partition.
    """
    ids = pd.Index(partition["id"].to_numpy())
    degrees = partition["degree"].to_numpy().copy()
    neighbors = (
        partition["neighbors"].combine_chunks().cast(pa.list_(partition["id"].type))
    )
    is_active = np.ones(len(partition), bool)
    external_neighbors = [ids.to_numpy()[:0]]
    to_remove = np.flatnonzero(degrees < k)
    while len(to_remove):
        is_active[to_remove] = False
        affected_ids = neighbors.take(to_remove).flatten().to_numpy()
        local_idx = ids.get_indexer(affected_ids)
        external_neighbors.append(affected_ids[local_idx < 0])
        local_idx, decrements = np.unique(local_idx[local_idx >= 0], return_counts=True)
        degrees[local_idx] -= decrements
        to_remove = local_idx[is_active[local_idx] & (degrees[local_idx] < k)]
    external_ids, decrements = np.unique(
        np.concatenate(external_neighbors), return_counts=True
    )
    remaining = pa.table(
        {"id": partition["id"], "degree": degrees, "neighbors": neighbors}
    ).filter(is_active)
    deltas = pa.table(
        {
            "id": external_ids,
            "degree": -decrements,
            "neighbors": pa.nulls(len(external_ids), neighbors.type),
        }
    )
    return pa.concat_tables([remaining, deltas])
