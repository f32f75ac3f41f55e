"""Connected components, and clusters of words connected by strong collocations."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, struct

from lexitally.functions.draws import hash_uniform
from lexitally.functions.tokens import SIGN_EXCLUDED_RULES, TokenRules
from lexitally.operators.graph.token_graph import TokenGraph, with_endpoint_totals
from lexitally.plans.joins import LookupSize, lookup_join
from lexitally.plans.scratch import materialize, replace_materialized


def collocation_clusters(
    lines: DataFrame,
    min_count: int = 3,
    max_count_ratio: int = 10,
    rules: TokenRules = SIGN_EXCLUDED_RULES,
) -> DataFrame:
    """Return each linked ``word`` with its ``cluster_word`` (first member in sort order) and ``cluster_size``.

    Two words are linked if they are adjacent at least ``min_count`` times and neither word's count exceeds
    ``max_count_ratio`` times the pair count.
    """
    graph = TokenGraph(lines, rules)
    # An occurrence has at most two neighbours, so a word with a count below min_count / 2 cannot be linked.
    words = graph.words((min_count + 1) // 2)
    edges = with_endpoint_totals(graph.word_edges(min_count), words.select("id", "cnt"))
    strong_edges = edges.filter(
        col("weight") * max_count_ratio >= greatest("source_total", "target_total")
    )
    members = materialize(
        connected_components(strong_edges.select("source", "target")).join(words, "id")
    )
    clusters = members.groupBy("component").agg(
        F.min("word").alias("cluster_word"), count("*").alias("cluster_size")
    )
    labeled = lookup_join(members, materialize(clusters), ["component"], "cluster_size")
    return labeled.select("word", "cluster_word", "cluster_size")


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return the ``component`` of each vertex ``id``, given ``source, target`` edges in both directions.

    Uses randomised contraction. At each level, every vertex is replaced by its representative: the vertex with
    the lowest hash reachable from it within any single partition. This covers all its neighbours, so the graph
    shrinks by a constant factor on average, and even a long chain takes a logarithmic number of levels.
    """
    edges = materialize(edges)
    levels = []
    while (num_edges := edges.count()) or not levels:
        representatives = materialize(
            _select_representatives(
                edges.coalesce(math.ceil((num_edges or 1) / edges_per_task)),
                seed=len(levels),
            )
        )
        levels.append(representatives)
        edges = replace_materialized(edges, _contract_edges(edges, representatives))

    components = levels.pop().select("id", col("leader").alias("component"))
    for representatives in reversed(levels):
        components = representatives.join(
            components.toDF("leader", "component"), "leader", "left"
        ).select("id", coalesce("component", "leader").alias("component"))
    return components


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return each vertex ``id`` with its representative (``leader``) and ``degree``."""
    hashed_edges = edges.withColumns(
        {
            f"{endpoint}_draw": hash_uniform(seed, endpoint)
            for endpoint in ("source", "target")
        }
    )
    id_type = edges.schema["source"].dataType.simpleString()
    candidates = hashed_edges.mapInArrow(
        _find_local_representatives,
        f"id {id_type}, leader {id_type}, draw double, degree bigint",
    )
    return candidates.groupBy("id").agg(
        F.min(struct("draw", "leader"))["leader"].alias("leader"),
        F.sum("degree").alias("degree"),
    )


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find the lowest-hash vertex of each component within a partition, using hooking and pointer jumping."""
    batches = list(batches)
    if not batches:
        return
    endpoints, hashes = (
        np.concatenate(
            [
                batch[f"{endpoint}{suffix}"].to_numpy()
                for endpoint in ("source", "target")
                for batch in batches
            ]
        )
        for suffix in ("", "_draw")
    )
    ids, first_idx, vertex_idx, degrees = np.unique_all(endpoints)
    order = np.argsort(hashes[first_idx], kind="stable")
    edges = np.argsort(order)[vertex_idx].reshape(2, -1)
    roots = np.arange(len(ids))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    root_idx = first_idx[order[roots]]
    yield pa.record_batch(
        {
            "id": ids[order],
            "leader": endpoints[root_idx],
            "draw": hashes[root_idx],
            "degree": degrees[order],
        }
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    size = LookupSize.of(representatives, "degree")
    for endpoint in ("source", "target"):
        joined = lookup_join(
            edges,
            representatives.withColumnRenamed("id", endpoint),
            [endpoint],
            "degree",
            size=size,
        )
        edges = joined.withColumn(endpoint, col("leader")).select("source", "target")
    return edges.filter(col("source") != col("target")).distinct()
