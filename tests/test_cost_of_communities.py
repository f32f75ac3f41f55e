"""Tests for the shuffle cost of community detection and its underlying matrix products and lookup joins."""

from itertools import permutations

import numpy as np
import pytest

from lexitally.operators.graph.communities import louvain
from lexitally.plans.joins import BROADCAST_LIMIT_KEY, split_lookup_join
from lexitally.plans.sparse import SparseMatrix
from tests.brute_force import as_dict, rows
from tests.traffic import traffic


@pytest.mark.parametrize("limit", [1000, 300])
def test_louvain_iterations_do_not_reshuffle_edge_weights(
    spark, table, settings, limit
):
    settings({BROADCAST_LIMIT_KEY: limit})
    cliques = [range(150), range(150, 300), range(300, 305)]
    edges = [
        (source, target, 1)
        for clique in cliques
        for source, target in permutations(clique, 2)
    ]
    with traffic(spark) as metrics:
        labels = as_dict(
            louvain(
                table("source bigint, target bigint, weight bigint", edges),
                tolerance=1e-6,
            )
        )
    assert [len({labels[vertex] for vertex in clique}) for clique in cliques] == [
        1,
        1,
        1,
    ]
    assert len(set(labels.values())) == 3
    assert len(edges) <= metrics["shuffled_rows"] < 1.5 * len(edges)


@pytest.mark.parametrize("limit", [1, 20, 100])
def test_skewed_matrix_product_above_and_below_broadcast_limit(table, settings, limit):
    settings({BROADCAST_LIMIT_KEY: limit})
    rng = np.random.default_rng(0)
    dense = np.zeros((60, 60))
    vectors = rng.random((60, 2))
    dense[:, 0], dense[:4, :10] = rng.random(60), rng.random((4, 10))
    entries = [
        (int(i), int(j), dense[i, j]) for i, j in zip(*dense.nonzero(), strict=True)
    ]
    matrix = SparseMatrix(
        table("source int, target int, weight double", entries), min_slice_entries=1
    )
    vectors_df = table(
        "id int, x0 double, x1 double",
        [(i, *vector) for i, vector in enumerate(vectors)],
    )
    with matrix.resident() as cached_matrix:
        product = np.array(rows(cached_matrix.times(vectors_df, ["x0", "x1"])))
    np.testing.assert_allclose(product[:, 1:], (dense.T @ vectors)[:10])


def test_split_lookup_join_shuffles_only_rows_with_rare_keys(spark, table, settings):
    settings({BROADCAST_LIMIT_KEY: 10, "spark.sql.autoBroadcastJoinThreshold": -1})
    keys = [*[0] * 1000, None, *range(1, 30)]
    key_counts = {key: keys.count(key) for key in keys if key != 7}
    left_df = table("n int, key int", list(enumerate(keys)))
    lookup_df = table("key int, size int", list(key_counts.items()))
    with traffic(spark) as metrics:
        actual = as_dict(split_lookup_join(left_df, lookup_df, ["key"], "size"))
    assert actual == {
        (n, key): key_counts[key] for n, key in enumerate(keys) if key in key_counts
    }
    assert metrics["shuffled_rows"] < 100
