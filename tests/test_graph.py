"""Tests that compare the graph operators with brute-force implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import length, xxhash64

from lexitally.operators.graph import token_graph
from lexitally.operators.graph.centrality import token_centrality
from lexitally.operators.graph.communities import louvain, word_communities
from lexitally.operators.graph.components import connected_components
from lexitally.operators.graph.core import cooccurrence_core, k_core
from lexitally.operators.graph.thesaurus import SearchParams, approx_similar_words
from tests import brute_force
from tests.brute_force import as_dict, rows
from tests.made_up import EDGE_CASE_LINES, made_up_word, generate_random_lines


@pytest.mark.parametrize("colliding_seeds", [0, 2])
def test_graph_matches_stripes_despite_initial_id_collisions(
    corpus, monkeypatch, colliding_seeds
):
    def colliding_token_id(token, seed):
        return xxhash64(length(token) if seed < colliding_seeds else token)

    monkeypatch.setattr(token_graph, "token_id", colliding_token_id)
    graph = token_graph.TokenGraph(corpus(*EDGE_CASE_LINES))
    stripes = brute_force.stripes(EDGE_CASE_LINES)
    tokens = as_dict(graph.tokens.drop("cnt"))
    assert sorted(tokens.values()) == sorted(stripes)
    edges = {
        (tokens[source], tokens[target]): weight
        for (source, target), weight in as_dict(graph.edges()).items()
    }
    assert edges == {
        (token, neighbor): cnt
        for token, stripe in stripes.items()
        for neighbor, cnt in stripe.items()
    }


def test_centrality_matches_exact_pagerank(corpus):
    chain = " ".join(map(made_up_word, range(500, 540)))
    star = [f"hubword {made_up_word(i)}" for i in range(600, 800)]
    lines = [
        *EDGE_CASE_LINES,
        chain,
        *star,
        *["heavily paired"] * 300,
        *generate_random_lines(200, 120, seed=1),
    ]
    stripes = brute_force.stripes(lines)
    tokens = sorted(stripes)
    transitions = brute_force.build_stripe_matrix(stripes, tokens, tokens)
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(
        np.eye(len(tokens)) - 0.85 * transitions.T,
        np.full(len(tokens), 0.15 / len(tokens)),
    )
    scores = as_dict(token_centrality(corpus(*lines)))
    assert scores == pytest.approx(dict(zip(tokens, exact, strict=True)), rel=1e-7)


def test_centrality_is_uniform_without_edges(corpus):
    assert as_dict(token_centrality(corpus("solitary", "2011", None))) == {
        "solitary": 0.5,
        "2011": 0.5,
    }


def test_connected_components_of_long_chain_star_and_pair(table):
    groups = [list(range(300)), list(range(1000, 1200)), [-5, -6]]
    edges = [
        *pairwise(groups[0]),
        *[(1100, leaf) for leaf in groups[1] if leaf != 1100],
        (-5, -6),
    ]
    labels = as_dict(
        connected_components(
            table("source int, target int", edges + [(b, a) for a, b in edges])
        )
    )
    members = {
        label: {vertex for vertex in labels if labels[vertex] == label}
        for label in set(labels.values())
    }
    assert sorted(map(sorted, members.values())) == sorted(map(sorted, groups))


def test_k_core_matches_sequential_peeling(corpus):
    lines = [*EDGE_CASE_LINES, *generate_random_lines(150, 300, seed=2)]
    graph = brute_force.build_word_graph(lines)
    core = set(graph)
    while low_degree_word := next(
        (word for word in core if len(graph[word].keys() & core) < 5), None
    ):
        core.remove(low_degree_word)
    assert 0 < len(core) < sum(len(neighbors) >= 5 for neighbors in graph.values())
    expected = [
        (word, len(graph[word].keys() & core), len(graph[word]))
        for word in sorted(core)
    ]
    assert rows(cooccurrence_core(corpus(*lines))) == expected


def test_k_core_can_be_empty(corpus):
    clique = [" ".join(pair) for pair in combinations(map(made_up_word, range(6)), 2)]
    assert cooccurrence_core(corpus(*clique)).count() == 6
    assert cooccurrence_core(corpus(*clique[1:])).count() == 0


@pytest.mark.parametrize(("tail", "edges_per_task"), [(3000, 1_000_000), (8, 10)])
def test_k_core_fully_prunes_a_long_chain(table, tail, edges_per_task):
    star_edges = [(-9, leaf) for leaf in range(-30, -10)]
    edges = [(-1, -2), (-2, 0), (0, -1), *pairwise(range(tail)), *star_edges, (-9, 0)]
    core = k_core(
        table("source int, target int", edges + [(b, a) for a, b in edges]),
        2,
        edges_per_task,
    )
    assert rows(core) == [(-2, 2, 2), (-1, 2, 2), (0, 2, 4)]


def test_merging_louvain_communities_cannot_increase_modularity(table):
    rng = np.random.default_rng(0)
    groups = np.arange(60) // 10
    edge_mask = np.triu(
        rng.random((60, 60)) < np.where(groups[:, None] == groups, 0.6, 0.04), 1
    )
    weights = (edge_mask | edge_mask.T).astype(int)
    edges = [
        (int(source), int(target), 1)
        for source, target in zip(*weights.nonzero(), strict=True)
    ]
    labels = as_dict(
        louvain(
            table("source bigint, target bigint, weight bigint", edges), tolerance=1e-9
        )
    )
    membership = np.array([labels[vertex] for vertex in range(60)])[
        :, None
    ] == np.unique(list(labels.values()))
    mixing_matrix = membership.T @ weights @ membership / weights.sum()
    modularity_matrix = mixing_matrix - np.outer(
        mixing_matrix.sum(axis=0), mixing_matrix.sum(axis=0)
    )
    assert (
        np.triu(modularity_matrix, 1).max() <= 0 and np.trace(modularity_matrix) > 0.5
    )


def test_thesaurus_raises_at_max_effort_instead_of_comparing_all_pairs(corpus):
    rng = random.Random(4)
    lines = corpus(
        *[
            " ".join(map(made_up_word, rng.choices(range(300), k=12)))
            for _ in range(400)
        ]
    )
    with pytest.raises(RuntimeError, match="raise max_effort"):
        approx_similar_words(
            lines, effort=SearchParams(2, 1, 2), max_effort=SearchParams(2, 1, 2)
        )


def test_communities_recover_planted_groups_despite_a_hub(corpus):
    rng = random.Random(3)
    groups = [
        [made_up_word(100 * group + member) for member in range(15)]
        for group in range(5)
    ]
    lines = [
        " ".join([*rng.sample(group, 6), "hubword"])
        for group in groups
        for _ in range(60)
    ]
    lines += ["solitary", "echoes echoes", "isolated couple", None]
    actual = {row.word: row for row in word_communities(corpus(*lines)).collect()}

    counts = brute_force.count_words(lines)
    assert {word: row.cnt for word, row in actual.items()} == counts
    labels = [
        {actual[word].community for word in group}
        for group in [*groups, ["isolated", "couple"], ["echoes"]]
    ]
    assert [len(group_labels) for group_labels in labels] == [1] * 7
    assert len(set.union(*labels)) == 7
    sizes = Counter(row.community for row in actual.values())
    assert all(row.community_size == sizes[row.community] for row in actual.values())
    assert all(counts[row.community] >= row.cnt for row in actual.values())


@pytest.mark.parametrize(
    ("source", "effort"),
    [
        ("sample", SearchParams()),
        ("odd", SearchParams()),
        ("mostly private", SearchParams()),
        pytest.param(
            "uniform", SearchParams(champions=600), id="champions in several slices"
        ),
        pytest.param(
            "uniform", SearchParams(8, 2, 4), id="widened from too little effort"
        ),
    ],
)
def test_thesaurus_approximates_all_pairs_cosine_similarity(
    corpus, sample_tables, source, effort
):
    rng = random.Random(4)
    lines = {
        "sample": lambda: brute_force.load_lines(sample_tables),
        "odd": lambda: [*EDGE_CASE_LINES * 10, *generate_random_lines(100, 40, seed=5)],
        "uniform": lambda: [
            " ".join(map(made_up_word, rng.choices(range(2000), k=12)))
            for _ in range(2500)
        ],
        "mostly private": lambda: [
            f"{made_up_word(word_id)} {1000 + word_id // 2 if occurrence == 0 else 10_000 + 40 * word_id + occurrence}"
            for word_id in range(600)
            for occurrence in range(40)
        ],
    }[source]()
    stripes = brute_force.stripes(lines)
    vocabulary = [
        word
        for word, cnt in brute_force.count_words(lines).items()
        if cnt >= 10 and stripes[word]
    ]
    vectors = brute_force.build_stripe_matrix(stripes, vocabulary, list(stripes))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)

    actual = as_dict(approx_similar_words(corpus(*lines), effort=effort))
    word_idx = {word: i for i, word in enumerate(vocabulary)}
    assert actual == pytest.approx(
        {
            (word, other): cosines[word_idx[word], word_idx[other]]
            for word, other in actual
        }
    )
    assert min(actual.values()) > 0
    assert max(Counter(word for word, _ in actual).values()) == min(
        5, (cosines > 0).sum(axis=1).max()
    )
    assert sum(actual.values()) >= 0.93 * np.sort(cosines, axis=1)[:, -5:].sum()
