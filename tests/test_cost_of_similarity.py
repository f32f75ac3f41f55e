"""Tests for the shuffle cost of computing exact cosine similarity."""

import random

import numpy as np
import pytest

from lexitally.operators.graph.similarity import WordStripes
from lexitally.operators.graph.token_graph import TokenGraph
from lexitally.plans.joins import BROADCAST_LIMIT_KEY
from tests import brute_force
from tests.brute_force import as_dict
from tests.made_up import made_up_word
from tests.traffic import traffic


@pytest.mark.parametrize("divided", [False, True])
def test_cosine_similarity_is_exact_without_shuffling_individual_entries(
    spark, corpus, table, settings, divided
):
    settings({BROADCAST_LIMIT_KEY: 150} if divided else {})
    rng = random.Random(0)
    words = [*map(made_up_word, range(200)), "lonely", "couple"]
    lines = [
        *(" ".join(rng.choices(words[:200], k=100)) for _ in range(300)),
        "lonely couple",
    ]
    vectors = brute_force.build_stripe_matrix(brute_force.stripes(lines), words, words)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index_pairs = {(i, j) for i in range(1, len(words)) for j in (0, i - 1)}
    expected_cosines = {
        (words[i], words[j]): vectors[i] @ vectors[j] for i, j in index_pairs
    }

    stripes = WordStripes(
        TokenGraph(corpus(*lines)), 1, **({"section_entries": 80} if divided else {})
    )
    word_ids = as_dict(stripes.words.select("word", "id"))
    pairs_df = table(
        "id bigint, other_id bigint",
        [(word_ids[left], word_ids[right]) for left, right in expected_cosines],
    )
    with traffic(spark) as metrics:
        actual = as_dict(
            stripes.cosines(pairs_df, **({"batch_entries": 2000} if divided else {}))
        )
    assert actual == pytest.approx(
        {pair: cosine for pair, cosine in expected_cosines.items() if cosine > 0}
    )
    assert metrics["shuffled_rows"] < np.count_nonzero(vectors) / 2
