from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexitally.llm.buffers import TextBuffer
from lexitally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from lexitally.llm.prefix_filter import pairs_across_components
from lexitally.llm.sketch import compute_similarity_sketches, hashed_shingle_sets
from lexitally.plans.joins import BROADCAST_LIMIT_KEY
from tests.brute_force import rows
from tests.llm.made_up import EDGE_CASE_TEXTS, replace_random_words, generate_text


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    } - {()}


def find_similar_pairs(docs, size, threshold):
    shingle_sets = [(doc_id, shingles(text, size)) for doc_id, text in docs]
    pairs = combinations(shingle_sets, 2)
    return {
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if set_a and len(set_a & set_b) >= threshold * len(set_a | set_b)
    }


def compute_expected_clusters(docs, size, threshold):
    """Yield the expected cluster assignment for each document. `docs` must be sorted by ID."""
    roots = list(range(len(docs)))
    for a, b in find_similar_pairs(
        enumerate(text for _, text in docs), size, threshold
    ):
        min_root, max_root = sorted((roots[a], roots[b]))
        roots = [min_root if root == max_root else root for root in roots]
    for (doc_id, text), root_index in zip(docs, roots, strict=True):
        yield doc_id, len(shingles(text, size)), docs[root_index][0], docs[root_index][
            0
        ] == doc_id


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def make_near_duplicate_documents():
    """Build variants near the threshold, a transitive chain, and pairs at and just below 17/20 Jaccard similarity."""
    variants = [
        replace_random_words(generate_text(200, 1), seed % 9, seed)
        for seed in range(45)
    ]
    chain = [
        make_numbered_words(1000 + 6 * step, 1100 + 6 * step) for step in range(12)
    ]
    boundary_cases = [
        make_numbered_words(0, 22),
        make_numbered_words(0, 19),
        make_numbered_words(100, 121),
        make_numbered_words(100, 118),
    ]
    return [
        *variants,
        *[replace_random_words(text, 1, 99) for text in variants[8::9]],
        *chain,
        *boundary_cases,
    ]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉé \n\0", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_intersection_sizes(texts, size):
    hashed_sets = [
        set(hashes)
        for hashes in hashed_shingle_sets(
            TextBuffer.of(pa.array(texts, pa.string())), size
        )
    ]
    exact_sets = [shingles(text, size) for text in texts]
    assert [[len(a & b) for b in hashed_sets] for a in hashed_sets] == [
        [len(a & b) for b in exact_sets] for a in exact_sets
    ]


@pytest.mark.parametrize("size", [1, 10, 1000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    full_sets = [rng.integers(0, 2**63, 2 * size).astype(np.uint64) for _ in range(300)]
    full_sketches = compute_similarity_sketches(full_sets, 64)
    half_sketches = compute_similarity_sketches(
        [elements[:size] for elements in full_sets], 64
    )
    estimates = (full_sketches == half_sketches).mean(axis=1)
    assert half_sketches.max() < np.iinfo(np.uint64).max
    assert estimates.mean() == pytest.approx(0.5, abs=0.015)
    assert estimates.std() < 1.1 * np.sqrt(0.25 / 64)


def test_clusters_match_brute_force(documents, settings):
    settings({BROADCAST_LIMIT_KEY: 20})
    texts = [
        *make_near_duplicate_documents(),
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "Two\nwords",
        "two words",
        "É",
        "é",
        *[generate_text(30_000, 2)] * 2,
    ]
    docs = [
        *enumerate(reversed(texts)),
        (500, "twice"),
        (500, "twice"),
        (500, "one"),
        (500, None),
        (None, "one"),
    ]
    result_df = find_near_duplicate_groups(
        documents(docs), SimilarityConfig(shingle_words=3, similarity=0.85)
    )
    assert Counter(rows(result_df)) == Counter(
        compute_expected_clusters(docs, 3, Fraction(85, 100))
    )


def test_prefix_filter_has_full_recall_and_few_false_positives(table):
    docs = list(enumerate(make_near_duplicate_documents()))
    texts_df = table("id bigint, text string", docs)
    candidate_pairs = set(
        rows(
            pairs_across_components(
                texts_df,
                texts_df.selectExpr("id", "id AS component"),
                3,
                Fraction(17, 20),
            )
        )
    )
    expected_pairs = find_similar_pairs(docs, 3, Fraction(17, 20))
    assert expected_pairs <= candidate_pairs and len(candidate_pairs) < 2 * len(
        expected_pairs
    )


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(documents):
    text = generate_text(200, 3)
    docs_df = documents(
        [
            (3, text),
            (2, replace_random_words(text, 2, 0)),
            (4, "alone"),
            (4, "alone"),
            (5, None),
            (6, None),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df.select("doc_id")) == [(2,), (4,), (5,), (6,)]
