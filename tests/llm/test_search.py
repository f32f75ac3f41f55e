import numpy as np
import pytest

from lexitally.llm.search import top_inner_products
from tests.brute_force import rows

INTEGERS = "vec_id bigint, embedding array<bigint>"
DOUBLES = "vec_id bigint, embedding array<double>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    ("largest", "dimensions", "blocks"),
    [
        pytest.param(60, 64, (1024, 16384), id="one block"),
        pytest.param(1, 5, (16, 300), id="many ties, many blocks"),
        pytest.param(2**28, 13, (70, 1000), id="beyond the integers of a double"),
    ],
)
def test_search_matches_brute_force(documents, largest, dimensions, blocks):
    rng = np.random.default_rng(0)
    matrix = rng.integers(-largest, largest + 1, (1500, dimensions)) // rng.integers(
        1, 4, (1500, 1)
    )
    matrix[::3] = matrix[0]
    vectors = list(enumerate(matrix.tolist()))
    vectors_df = documents(vectors, INTEGERS)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 7, True, *blocks
    )
    assert rows(result_df) == list(brute_force_top_k(vectors[::20], vectors, 7))


def test_handles_edge_case_vectors(table):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan")]),
        (8, [float("-inf")]),
        (None, [9.0]),
    ]
    vectors_df = table(
        DOUBLES,
        [
            (1, [1.0, 2.0]),
            (2, [0.5]),
            (2, [0.5]),
            (3, []),
            (4, [-1.0, -1.0, 7.0]),
            *invalid_rows,
        ],
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id IN (1, 6)"), vectors_df, exclude_same_id=False
    )
    assert rows(result_df) == [
        (1, 1, 1, 5.0),
        (1, 2, 2, 0.5),
        (1, 3, 3, 0.0),
        (1, 4, 4, -3.0),
    ]


def test_raises_on_potential_score_overflow(table):
    vectors_df = table(INTEGERS, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(Exception, match="may not fit 64 bits"):
        top_inner_products(vectors_df, vectors_df).collect()


def test_batching_preserves_results_with_duplicate_query_ids(table):
    embeddings = np.random.default_rng(7).integers(-3, 4, (60, 9)).tolist()
    vectors_df = table(
        INTEGERS, [(n % 40, vector) for n, vector in enumerate(embeddings)]
    )
    batched_df = top_inner_products(
        vectors_df, vectors_df, k=3, query_block=20, candidate_block=25, wave_blocks=1
    )
    assert rows(batched_df) == rows(top_inner_products(vectors_df, vectors_df, k=3))
    assert batched_df.count() == 40 * 3
