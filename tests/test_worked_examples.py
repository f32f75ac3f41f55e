"""Test queries against hand-computed results on small synthetic tables with ties, nulls and boundary values."""

from itertools import product
from math import log

import pytest

from lexitally.queries import all_queries
from tests.brute_force import rows
from tests.made_up import HEADER, write_tables

A = "almond"
B = "barley"
C = "cashew"
YEAR = "1999"
AB = f"{A}:{B}"
AC = f"{A}:{C}"
BA = f"{B}:{A}"
BC = f"{B}:{C}"
NAN = float("nan")

TWO_SHARDS = {
    "shards": [("AA", 1), ("AB", 2)],
    "corpus_files": [(1, "AA", "listed"), (3, "AB", "empty")],
    "corpus_lines": [
        (1, 1, "AA", "Almond barley, 1999 almond"),
        (1, 2, "AA", None),
        (1, 3, "AA", "to barley. -123"),
        (2, 1, "AB", "almond barley cashew"),
        (2, 2, "AB", " "),
        (2, 3, "AB", "cashew"),
    ],
}
NEIGHBOR_ROWS = [
    *[(1, 1, 0, "after", A, B), (1, 1, 1, "before", B, A), (1, 1, 1, "after", B, YEAR)],
    *[
        (1, 1, 2, "before", YEAR, B),
        (1, 1, 2, "after", YEAR, A),
        (1, 1, 3, "before", A, YEAR),
    ],
    *[
        (2, 1, 0, "after", A, B),
        (2, 1, 1, "before", B, A),
        (2, 1, 1, "after", B, C),
        (2, 1, 2, "before", C, B),
    ],
    (2, 3, 0, "none", C, None),
]
TWO_SHARDS_EXPECTED = {
    "raw_tokens": [
        *[(1, 1, 0, A), (1, 1, 1, B), (1, 1, 2, YEAR), (1, 1, 3, A)],
        *[(1, 3, 0, "to"), (1, 3, 1, "barley."), (1, 3, 2, "-123")],
        *[(2, 1, 0, A), (2, 1, 1, B), (2, 1, 2, C), (2, 3, 0, C)],
    ],
    "number_tokens": [(1, 1, 2, YEAR, True, True), (1, 3, 2, "-123", True, False)],
    "token_neighbors": NEIGHBOR_ROWS,
    "neighbors": [row[-2:] for row in NEIGHBOR_ROWS],
    "top_neighbors": [
        *[
            (YEAR, 1, A, 1, 1 / 2),
            (YEAR, 2, B, 1, 1 / 2),
            (A, 1, B, 2, 2 / 3),
            (A, 2, YEAR, 1, 1 / 3),
        ],
        *[
            (B, 1, A, 2, 2 / 4),
            (B, 2, YEAR, 1, 1 / 4),
            (B, 3, C, 1, 1 / 4),
            (C, 1, B, 1, 1.0),
        ],
    ],
    "next_token_probabilities": [
        (YEAR, A, 1, 1.0),
        (A, B, 2, 1.0),
        (B, YEAR, 1, 0.5),
        (B, C, 1, 0.5),
    ],
    "corpus_file_audit": [
        (1, "ok", 3, 1, 0, 41, 26),
        (2, "unlisted", 3, 0, 1, 27, 20),
        (3, "no_lines", 0, 0, 0, 0, 0),
    ],
    "dropped_token_profile": [
        *[
            ("AA", "word", 3, 2, 3 / 7),
            ("AA", "number", 2, 2, 2 / 7),
            ("AA", "word_with_dot", 1, 1, 1 / 7),
        ],
        *[("AA", "word_length", 1, 1, 1 / 7), ("AB", "word", 4, 3, 1.0)],
    ],
    "result_sizes": [("AA", 3, 4, 3, 3, 6, 0), ("AB", 3, 4, 2, 2, 4, 0)],
    "frequency_spectrum": [
        *[("PNW", 1, 1, 1, f"{YEAR}:{A}"), ("PWW", 1, 3, 4, AC), ("PWW", 2, 1, 1, AB)],
        *[("W", 2, 2, 3, B), ("W", 3, 1, 1, A)],
    ],
    "word_rank_coverage": [(A, 3, 1, 3 / 7), (B, 2, 2, 5 / 7), (C, 2, 3, 1.0)],
    "top_word_rank_changes": [
        *[(1, A, 2, 1, 0, None), (1, B, 1, 2, 0, None)],
        *[(2, A, 3, 1, 2, 1), (2, B, 2, 2, 1, 2), (2, C, 2, 3, 0, None)],
    ],
    "top_terms_per_shard": [
        *[
            ("AA", "PNW", 1, f"{YEAR}:{A}", 1, 1),
            ("AA", "PWW", 1, AB, 1, 2),
            ("AA", "PWW", 2, BA, 1, 1),
        ],
        *[("AA", "W", 1, A, 2, 3), ("AA", "W", 2, B, 1, 2)],
        *[
            ("AB", "PWW", 1, AB, 1, 2),
            ("AB", "PWW", 2, AC, 1, 1),
            ("AB", "PWW", 3, BC, 1, 1),
        ],
        *[("AB", "W", 1, C, 2, 2), ("AB", "W", 2, A, 1, 3), ("AB", "W", 3, B, 1, 2)],
    ],
    "shard_keywords": [
        ("AA", A, 2, 1, 4 * log(14 / 9) + 2 * log(7 / 12), 1),
        ("AA", B, 1, 1, 2 * log(7 / 6) + 2 * log(7 / 8), 2),
        ("AB", C, 2, 0, 4 * log(7 / 4), 1),
    ],
    "file_keywords": [
        *[(1, A, 2, 2, 0.0, 1), (1, B, 1, 2, 0.0, 2)],
        *[(2, C, 2, 1, 2 * log(2), 1), (2, A, 1, 2, 0.0, 2), (2, B, 1, 2, 0.0, 3)],
    ],
    "next_token_model": [(1, 3, 0, 0, 0.0), (2, 2, 2, 1, 0.5)],
}

PASSENGERS = [
    (1, 1, 1, 1, "Alder", "male", 30.0, 0, 50.0, "North"),
    (2, 1, 0, 1, "Birch", "Male", None, 0, 20.0, " north "),
    (3, 1, 0, 1, "Cedar", " ", 10.0, None, 10.0, "north"),
    (4, None, 1, 1, None, "male", NAN, 0, NAN, ""),
    (5, 2, 1, 1, "Elm", "male", 40.0, 0, 80.0, "north"),
    (6, 2, None, None, "Fir", None, None, 0, None, None),
]
PASSENGERS_EXPECTED = {
    "above_median": [("Alder", 50.0), ("Elm", 80.0)],
    "above_voyage_median": [(1, 1, "Alder", 50.0, 23.0), (5, 2, "Elm", 80.0, 31.5)],
    "imputed_median_by_voyage": [
        (None, 1, 1, 23.0, None),
        (1, 3, 1, 23.0, 20.0),
        (2, 2, 1, 31.5, 40.0),
    ],
    "group_median_imputation": [
        (2, 20.0, "voyage_class"),
        (4, 30.0, "class"),
        (6, 23.0, "default"),
    ],
    "stratified_fare_gap": [(1, 1, 65.0 - 15.0, 50.0 - 15.0)],
    "missing_value_profile": [
        *[
            ("passenger_id", 6, 0, 0, 6),
            ("voyage_id", 6, 1, 0, 2),
            ("survived", 6, 1, 0, 2),
        ],
        *[
            ("travel_class", 6, 1, 0, 1),
            ("name", 6, 1, 0, 5),
            ("sex", 6, 1, 1, 2),
            ("age", 6, 2, 1, 3),
        ],
        *[("relatives", 6, 1, 0, 1), ("fare", 6, 1, 1, 4), ("port", 6, 1, 1, 3)],
    ],
}


def make_single_file_corpus(*lines):
    return {
        "corpus_lines": [
            (1, line_no, "AA", line) for line_no, line in enumerate([*lines, None], 1)
        ]
    }


def make_expected_cube_rows():
    groupings = enumerate(product((0, None), (1, None), ("north", None)))
    non_null_key_rows = [
        (grouping_id, *keys, 2, 15.0, 16.5)
        for grouping_id, keys in groupings
        if grouping_id < 7
    ]
    null_key_rows = [
        (grouping_id, None, None, None, 1, None, 23.0) for grouping_id in range(7)
    ]
    return [*non_null_key_rows, *null_key_rows, (7, None, None, None, 3, 15.0, 23.0)]


BOUNDARY_RECORD = '2147483647,2147483648,1,x,"A, B",,NaN, 1,9223372036854775808'
BOUNDARY_TYPES = (
    "int bigint int string string string double string double string".split()
)

CASES = {
    **{name: (TWO_SHARDS, expected) for name, expected in TWO_SHARDS_EXPECTED.items()},
    **{
        name: ({"passengers": PASSENGERS}, expected)
        for name, expected in PASSENGERS_EXPECTED.items()
    },
    "collocation_scores": (
        make_single_file_corpus(
            *[f"{A} {B}"] * 5, *[f"{A} {C}"] * 3, *[f"{C} {A}"] * 4, *[f"{B} {A}"] * 4
        ),
        [(A, B, 5, 1.0, 10 / 13)],
    ),
    "pair_distance_profile": (
        make_single_file_corpus(
            *[f"{A} 1111 2222 to 3333 4444 {B} {C}"] * 5, *[f"{C} {A}"] * 4
        ),
        [(AB, 5, 0, 0, 0, 0, 5), (BC, 5, 5, 0, 0, 0, 0)],
    ),
    "top_words_per_year": (
        make_single_file_corpus(
            f"2099 {B} {A}", f"2099. {A}", f"2100 {C}", f"1000 {C} {B}"
        ),
        [
            (1000, 1, B, 1, 2),
            (1000, 2, C, 1, 2),
            (2099, 1, A, 2, 3),
            (2099, 2, B, 1, 3),
        ],
    ),
    "similar_words": (
        make_single_file_corpus(
            *[f"{A} 1111", f"{B} 1111"] * 10,
            *[f"{C} 1111"] * 3,
            *[f"{C} 2222"] * 4,
            C,
            C,
        ),
        [(A, B, 1.0, 1), (B, A, 1.0, 1), (C, A, 0.6, 1), (C, B, 0.6, 2)],
    ),
    "collocation_clusters": (
        make_single_file_corpus(
            f"{A} {B} {A} {B}",
            *[f"{B} {C}", "damson endive"] * 3,
            *[A, "damson"] * 28,
            "fennel garlic fennel",
        ),
        [(A, A, 3), (B, A, 3), (C, A, 3)],
    ),
    "zipf_fit": (
        make_single_file_corpus(A, A, A, f"{A} {B}"),
        [("W", 2, -2.0, log(4), 1.0)],
    ),
    "document_reports_by_language": (
        {
            "documents": [
                (1, f"{A} {B}\r\n" * 10 + A, "en"),
                (2, f"{YEAR} {A}", None),
                (3, None, "de"),
            ]
        },
        [
            *[
                ("en", "TASK1", B, 10),
                ("en", "TASK2", AB, 10),
                ("en", "TASK3", A, 11),
                ("en", "TASK3", B, 10),
            ],
            *[(None, "TASK3", A, 1), (None, "TASK4", f"{YEAR}:{A}", 1)],
        ],
    ),
    "fare_survival_cube": (
        {"passengers": [*PASSENGERS[1:3], PASSENGERS[5]]},
        make_expected_cube_rows(),
    ),
    "infer_csv_types": (
        {"manifest_lines": [(1, 1, HEADER), (1, 2, BOUNDARY_RECORD), (1, 3, None)]},
        [
            (1, name, int(name not in ("Sex", "Port")), data_type)
            for name, data_type in zip(HEADER.split(","), BOUNDARY_TYPES, strict=True)
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(spark, tmp_path, name):
    tables, expected = CASES[name]
    sorted_expected = sorted(
        expected, key=lambda row: [(value is not None, value) for value in row]
    )
    assert rows(all_queries()[name](spark, write_tables(tmp_path, tables))) == list(
        map(pytest.approx, sorted_expected)
    )
