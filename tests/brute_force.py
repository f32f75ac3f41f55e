"""Plain Python reference implementations of the counting rules, used to verify the Spark code."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lexitally.sources.tables import get_table_path

Lines = Iterable[str | None]


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def as_dict(df: DataFrame) -> dict:
    """Collect the last column into a dict keyed by the other columns, which must form a unique key."""
    collected = df.collect()
    values_by_key = {
        row[0] if len(row) == 2 else tuple(row[:-1]): row[-1] for row in collected
    }
    assert len(values_by_key) == len(collected)
    return values_by_key


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, name)).to_pylist()


def load_lines(data_dir: str, name: str = "corpus_lines") -> list[str | None]:
    return [row["line"] for row in load(data_dir, name)]


def is_word(token: str) -> bool:
    return 6 <= len(token) <= 24 and not token.strip("abcdefghijklmnopqrstuvwxyz-")


def is_number(token: str, sign_in_length: bool) -> bool:
    digits = token.removeprefix("-")
    return 4 <= len(token if sign_in_length else digits) <= 16 and not digits.strip(
        "0123456789."
    )


def tokens(line: str | None, sign_in_length: bool = True) -> list[str]:
    candidates = re.split("[^a-z0-9.-]+", (line or "").lower())
    return [
        token
        for token in candidates
        if is_word(token) or is_number(token, sign_in_length)
    ]


def count_words(lines: Lines) -> Counter:
    return Counter(token for line in lines for token in tokens(line) if is_word(token))


def count_tagged_terms(lines: Lines, window: int = 2) -> Counter:
    counts = Counter()
    for line_tokens in map(tokens, lines):
        counts.update(("W", token) for token in line_tokens if is_word(token))
        for distance in range(1, window + 1):
            pairs = [
                pair
                for pair in zip(line_tokens, line_tokens[distance:], strict=False)
                if is_word(pair[1])
            ]
            counts.update(
                ("PWW" if is_word(pair[0]) else "PNW", ":".join(pair)) for pair in pairs
            )
    return counts


def stripes(lines: Lines) -> dict[str, Counter]:
    token_stripes: dict[str, Counter] = {}
    for line in lines:
        line_tokens = tokens(line, sign_in_length=False)
        for token in line_tokens:
            token_stripes.setdefault(token, Counter())
        for first, second in pairwise(line_tokens):
            token_stripes[first][second] += 1
            token_stripes[second][first] += 1
    return token_stripes


def build_word_graph(lines: Lines) -> dict[str, dict[str, int]]:
    """Build a weighted adjacency map of neighboring words, excluding self-loops."""
    return {
        word: {
            neighbor: cnt
            for neighbor, cnt in stripe.items()
            if is_word(neighbor) and neighbor != word
        }
        for word, stripe in stripes(lines).items()
        if is_word(word)
    }


def build_stripe_matrix(
    token_stripes: dict[str, Counter], row_tokens: list[str], column_tokens: list[str]
) -> np.ndarray:
    column_indices = {token: index for index, token in enumerate(column_tokens)}
    matrix = np.zeros((len(row_tokens), len(column_indices)))
    for row_index, token in enumerate(row_tokens):
        for neighbor in token_stripes[token].keys() & column_indices.keys():
            matrix[row_index, column_indices[neighbor]] = token_stripes[token][neighbor]
    return matrix
