"""Test byte- and word-level substring deduplication and the underlying data structures against brute force."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexitally.llm.buffers import sizes_to_offsets
from lexitally.llm.fm_index import FMIndex
from lexitally.llm.substring_dedup import remove_repeated_words
from lexitally.llm.suffix_dedup import remove_repeated_bytes
from lexitally.llm.suffix_sort import sort_suffixes
from lexitally.llm.wavelet import WaveletTree
from lexitally.plans.joins import BROADCAST_LIMIT_KEY
from tests.llm.made_up import generate_text, generate_documents_with_duplicates

EXECUTION_CONFIGS = [
    pytest.param(128, 500_000, id="usual"),
    pytest.param(5, 3, id="salted, without broadcasts"),
]


def reference_byte_deduplication(texts, length):
    """Yield (byte count, removed byte count, removed spans, retained bytes) for each text."""
    texts = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        removal_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if substring_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = np.frombuffer(text, np.uint8)[~removal_mask].tobytes()
        yield len(text), int(removal_mask.sum()), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), retained_bytes


def reference_word_deduplication(docs, length):
    """Yield (word count, removed word count, retained words) for each document."""
    docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in docs
    ]
    first_doc_ids = {}
    for doc_id, words in sorted(docs):
        for start in range(len(words) - length + 1):
            first_doc_ids.setdefault(tuple(words[start : start + length]), doc_id)
    for doc_id, words in docs:
        starts = [
            i
            for i in range(len(words) - length + 1)
            if first_doc_ids[tuple(words[i : i + length])] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(length)
        }
        yield len(words), len(removed_indices), tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a" * 20, b"ab" * 9, b"\0", b"\xff", b"b", b"c"]), max_size=40
    ),
    st.integers(8, 60),
    st.sampled_from([2, 18, 100]),
    st.integers(1, 3),
)
def test_suffixes_sort_lexicographically(parts, depth, shallow_depth, group_count):
    data = b"".join(parts)
    starts = np.arange(max(len(data) - depth + 1, 0))
    order, equals_previous = sort_suffixes(
        np.frombuffer(data, np.uint8),
        starts,
        starts % group_count,
        depth,
        shallow_depth,
    )
    keys = [(start % group_count, data[start : start + depth]) for start in order]
    assert sorted(order) == list(starts) and keys == sorted(keys)
    assert list(equals_previous) == [
        i > 0 and key == keys[i - 1] for i, key in enumerate(keys)
    ]


def test_wavelet_tree_has_correct_ranks_and_near_entropy_size():
    sequence = np.unique(np.random.default_rng(0).zipf(1.5, 3000), return_inverse=True)[
        1
    ]
    tree = WaveletTree(sequence)
    ends = np.arange(len(sequence) + 1)
    for symbol in range(sequence.max() + 1):
        assert np.array_equal(
            tree.rank(np.full(len(ends), symbol), ends[None])[0],
            sizes_to_offsets(sequence == symbol),
        )
    probs = np.bincount(sequence) / len(sequence)
    assert (
        tree.bits / len(sequence)
        < 1 - (probs * np.log2(probs)).sum()
        < np.log2(len(probs))
    )


SEQUENCES = st.lists(
    st.tuples(st.integers(0, 3), st.text("abcd", min_size=1, max_size=14)),
    min_size=1,
    max_size=8,
)


@settings(deadline=None, max_examples=200)
@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
def test_matching_statistics_return_longest_matches_from_lower_doc_ids(
    indexed, unindexed, threshold
):
    def to_arrays(sequences):
        doc_ids, texts = zip(*sequences, strict=True)
        symbols = np.array([ord(letter) - ord("a") for letter in "".join(texts)])
        return (
            symbols,
            sizes_to_offsets(np.array(list(map(len, texts)))),
            np.array(doc_ids),
        )

    def get_longest_match_length(doc_id, suffix):
        earlier_text = "|".join(
            text for indexed_id, text in indexed if indexed_id < doc_id
        )
        return max(
            (
                size
                for size in range(threshold, len(suffix) + 1)
                if suffix[:size] in earlier_text
            ),
            default=0,
        )

    symbols, offsets, doc_ids = to_arrays(indexed + unindexed)
    match_lengths = FMIndex(*to_arrays(indexed), 4).matching_statistics(
        symbols, offsets[:-1], offsets[1:], doc_ids, threshold
    )
    assert list(match_lengths) == [
        get_longest_match_length(doc_id, text[i:])
        for doc_id, text in indexed + unindexed
        for i in range(len(text))
    ]


@pytest.mark.parametrize(("crowd", "broadcast"), EXECUTION_CONFIGS)
def test_repeated_bytes_match_brute_force(documents, settings, crowd, broadcast):
    settings({BROADCAST_LIMIT_KEY: broadcast})
    ids, texts = zip(*generate_documents_with_duplicates(), strict=True)
    result_rows = remove_repeated_bytes(
        documents(generate_documents_with_duplicates()), crowd=crowd
    ).collect()
    actual = [
        (
            row.doc_id,
            (row.n_bytes, row.n_removed, tuple(row.spans), bytes(row.kept_bytes)),
        )
        for row in result_rows
    ]
    assert Counter(actual) == Counter(
        zip(ids, reference_byte_deduplication(texts, 200), strict=True)
    )
    assert {row["a.b"] + row.doc for row in result_rows} == {"xx"}


@pytest.mark.parametrize(("crowd", "broadcast"), EXECUTION_CONFIGS)
def test_repeated_words_match_brute_force(documents, settings, crowd, broadcast):
    settings({BROADCAST_LIMIT_KEY: broadcast})
    docs = generate_documents_with_duplicates()
    result_rows = remove_repeated_words(documents(docs), crowd=crowd).collect()
    actual = [
        (row.doc_id, (row.n_words, row.n_removed, tuple(row.text.encode().split())))
        for row in result_rows
    ]
    assert Counter(actual) == Counter(
        zip(
            [doc[0] for doc in docs],
            reference_word_deduplication(docs, 13),
            strict=True,
        )
    )


@pytest.mark.parametrize("length", [8, 31, 200])
def test_detects_overlapping_repeats_in_short_periodic_runs(documents, length):
    rng, texts = random.Random(length), []
    for _ in range(600):
        prefix, period, suffix = (
            rng.randbytes(rng.randint(1, length // 2)).hex()[1:] for _ in range(3)
        )
        texts.append(
            prefix
            + (period * 3 * length)[
                : length + len(period) + rng.randint(-2, length // 2)
            ]
            + suffix
        )
    result_rows = (
        remove_repeated_bytes(documents(list(enumerate(texts))), length)
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row.spans) for row in result_rows] == [
        spans for _, _, spans, _ in reference_byte_deduplication(texts, length)
    ]


def test_byte_deduplication_requires_min_length_and_drops_partial_characters(documents):
    rng = random.Random(0)
    repeated, too_short = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (198, 199)
    )
    # The duplicate span includes the last byte of the preceding character and the first byte of the following one.
    docs_df = documents(
        [
            (1, f"<é{repeated}é>"),
            (2, f"[©{repeated}è]"),
            (3, f"<{too_short}>"),
            (4, f"[{too_short}]"),
        ]
    )
    actual = {
        row.doc_id: (row.n_removed, row.text)
        for row in remove_repeated_bytes(docs_df).collect()
    }
    assert actual == {
        1: (200, "<>"),
        2: (200, "[]"),
        3: (0, f"<{too_short}>"),
        4: (0, f"[{too_short}]"),
    }


def test_word_deduplication_keeps_first_occurrence_and_preserves_whitespace(documents):
    repeated = generate_text(13, 1)
    too_short = generate_text(12, 2)
    docs_df = documents(
        [(2, f"A\n{repeated}\tB {too_short}"), (1, f"{repeated} C {too_short}")]
    )
    actual = {row.doc_id: row.text for row in remove_repeated_words(docs_df).collect()}
    assert actual == {1: f"{repeated} C {too_short}", 2: f"A\n\tB {too_short}"}
