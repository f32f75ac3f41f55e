"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017), for a batch of texts."""

from __future__ import annotations

import numpy as np

from lexitally.llm.buffers import (
    GOLDEN_GAMMA,
    TextBuffer,
    mix64,
    sizes_to_offsets,
    offsets_to_group_ids,
    window_hashes,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 48


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased shingles of ``size`` words. If there are fewer words, they form one shingle."""
    words = text.lower().split()
    return set(
        zip(*(words[start:] for start in range(min(size, len(words)))), strict=False)
    )


def hashed_shingle_sets(texts: TextBuffer, size: int) -> list[np.ndarray]:
    """Return the ``shingle_set`` of each text as sorted 64-bit hashes."""
    words = texts.words()
    word_hashes = texts.ascii_lowered().hashes(words)
    shingles = window_hashes(word_hashes, size)
    sets = []
    for start, stop in zip(
        words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True
    ):
        if stop - start < size:
            sets.append(window_hashes(word_hashes[start:stop], stop - start))
        else:
            sorted_hashes = np.sort(shingles[start : stop - size + 1])
            sets.append(
                sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            )
    return sets


def compute_similarity_sketches(sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """Return a sketch of ``n_bins`` values per set. The per-bin collision probability is the Jaccard similarity.

    Each round hashes every element to a bin and a value, and each bin keeps its minimum. Rounds repeat, each
    with larger values than the last, until all of a set's bins are filled. After ``n_bins`` rounds, each further
    round targets one fixed bin, so even a single element fills them all. A large set needs only one round,
    whereas standard MinHash hashes every element once per bin.
    """
    sketches = np.full((len(sets), n_bins), _EMPTY_BIN, np.uint64)
    sizes = np.array([len(elements) for elements in sets])
    elements, set_ids, unfilled = (
        np.concatenate(sets),
        offsets_to_group_ids(sizes_to_offsets(sizes)),
        np.flatnonzero(sizes),
    )
    seeds = GOLDEN_GAMMA * np.arange(1, 2 * n_bins + 1, dtype=np.uint64)
    for round_id, seed in enumerate(seeds):
        hashes = mix64(elements + seed)
        bin_ids = (
            ((hashes >> 32) * np.uint64(n_bins) >> 32).view(np.int64)
            if round_id < n_bins
            else round_id - n_bins
        )
        values = np.uint64(round_id << _VALUE_BITS) | (
            hashes * GOLDEN_GAMMA >> 64 - _VALUE_BITS
        )
        np.minimum.at(sketches.reshape(-1), set_ids * n_bins + bin_ids, values)

        has_empty_bins = sketches[unfilled].max(axis=1) == _EMPTY_BIN
        if not has_empty_bins.any():
            break
        if not has_empty_bins.all():
            unfilled = unfilled[has_empty_bins]
            needs_rehash = np.isin(set_ids, unfilled, kind="table")
            elements, set_ids = elements[needs_rehash], set_ids[needs_rehash]
    return sketches


def band_buckets(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return the LSH bucket for each band of each sketch, hashing the band's values together with its index."""
    buckets = np.broadcast_to(
        GOLDEN_GAMMA * np.arange(n_bands, dtype=np.uint64), (len(sketches), n_bands)
    )
    for values in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        buckets = mix64(buckets + values)
    return buckets
