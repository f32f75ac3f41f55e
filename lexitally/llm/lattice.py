"""SentencePiece vocabulary with batched sampling from the segmentation lattice."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from lexitally.llm.buffers import (
    GOLDEN_GAMMA,
    TextBuffer,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

# Pieces never cross a word boundary. Words longer than this are also split, which bounds the lattice depth.
MAX_WORD_BYTES = 256

_SPACE, _SPACE_MARK = ord(" "), "▁"
_PROBABILITY_BITS = 32


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The surface bytes and log probability of each piece, and the fallback piece id for each byte value."""

    surfaces: list[bytes]
    log_chances: np.ndarray
    byte_pieces: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Load a model with byte fallback. Its normalization rules are skipped because they are lossy.

        Unigram scores are log probabilities. BPE scores are only ranks, so probabilities follow Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(model.is_byte, byte_pieces.tolist())):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text"
            )
        surfaces = [
            model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode() for piece in ids
        ]
        for piece in ids:
            if (
                model.is_control(piece)
                or model.is_unknown(piece)
                or model.is_unused(piece)
            ):
                surfaces[piece] = b""
        for byte, piece in enumerate(byte_pieces):
            surfaces[piece] = bytes([byte])

        scores = np.array([model.get_score(piece) for piece in ids])
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        return cls(surfaces, scores, byte_pieces)

    def sample(
        self, texts: TextBuffer, seeds: np.ndarray, alpha: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one segmentation per text, weighted by ``probability ** alpha``. Return piece ids and offsets.

        Forward filtering runs once per distinct word, and backward sampling once per occurrence. Each random
        draw hashes the text's seed and the position in the text, so it is independent of the rest of the batch.
        """
        non_empty = np.diff(texts.offsets) > 0
        texts = TextBuffer(
            np.insert(texts.data, texts.offsets[:-1][non_empty], _SPACE),
            texts.offsets + sizes_to_offsets(non_empty),
        )
        bounds = _word_bounds(texts)
        words = TextBuffer(texts.data, bounds).to_arrow().dictionary_encode()
        lattice = _forward_filter(self, TextBuffer.of(words.dictionary), alpha)

        words_per_text = np.diff(np.searchsorted(bounds, texts.offsets))
        rng_streams = np.repeat(
            mix64(seeds) - GOLDEN_GAMMA * texts.offsets[:-1].view(np.uint64),
            words_per_text,
        )
        nodes = lattice.last_nodes[words.indices.to_numpy()]
        positions = bounds[1:]
        piece_ending_at = np.full(len(texts.data) + 1, -1, np.int32)
        while len(nodes):
            draws = (
                mix64(rng_streams + GOLDEN_GAMMA * positions.view(np.uint64))
                >> 64 - _PROBABILITY_BITS
            )
            edges = lattice.choose(nodes, draws.view(np.int64))
            piece_ending_at[positions] = pieces = lattice.pieces[edges]
            nodes = lattice.sources[edges]
            positions = positions - self.sizes[pieces]
            active = np.flatnonzero(nodes >= 0)
            nodes = nodes[active]
            positions = positions[active]
            rng_streams = rng_streams[active]
        ends = np.flatnonzero(piece_ending_at >= 0)
        return piece_ending_at[ends], np.searchsorted(ends, texts.offsets, "right")

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> TextBuffer:
        """Decode piece ids to texts, stripping the leading space added by encoding. Control pieces are skipped."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.surfaces):
            raise ValueError(f"piece ids must be from 0 to {len(self.surfaces) - 1}")
        decoded = TextBuffer.of(self._surface_array.take(ids))
        bounds = decoded.offsets[offsets]
        has_prefix = np.diff(bounds) > 0
        has_prefix[has_prefix] = decoded.data[bounds[:-1][has_prefix]] == _SPACE
        return TextBuffer(
            np.delete(decoded.data, bounds[:-1][has_prefix]),
            bounds - sizes_to_offsets(has_prefix),
        )

    def matches(self, words: TextBuffer) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the start offsets and ids of the pieces found within words, for each byte length from one up."""
        edges, node_pieces = self._trie
        at_word_end = np.zeros(len(words.data) + 1, bool)
        at_word_end[words.offsets] = True
        in_known_character = np.zeros(len(words.data), bool)
        starts = np.arange(len(words.data))
        nodes = np.zeros(len(words.data), np.int64)
        matches = []
        while len(starts):
            size = len(matches) + 1
            nodes = edges.get_indexer(nodes * 256 + words.data[starts + (size - 1)]) + 1
            pieces = node_pieces[nodes]
            terminal = np.flatnonzero(pieces >= 0)
            matches.append((starts[terminal], pieces[terminal]))
            if size <= 4:
                char_starts = matches[-1][0][self._is_character[matches[-1][1]]]
                in_known_character[char_starts[:, None] + np.arange(size)] = True
            active = np.flatnonzero((nodes > 0) & ~at_word_end[starts + size])
            starts, nodes = starts[active], nodes[active]

        unknown = np.flatnonzero(~in_known_character)
        if len(unknown):
            matches[0] = (
                np.append(matches[0][0], unknown),
                np.append(matches[0][1], self.byte_pieces[words.data[unknown]]),
            )
        return matches

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.array([len(surface) for surface in self.surfaces])

    @cached_property
    def _surface_array(self) -> pa.Array:
        return pa.array(self.surfaces, pa.large_binary())

    @cached_property
    def _is_character(self) -> np.ndarray:
        return np.array(
            [len(surface.decode(errors="ignore")) == 1 for surface in self.surfaces]
        )

    @cached_property
    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """Trie edges and each node's piece id (or -1). Edge ``i``, keyed ``parent * 256 + byte``, leads to node ``i + 1``."""
        children = {}
        pieces = {}
        fallback_ids = set(self.byte_pieces.tolist())
        for piece, surface in enumerate(self.surfaces):
            if surface and piece not in fallback_ids:
                node = 0
                for byte in surface:
                    node = children.setdefault(node * 256 + byte, len(children) + 1)
                pieces[node] = piece
        node_pieces = np.full(len(children) + 1, -1, np.int32)
        node_pieces[list(pieces)] = list(pieces.values())
        return pd.Index(list(children), np.int64), node_pieces


class _Lattice(NamedTuple):
    """Segmentation lattice for a batch of words: one node after each byte, with incoming edges longest first.

    Each edge stores its piece id, its source node (-1 at the start of a word), and its cumulative probability
    threshold ``passed_from``. A random draw at or above the threshold selects a later edge.
    """

    last_nodes: np.ndarray
    first_edges: np.ndarray
    pieces: np.ndarray
    sources: np.ndarray
    passed_from: np.ndarray

    def choose(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        edges = self.first_edges[nodes]
        pending = np.flatnonzero(draws >= self.passed_from[edges])
        while len(pending):
            edges[pending] += 1
            pending = pending[draws[pending] >= self.passed_from[edges[pending]]]
        return edges


def _word_bounds(texts: TextBuffer) -> np.ndarray:
    """Return word offsets. Words include their leading spaces, and overlong ones are split at character boundaries."""
    is_space = texts.data == _SPACE
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[texts.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    long_words = np.flatnonzero(np.diff(bounds) > MAX_WORD_BYTES)
    n_splits = (bounds[long_words + 1] - bounds[long_words] - 1) // MAX_WORD_BYTES
    splits = np.repeat(bounds[long_words], n_splits) + MAX_WORD_BYTES * concat_ranges(
        np.ones_like(n_splits), n_splits
    )
    for _ in range(3):
        splits -= texts.data[splits] & 0xC0 == 0x80
    return np.insert(bounds, np.repeat(long_words + 1, n_splits), splits)


def _forward_filter(
    vocabulary: Vocabulary, words: TextBuffer, alpha: float
) -> _Lattice:
    """Build the lattice by summing the path weights into each node and normalizing its incoming edges."""
    # Number nodes by depth within the word, so each step of the forward pass reads a contiguous slice of edges.
    depths = concat_ranges(
        np.zeros_like(words.offsets[1:]), np.diff(words.offsets)
    ).astype(np.uint16)
    node_after = np.empty(len(depths), np.int32)
    node_after[np.argsort(depths, kind="stable")] = np.arange(
        len(depths), dtype=np.int32
    )
    node_before = np.where(depths > 0, np.roll(node_after, 1), np.int32(-1))

    matches = vocabulary.matches(words)
    targets = [
        node_after[starts + last_byte_offset]
        for last_byte_offset, (starts, _) in enumerate(matches)
    ]
    in_degrees = np.bincount(
        np.concatenate([np.empty(0, np.int32), *targets]), minlength=len(depths)
    )
    first_edges = sizes_to_offsets(in_degrees)
    pieces, sources = np.empty((2, first_edges[-1]), np.int32)
    write_cursors = first_edges[1:].copy()
    for (starts, piece_ids), nodes in zip(matches, targets, strict=True):
        write_cursors[nodes] = edges = write_cursors[nodes] - 1
        pieces[edges], sources[edges] = piece_ids, node_before[starts]

    log_weights = alpha * vocabulary.log_chances
    log_sums = np.zeros(len(depths) + 1)
    cdf_thresholds = np.empty(len(pieces), np.int64)
    depth_offsets = sizes_to_offsets(np.bincount(depths))
    for low, high in zip(depth_offsets[:-1], depth_offsets[1:], strict=True):
        edges = slice(first_edges[low], first_edges[high])
        nodes = np.repeat(np.arange(high - low), in_degrees[low:high])
        scores = log_sums[sources[edges]] + log_weights[pieces[edges]]
        max_scores = np.full(high - low, -np.inf)
        np.maximum.at(max_scores, nodes, scores)
        weights = np.exp(scores - max_scores[nodes])
        # A node's top-scoring edge has weight 1. Only nodes inside a multi-byte character have no incoming edges.
        sums = np.maximum(np.bincount(nodes, weights, high - low), 1)
        log_sums[low:high] = max_scores + np.log(sums)
        # Accumulate probabilities as integers so that rounding does not depend on earlier nodes in the batch.
        cumulative = sizes_to_offsets(
            (weights * (2.0**_PROBABILITY_BITS / sums)[nodes]).astype(np.int64)
        )
        cdf_thresholds[edges] = (
            cumulative[1:] - cumulative[first_edges[low:high] - edges.start][nodes]
        )
    cdf_thresholds[first_edges[1:] - 1] = 1 << _PROBABILITY_BITS
    return _Lattice(
        node_after[words.offsets[1:] - 1], first_edges, pieces, sources, cdf_thresholds
    )
