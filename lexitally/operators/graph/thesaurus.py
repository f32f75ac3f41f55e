"""Approximate nearest-neighbour search over the whole vocabulary, at a cost linear in its size.

Two stripes have a high cosine similarity when both have large weights on the same neighbours, so the search
uses a pruned inverted index:

1. A word's *profile* holds the highest-weight entries of its stripe, divided by the norm of the full stripe.
   Neighbours unique to one word contribute to no dot product and are dropped.
2. Each neighbour defines a bucket, whose *candidates* are the words whose profiles weight it most. An extra
   global bucket has the highest-degree words as candidates, since they are weakly similar to many words.
3. Each word queries the global bucket and those of its top neighbours, and compares profiles with the candidates.
4. The top-scoring candidates become the word's matches, and are rescored by exact cosine over the full stripes.

Only match selection is approximate, and it is validated against an exact search on a random sample of words.
If quality on the sample is too low, the low-scoring words are retried with larger search parameters and keep
their best matches. The parameters are capped so that the cost stays linear; missing the quality target at the
cap raises an error.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from lexitally.functions.draws import hash_uniform
from lexitally.functions.tokens import SIGN_EXCLUDED_RULES, TokenRules
from lexitally.operators.graph.similarity import WordStripes
from lexitally.operators.graph.token_graph import TokenGraph
from lexitally.plans.joins import lookup_join, split_lookup_join
from lexitally.plans.scratch import materialize, release, replace_materialized
from lexitally.plans.top_k import top_k
from lexitally.session import with_small_splits

# Buckets are split into slices that pair about this many queries with at most this many candidates.
_QUERIES_PER_SLICE = 512
_CANDIDATES_PER_SLICE = 256

# Most slices are tiny, so they are batched to give each UDF call about this many queries in total.
_QUERIES_PER_BATCH = 4096

# Number of words sampled to validate search quality.
_QUALITY_SAMPLE_SIZE = 128

# A wider search retries the lowest-scoring words, up to the score that covers this fraction of the sample's shortfall.
_WIDENING_SHORTFALL_RATIO = 0.9


@dataclass(frozen=True)
class SearchParams:
    """Limits on entries per profile, buckets queried per word, and candidates per bucket (``champions``)."""

    profile_entries: int = 64
    buckets_per_word: int = 10
    champions: int = 256

    def doubled(self, limit: SearchParams) -> SearchParams:
        """Return a copy with each parameter doubled up to ``limit``, never reducing its current value."""
        bounds = zip(astuple(self), astuple(limit), strict=True)
        return SearchParams(
            *(max(current, min(2 * current, maximum)) for current, maximum in bounds)
        )


DEFAULT_SEARCH_PARAMS = SearchParams()
MAX_SEARCH_PARAMS = SearchParams(512, 80, 4096)


def approx_similar_words(
    lines: DataFrame,
    k: int = 5,
    min_count: int = 10,
    min_quality: float = 0.95,
    effort: SearchParams = DEFAULT_SEARCH_PARAMS,
    rules: TokenRules = SIGN_EXCLUDED_RULES,
    max_effort: SearchParams = MAX_SEARCH_PARAMS,
) -> DataFrame:
    """Return up to ``k`` rows of ``word, other_word, cosine`` for each word occurring at least ``min_count`` times.

    On the validation sample, the cosines sum to at least ``min_quality`` times the sum from an exact search.
    """
    if not 0 <= min_quality < 1:
        raise ValueError(f"min_quality must be from 0 to below 1, not {min_quality}")
    stripes = WordStripes(TokenGraph(lines, rules), min_count)
    probes = materialize(
        top_k(stripes.words, _QUALITY_SAMPLE_SIZE, [hash_uniform("id")], rank="probe")
    )
    sample = probes.select("word")
    exact_sums = _collect_cosine_sums(
        sample, stripes.best_matches(probes, k, min_count)
    )
    matches = _search_similar_words(stripes, stripes.words, k, effort)
    while (
        approx_sums := _collect_cosine_sums(sample, matches)
    ).sum() < min_quality * exact_sums.sum():
        if effort.doubled(max_effort) == effort:
            raise RuntimeError(
                f"the search reached only {approx_sums.sum() / exact_sums.sum():.1%}; raise max_effort"
            )
        effort = effort.doubled(max_effort)
        order = np.argsort(approx_sums)
        shortfall = np.cumsum((exact_sums - approx_sums)[order])
        retry_threshold = approx_sums[order][
            np.argmax(shortfall >= _WIDENING_SHORTFALL_RATIO * shortfall[-1])
        ]
        retry_matches = _search_similar_words(
            stripes,
            _with_cosine_sums(stripes.words, matches).filter(
                col("sum") <= retry_threshold + 1e-9
            ),
            k,
            effort,
        )
        merged = (
            matches.union(retry_matches)
            .groupBy("word", "other_word")
            .agg(F.max("cosine").alias("cosine"))
        )
        matches = replace_materialized(
            matches, top_k(merged, k, [desc("cosine"), "other_word"], ["word"])
        )
        release(retry_matches)
    return matches


def _with_cosine_sums(words: DataFrame, matches: DataFrame) -> DataFrame:
    sums = matches.groupBy("word").agg(F.sum("cosine").alias("sum"))
    return words.join(sums, "word", "left").fillna({"sum": 0.0})


def _collect_cosine_sums(sample: DataFrame, matches: DataFrame) -> np.ndarray:
    return (
        _with_cosine_sums(sample, matches).toArrow().sort_by("word")["sum"].to_numpy()
    )


def _search_similar_words(
    stripes: WordStripes, query_words: DataFrame, k: int, effort: SearchParams
) -> DataFrame:
    """Find and materialize the approximate top ``k`` matches for each ``id`` in ``query_words``."""
    profiles = materialize(
        _build_profiles(stripes, effort.profile_entries),
        with_small_splits(query_words.sparkSession),
    )
    num_batches = profiles.count() * effort.buckets_per_word // _QUERIES_PER_BATCH + 1
    candidates = (
        _build_bucket_slices(profiles, query_words, effort)
        .groupBy(pmod(xxhash64("bucket", "slice"), num_batches))
        .applyInArrow(
            _make_top_candidates_fn(k), "id bigint, other_id bigint, score float"
        )
        .groupBy("id", "other_id")
        .agg(F.max("score").alias("score"))
    )
    matches = materialize(
        stripes.cosines(
            top_k(candidates, k, [desc("score"), "other_id"], ["id"]).drop("score")
        )
    )
    release(profiles)
    return matches


def _build_profiles(stripes: WordStripes, max_entries: int) -> DataFrame:
    """Return each word's ``id``, ``degree`` and ``profile``, with profile entries sorted by descending weight."""
    edges = stripes.entries.toDF("id", "bucket", "weight")
    shared_buckets = materialize(
        edges.groupBy("bucket").count().filter(col("count") > 1)
    )
    shared_edges = split_lookup_join(edges, shared_buckets, ["bucket"], "count").drop(
        "count"
    )
    entry = struct((col("weight") / col("norm")).cast("float").alias("pull"), "bucket")
    return (
        top_k(shared_edges, max_entries, [desc("weight"), desc("bucket")], ["id"])
        .join(stripes.words, "id")
        .groupBy("id", "degree")
        .agg(sort_array(collect_list(entry), asc=False).alias("profile"))
    )


def _build_bucket_slices(
    profiles: DataFrame, query_words: DataFrame, effort: SearchParams
) -> DataFrame:
    """Return the words and profiles in each ``bucket`` and ``slice``, with candidates flagged as ``champion``."""
    global_bucket = struct(
        col("degree").cast("float").alias("pull"), lit(0).alias("bucket")
    )
    word_buckets = concat(
        F.slice("profile", 1, effort.buckets_per_word), array(global_bucket)
    )
    postings = profiles.select("id", inline(word_buckets))
    buckets = materialize(postings.groupBy("bucket").count().filter(col("count") > 1))

    # A bucket's slices form a grid. Each query is replicated across one row, and each candidate down one column.
    num_rows = ceil(col("count") / _QUERIES_PER_SLICE)
    num_columns = ceil(least("count", lit(effort.champions)) / _CANDIDATES_PER_SLICE)

    def assign_slices(
        words: DataFrame, row: Column, column: Column, is_candidate: bool
    ) -> DataFrame:
        cells = words.withColumn("row", row).withColumn("column", column)
        slice_id = col("row") * num_columns + col("column")
        return cells.select(
            "bucket", slice_id.alias("slice"), "id", lit(is_candidate).alias("champion")
        )

    queries = assign_slices(
        lookup_join(
            postings.join(query_words, "id", "left_semi"), buckets, ["bucket"], "count"
        ),
        row=pmod(xxhash64("id"), num_rows),
        column=explode(sequence(lit(0), num_columns - 1)),
        is_candidate=False,
    )
    candidates = assign_slices(
        top_k(
            postings, effort.champions, [desc("pull"), "id"], ["bucket"], rank="place"
        ).join(buckets, "bucket"),
        row=explode(sequence(lit(0), num_rows - 1)),
        column=floor((col("place") - 1) / _CANDIDATES_PER_SLICE),
        is_candidate=True,
    )
    profile_arrays = profiles.select(
        "id", col("profile.bucket").alias("keys"), col("profile.pull").alias("pulls")
    )
    return queries.union(candidates).join(profile_arrays, "id")


def _make_top_candidates_fn(k: int) -> Callable[[pa.Table], pa.Table]:
    """Build the Arrow UDF that selects the top ``k`` candidates per query and slice in a batch."""

    def to_padded_matrix(lists: pa.ListArray) -> np.ndarray:
        lengths = lists.value_lengths().to_numpy()
        values = lists.flatten().to_numpy()
        matrix = np.zeros((len(lengths), lengths.max()), values.dtype)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
        return matrix

    def score_slice(
        keys: np.ndarray, weights: np.ndarray, is_candidate: np.ndarray
    ) -> np.ndarray:
        """Compute the dot products between one slice's queries (rows) and candidates (columns)."""
        neighbors = np.unique(keys, return_inverse=True)[1].reshape(keys.shape)
        column, entry = np.nonzero(weights[is_candidate])
        candidate_matrix = np.zeros(
            (neighbors.max() + 1, is_candidate.sum()), np.float32
        )
        candidate_matrix[neighbors[is_candidate][column, entry], column] = weights[
            is_candidate
        ][column, entry]
        return np.einsum(
            "ve,vec->vc",
            weights[~is_candidate],
            candidate_matrix[neighbors[~is_candidate]],
        )

    def score_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by(
            [(name, "ascending") for name in ("bucket", "slice", "id")]
        )
        keys, weights = (
            to_padded_matrix(batch[name].combine_chunks()) for name in ("keys", "pulls")
        )
        ids, bucket_ids, slice_ids, is_candidate = (
            batch[name].to_numpy() for name in ("id", "bucket", "slice", "champion")
        )
        slice_starts = (
            np.flatnonzero(
                (bucket_ids[1:] != bucket_ids[:-1]) | (slice_ids[1:] != slice_ids[:-1])
            )
            + 1
        )

        matches = []
        for rows in np.split(np.arange(len(batch)), slice_starts):
            query_ids = ids[rows[~is_candidate[rows]]]
            candidate_ids = ids[rows[is_candidate[rows]]]
            scores = score_slice(keys[rows], weights[rows], is_candidate[rows])
            scores[query_ids[:, None] == candidate_ids] = 0
            top_idx = np.argsort(-scores, axis=1)[:, :k]
            top_scores = np.take_along_axis(scores, top_idx, axis=1)
            query_idx, rank = np.nonzero(top_scores)
            matches.append(
                (
                    query_ids[query_idx],
                    candidate_ids[top_idx[query_idx, rank]],
                    top_scores[query_idx, rank],
                )
            )
        return pa.table(
            list(map(np.concatenate, zip(*matches, strict=True))),
            names=["id", "other_id", "score"],
        )

    return score_batch
