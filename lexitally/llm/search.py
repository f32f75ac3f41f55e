"""Exact top-k search by branch and bound over vectors in a columnar layout (based on de Vries et al., 2002)."""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from lexitally.llm.buffers import group_offsets, concat_ranges
from lexitally.llm.frames import settle
from lexitally.plans.top_k import top_k

_DIMENSION_BLOCKS = 8
_QUERY_BATCH_SIZE = 64
_MAX_TILE_SIZE = 2048
# Once at most this fraction of pairs survives pruning, a sparse list is cheaper than the dense matrix.
_COMPACTION_THRESHOLD = 0.05
# Bounds are widened by this fraction of the product of the two norms, which far exceeds their rounding error.
_BOUND_TOLERANCE = 1e-9


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    exclude_same_id: bool = True,
    query_block: int = 16384,
    candidate_block: int = 16384,
    wave_blocks: int = 2,
) -> DataFrame:
    """Return the ``k`` largest inner products per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an array column ``embedding``. Ties go to the smaller id. Integer vectors
    produce exact ``long`` scores, or raise if those could overflow; other types produce doubles. Rows with a
    null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are zero-padded.
    Rows are deduplicated; distinct vectors with the same id are separate candidates, but share one result
    list as queries.

    Each task searches one candidate block for one query block, so the block sizes (in rows) bound its memory.
    Queries run in waves of ``wave_blocks`` blocks, so peak shuffle storage grows only with the candidates.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = _prepare_vectors(queries, score_type), _prepare_vectors(
        candidates, score_type
    )
    num_queries = max(queries.count(), 1)
    num_candidate_blocks = max(math.ceil(candidates.count() / candidate_block), 1)
    num_waves = math.ceil(num_queries / (query_block * wave_blocks))
    # Split each wave into smaller query blocks if full-size blocks would leave cores idle.
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    min_query_blocks = min(
        2 * parallelism / num_candidate_blocks,
        num_queries / num_waves / _QUERY_BATCH_SIZE,
    )
    num_query_blocks = math.ceil(
        max(num_queries / num_waves / query_block, min_query_blocks)
    )
    partition_cols = {
        "wave": pmod(F.hash("vec_id"), lit(num_waves)),
        "across": _hash_block_id(num_query_blocks),
    }
    queries = queries.withColumns(partition_cols).withColumn(
        "down", _explode_block_ids(num_candidate_blocks)
    )
    candidates = candidates.withColumn("down", _hash_block_id(num_candidate_blocks))
    candidates = candidates.withColumn("across", _explode_block_ids(num_query_blocks))

    def search_block(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(query_table, candidate_table, k, exclude_same_id)

    def search_wave(wave: int) -> DataFrame:
        wave_queries = queries.where(col("wave") == wave)
        blocks = wave_queries.groupBy("across", "down").cogroup(
            candidates.groupBy("across", "down")
        )
        hits = blocks.applyInArrow(
            search_block, f"query_id long, vec_id long, score {score_type}"
        )
        top_hits = top_k(
            hits, k, [desc("score"), "vec_id"], by=["query_id"], rank="rank"
        )
        return settle(top_hits.select("query_id", "rank", "vec_id", "score"))

    return reduce(DataFrame.union, map(search_wave, range(num_waves)))


def _prepare_vectors(vectors: DataFrame, score_type: str) -> DataFrame:
    is_finite = forall(
        "embedding", lambda component: F.abs(component.cast("double")) < math.inf
    )
    valid_df = vectors.where(col("vec_id").isNotNull() & is_finite)
    typed_df = valid_df.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{score_type}>")
    )
    return settle(typed_df.distinct())


def _hash_block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


class _Vectors(NamedTuple):
    """Vectors in dimension-major layout, with their residual norms from each dimension block onward."""

    ids: np.ndarray
    dimensions: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, block_width: int) -> _Vectors:
        vectors = table["embedding"].combine_chunks()
        values = vectors.flatten().to_numpy()
        padded = np.zeros((len(vectors), block_width * _DIMENSION_BLOCKS), values.dtype)
        padded[
            np.arange(padded.shape[1]) < vectors.value_lengths().to_numpy()[:, None]
        ] = values
        dimensions = np.ascontiguousarray(padded.T).reshape(
            _DIMENSION_BLOCKS, block_width, len(vectors)
        )
        squared_norms = np.square(dimensions, dtype=np.float64).sum(axis=1)
        remaining = np.vstack(
            [
                np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1]),
                np.zeros(len(vectors)),
            ]
        )
        return cls(
            table["vec_id"].to_numpy(),
            dimensions,
            remaining + math.sqrt(_BOUND_TOLERANCE) * remaining[0],
        )

    def part(self, start: int, stop: int) -> _Vectors:
        return _Vectors(*(field[..., start:stop] for field in self))


class _Hits(NamedTuple):
    """Scored pairs, identified by query index and candidate id."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def merged(self, other: _Hits, k: int) -> _Hits:
        """Merge with ``other`` and return the top ``k`` hits per query, in descending score order."""
        combined = _Hits(*map(np.concatenate, zip(self, other, strict=True)))
        order = np.lexsort((combined.ids, -combined.scores, combined.queries))
        offsets = group_offsets(combined.queries[order])
        order = order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]
        return _Hits(*(field[order] for field in combined))

    def floors(self, num_queries: int, k: int) -> np.ndarray:
        """Return each query's pruning threshold: its k-th best score, or ``-inf`` with fewer than ``k`` hits."""
        thresholds = np.full(num_queries, -np.inf)
        offsets = group_offsets(self.queries)
        kth_indices = offsets[1:][np.diff(offsets) == k] - 1
        thresholds[self.queries[kth_indices]] = self.scores[kth_indices]
        return thresholds


def _search_block(
    query_rows: pa.Table, candidate_rows: pa.Table, k: int, exclude_same_id: bool
) -> pa.Table:
    score_type = query_rows.schema.field("embedding").type.value_type
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )
    if not len(query_rows) or not len(candidate_rows):
        return schema.empty_table()
    max_dim = max(
        pc.max(pc.list_value_length(rows["embedding"])).as_py()
        for rows in (query_rows, candidate_rows)
    )
    width = math.ceil(max_dim / _DIMENSION_BLOCKS)
    queries, candidates = _cast_to_double_if_exact(
        _Vectors.of(query_rows, width), _Vectors.of(candidate_rows, width)
    )

    result_batches = []
    for batch_start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
        batch = queries.part(batch_start, batch_start + _QUERY_BATCH_SIZE)
        top_hits = _Hits(
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, batch.dimensions.dtype),
        )
        start = 0
        while start < len(candidates.ids):
            # Start with small tiles to establish pruning thresholds before scoring the large ones.
            stop = start + min(max(2 * start, 4 * k), _MAX_TILE_SIZE)
            hits = _score_with_pruning(
                batch, candidates.part(start, stop), top_hits.floors(len(batch.ids), k)
            )
            if exclude_same_id:
                hits = _Hits(
                    *(field[hits.ids != batch.ids[hits.queries]] for field in hits)
                )
            top_hits, start = top_hits.merged(hits, k), stop
        scores = top_hits.scores.astype(score_type.to_pandas_dtype())
        result_batches.append(
            pa.record_batch(
                [batch.ids[top_hits.queries], top_hits.ids, scores], schema=schema
            )
        )
    return pa.Table.from_batches(result_batches)


def _cast_to_double_if_exact(queries: _Vectors, candidates: _Vectors) -> list[_Vectors]:
    """Cast integer vectors to doubles if their inner products can be computed without loss of precision."""
    score_bound = queries.remaining.max() * candidates.remaining.max()
    if score_bound < 2.0**53:
        return [
            side._replace(dimensions=side.dimensions.astype(np.float64))
            for side in (queries, candidates)
        ]
    if score_bound >= 2.0**63 and queries.dimensions.dtype.kind == "i":
        raise OverflowError(
            "the inner products of these integer vectors may not fit 64 bits"
        )
    return [queries, candidates]


def _score_with_pruning(
    queries: _Vectors, tile: _Vectors, thresholds: np.ndarray
) -> _Hits:
    """Return the pairs that meet their query's threshold, with their full scores.

    After each dimension block, a score can grow by at most the product of the two residual norms (Cauchy-Schwarz).
    """
    partial_scores = np.zeros(
        (len(queries.ids), len(tile.ids)), queries.dimensions.dtype
    )
    for n_scored in range(1, _DIMENSION_BLOCKS + 1):
        partial_scores += (
            queries.dimensions[n_scored - 1].T @ tile.dimensions[n_scored - 1]
        )
        active = (
            partial_scores
            + np.outer(queries.remaining[n_scored], tile.remaining[n_scored])
            >= thresholds[:, None]
        )
        if np.count_nonzero(active) <= _COMPACTION_THRESHOLD * active.size:
            break

    rows, columns = np.divmod(np.flatnonzero(active), len(tile.ids))
    scores = partial_scores[rows, columns]
    for block in range(n_scored, _DIMENSION_BLOCKS):
        scores += (
            queries.dimensions[block].take(rows, 1)
            * tile.dimensions[block].take(columns, 1)
        ).sum(axis=0)
        active = (
            scores
            + queries.remaining[block + 1, rows] * tile.remaining[block + 1, columns]
            >= thresholds[rows]
        )
        rows = rows[active]
        columns = columns[active]
        scores = scores[active]
    return _Hits(rows, tile.ids[columns], scores)
