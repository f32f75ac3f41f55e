"""Sparse matrix-vector multiplication on DataFrames."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from copy import copy
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lexitally.plans.joins import broadcast_limit
from lexitally.plans.scratch import cached, materialize
from lexitally.session import (
    ADAPTIVE_EXECUTION,
    SHUFFLE_PARTITIONS,
    bind_to_session,
    clone_session,
)

# Matrix rows with fewer entries than this are never worth splitting into slices.
MIN_SLICE_ENTRIES = 10_000

# A partition needs the minimum size to justify its own task, and is split once it reaches the maximum.
_MIN_ENTRIES_PER_PARTITION = 50_000
_MAX_ENTRIES_PER_PARTITION = 1_000_000

# Each source partition emits a partial sum per target, so fewer, larger partitions shuffle less data.
_MAX_ENTRIES_BY_SOURCE = 8_000_000

# Iterative jobs repeat a few stages on partitions that are already sized and balanced, so skip AQE replanning
# after each shuffle. Omitting codegen IDs lets identical stages reuse one class that the JVM has already optimized.
_LOOP_SETTINGS = {
    ADAPTIVE_EXECUTION: False,
    "spark.sql.codegen.useIdInClassName": False,
}

# A vector with up to this many elements counts as one entry toward the broadcast limit.
_NUMBERS_PER_ENTRY = 16


class SparseMatrix:
    """A sparse matrix backed by materialized ``source, target, weight`` entries.

    Word graphs are skewed: a few rows hold many of the entries. The vectors for the longest rows are
    broadcast, up to the broadcast limit adjusted for vector ``width``. Those rows' entries are
    partitioned by target, so their products are summed locally without a shuffle.

    All other entries are partitioned by source and their partial sums are shuffled, as are the entries of
    any column larger than half a partition. Within this set, rows of that size are salted into slices,
    and their vectors are replicated to each slice. There are at most two such rows and columns per
    partition, which bounds the lists of skewed keys that are collected and broadcast.

    ``row_lengths`` holds the entry count per source; passing it avoids a scan to count them. If the
    matrix is ``symmetric``, the row counts are reused for the columns. Set ``by_target`` to skip
    repartitioning entries that are already partitioned by target.
    """

    def __init__(
        self,
        entries: DataFrame,
        row_lengths: DataFrame | None = None,
        min_slice_entries: int = MIN_SLICE_ENTRIES,
        width: int = 1,
        symmetric: bool = False,
        by_target: bool = False,
    ) -> None:
        spark = self._spark = entries.sparkSession
        lengths_df = (
            materialize(entries.groupBy("source").count())
            if row_lengths is None
            else row_lengths
        )
        lengths_df = lengths_df.toDF("source", "length")
        # Safe to collect: there are fewer than sqrt(2 * num_entries) distinct lengths.
        length_counts = dict(lengths_df.groupBy("length").count().collect())
        num_entries = sum(
            length * num_rows for length, num_rows in length_counts.items()
        )
        self._partitions = _choose_num_partitions(spark, num_entries)
        slice_size = max(min_slice_entries, num_entries / (2 * self._partitions))

        skewed_rows = (
            _find_skewed_keys(lengths_df, slice_size)
            if max(length_counts, default=0) > slice_size
            else None
        )
        skewed_columns = None
        if not by_target:
            skewed_columns = (
                skewed_rows
                if symmetric
                else _find_skewed_keys(entries.groupBy("target").count(), slice_size)
            )
        limit = (
            broadcast_limit(spark)
            * _NUMBERS_PER_ENTRY
            // max(width, _NUMBERS_PER_ENTRY)
        )
        length_cutoff = _max_length_excluding_top(length_counts, limit)
        self._broadcast_rows = broadcast(
            lengths_df.filter(col("length") > length_cutoff).select("source")
        )

        shuffle_dfs = []
        if skewed_columns is not None:
            skewed_targets = broadcast(
                skewed_columns.select(col("source").alias("target"))
            )
            shuffle_dfs.append(entries.join(skewed_targets, "target", "left_semi"))
            entries = entries.join(skewed_targets, "target", "left_anti")
        if length_cutoff:
            shuffle_dfs.append(
                entries.join(self._broadcast_rows, "source", "left_anti")
            )
            entries = entries.join(self._broadcast_rows, "source", "left_semi")
        # Sort by source so that identical columns produce identical floating-point sums.
        partitioned_df = entries.repartition(
            self._partitions, "target"
        ).sortWithinPartitions("source")
        self._by_target = entries if by_target else partitioned_df

        self._by_source = None
        self._long_rows = skewed_rows
        self._keys = ["source"]
        if shuffle_dfs:
            entries = reduce(DataFrame.unionByName, shuffle_dfs)
            if skewed_rows is not None:
                self._keys.append("_slice")
                entries = self._with_slices(entries).withColumn(
                    "_slice", pmod(xxhash64("target"), "_slices")
                )
            num_partitions = _choose_num_partitions(
                spark, num_entries, _MAX_ENTRIES_BY_SOURCE
            )
            partitioned_df = entries.drop("_slices").repartition(
                num_partitions, *self._keys
            )
            self._by_source = partitioned_df.sortWithinPartitions(*self._keys)

    @contextmanager
    def resident(self) -> Iterator[SparseMatrix]:
        """Yield a cached copy of the matrix with matching shuffle partitions, so only vectors are shuffled.

        Its products are bound to a cloned session, leaving the caller's config unchanged.
        """
        session = clone_session(
            self._spark, {SHUFFLE_PARTITIONS: self._partitions, **_LOOP_SETTINGS}
        )
        matrix = copy(self)
        with ExitStack() as stack:
            matrix._by_target = stack.enter_context(
                cached(bind_to_session(self._by_target, session))
            )
            if self._by_source is not None:
                matrix._by_source = stack.enter_context(
                    cached(bind_to_session(self._by_source, session))
                )
            yield matrix

    def gather(
        self, vectors: DataFrame, terms: Mapping[str, Column], by: Sequence[str] = ()
    ) -> DataFrame:
        """Join the entries to their source ``vectors`` and sum ``terms`` per target ``id``."""
        sums = [F.sum(term).alias(name) for name, term in terms.items()]
        partial_dfs = [
            joined_df.groupBy("target", *by).agg(*sums)
            for joined_df in self._spread_parts(vectors)
        ]
        totals_df = reduce(DataFrame.union, partial_dfs)
        if len(partial_dfs) > 1:
            totals_df = totals_df.groupBy("target", *by).agg(
                *[F.sum(name).alias(name) for name in terms]
            )
        return totals_df.withColumnRenamed("target", "id")

    def times(
        self, vectors: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the weighted sum of the source vectors' ``columns`` per target ``id``."""
        return self.gather(
            vectors, {column: expr(f"weight * {column}") for column in columns}, by
        )

    def _spread_parts(self, vectors: DataFrame) -> Iterator[DataFrame]:
        vectors = vectors.withColumnRenamed("id", "source")
        yield self._by_target.join(
            broadcast(vectors.join(self._broadcast_rows, "source", "left_semi")),
            "source",
        )
        if self._by_source is not None:
            if self._long_rows is not None:
                slice_id = explode(sequence(lit(0), col("_slices") - 1))
                vectors = (
                    self._with_slices(vectors)
                    .withColumn("_slice", slice_id)
                    .drop("_slices")
                )
            yield self._by_source.join(vectors.hint("merge"), self._keys).drop("_slice")

    def _with_slices(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast(self._long_rows), "source", "left").fillna(
            {"_slices": 1}
        )


def _find_skewed_keys(lengths_df: DataFrame, slice_size: float) -> DataFrame | None:
    """Return ``source, _slices`` for the rows or columns that need multiple slices, or None if there are none."""
    num_slices = ceil(col("length") / slice_size).alias("_slices")
    skewed_keys = (
        lengths_df.toDF("source", "length")
        .select("source", num_slices)
        .filter(col("_slices") > 1)
        .toArrow()
    )
    return (
        lengths_df.sparkSession.createDataFrame(skewed_keys)
        if len(skewed_keys)
        else None
    )


def _max_length_excluding_top(length_counts: Mapping[int, int], limit: int) -> int:
    """Return the maximum row length after excluding the ``limit`` longest rows, or 0 if none remain."""
    for length in sorted(length_counts, reverse=True):
        limit -= length_counts[length]
        if limit < 0:
            return length
    return 0


def _choose_num_partitions(
    spark: SparkSession, entries: int, max_entries: int = _MAX_ENTRIES_PER_PARTITION
) -> int:
    parallelism = min(
        spark.sparkContext.defaultParallelism, entries // _MIN_ENTRIES_PER_PARTITION + 1
    )
    return max(
        min(parallelism, int(spark.conf.get(SHUFFLE_PARTITIONS))),
        entries // max_entries,
    )
