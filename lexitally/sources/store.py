"""Parquet tables updated through versioned commits, each applied exactly once.

A commit is a new folder with the changes to each table. It becomes visible once its marker file exists, so
an interrupted run leaves all tables unchanged. Commits are merged on read, which keeps the cost of a
commit proportional to its changes. When there are too many, a new commit also compacts the
smaller ones before it. A store supports one writer at a time.

Keyed tables are sorted by key hash on write, so a lookup reads only the Parquet row groups and pages
whose hash ranges cover the requested keys. Large key sets overlap every range; in that case, a bitmap of
their hashes filters out most non-matching rows before the shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    expr,
    floor,
    lit,
    pmod,
    shiftright,
    when,
)

from lexitally.plans.joins import broadcast_limit
from lexitally.sources.filesystem import Location, OwnedFolder

_COMMIT_MARKER = "_COMMITTED"
_COMMIT_NAME_PATTERN = re.compile(r"(?P<last>\d+)-from-(?P<first>\d+)-\w+")

_KEY_HASH_COLUMN = "_key_hash"
# Lookup hashes are collected as one range per _FETCHED_BITS-bit prefix, then merged into at most _MAX_HASH_RANGES.
_FETCHED_BITS = 12
_MAX_HASH_RANGES = 64
# Above this many keys, the ranges cover nearly the entire hash space.
_MAX_RANGE_FILTER_KEYS = 4096
# Number of 64-bit words per bitmap row. The bitmap allocates 16 bits per lookup key, up to the broadcast limit.
_BITMAP_WIDTH = 16
_KEYS_PER_BITMAP_ROW = 64


@dataclass(frozen=True)
class StoredTable:
    """A table definition. ``merge`` combines the rows of any consecutive commits into those of a single commit.

    ``key`` lists the lookup key columns.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...] = ()


@dataclass(frozen=True)
class _Commit:
    """A folder containing the changes for versions ``first`` through ``last``."""

    first: int
    last: int
    folder: Location


class Store:
    """A set of tables in one folder that are updated atomically."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Sequence[StoredTable],
        max_commits: int = 16,
    ) -> None:
        self._spark = spark
        self._root = Location(spark, path)
        self._tables = tuple(tables)
        self._max_commits = max_commits
        self._written: dict[str, OwnedFolder] = {}
        self._superseded: list[OwnedFolder] = []

    @property
    def version(self) -> int:
        """The latest committed version, or -1 for a new store."""
        return max((commit.last for commit in self._live_commits()), default=-1)

    def read(self, table: StoredTable, matching: DataFrame | None = None) -> DataFrame:
        """Read a table's current snapshot, optionally semi-joined with the materialized DataFrame ``matching``.

        The join uses the table's key. A table without a key is fully scanned and joined on ``matching``'s columns.
        """
        commits = self._live_commits()
        df = self._rows(table, commits)
        if matching is not None:
            if table.key:
                matching = matching.select(
                    *[col(name).cast(df.schema[name].dataType) for name in table.key]
                )
                df = _prefilter_by_key_hash(df, matching)
            df = df.join(matching, matching.columns, "left_semi")
        df = df.drop(_KEY_HASH_COLUMN)
        return table.merge(df) if len(commits) > 1 else df

    def commit(
        self,
        version: int,
        changes: Mapping[StoredTable, DataFrame],
        in_place: bool = False,
    ) -> None:
        """Apply changes to all tables atomically. Each table's changes must already be merged.

        Use ``in_place`` for bulk loads: it sorts within partitions, which avoids a full shuffle.
        The trade-off is that a key lookup reads a page from every file in that commit.
        """
        if version <= self.version:
            raise ValueError(f"version {version} is already committed in {self._root}")
        to_compact = self._commits_to_take_in()
        folder = OwnedFolder(
            self._root,
            f"{version:012d}-from-{to_compact[0].first if to_compact else version}",
        )
        for table in self._tables:
            existing_df = self._rows(table, to_compact).drop(_KEY_HASH_COLUMN)
            df = changes[table].select(*existing_df.columns)
            if to_compact:
                df = table.merge(existing_df.union(df))
            if table.key:
                typed_key = [
                    col(name).cast(existing_df.schema[name].dataType)
                    for name in table.key
                ]
                df = df.withColumn(_KEY_HASH_COLUMN, F.hash(*typed_key))
                df = (
                    df.sortWithinPartitions(_KEY_HASH_COLUMN)
                    if in_place
                    else df.orderBy(_KEY_HASH_COLUMN)
                )
            df.write.parquet(str(folder / table.name), compression="zstd")
        (folder / _COMMIT_MARKER).make_empty_file()
        self._written[folder.name] = folder
        if to_compact:
            self._retire({commit.folder.name for commit in to_compact})

    def _rows(self, table: StoredTable, commits: Sequence[_Commit]) -> DataFrame:
        folders = [(commit.folder / table.name).pattern for commit in commits]
        return self._spark.read.schema(
            f"{table.schema}, {_KEY_HASH_COLUMN} int"
        ).parquet(*folders)

    def _live_commits(self) -> list[_Commit]:
        """Return the completed commits that have not been superseded by compaction, oldest first."""
        live, min_covered = [], math.inf
        for name in reversed(self._root.names()):
            versions = _COMMIT_NAME_PATTERN.fullmatch(name)
            if (
                versions
                and int(versions["last"]) < min_covered
                and (self._root / name / _COMMIT_MARKER).exists()
            ):
                min_covered = int(versions["first"])
                live.append(
                    _Commit(min_covered, int(versions["last"]), self._root / name)
                )
        return live[::-1]

    def _commits_to_take_in(self) -> list[_Commit]:
        """Select commits to compact. Later commits must add up to a commit's size, so large ones are rarely rewritten."""
        commits = self._live_commits()
        if len(commits) < self._max_commits:
            return []
        sizes = [commit.folder.size() for commit in commits]
        eligible_indices = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        return commits[next(eligible_indices, -1) :]

    def _retire(self, names: set[str]) -> None:
        """Delete this run's superseded commits, deferred by one compaction so that active readers can finish."""
        for folder in self._superseded:
            folder.remove()
        self._superseded = [
            self._written.pop(name) for name in names & self._written.keys()
        ]


def _prefilter_by_key_hash(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter rows by key hash without shuffling them. Keeps all matches, and possibly some false positives."""
    key_count = keys.count()
    if key_count <= _MAX_RANGE_FILTER_KEYS:
        return df.filter(_build_hash_range_filter(keys))
    num_bitmap_rows = (
        min(key_count // _KEYS_PER_BITMAP_ROW, broadcast_limit(df.sparkSession)) + 1
    )
    row_index = pmod(
        floor(col(_KEY_HASH_COLUMN) / (64 * _BITMAP_WIDTH)), lit(num_bitmap_rows)
    )
    slot = pmod(shiftright(_KEY_HASH_COLUMN, 6), lit(_BITMAP_WIDTH))
    mask = expr(f"shiftleft(1L, {_KEY_HASH_COLUMN} & 63)")
    bits = array(
        *[
            bit_or(when(slot == index, mask).otherwise(0))
            for index in range(_BITMAP_WIDTH)
        ]
    )
    hashes = keys.select(F.hash(*keys.columns).alias(_KEY_HASH_COLUMN)).withColumn(
        "_line", row_index
    )
    bitmap = hashes.repartition("_line").groupBy("_line").agg(bits.alias("_bits"))
    joined_df = df.join(broadcast(bitmap), row_index == col("_line"), "left")
    return joined_df.filter(
        (col("_bits")[slot].bitwiseAND(mask) != 0) | col(_KEY_HASH_COLUMN).isNull()
    ).select(*df.columns)


def _build_hash_range_filter(keys: DataFrame) -> Column:
    """Build a Parquet pushdown filter from a few ranges covering the key hashes, split at the widest gaps."""
    hashes = keys.select(F.hash(*keys.columns).alias(_KEY_HASH_COLUMN))
    buckets = hashes.groupBy(shiftright(_KEY_HASH_COLUMN, 32 - _FETCHED_BITS)).agg(
        F.min(_KEY_HASH_COLUMN), F.max(_KEY_HASH_COLUMN)
    )
    intervals = sorted((low, high) for _, low, high in buckets.collect())
    if not intervals:
        return lit(False)
    gaps = sorted(
        ((high, low) for (_, high), (low, _) in pairwise(intervals)),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [
            intervals[0][0],
            intervals[-1][1],
            *(bound for gap in gaps[: _MAX_HASH_RANGES - 1] for bound in gap),
        ]
    )
    ranges = zip(bounds[::2], bounds[1::2], strict=True)
    in_range = expr(
        " OR ".join(
            f"({_KEY_HASH_COLUMN} >= {low} AND {_KEY_HASH_COLUMN} <= {high})"
            for low, high in ranges
        )
    )
    # Commits that were written without hashes are read in full.
    return in_range | col(_KEY_HASH_COLUMN).isNull()
