"""Intermediate tables written to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from lexitally.session import bind_to_session
from lexitally.sources.filesystem import Location, OwnedFolder
from lexitally.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)
_table_folders: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may do without it."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lexitally-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return an unused shared path that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    return f"{_scratch_folder(spark)}/data"


def _scratch_folder(spark: SparkSession) -> OwnedFolder:
    folder = OwnedFolder(Location(spark, shared_root(spark)), "lexitally")
    folder.remove_on_exit()
    scope_folders = _scoped_folders.get()
    if scope_folders is not None:
        scope_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch data created inside the block on exit. Write or collect any results before then."""
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(table: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Parquet also gives downstream steps column pruning and accurate size statistics, which Spark uses to
    choose broadcast joins. If ``session`` is given, its config applies to this computation only.
    """
    spark = table.sparkSession
    folder = _scratch_folder(spark)
    materialized_df = bind_to_session(
        write_table(bind_to_session(table, session or spark), f"{folder}/data"), spark
    )
    _table_folders[materialized_df] = folder
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialize``, which must not be read again. Others are ignored."""
    for table in tables:
        folder = _table_folders.pop(table, None)
        if folder is not None:
            folder.remove()


def replace_materialized(old: DataFrame, new: DataFrame) -> DataFrame:
    """Materialize the next iteration's state, then release the previous state it was computed from."""
    materialized_df = materialize(new)
    release(old)
    return materialized_df


def summarize(table: DataFrame, **aggregates: Column) -> dict[str, Any]:
    """Compute the named aggregates over the whole table and collect them as a dict."""
    return (
        table.agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .first()
        .asDict()
    )


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to executor memory or disk until the block exits. Lost partitions are recomputed."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()
