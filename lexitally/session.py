"""Recommended Spark settings, and helpers for applying settings without modifying the caller's session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ADAPTIVE_EXECUTION = "spark.sql.adaptive.enabled"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def session_builder(name: str) -> SparkSession.Builder:
    """Return a session builder that uses the master set by spark-submit."""
    # Capturing the Python call site of every column expression accounts for much of the plan construction time.
    return SparkSession.builder.appName(name).config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )


def recommended_settings(spark: SparkSession) -> dict[str, str]:
    """Return the recommended settings, excluding any already set by the cluster or the user."""
    settings = {
        # Streaming state grows with the number of messages and terms, so store it on disk in RocksDB and
        # checkpoint only the changelog.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # A corpus has many small files, and by default each batch launches one listing task per file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def using_settings(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> SparkSession:
    """Clone ``spark`` and apply ``settings`` to the clone only. Both sessions share executors and cached data."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Clone the session with small input splits so that stages that buffer most of their input fit in memory."""
    return clone_session(spark, {"spark.sql.files.maxPartitionBytes": "16m"})


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind ``df`` to another session in this application, so it is planned and run with that session's settings."""
    if df.sparkSession is spark:
        return df
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.queryExecution().analyzed()),
        spark,
    )
