from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from lexitally.plans.scratch import scratch_scope
from lexitally.session import session_builder, using_settings
from tests import made_up


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        session_builder("lexitally tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.executorEnv.PYTHONPATH", str(Path(__file__).parents[1]))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def free_scratch_space() -> Iterator[None]:
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), {"shards": [("AA", 1), ("AB", 2)]}
    )


@pytest.fixture
def table(spark: SparkSession) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: spark.createDataFrame(
        made_up.make_arrow_table(schema, rows), schema
    )


@pytest.fixture
def corpus(table: Callable[[str, list[tuple]], DataFrame]) -> Callable[..., DataFrame]:
    """Return a factory that builds a single-file corpus from lines of text."""
    schema = "file_id bigint, line_no bigint, line string"
    return lambda *lines: table(
        schema, [(1, line_no, line) for line_no, line in enumerate(lines, 1)]
    )


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(using_settings(spark, overrides))
