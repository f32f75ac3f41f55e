from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Names that collide with the operators' internal columns, plus one that requires quoting.
CLASHING_COLUMNS = (
    "doc variant row id size start block weight words times _range a.b".split()
)


@pytest.fixture
def documents(
    table: Callable[[str, list[tuple]], DataFrame],
) -> Callable[..., DataFrame]:
    """Return a factory for multi-partition document DataFrames with extra columns to expose name collisions."""

    def make_documents(
        rows: list[tuple], schema: str = "doc_id bigint, text string"
    ) -> DataFrame:
        return (
            table(schema, rows)
            .repartition(3)
            .select("*", *[lit("x").alias(name) for name in CLASHING_COLUMNS])
        )

    return make_documents
