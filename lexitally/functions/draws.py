"""Pseudorandom numbers derived from a hash of the row key, deterministic across reruns and task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, xxhash64


def hash_uniform(*key_parts: Column | str | int) -> Column:
    """Hash a key to a uniform value between 0 and 1. Integer arguments are seeds; the rest are columns."""
    hash_cols = [lit(part) if isinstance(part, int) else part for part in key_parts]
    return xxhash64(*hash_cols) * 2.0**-64 + 0.5
