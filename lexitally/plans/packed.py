"""Count aggregation for high-cardinality keys, such as word pairs.

Map-side aggregation barely reduces such data, so a regular aggregation spills and then shuffles it row
by row. Instead, each task aggregates one bounded chunk at a time, and Spark shuffles the partial counts as
compressed Arrow payloads.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

# Approximate number of rows aggregated at once, both before and after the shuffle.
MAX_ROWS_PER_CHUNK = 1_000_000

_ROWS_PER_PAYLOAD = 2048


def packed_counts(
    df: DataFrame,
    keys: Sequence[str],
    expected_rows: int,
    min_count: int = 1,
    rows_at_once: int = MAX_ROWS_PER_CHUNK,
) -> DataFrame:
    """Count rows (``cnt``) and true values of each non-key column, for keys with at least ``min_count`` rows.

    ``expected_rows`` is an estimate used to choose the number of hash buckets. It does not affect the result.
    """
    keys, flag_columns = list(keys), [name for name in df.columns if name not in keys]
    count_columns = ["cnt", *flag_columns]
    num_buckets = expected_rows // rows_at_once + 1

    def sum_counts(table: pa.Table, by: list[str]) -> pa.Table:
        sums = table.group_by(by, use_threads=False).aggregate(
            [(name, "sum") for name in count_columns]
        )
        counts = [sums[f"{name}_sum"].cast(pa.int64()) for name in count_columns]
        return pa.table(
            [*sums.select(by).columns, *counts], names=[*by, *count_columns]
        )

    def pack_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches, rows_at_once):
            counts = (
                sum_counts(chunk, ["_group", *keys]).sort_by("_group").combine_chunks()
            )
            bucket_ids, counts = counts["_group"].to_numpy(), counts.drop_columns(
                "_group"
            )
            bounds = [0, *(np.flatnonzero(np.diff(bucket_ids)) + 1), len(bucket_ids)]
            starts = [
                start
                for low, high in pairwise(bounds)
                for start in range(low, high, _ROWS_PER_PAYLOAD)
            ]
            payloads = [
                _serialize_table(counts[start:end])
                for start, end in pairwise([*starts, len(bucket_ids)])
            ]
            yield pa.record_batch(
                {
                    "_group": bucket_ids[starts],
                    "parcel": pa.array(payloads, pa.binary()),
                }
            )

    def merge_partial_counts(payloads: pa.Table) -> pa.Table:
        counts = sum_counts(
            pa.concat_tables(
                _deserialize_table(payload.as_buffer())
                for payload in payloads["parcel"]
            ),
            keys,
        )
        return counts.filter(pc.greater_equal(counts["cnt"], min_count))

    bucket_id = pmod(xxhash64(*keys), lit(num_buckets)).cast("int").alias("_group")
    schema = StructType(
        [
            *(df.schema[key] for key in keys),
            *(StructField(name, LongType()) for name in count_columns),
        ]
    )
    return (
        df.select(bucket_id, *keys, lit(True).alias("cnt"), *flag_columns)
        .mapInArrow(pack_partial_counts, "_group int, parcel binary")
        .repartition(num_buckets, "_group")
        .groupBy("_group")
        .applyInArrow(merge_partial_counts, schema.toNullable())
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream, pa.ipc.new_stream(
        stream, table.schema
    ) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(payload: pa.Buffer) -> pa.Table:
    return pa.ipc.open_stream(
        pa.CompressedInputStream(pa.BufferReader(payload), "zstd")
    ).read_all()
