from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lexitally.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    shard_for_key,
    write_shards,
)
from tests.brute_force import as_dict, rows
from tests.llm.made_up import EDGE_CASE_TEXTS


@given(st.lists(st.integers(0, 2**64 - 1), max_size=20), st.integers(1, 2**31 - 1))
def test_jump_hash_matches_scalar_reference(keys, shard_count):
    def reference_jump_hash(key):
        shard = 0
        while True:
            key = (key * 2862933555777941757 + 1) % 2**64
            next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
            if next_shard >= shard_count:
                return shard
            shard = next_shard

    assert jump_hash(np.array(keys, np.uint64), shard_count).tolist() == list(
        map(reference_jump_hash, keys)
    )


def test_adding_shards_moves_proportional_fraction_of_keys(spark):
    keys_df = spark.range(20_000).toDF("doc_id")
    before, after = (
        as_dict(keys_df.withColumn("shard", shard_for_key("doc_id", shard_count)))
        for shard_count in (16, 20)
    )
    moved = as_dict(find_moved_rows(keys_df, 16, 20))
    assert after == before | moved
    assert len(moved) == pytest.approx(4000, rel=0.05)
    assert Counter(before.values()) == pytest.approx(
        dict.fromkeys(range(16), 1250), rel=0.1
    )


def test_slots_are_contiguous_with_duplicate_and_null_keys(documents, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS * 50),
        *[(7, str(n)) for n in range(200)],
        *[(None, "same")] * 5,
    ]
    docs_df = documents(input_rows)
    sharded_df = assign_shards(
        docs_df.selectExpr("*", "'old' AS slot"), 3, ties=["text"]
    )
    assert rows(sharded_df.drop("shard", "slot")) == rows(docs_df)
    assignments = rows(sharded_df.select("shard", "doc_id", "text", "slot"))
    shard_sizes = Counter(row[0] for row in assignments)
    assert [row[3] for row in assignments] == [
        slot for shard in range(3) for slot in range(shard_sizes[shard])
    ]
    assert len({row[:2] for row in assignments}) == 401


def test_writes_each_shard_to_its_partition_directory(spark, tmp_path):
    keys_df = spark.range(100).toDF("doc_id")
    write_shards(keys_df, str(tmp_path / "out"), 4)
    assert rows(spark.read.parquet(str(tmp_path / "out/shard=2"))) == rows(
        keys_df.filter(shard_for_key("doc_id", 4) == 2)
    )
