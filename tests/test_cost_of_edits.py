"""Tests for the shuffle cost of initial loads and bulk key lookups in the count store."""

import random

from lexitally.jobs.edit_upserts import IncrementalCorpus
from lexitally.operators.corpus.counts import add_counts
from lexitally.sources.store import Store, StoredTable
from tests import brute_force
from tests.brute_force import as_dict
from tests.made_up import made_up_word
from tests.traffic import traffic


def test_initial_load_does_not_shuffle_one_row_per_term(spark, corpus, tmp_path):
    rng = random.Random(0)
    lines = [
        " ".join(map(made_up_word, rng.choices(range(500), k=50))) for _ in range(100)
    ]
    incremental_corpus = IncrementalCorpus(spark, str(tmp_path))
    expected = brute_force.count_tagged_terms(lines)
    with traffic(spark) as metrics:
        incremental_corpus.load(corpus(*lines))
    assert as_dict(incremental_corpus.counts()) == expected
    assert 0 < metrics["shuffled_rows"] < len(expected) / 10


def test_bulk_lookup_does_not_shuffle_entire_store(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    counts_table = StoredTable(
        "counts", "term string, cnt bigint", add_counts, key=("term",)
    )
    store = Store(spark, str(tmp_path), [counts_table])
    store.commit(
        0,
        {
            counts_table: spark.range(200_000).selectExpr(
                "string(id) AS term", "id AS cnt"
            )
        },
    )
    with traffic(spark) as metrics:
        actual = as_dict(
            store.read(
                counts_table,
                spark.range(0, 220_000, 40).selectExpr("string(id) AS term"),
            )
        )
    assert actual == {str(number): number for number in range(0, 200_000, 40)}
    assert 0 < metrics["shuffled_rows"] < 50_000
