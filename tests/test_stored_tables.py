"""Tests for stores, upserts and lookup tables."""

import pytest

from lexitally.jobs.edit_upserts import IncrementalCorpus
from lexitally.jobs.lookup_tables import CountTable, WordIndex
from lexitally.jobs.merges import merge_stripes_job, shard_stripes_job
from lexitally.jobs.shard_upserts import ShardCounts
from lexitally.operators.corpus.counts import add_counts
from lexitally.operators.corpus.stripes import stripes
from lexitally.queries.maintenance import UPSERT_SHARD_COUNTS_SQL
from lexitally.queries.sql import EDITED_LINES
from lexitally.sources.shards import ShardList, read_shard_list
from lexitally.sources.store import Store, StoredTable
from lexitally.sources.tables import read_table
from tests import brute_force
from tests.brute_force import as_dict, rows
from tests.comparison import assert_matches_sql, run_sql
from tests.made_up import CENSUS
from tests.stops import stop_before_commit

COUNTS_TABLE = StoredTable(
    "counts", "term string, cnt bigint", add_counts, key=("term",)
)


def test_store_merges_commits(spark, table, tmp_path):
    store = Store(spark, str(tmp_path), [COUNTS_TABLE], max_commits=2)
    assert (store.version, rows(store.read(COUNTS_TABLE))) == (-1, [])
    for version in range(4):
        store.commit(
            version,
            {
                COUNTS_TABLE: table(
                    COUNTS_TABLE.schema, [("always", 1), (f"only {version}", 5)]
                )
            },
        )
        expected = {
            "always": version + 1,
            **{f"only {v}": 5 for v in range(version + 1)},
        }
        assert (
            as_dict(Store(spark, str(tmp_path), [COUNTS_TABLE]).read(COUNTS_TABLE))
            == expected
        )
    assert rows(
        store.read(COUNTS_TABLE, matching=table("term string", [("always",)]))
    ) == [("always", 4)]
    with pytest.raises(ValueError, match="already committed"):
        store.commit(3, {COUNTS_TABLE: table(COUNTS_TABLE.schema, [])})


def test_store_deletes_only_superseded_commits_from_current_run(spark, table, tmp_path):
    changes = {COUNTS_TABLE: table(COUNTS_TABLE.schema, [("always", 1)])}
    Store(spark, str(tmp_path), [COUNTS_TABLE]).commit(0, changes)
    store = Store(spark, str(tmp_path), [COUNTS_TABLE], max_commits=1)
    for version in range(1, 5):
        store.commit(version, changes)
    assert sorted(int(path.name.split("-")[0]) for path in tmp_path.iterdir()) == [
        0,
        3,
        4,
    ]
    assert rows(store.read(COUNTS_TABLE)) == [("always", 5)]


def test_compacting_small_commits_does_not_rewrite_large_commit(spark, table, tmp_path):
    store = Store(spark, str(tmp_path), [COUNTS_TABLE], max_commits=3)
    store.commit(
        0,
        {
            COUNTS_TABLE: spark.range(20_000).selectExpr(
                "string(id) AS term", "id AS cnt"
            )
        },
    )
    base_files = set(store.read(COUNTS_TABLE).inputFiles())
    for version in range(1, 6):
        store.commit(version, {COUNTS_TABLE: table(COUNTS_TABLE.schema, [("7", 1)])})
    current_files = set(store.read(COUNTS_TABLE).inputFiles())
    assert base_files < current_files
    assert len(current_files - base_files) <= 2
    assert rows(store.read(COUNTS_TABLE).filter("term = '7'")) == [("7", 12)]


def test_shard_upserts_are_idempotent_across_failures_and_retries(
    spark, odd_tables, tmp_path
):
    lines_df = read_table(spark, odd_tables, "corpus_lines")
    shards = read_shard_list(spark, odd_tables)
    ShardCounts(spark, str(tmp_path)).add(
        lines_df, ShardList(shards.table.filter("shard NOT IN ('AA', 'silent')"))
    )
    with stop_before_commit():
        ShardCounts(spark, str(tmp_path)).add(lines_df, shards)

    resumed = ShardCounts(spark, str(tmp_path))
    assert list(resumed.pending(shards).folders.values()) == ["AA", "silent"]
    for _ in range(2):
        resumed.add(lines_df, shards)
    assert_matches_sql(resumed.counts(), UPSERT_SHARD_COUNTS_SQL, odd_tables)
    assert_matches_sql(resumed.applied_shards(), "SELECT * FROM shards", odd_tables)


def test_rejects_step_assigned_to_another_shard(spark, table, tmp_path):
    shard_counts = ShardCounts(spark, str(tmp_path))
    lines_df = table("shard string, line string", [("AA", "census")])
    shard_counts.add(lines_df, ShardList.of(spark, ["AA"]))
    with pytest.raises(ValueError, match="step 1 is already taken by shard AA"):
        shard_counts.add(lines_df, ShardList.of(spark, ["AB"]))


def test_key_lookup_avoids_full_scan(spark, table, settings, tmp_path):
    store = Store(spark, str(tmp_path), [COUNTS_TABLE])
    store.commit(
        0,
        {
            COUNTS_TABLE: spark.range(600_000).selectExpr(
                "string(id) AS term", "id AS cnt"
            )
        },
    )
    settings({"spark.sql.adaptive.enabled": False})
    matched_df = store.read(
        COUNTS_TABLE, matching=table("term string", [("7",), ("424242",), ("absent",)])
    )
    assert sorted(matched_df.collect()) == [("424242", 424242), ("7", 7)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 60_000


def test_edits_are_order_independent_and_idempotent(spark, odd_tables, tmp_path):
    edits_df = read_table(spark, odd_tables, "line_edits")
    corpus = IncrementalCorpus(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="load the corpus"):
        corpus.apply(edits_df)
    corpus.load(read_table(spark, odd_tables, "corpus_lines"))
    corpus.apply(edits_df.filter("edit_id IN (1, 4, 9)"))
    with stop_before_commit():
        corpus.apply(edits_df)
    corpus.apply(edits_df)
    assert corpus.apply(edits_df).collect() == []

    expected = run_sql(EDITED_LINES, odd_tables)["line"].to_pylist()
    assert_matches_sql(corpus.lines().select("line"), EDITED_LINES, odd_tables)
    assert as_dict(corpus.counts()) == brute_force.count_tagged_terms(expected)


def test_merged_stripes_can_be_merged_again(spark, odd_tables, tmp_path):
    lines_df = read_table(spark, odd_tables, "corpus_lines")
    shard_paths = shard_stripes_job(lines_df, str(tmp_path / "shards"))
    merge_stripes_job(spark, shard_paths[2:], str(tmp_path / "some"))
    merged_df = merge_stripes_job(
        spark, [str(tmp_path / "some"), *shard_paths[:2]], str(tmp_path / "all")
    )
    assert rows(merged_df.drop("shard_count")) == rows(stripes(lines_df))


def test_count_table_supports_exact_count_and_top_k_with_partition_pruning(
    corpus, tmp_path, capsys
):
    count_table = CountTable.build(
        corpus(*CENSUS.splitlines()), str(tmp_path / "counts")
    )
    assert rows(count_table.with_count("W", 2)) == [("during", 2), ("people", 2)]
    assert rows(count_table.top("PWW", 2)) == [
        ("census:census", 1),
        ("census:counted", 3),
    ]
    count_table.top("PNW", 1).explain()
    assert "= PNW)]" in capsys.readouterr().out.split("PartitionFilters")[1]


def test_word_index_lookup(corpus, tmp_path):
    index = WordIndex.build(corpus(*CENSUS.splitlines()), str(tmp_path / "index"))
    assert rows(index.find("Census", "solitary", "absent")) == [
        ("census", 1, 3, 2, 1, 1),
        ("solitary", 1, 1, 1, 4, 1),
    ]
