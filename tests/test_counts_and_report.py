"""Tests for counts, stripes and the frequency report on corpora small enough to verify by hand."""

import pytest

from lexitally.operators.corpus import counts, stripes
from lexitally.operators.corpus.articles import article_token_totals, with_article_start
from lexitally.operators.corpus.audit import validate_stripe_counts
from lexitally.operators.corpus.cumulative import (
    cumulative_reports,
    top_word_rank_changes,
    vocabulary_growth,
)
from lexitally.operators.corpus.index import exact_count_concordance
from lexitally.operators.corpus.phrases import frequent_phrases
from lexitally.operators.corpus.report import (
    ReportSpec,
    frequency_report,
    report_summary,
)
from lexitally.operators.corpus.shard_comparison import shard_divergence
from lexitally.plans.joins import BROADCAST_LIMIT_KEY
from lexitally.sources.result_files import write_stripes
from lexitally.sources.shards import ShardList
from tests import brute_force, made_up
from tests.brute_force import as_dict, rows


@pytest.fixture
def census(corpus):
    return corpus(*made_up.CENSUS.splitlines())


def test_token_counts_include_numbers(census):
    expected = {
        "census": 3,
        "counted": 3,
        "2011": 2,
        "during": 2,
        "people": 2,
        "2010.": 1,
        "solitary": 1,
    }
    assert as_dict(counts.token_counts(census)) == expected


def test_numbers_occupy_a_position_in_the_pair_window(census):
    singletons = "census:census census:people counted:during counted:people during:census people:counted people:during"
    assert as_dict(counts.word_pair_counts(census)) == {
        "census:counted": 3,
        **dict.fromkeys(singletons.split(), 1),
    }
    assert as_dict(counts.number_word_pair_counts(census)) == {
        "2011:census": 3,
        "2011:counted": 1,
    }


@pytest.mark.parametrize("window", [1, 2, 4])
def test_tagged_counts_match_brute_force(corpus, window):
    lines = made_up.EDGE_CASE_LINES + made_up.generate_random_lines(100, 40, seed=1)
    assert as_dict(
        counts.tagged_counts(corpus(*lines), window)
    ) == brute_force.count_tagged_terms(lines, window)


def test_report_summary_keeps_zeros(census):
    assert rows(report_summary(frequency_report(census))) == [(0, 0, 5, 2, 7)]


def test_pair_ties_are_broken_by_the_full_term(corpus):
    report = frequency_report(corpus("2010 census", "2010. census"), ReportSpec(k=1))
    assert rows(report.filter("task = 'TASK4'")) == [("TASK4", "2010.:census", 1)]


def test_exact_count_tasks_are_not_limited_to_top_k(corpus):
    report = frequency_report(
        corpus(" ".join(map(made_up.made_up_word, range(30)))),
        ReportSpec(target=1, k=2),
    )
    assert rows(report_summary(report)) == [(30, 57, 2, 0, 89)]


def test_report_is_independent_of_partitioning(corpus):
    lines = corpus(*made_up.generate_random_lines(200, 60, seed=2))
    spec = ReportSpec(target=2, k=7)
    assert rows(frequency_report(lines.coalesce(1), spec)) == rows(
        frequency_report(lines.repartition(13), spec)
    )


def test_merged_stripes_match_stripes_of_combined_corpus(corpus):
    first = ["solitary", "joined", "echoes echoes"]
    second = ["solitary", "joined partner", "echoes echoes"]
    merged = stripes.merge_stripes(
        stripes.stripes(corpus(*first)).union(stripes.stripes(corpus(*second)))
    )
    assert rows(merged) == [
        ("echoes", "echoes", 4, 2),
        ("joined", "partner", 1, 1),
        ("partner", "joined", 1, 1),
        ("solitary", "", 0, 0),
    ]
    assert rows(merged.drop("shard_count")) == rows(
        stripes.stripes(corpus(*first, *second))
    )


def test_formatted_stripes_are_sorted_by_neighbor_only(corpus):
    formatted = stripes.format_stripes(
        stripes.stripes(corpus("2010. census 2010", "zebras census -1234"))
    )
    assert as_dict(formatted)["census"] == " -1234:1 2010:1 2010.:1 zebras:1"


def test_article_start_is_forward_filled_across_blocks(corpus):
    lines = corpus("before", "<doc a", *["text"] * 7, "<doc b", "text")
    starts = with_article_start(lines, block_lines=2).select("line_no", "start_line_no")
    assert as_dict(starts) == {**dict.fromkeys(range(2, 10), 2), 10: 10, 11: 10}


@pytest.mark.parametrize("block_lines", [1, 7, 1000])
def test_article_distinct_words_are_deduplicated_across_blocks(corpus, block_lines):
    lengths = [0, 1, 3, 20, 2, 0, 9, 5, 1]
    articles = [
        [
            "<doc opening",
            *made_up.generate_random_lines(n, 12, seed=n),
            *[None, "2011"][: n % 3],
        ]
        for n in lengths
    ]
    expected, start = [], 2
    for article in articles:
        words = brute_force.count_words(article)
        n_tokens = sum(len(brute_force.tokens(line)) for line in article)
        expected.append(
            (
                1,
                start,
                len(article),
                words.total(),
                n_tokens - words.total(),
                len(words),
            )
        )
        start += len(article)
    lines = corpus("preamble", *[line for article in articles for line in article])
    assert rows(article_token_totals(lines, block_lines=block_lines)) == expected


def test_divergence_of_equal_disjoint_and_number_only_shards(table, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 1})
    texts = {
        "a": "census people",
        "b": "people census " * 3,
        "c": "solitary",
        "d": "2011",
    }
    actual = shard_divergence(table("shard string, line string", list(texts.items())))
    assert rows(actual) == [("a", "b", 2, 0.0), ("a", "c", 0, 1.0), ("b", "c", 0, 1.0)]


@pytest.mark.parametrize("limit", [1, 100])
def test_concordance_above_and_below_broadcast_limit(corpus, settings, limit):
    settings({BROADCAST_LIMIT_KEY: limit})
    lines = corpus(
        "common census common people", "people 2011 census common", "solitary"
    )
    assert rows(exact_count_concordance(lines, target=2).drop("file_id")) == [
        (1, 1, "census", "common", "common people"),
        (1, 3, "people", "census common", ""),
        (2, 0, "people", "", "2011 census"),
        (2, 2, "census", "people 2011", "common"),
    ]


@pytest.mark.parametrize("max_tokens", [2, 3, 5])
def test_phrase_counts_include_overlapping_occurrences(corpus, max_tokens):
    actual = frequent_phrases(corpus("echoes " * 7), min_count=4, max_tokens=max_tokens)
    max_length = min(max_tokens, 4)
    assert rows(actual.drop("phrase")) == [
        (n, 8 - n, n == max_length) for n in range(2, max_length + 1)
    ]


def test_missing_stripe_fails_validation(table):
    row_counts = table(
        "shard string, token_rows bigint, stripe_rows bigint",
        [("AA", 3, 3), ("AB", 3, 2)],
    )
    with pytest.raises(Exception, match="shard AB has 2 stripes for 3 tokens"):
        validate_stripe_counts(row_counts).collect()


def test_long_shard_list_carries_totals_across_empty_shards(spark, table):
    shards = ShardList.of(spark, [f"shard {i}" for i in range(1, 151)])
    lines = table(
        "shard string, line string",
        [("shard 3", "census"), ("shard 140", "census census")],
    )
    reports = cumulative_reports(lines, shards).select("step", "cnt")
    assert as_dict(reports) == {step: 1 if step < 140 else 3 for step in range(3, 151)}


def test_vocabulary_growth_matches_for_short_and_long_shard_lists(spark, table):
    texts = [*made_up.EDGE_CASE_LINES, *made_up.generate_random_lines(60, 20, seed=1)]
    lines = table(
        "shard string, line string",
        [(str(i % 30), text) for i, text in enumerate(texts)],
    )
    short, long = (
        vocabulary_growth(lines, ShardList.of(spark, list(map(str, range(n)))))
        for n in (10, 10_001)
    )
    assert rows(long.filter("step <= 10")) == rows(short)
    final_rows = long.filter("step = 10001").collect()
    assert (
        sum(row.occurrences for row in final_rows)
        == brute_force.count_tagged_terms(texts).total()
    )
    assert sum(row.terms for row in final_rows) == len(
        brute_force.count_tagged_terms(texts)
    )


def test_top_word_rank_changes_match_brute_force_at_each_step(spark, table):
    texts = made_up.generate_random_lines(40, 25, seed=2)
    lines = table(
        "shard string, line string", [(str(i), text) for i, text in enumerate(texts)]
    )
    actual = top_word_rank_changes(
        lines, ShardList.of(spark, list(map(str, range(40)))), k=3
    )
    expected, previous = [], {}
    for step in range(1, 41):
        ranked = sorted(
            brute_force.count_words(texts[:step]).items(),
            key=lambda entry: (-entry[1], entry[0]),
        )
        current = {word: (cnt, rank) for rank, (word, cnt) in enumerate(ranked, 1)}
        expected += [
            (step, word, *current[word], *previous.get(word, (0, None)))
            for word, _ in ranked[:3]
        ]
        previous = current
    assert rows(actual) == sorted(expected)


def test_divergence_is_independent_of_block_size(table):
    texts = [
        (f"{i % 7}", text)
        for i, text in enumerate(made_up.generate_random_lines(50, 30, seed=3))
    ]
    lines = table("shard string, line string", [*texts, ("apart", "unshared")])
    single_block, multi_block = (
        rows(shard_divergence(lines, block=block_size)) for block_size in (256, 3)
    )
    assert [row[:3] for row in multi_block] == [
        row[:3] for row in single_block
    ] and len(single_block) == 28
    assert [row[3] for row in multi_block] == pytest.approx(
        [row[3] for row in single_block]
    )


def test_stripes_are_written_in_order_after_three_shuffles(
    corpus, settings, tmp_path, capsys
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    lines = made_up.generate_random_lines(100, 200, seed=4)
    formatted = stripes.format_stripes(stripes.neighbor_counts(corpus(*lines)))
    formatted.orderBy("token").explain()
    assert capsys.readouterr().out.count("Exchange") == 3
    write_stripes(formatted, str(tmp_path / "out"))
    part_files = sorted((tmp_path / "out").glob("part-*"))
    tokens = [
        line.split("\t")[0]
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    assert len(part_files) > 1 and tokens == sorted(brute_force.stripes(lines))
