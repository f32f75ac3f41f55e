"""Tests that the approximate operators stay within their documented error bounds."""

import math
from collections import Counter

import pytest

from lexitally.operators.corpus import sketches
from lexitally.queries import estimates
from lexitally.queries.shards import VOCABULARY_GROWTH_SQL
from lexitally.sources.tables import read_table
from tests import brute_force
from tests.brute_force import as_dict
from tests.comparison import run_sql
from tests.made_up import generate_random_lines


@pytest.fixture(params=["sample_tables", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_terms_for_each_shard_prefix(spark, data_dir):
    exact = {
        (row["step"], row["tag"]): row["terms"]
        for row in run_sql(VOCABULARY_GROWTH_SQL, data_dir).to_pylist()
    }
    assert as_dict(estimates.approx_distinct_terms(spark, data_dir)) == pytest.approx(
        exact, rel=0.03
    )


def test_approx_distinct_terms_for_a_shard_subset(spark, odd_tables):
    shards = ["AA", "incoming"]
    lines = [
        row["line"]
        for row in brute_force.load(odd_tables, "corpus_lines")
        if row["shard"] in shards
    ]
    exact = Counter(tag for tag, _ in brute_force.count_tagged_terms(lines))
    shard_sketches = sketches.distinct_term_sketches(
        read_table(spark, odd_tables, "corpus_lines")
    )
    assert as_dict(
        sketches.estimate_distinct_terms(shard_sketches, shards)
    ) == pytest.approx(exact, rel=0.03)


@pytest.mark.parametrize("one_in", [500, 10_000])
def test_heavy_hitter_pairs_are_within_error_bounds(spark, data_dir, one_in):
    tagged_counts = brute_force.count_tagged_terms(brute_force.load_lines(data_dir))
    exact = {term: cnt for (tag, term), cnt in tagged_counts.items() if tag == "PWW"}
    total = sum(exact.values())
    actual = sketches.heavy_word_pairs(
        read_table(spark, data_dir, "corpus_lines").repartition(20), one_in
    ).collect()
    assert (
        {row.term for row in actual}
        >= {term for term, cnt in exact.items() if cnt > total / one_in}
        != set()
    )
    for term, estimate, total_pairs in actual:
        assert total_pairs == total
        assert (
            total / one_in / 2
            <= exact[term]
            <= estimate
            <= exact[term] + total / one_in / 2
        )


def test_approx_word_counts_are_within_error_bounds(spark, data_dir):
    exact = brute_force.count_words(brute_force.load_lines(data_dir))
    actual = as_dict(estimates.approx_word_counts(spark, data_dir))
    assert (
        actual.keys()
        == brute_force.count_words(brute_force.load_lines(data_dir, "line_feed")).keys()
    )
    errors = [estimate - exact[word] for word, estimate in actual.items()]
    assert min(errors) >= 0
    assert sum(
        error > math.ceil(exact.total() / 100_000) for error in errors
    ) <= 0.01 * len(errors)


def test_saturated_count_min_sketch_has_fixed_size_and_never_underestimates(corpus):
    lines = generate_random_lines(300, 500, seed=1)
    count_min = sketches.CountMin(width=16, depth=3)
    sketch = count_min.summarize(corpus(*lines))
    assert sketch.count() == 48
    actual = as_dict(count_min.estimate(sketch, corpus(*lines)))
    assert all(
        actual[word] >= cnt for word, cnt in brute_force.count_words(lines).items()
    )


def test_sampled_counts_are_deterministic_and_within_error_bounds(spark, data_dir):
    totals = Counter()
    sum_sq = Counter()
    line_counts = Counter()
    for line in brute_force.load_lines(data_dir):
        counts = brute_force.count_words([line])
        totals.update(counts)
        sum_sq.update({word: cnt**2 for word, cnt in counts.items()})
        line_counts.update(counts.keys())

    actual = as_dict(estimates.sampled_word_counts(spark, data_dir))
    repartitioned = read_table(spark, data_dir, "corpus_lines").repartition(5)
    assert actual == as_dict(
        sketches.sampled_word_counts(repartitioned, ["file_id", "line_no"])
    )
    assert all(
        estimate % 10 == 0 and 0 < estimate <= 10 * totals[word]
        for word, estimate in actual.items()
    )
    frequent = [word for word, line_count in line_counts.items() if line_count >= 100]
    outliers = [
        word
        for word in frequent
        if abs(actual.get(word, 0) - totals[word]) > 12 * math.sqrt(sum_sq[word])
    ]
    assert frequent
    assert len(outliers) <= len(frequent) / 100
