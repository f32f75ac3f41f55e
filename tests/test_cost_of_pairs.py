"""Tests for the shuffle cost of counting word pairs by distance."""

import random
from collections import Counter

from lexitally.operators.corpus.association import pair_distance_profile
from lexitally.plans.packed import packed_counts
from tests.brute_force import rows
from tests.made_up import made_up_word
from tests.traffic import traffic


def test_shuffle_size_is_bounded_for_rare_pairs(spark, corpus):
    rng = random.Random(0)
    lines = [
        [made_up_word(number) for number in rng.choices(range(300), k=40)]
        for _ in range(400)
    ]
    distances = range(1, 6)
    pair_counts = Counter(
        (f"{line[i]}:{line[i + dist]}", dist)
        for line in lines
        for dist in distances
        for i in range(40 - dist)
    )
    profiles = {
        term: [pair_counts[term, dist] for dist in distances] for term, _ in pair_counts
    }
    with traffic(spark) as metrics:
        actual = rows(pair_distance_profile(corpus(*map(" ".join, lines))))
    assert actual == sorted(
        (term, sum(counts), *counts)
        for term, counts in profiles.items()
        if sum(counts) >= 5
    )
    assert metrics["shuffled_rows"] < len(profiles) / 100
    assert 0 < metrics["shuffled_bytes"] < 12 * pair_counts.total()


def test_packed_counts_aggregates_across_batches_and_groups(table):
    records = [(None if n % 7 == 0 else str(n % 40), n % 3 == 0) for n in range(500)]
    counts = Counter(key for key, _ in records)
    flagged_counts = Counter(key for key, flag in records if flag)
    result_df = packed_counts(
        table("key string, mark boolean", records),
        ["key"],
        500,
        min_count=11,
        rows_at_once=50,
    )
    assert set(result_df.collect()) == {
        (key, cnt, flagged_counts[key]) for key, cnt in counts.items() if cnt >= 11
    }
