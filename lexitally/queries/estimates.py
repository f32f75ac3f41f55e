"""Approximate queries that run in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.jobs.lookup_tables import TermSketches, WordSketch
from lexitally.operators.corpus import sketches
from lexitally.plans.scratch import scratch_path
from lexitally.sources.shards import read_shard_list
from lexitally.sources.tables import read_corpus, read_table, repartition_if_needed


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct term counts over the shard list, from one stored sketch per shard and tag."""
    term_sketches = TermSketches.build(
        read_corpus(spark, data_dir), scratch_path(spark)
    )
    return term_sketches.growth(read_shard_list(spark, data_dir))


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter word pairs (frequency above 1 in 10,000) without counting every distinct pair."""
    return sketches.heavy_word_pairs(read_corpus(spark, data_dir))


def approx_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the corpus count of each word in ``line_feed`` from a stored fixed-size sketch."""
    word_sketch = WordSketch.build(read_corpus(spark, data_dir), scratch_path(spark))
    return word_sketch.estimate(
        repartition_if_needed(read_table(spark, data_dir, "line_feed"))
    )


def sampled_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate word counts from a 10% random sample of the lines."""
    return sketches.sampled_word_counts(
        read_table(spark, data_dir, "corpus_lines"), ["file_id", "line_no"]
    )
