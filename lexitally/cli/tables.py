"""Subcommands that precompute lookup tables and query tables without rescanning the source text."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from lexitally.cli.command import (
    DATA_DIR,
    INPUTS,
    OUTPUT,
    ROOT,
    SHARDS,
    WINDOW,
    Argument,
    Command,
    K,
)
from lexitally.functions.terms import TAGS, WORDS
from lexitally.jobs.lookup_tables import CountTable, TermSketches, WordIndex, WordSketch
from lexitally.queries import all_queries
from lexitally.sources.filesystem import require_new_path
from lexitally.sources.shards import scan_shards
from lexitally.sources.tables import read_corpus
from lexitally.sources.text import scan_text_recursive

_TABLE = Argument("table", "folder that holds the stored table")
_TAG = Argument(
    "--tag",
    "W for words, PWW for word pairs, PNW for number:word pairs",
    choices=TAGS,
    default=WORDS,
)
_COUNT = Argument("count", "how often the terms occur", type=int)
_WORDS = Argument("words", "comma list of words")
_QUERY = Argument("name", "one of: %(choices)s", choices=all_queries(), metavar="NAME")
_ANSWER = Argument(
    "output", "Parquet folder to write; without it, the first rows are shown", nargs="?"
)


def _build_count_table(spark: SparkSession, options: Namespace) -> None:
    """Build a count table of all words and pairs in the input directory trees."""
    CountTable.build(
        scan_text_recursive(spark, options.inputs), options.output, options.window
    )


def _list_top_terms(spark: SparkSession, options: Namespace) -> None:
    """List the most frequent terms of a count table."""
    _show_or_write(
        CountTable(spark, options.table).top(options.tag, options.k),
        options.output,
        options.k,
    )


def _list_terms_with_count(spark: SparkSession, options: Namespace) -> None:
    """List the terms of a count table that have exactly the given count."""
    _show_or_write(
        CountTable(spark, options.table).with_count(options.tag, options.count),
        options.output,
    )


def _index(spark: SparkSession, options: Namespace) -> None:
    """Build an inverted index from words to files for the corpus_lines table."""
    require_new_path(spark, options.output)
    WordIndex.build(read_corpus(spark, options.data_dir), options.output)


def _find_files(spark: SparkSession, options: Namespace) -> None:
    """List the files that contain the given words, using an inverted index."""
    _show_or_write(
        WordIndex(spark, options.table).find(*options.words.split(",")), options.output
    )


def _sketch_terms(spark: SparkSession, options: Namespace) -> None:
    """Build cardinality sketches of the words and pairs in each shard directory."""
    TermSketches.build(
        scan_shards(spark, options.root, options.shards), options.output, options.window
    )


def _estimate_terms(spark: SparkSession, options: Namespace) -> None:
    """Estimate the number of distinct words and pairs in a set of shards from their sketches."""
    _show_or_write(
        TermSketches(spark, options.table).estimate(options.shards), options.output
    )


def _sketch_words(spark: SparkSession, options: Namespace) -> None:
    """Build a fixed-size count-min sketch of word frequencies in the input directory trees."""
    WordSketch.build(scan_text_recursive(spark, options.inputs), options.output)


def _estimate_words(spark: SparkSession, options: Namespace) -> None:
    """Estimate the corpus frequency of each word in the input text from a count-min sketch."""
    estimates_df = WordSketch(spark, options.table).estimate(
        scan_text_recursive(spark, options.inputs)
    )
    _show_or_write(estimates_df, options.output)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a directory of Parquet tables."""
    if options.output:
        require_new_path(spark, options.output)
    _show_or_write(all_queries()[options.name](spark, options.data_dir), options.output)


def _show_or_write(df: DataFrame, output: str | None, num_rows: int = 20) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(num_rows, truncate=60)


COMMANDS = {
    "count-table": Command(_build_count_table, INPUTS, OUTPUT, WINDOW),
    "top-terms": Command(_list_top_terms, _TABLE, _ANSWER, _TAG, K),
    "terms-with-count": Command(_list_terms_with_count, _TABLE, _COUNT, _ANSWER, _TAG),
    "index": Command(_index, DATA_DIR, OUTPUT),
    "find": Command(_find_files, _TABLE, _WORDS, _ANSWER),
    "sketch-terms": Command(_sketch_terms, ROOT, SHARDS, OUTPUT, WINDOW),
    "estimate-terms": Command(_estimate_terms, _TABLE, SHARDS, _ANSWER),
    "sketch-words": Command(_sketch_words, INPUTS, OUTPUT),
    "estimate-words": Command(_estimate_words, _TABLE, INPUTS, _ANSWER),
    "query": Command(_run_query, _QUERY, DATA_DIR, _ANSWER),
}
