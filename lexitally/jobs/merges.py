"""Jobs that write per-shard results and merge stored results without rescanning the source text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lexitally.functions.terms import is_pair
from lexitally.functions.tokens import SIGN_EXCLUDED_RULES, TokenRules
from lexitally.operators.corpus.counts import merge_counts, token_and_pair_counts
from lexitally.operators.corpus.stripes import STRIPE_SCHEMA, merge_stripes, stripes
from lexitally.plans.scratch import materialize
from lexitally.sources.filesystem import Location, require_new_path
from lexitally.sources.paths import Paths, split_paths
from lexitally.sources.result_files import (
    list_partition_names,
    read_counts,
    join_with_tabs,
    write_counts,
)
from lexitally.sources.tables import write_table

TOKEN_FAMILY = "token"
PAIR_FAMILY = "pair"


def shard_stripes_job(
    lines: DataFrame, output: str, rules: TokenRules = SIGN_EXCLUDED_RULES
) -> list[str]:
    """Write stripes to ``output``, partitioned by ``shard``, and return the partition paths."""
    stripes(lines, rules, ["shard"]).write.partitionBy("shard").parquet(output)
    return _list_shard_paths(Location(lines.sparkSession, output))


def merge_stripes_job(spark: SparkSession, inputs: Paths, output: str) -> DataFrame:
    """Sum any number of stored stripe tables into a new table, which can itself be merged again."""
    require_new_path(spark, output)
    return write_table(
        merge_stripes(spark.read.schema(STRIPE_SCHEMA).parquet(*split_paths(inputs))),
        output,
    )


def shard_count_files_job(
    lines: DataFrame, output: str, rules: TokenRules = SIGN_EXCLUDED_RULES
) -> dict[str, Sequence[str]]:
    """Write token and adjacent-pair count files for each ``shard`` and return their paths keyed by family."""
    family = when(is_pair(col("term")), PAIR_FAMILY).otherwise(TOKEN_FAMILY)
    counts_df = token_and_pair_counts(lines, rules, ["shard"])
    output_df = counts_df.select(
        family.alias("family"), "shard", join_with_tabs("term", "cnt")
    )
    output_df.write.partitionBy("family", "shard").text(output)
    root = Location(lines.sparkSession, output)
    return {
        name: _list_shard_paths(root / f"family={name}")
        for name in (TOKEN_FAMILY, PAIR_FAMILY)
    }


def merge_count_files_job(spark: SparkSession, inputs: Paths, output: str) -> DataFrame:
    """Add up the count files of several runs into sorted count files. A malformed line fails the run."""
    require_new_path(spark, output)
    merged_df = materialize(merge_counts(read_counts(spark, inputs)))
    write_counts(merged_df, output)
    return merged_df


def _list_shard_paths(table_dir: Location) -> list[str]:
    return [
        (table_dir / name).pattern for name in list_partition_names(table_dir, "shard")
    ]
