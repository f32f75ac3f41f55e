"""Zipf's law: a power-law fit of term frequency against rank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
)

from lexitally.operators.corpus.distribution import frequency_spectrum

_RANKS_PER_CHUNK = 50_000


def zipf_fit(tagged_counts: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(count) on ln(rank) for each tag with at least two distinct counts.

    Terms with the same count occupy a contiguous range of ranks, in any order. The ranks are therefore
    generated in chunks from the frequency spectrum, which avoids sorting the terms.
    """
    last_rank = col("terms_at_least")
    chunks = frequency_spectrum(tagged_counts).select(
        "tag",
        ln("cnt").alias("y"),
        last_rank,
        explode(
            sequence(last_rank - col("terms") + 1, last_rank, lit(_RANKS_PER_CHUNK))
        ).alias("start"),
    )
    ranks = sequence("start", least(col("start") + _RANKS_PER_CHUNK - 1, last_rank))
    log_rank = ln("rank")
    return (
        chunks.repartition(tagged_counts.sparkSession.sparkContext.defaultParallelism)
        .select("tag", "y", explode(ranks).alias("rank"))
        .groupBy("tag")
        .agg(
            count("*").alias("terms"),
            regr_slope("y", log_rank).alias("slope"),
            regr_intercept("y", log_rank).alias("intercept"),
            regr_r2("y", log_rank).alias("r_squared"),
            (F.min("y") < F.max("y")).alias("varies"),
        )
        .filter(col("varies"))
        .drop("varies")
    )
