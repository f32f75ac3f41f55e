"""A bigram model that predicts each token's most frequent successor, evaluated on held-out text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_divide, when

from lexitally.functions.tokens import SIGN_EXCLUDED_RULES, TokenRules
from lexitally.operators.corpus.counts import count_by
from lexitally.operators.corpus.pairs import adjacent_pairs
from lexitally.plans.scratch import materialize
from lexitally.sources.shards import ShardList


def next_token_accuracy(
    lines: DataFrame, shards: ShardList, rules: TokenRules = SIGN_EXCLUDED_RULES
) -> DataFrame:
    """Run walk-forward validation: for each ``step``, train on the earlier shards and test on the current one.

    Returns counts of test ``examples``, predictions made (``predicted``) and correct ones (``hits``), and ``accuracy``.

    Cumulative counts never decrease, so a token's top successor before a step is the best candidate from any
    earlier step. All models can therefore share one count table, and each window has at most one row per step.
    """
    bigram_cols = ["first_token", "second_token"]
    counts = materialize(
        count_by(adjacent_pairs(shards.with_step(lines), rules), *bigram_cols, "step")
    )
    cumulative_count = F.sum("cnt").over(
        Window.partitionBy(*bigram_cols).orderBy("step")
    )
    prior_steps_window = (
        Window.partitionBy("first_token")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    predictions = (
        counts.withColumn("standing", struct(-cumulative_count, "second_token"))
        .groupBy("first_token", "step")
        .agg(F.sum("cnt").alias("examples"), F.min("standing").alias("best"))
        .withColumn(
            "second_token", F.min("best").over(prior_steps_window)["second_token"]
        )
    )
    scores = (
        predictions.join(counts, [*bigram_cols, "step"], "left")
        .groupBy("step")
        .agg(
            F.sum("examples").alias("examples"),
            F.sum(when(col("second_token").isNotNull(), col("examples"))).alias(
                "predicted"
            ),
            F.sum("cnt").alias("hits"),
        )
    )
    all_step_scores = shards.table.select("step").join(scores, "step", "left").fillna(0)
    return all_step_scores.withColumn("accuracy", try_divide("hits", "examples"))
