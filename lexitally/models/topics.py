"""Topic modelling of files by non-negative matrix factorisation (NMF) of their TF-IDF matrix.

Both factors are distributed tables, so neither the vocabulary nor the number of files is limited by
one machine. Each file's row is L2-normalised, which keeps a huge file from dominating the topics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    lit,
    ln,
    log1p,
    nullifzero,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from lexitally.functions.draws import hash_uniform
from lexitally.functions.tokens import SIGN_INCLUDED_RULES, TokenRules
from lexitally.operators.corpus.counts import word_counts
from lexitally.plans.joins import split_lookup_join
from lexitally.plans.scratch import cached, materialize, release, summarize
from lexitally.plans.sparse import SparseMatrix
from lexitally.plans.tall import axis_columns, gram, solve_non_negative
from lexitally.plans.top_k import top_k
from lexitally.session import bind_to_session, with_small_splits


@dataclass(frozen=True)
class TopicModel:
    """Factor matrices with one column per topic. Each column of ``words`` sums to 1, unless the topic is unused.

    ``error`` is the squared reconstruction error as a fraction of the TF-IDF matrix's sum of squares.
    """

    words: DataFrame
    files: DataFrame
    topics: int
    error: float

    def leading_words(self, k: int = 10) -> DataFrame:
        """Return the top ``k`` words of each topic by weight, as ``topic, word, weight, rank``."""
        weights = _unpivot_topic_weights(
            self.words, [lit(0.0), *map(col, axis_columns(self.topics))], "word"
        )
        return top_k(weights, k, [desc("weight"), "word"], ["topic"], rank="rank")

    def file_mixes(self) -> DataFrame:
        """Return each file's topic distribution as ``topic, file_id, weight, rank``, with weights that sum to 1.

        A file whose words belong to no topic gets a single row with a null topic.
        """
        topic_cols = axis_columns(self.topics)
        total_weight = sum(map(col, topic_cols))
        no_topic_weight = when(total_weight == 0, 1.0)
        weights = _unpivot_topic_weights(
            self.files,
            [no_topic_weight, *[try_divide(name, total_weight) for name in topic_cols]],
            "file_id",
        )
        return top_k(
            weights, self.topics, [desc("weight"), "topic"], ["file_id"], rank="rank"
        )


def fit_topics(
    lines: DataFrame,
    topics: int = 16,
    tolerance: float = 1e-5,
    min_files: int = 1,
    seed: int = 0,
    rules: TokenRules = SIGN_INCLUDED_RULES,
) -> TopicModel:
    """Fit a topic model by alternating non-negative least squares. The squared error never increases.

    Stops at the first iteration that reduces ``error`` by no more than ``tolerance``. Words in fewer than
    ``min_files`` files are excluded.
    """
    if topics < 1 or tolerance <= 0:
        raise ValueError("topics must be at least 1, and tolerance above 0")
    topic_cols = axis_columns(topics)
    counts = materialize(
        word_counts(lines, rules, ["file_id"], name="word"),
        with_small_splits(lines.sparkSession),
    )
    file_ids = materialize(counts.select(col("file_id").alias("id")).distinct())
    # Sort by word so that the weights compress well when they are stored and shuffled.
    sorted_weights = _tf_idf(counts, file_ids.count(), min_files).sortWithinPartitions(
        "word", "file_id"
    )
    weights = materialize(sorted_weights, with_small_splits(lines.sparkSession))
    sum_of_squares = summarize(weights, total=F.sum(F.pow("weight", 2)))["total"] or 1.0

    errors, word_factors = [], None
    file_factors = file_ids.withColumns(
        {name: hash_uniform(seed, axis, "id") for axis, name in enumerate(topic_cols)}
    )
    with (
        SparseMatrix(
            weights.toDF("source", "target", "weight"), width=topics
        ).resident() as files_to_words,
        SparseMatrix(
            weights.toDF("target", "source", "weight"), width=topics
        ).resident() as words_to_files,
    ):
        file_gram = gram(file_factors, topics)
        while word_factors is None:
            # Word factors can be recomputed from the stored file factors, so only the final ones are materialized.
            with cached(
                solve_non_negative(
                    files_to_words.times(file_factors, topic_cols), file_gram
                )
            ) as new_word_factors:
                previous_file_factors, word_gram = file_factors, gram(
                    new_word_factors, topics
                )
                file_factors = materialize(
                    solve_non_negative(
                        words_to_files.times(new_word_factors, topic_cols), word_gram
                    )
                )
                file_gram = gram(file_factors, topics)
                # A least-squares residual is orthogonal to the fit, so computing its norm needs no extra pass.
                errors.append(1 - (file_gram * word_gram).sum() / sum_of_squares)
                if len(errors) >= 3 and not errors[-2] - errors[-1] > tolerance:
                    word_factors = materialize(new_word_factors)
            release(previous_file_factors)

    topic_totals = summarize(word_factors, **{name: F.sum(name) for name in topic_cols})
    word_factors = bind_to_session(word_factors, lines.sparkSession)
    file_factors = file_ids.join(file_factors, "id", "left").fillna(0.0)
    return TopicModel(
        word_factors.withColumns(
            {name: col(name) / (topic_totals[name] or 1.0) for name in topic_cols}
        ),
        file_factors.withColumns(
            {name: col(name) * (topic_totals[name] or 0.0) for name in topic_cols}
        ),
        topics,
        errors[-1],
    )


def _tf_idf(counts: DataFrame, num_files: int, min_files: int) -> DataFrame:
    """Compute TF-IDF weights, L2-normalised per file, as ``file_id, word, weight``."""
    doc_frequencies = (
        counts.groupBy("word")
        .agg(count("*").alias("files"))
        .filter(col("files") >= min_files)
    )
    weight = log1p("cnt") * ln((num_files + 1) / col("files"))
    raw_weights = split_lookup_join(
        counts, materialize(doc_frequencies), ["word"], "files"
    ).withColumn("weight", weight)
    l2_norm = sqrt(F.sum(F.pow("weight", 2)))
    file_norms = materialize(
        raw_weights.groupBy("file_id").agg(
            l2_norm.alias("length"), count("*").alias("words")
        )
    )
    return split_lookup_join(raw_weights, file_norms, ["file_id"], "words").select(
        "file_id", "word", (col("weight") / col("length")).alias("weight")
    )


def _unpivot_topic_weights(
    factors: DataFrame, weights: list[Column], id_col: str
) -> DataFrame:
    """Unpivot to one row per positive weight. The first weight maps to a null topic, the rest to topics 1, 2, etc."""
    unpivoted = factors.select(
        "id", posexplode(array(*weights)).alias("topic", "weight")
    ).filter(col("weight") > 0)
    return unpivoted.select(
        nullifzero("topic").alias("topic"), col("id").alias(id_col), "weight"
    )
