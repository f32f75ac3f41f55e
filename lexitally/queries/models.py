"""Model training and prediction queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lexitally.models import passengers, word_vectors, zipf
from lexitally.models.linear import LinearModel
from lexitally.models.next_token import next_token_accuracy
from lexitally.models.topics import fit_topics
from lexitally.operators.corpus.counts import tagged_counts
from lexitally.plans.scratch import scratch_path
from lexitally.queries.sql import SIGN_FREE_NUMBER, with_corpus_ctes
from lexitally.sources.shards import read_shard_list
from lexitally.sources.tables import read_corpus, read_table, write_table


def zipf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law of frequency against rank for words and pairs."""
    return zipf.zipf_fit(tagged_counts(read_corpus(spark, data_dir)))


ZIPF_FIT_SQL = with_corpus_ctes("""
SELECT tag, count(*) AS terms, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    pow(corr(y, x), 2) AS r_squared
FROM (
    SELECT tag, ln(count(*)) AS y, ln(row_number() OVER (PARTITION BY tag ORDER BY count(*) DESC)) AS x
    FROM terms GROUP BY tag, term
)
GROUP BY tag HAVING min(y) < max(y)
""")


def next_token_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate next-token prediction accuracy on each shard, training on the preceding shards."""
    return next_token_accuracy(
        read_corpus(spark, data_dir), read_shard_list(spark, data_dir)
    )


NEXT_TOKEN_MODEL_SQL = with_corpus_ctes(
    """
WITH examples AS (
    SELECT step, first_token, second_token FROM pairs JOIN shards USING (shard)
), model AS (
    SELECT tested.step, first_token, second_token AS prediction
    FROM examples JOIN shards tested ON examples.step < tested.step
    GROUP BY tested.step, first_token, second_token
    QUALIFY row_number() OVER (PARTITION BY tested.step, first_token ORDER BY count(*) DESC, second_token) = 1
)
SELECT step, count(first_token) AS examples, count(prediction) AS predicted,
    count(*) FILTER (prediction = second_token) AS hits, hits / nullif(count(first_token), 0) AS accuracy
FROM shards LEFT JOIN examples USING (step) LEFT JOIN model USING (step, first_token)
GROUP BY step
""",
    SIGN_FREE_NUMBER,
    window=1,
)


def stored_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of 16-dimensional embeddings for words that occur at least ten times."""
    return write_table(
        word_vectors.fit_word_vectors(read_corpus(spark, data_dir)), scratch_path(spark)
    )


def file_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 16 topics and return each topic's top words (``kind`` word) and each file's topic mixture (``kind`` file)."""
    model = fit_topics(read_corpus(spark, data_dir))
    top_words_df = model.leading_words().withColumn("kind", lit("word"))
    mixtures_df = model.file_mixes().withColumn("kind", lit("file"))
    combined_df = top_words_df.unionByName(mixtures_df, allowMissingColumns=True)
    return combined_df.select("kind", "topic", "word", "file_id", "weight", "rank")


def survival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each passenger's survival probability from saved weights. Return no rows unless both outcomes occur."""
    passengers_df = read_table(spark, data_dir, "passengers")
    model = passengers.fit_survival(passengers_df)
    if model is None:
        return spark.createDataFrame([], "passenger_id bigint, probability double")
    model_path = scratch_path(spark)
    model.save(spark, model_path)
    return passengers.score_survival(passengers_df, LinearModel.load(spark, model_path))


def age_regression_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages by regression on the other columns."""
    return passengers.predict_missing_ages(read_table(spark, data_dir, "passengers"))
