"""Toxicity scoring with a weighted clause grammar, whose insult lexicon and calibration are learned from labels."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    exp,
    explode,
    first,
    greatest,
    length,
    lit,
    log1p,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    split,
    struct,
    xxhash64,
)

from lexitally.llm.abuse_grammar import INSULT, VIOLENCE, WORD_CLASSES, match_clause
from lexitally.llm.frames import ROW_KEY, row_key, settle
from lexitally.plans.joins import lookup_join
from lexitally.plans.scratch import release, summarize
from lexitally.sources.tables import repartition_if_needed

_CLAUSE_END_PATTERN = r"[.!?;\n\r]+"
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:'\p{L}+)?|[\"“”„«»]"

# Priors: the odds that a word is an insult, and the fraction of texts containing an insult that are benign.
_INSULT_PRIOR_ODDS = 1e-3
_BENIGN_USE_RATE = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """Learned ``insults`` with their weights, and the ``coefficients`` that turn matched clauses into a score.

    The coefficients are the intercept (the log odds with no match) and the slopes of two log-scaled features:
    total clause weight, and that weight per thousand characters. The default model uses only the grammar's
    built-in vocabulary, and one full-weight clause is enough to flag a text of any length.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, float, float] = (-3.0, 4.5, 2.0)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 200_000
) -> ToxicityModel:
    """Fit a model on a hash-based sample of at most ``max_examples`` rows of ``doc_id, toxic``.

    Insults are learned from 75% of the examples and the coefficients are fitted on the holdout set, so they
    account for false positives in the lexicon. The insults are then relearned from all examples. Null labels
    are ignored, and a document is toxic if any of its labels is. With no labels, the default model is returned.
    Every qualifying word is kept, so the sample's vocabulary bounds the model's size.
    """
    labeled = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic") > 0).alias("toxic"))
    )
    sample = settle(labeled.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples))
    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    # Deduplicate by text, or every rare word in a heavily duplicated toxic text would look like an insult.
    deduplicated = examples.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    examples = settle(
        deduplicated.withColumn("set_aside", pmod(xxhash64("text"), lit(4)) == 0)
    )

    words = explode(array_distinct(_tokens(_normalize_text(col("text"))))).alias("word")
    by_word = (
        repartition_if_needed(examples)
        .select("toxic", "set_aside", words)
        .groupBy("word", "set_aside")
    )
    word_counts = settle(
        by_word.agg(
            count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("harmless")
        )
    )
    train_insults = _learn_insults(word_counts.filter(~col("set_aside")))
    holdout = (
        _extract_features(examples.filter("set_aside"), train_insults, "toxic")
        .select(*_features(), "toxic")
        .toArrow()
    )
    model = ToxicityModel(
        _learn_insults(word_counts),
        _fit_coefficients(np.array(holdout.columns, float).T),
    )
    release(sample, examples, word_counts)
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return each row's ``doc_id``, its ``score`` from 0 to 1, and ``n_clauses``, the number of matched clauses.

    The score depends only on the text. Null or empty text scores the same as text with no matches.
    """
    log_odds = sum(
        coef * feature
        for coef, feature in zip(model.coefficients, _features(), strict=True)
    )
    return _extract_features(docs, model.insults).select(
        "doc_id", _sigmoid(log_odds).alias("score"), "n_clauses"
    )


def find_abusive_clauses(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return the matched clauses that explain each score, as ``doc_id, position, words, kind, weight``."""
    return _match_clauses(docs, model.insults).drop(*ROW_KEY)


def _match_clauses(docs: DataFrame, insults: Mapping[str, float]) -> DataFrame:
    """Run the grammar on clauses that contain an insult or a violent word, since no other clause can match."""
    triggers = {
        word: 0.0 for word, kind in WORD_CLASSES.items() if kind in (INSULT, VIOLENCE)
    } | dict(insults)
    lexicon = docs.sparkSession.createDataFrame(
        pa.table({"word": list(triggers), "weight": list(triggers.values())})
    )
    clause_cols = posexplode(
        split(_normalize_text(col("text")), _CLAUSE_END_PATTERN)
    ).alias("position", "clause")
    clauses = repartition_if_needed(docs.select("doc_id", *row_key(), "text")).select(
        "doc_id", *ROW_KEY, clause_cols
    )
    candidates = (
        clauses.withColumn("words", _tokens(col("clause")))
        .withColumn("word", explode(array_distinct("words")))
        .join(broadcast(lexicon), "word")
        .groupBy("doc_id", *ROW_KEY, "position")
        .agg(
            first("words").alias("words"),
            collect_set(struct("word", "weight")).alias("triggers"),
        )
    )
    schema = (
        candidates.drop("triggers").schema.add("kind", "string").add("weight", "double")
    )
    return candidates.mapInArrow(_match_clause_batches, schema)


def _match_clause_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches = [
            match_clause(
                words, {trigger["word"]: trigger["weight"] for trigger in triggers}
            )
            for words, triggers in zip(
                batch["words"].to_pylist(), batch["triggers"].to_pylist(), strict=True
            )
        ]
        result = batch.drop_columns("triggers")
        result = result.append_column(
            "kind", pa.array([kind for _, kind in matches], pa.string())
        )
        yield result.append_column(
            "weight", pa.array([weight for weight, _ in matches], pa.float64())
        )


def _extract_features(
    docs: DataFrame, insults: Mapping[str, float], *extra_cols: str
) -> DataFrame:
    """Return each row's text ``length``, with the count (``n_clauses``) and total ``weight`` of its matched clauses."""
    weight = F.sum(col("weight").cast("decimal(18, 9)")).cast("double").alias("weight")
    clause_stats = settle(
        _match_clauses(docs, insults)
        .groupBy(*ROW_KEY)
        .agg(count("*").alias("n_clauses"), weight)
    )
    doc_lengths = docs.select(
        "doc_id", *row_key(), length("text").alias("length"), *extra_cols
    )
    joined_df = lookup_join(
        doc_lengths, clause_stats, ROW_KEY, "n_clauses", keep_unmatched=True
    )
    return joined_df.fillna(0, ["length", "n_clauses", "weight"])


def _learn_insults(word_counts: DataFrame) -> dict[str, float]:
    """Map words to their posterior probability of being an insult given the labels, keeping those above 0.5."""
    totals = summarize(word_counts, toxic=F.sum("toxic"), harmless=F.sum("harmless"))
    if not totals["toxic"] or not totals["harmless"]:
        return {}
    base_rate = totals["toxic"] / (totals["toxic"] + totals["harmless"])
    log_odds = (
        math.log(_INSULT_PRIOR_ODDS)
        + F.sum("toxic") * math.log((1 - _BENIGN_USE_RATE) / base_rate)
        + F.sum("harmless") * math.log(_BENIGN_USE_RATE / (1 - base_rate))
    )
    likely_insults = (
        word_counts.groupBy("word")
        .agg(log_odds.alias("log_odds"))
        .filter(col("log_odds") > 0)
    )
    return dict(
        likely_insults.select("word", F.round(_sigmoid(col("log_odds")), 2)).collect()
    )


def _fit_coefficients(examples: np.ndarray) -> tuple[float, float, float]:
    """Fit a logistic regression with the last column as the label, L2-regularized towards the default coefficients."""
    features = examples[:, :-1]
    labels = examples[:, -1]
    prior = np.array(ToxicityModel().coefficients)

    def loss(candidate: np.ndarray) -> float:
        log_odds = features @ candidate
        return (np.logaddexp(0, log_odds) - labels * log_odds).sum() + np.square(
            candidate - prior
        ).sum() / 2

    coefficients, step = prior, np.ones(len(prior))
    while np.abs(step).max() > 1e-8:
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) + prior - coefficients
        )
        while loss(coefficients + step) > loss(coefficients):
            step /= 2
        coefficients = coefficients + step
    return tuple(coefficients.round(4).tolist())


def _features() -> list[Column]:
    density = 1000 * col("weight") / greatest("length", lit(1000))
    return [
        lit(1.0).alias("constant"),
        log1p("weight").alias("amount"),
        log1p(density).alias("density"),
    ]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _normalize_text(text: Column) -> Column:
    return replace(lower(text), lit("’"), lit("'"))


def _tokens(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
