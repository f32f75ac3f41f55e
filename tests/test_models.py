"""Tests that check fitted models against dense linear algebra and synthetic data with known structure."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lexitally.models import linear, passengers
from lexitally.models.topics import fit_topics
from lexitally.models.word_vectors import fit_word_vectors
from lexitally.queries import models
from lexitally.sources.tables import read_table
from tests import brute_force
from tests.brute_force import as_dict, rows
from tests.made_up import EDGE_CASE_LINES, made_up_word


@pytest.fixture(params=["sample_tables", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_valid_age(age):
    return age is not None and 0 <= age <= 120


def design_row(row):
    """Return the intercept and the six survival model features. The age model uses all but the last."""
    has_valid_fare = row["fare"] is not None and 0 <= row["fare"] < math.inf
    return [
        1,
        (row["sex"] or "").strip(" ").lower() == "female",
        row["travel_class"] == 1,
        row["travel_class"] == 2,
        row["relatives"] or 0,
        math.log1p(row["fare"]) if has_valid_fare else 0,
        (row["age"] if is_valid_age(row["age"]) else 23) / 10,
    ]


def test_survival_model_minimizes_regularized_loss(spark, data_dir):
    records = brute_force.load(data_dir, "passengers")
    predictions = as_dict(models.survival_model(spark, data_dir))
    assert len(predictions) == len(records)
    design = np.array([design_row(row) for row in records], dtype=float)
    probabilities = np.array([predictions[row["passenger_id"]] for row in records])
    weights, residuals, *_ = np.linalg.lstsq(
        design, np.log(probabilities / (1 - probabilities))
    )
    assert residuals[0] < 1e-15

    labels = np.array([row["survived"] for row in records], dtype=float)
    has_label = np.isin(labels, [0, 1])
    gradient = design[has_label].T @ (probabilities - labels)[has_label] + [
        0,
        *weights[1:],
    ]
    np.testing.assert_allclose(gradient, 0, atol=1e-6)


def test_saved_survival_model_beats_majority_baseline_on_test_set(
    spark, sample_tables, tmp_path
):
    records = read_table(spark, sample_tables, "passengers").filter(
        "survived IN (0, 1)"
    )
    train_df, test_df = records.randomSplit([0.7, 0.3], seed=0)
    passengers.fit_survival(train_df).save(spark, str(tmp_path / "model"))
    scores = passengers.score_survival(
        test_df, linear.LinearModel.load(spark, str(tmp_path / "model"))
    )
    labels = as_dict(test_df.select("passenger_id", "survived"))
    accuracy = np.mean(
        [
            round(prob) == labels[passenger_id]
            for passenger_id, prob in as_dict(scores).items()
        ]
    )
    survival_rate = np.mean(list(labels.values()))
    assert accuracy > max(survival_rate, 1 - survival_rate) + 0.05


def test_logistic_fit_on_separable_and_single_class_labels(table):
    examples = table("x double, y int", [(-2e6, 0), (-1.0, 0), (1.0, 1), (3.0, 1)])
    features = {"x": col("x"), "constant": lit(1)}
    model = linear.fit_logistic(examples, features, col("y"))
    errors = examples.select(
        "x", (model.probability(features) - col("y")).alias("error")
    ).collect()
    assert sum(row.error for row in errors) == pytest.approx(0, abs=1e-8)
    assert sum(row.error * row.x for row in errors) == pytest.approx(
        -model.weights["x"]
    )
    assert linear.fit_logistic(examples.filter("y = 1"), features, col("y")) is None


def test_predicted_ages_match_the_normal_equations(spark, data_dir):
    records = brute_force.load(data_dir, "passengers")
    train = [row for row in records if is_valid_age(row["age"])]
    design = np.array([design_row(row)[:-1] for row in train], dtype=float)
    weights = np.linalg.solve(
        design.T @ design + np.diag([0, 1, 1, 1, 1, 1]),
        design.T @ [row["age"] for row in train],
    )
    missing = [row for row in records if row["age"] is None or math.isnan(row["age"])]
    expected = {row["passenger_id"]: weights @ design_row(row)[:-1] for row in missing}
    assert as_dict(models.age_regression_imputation(spark, data_dir)) == pytest.approx(
        expected, rel=1e-9
    )


def test_age_prediction_falls_back_to_default_without_training_rows(spark, odd_tables):
    records = read_table(spark, odd_tables, "passengers").filter(
        "age IS NULL OR age = 999"
    )
    assert rows(
        passengers.predict_missing_ages(records).select("predicted_age").distinct()
    ) == [(23.0,)]


@pytest.mark.parametrize("source", ["sample", "few words", "low rank", "no neighbours"])
def test_word_vectors_approximate_dominant_ppmi_eigenspace(
    corpus, sample_tables, source
):
    isolated_words = [made_up_word(i) for i in range(30)]
    lines = {
        "sample": lambda: brute_force.load_lines(sample_tables),
        "few words": lambda: EDGE_CASE_LINES[:7] * 10,
        "low rank": lambda: ["joined together", "another couple", *isolated_words] * 10,
        "no neighbours": lambda: isolated_words * 10,
    }[source]()
    vocabulary = [
        word for word, cnt in brute_force.count_words(lines).items() if cnt >= 10
    ]
    counts = brute_force.build_stripe_matrix(
        brute_force.stripes(lines), vocabulary, vocabulary
    )
    totals = np.maximum(counts.sum(axis=1), 1)
    ppmi = np.log(np.maximum(counts * counts.sum() / np.outer(totals, totals), 1))

    vectors = as_dict(fit_word_vectors(corpus(*lines)))
    assert vectors.keys() == set(vocabulary)
    basis = np.array([vectors[word] for word in vocabulary])
    np.testing.assert_allclose(
        basis.T @ basis, np.eye(min(16, len(vocabulary))), atol=1e-6
    )
    assert (
        np.sum((ppmi @ basis) ** 2)
        >= 0.95 * np.sort(np.linalg.eigvalsh(ppmi) ** 2)[-16:].sum()
    )


def test_topics_recover_planted_vocabularies(table):
    rng = random.Random(0)
    vocabs = [[made_up_word(100 * topic + i) for i in range(20)] for topic in range(4)]
    shared_words = [made_up_word(900 + i) for i in range(5)]
    lines = [
        (
            n,
            " ".join(
                rng.choices(vocabs[n % 4], k=30) + rng.choices(shared_words, k=40)
            ),
        )
        for n in range(60)
    ]
    lines += [(0, " ".join(vocabs[0] * 200)), (100, "unshared"), (101, None)]
    model = fit_topics(table("file_id bigint, line string", lines), topics=4)

    top_words = defaultdict(set)
    mixtures = defaultdict(dict)
    for row in model.leading_words().collect():
        top_words[row.topic].add(row.word)
    for row in model.file_mixes().collect():
        mixtures[row.file_id][row.topic] = row.weight
    topic_ids = [
        next(topic for topic, words in top_words.items() if words <= set(vocab))
        for vocab in vocabs
    ]
    assert all(mixtures[n][topic_ids[n % 4]] > 0.8 for n in range(60))
    assert all(
        sum(mixture.values()) == pytest.approx(1) for mixture in mixtures.values()
    )
    assert 101 not in mixtures


def test_topic_model_stops_only_after_convergence(table):
    rng = random.Random(1)
    vocabs = [[made_up_word(10 * topic + i) for i in range(14)] for topic in range(3)]
    texts = [
        (n, " ".join(rng.choices(vocabs[n % 3] * 3 + vocabs[n % 2], k=40)))
        for n in range(30)
    ]
    lines = table("file_id bigint, line string", [*texts, (100, "unshared")])
    baseline, strict = (
        fit_topics(lines, topics=3, tolerance=tolerance, min_files=2)
        for tolerance in (1e-5, 1e-7)
    )
    assert 0 <= baseline.error - strict.error < 1e-4
    assert rows(baseline.leading_words(3).drop("weight")) == rows(
        strict.leading_words(3).drop("weight")
    )
    assert rows(baseline.file_mixes().filter("file_id = 100")) == [(None, 100, 1.0, 1)]


def test_every_file_with_words_has_a_topic_mixture(spark, odd_tables):
    actual = models.file_topics(spark, odd_tables).collect()
    lines = brute_force.load(odd_tables, "corpus_lines")
    totals = Counter()
    for row in actual:
        totals[row.file_id] += row.weight
    del totals[None]
    assert totals == pytest.approx(
        {row["file_id"]: 1 for row in lines if brute_force.count_words([row["line"]])}
    )
    top_words = {row.word for row in actual if row.kind == "word"}
    assert (
        set()
        < top_words
        <= brute_force.count_words(row["line"] for row in lines).keys()
    )
