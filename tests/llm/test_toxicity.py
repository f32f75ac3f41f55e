"""All insults and threats in this module are synthetic test data and do not target anyone."""

import random

import pytest

from lexitally.llm.abuse_grammar import match_clause
from lexitally.llm.toxicity import (
    ToxicityModel,
    find_abusive_clauses,
    fit_toxicity,
    score_toxicity,
)
from lexitally.llm.transducers import Arc, Transducer
from tests.brute_force import as_dict, rows
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text


def test_composed_transducer_finds_globally_best_path():
    case_variants = Transducer(
        0, lambda state, symbol: [Arc(symbol, 0, 0.9), Arc(symbol.upper(), 0, 0.5)]
    )
    one_uppercase = Transducer(
        0,
        lambda count, symbol: [Arc(symbol, count + symbol.isupper())],
        lambda count: count == 1,
    )
    lattice = [[("1", 1.0)], [("a", 0.2), ("b", 0.4)]]
    assert case_variants.best_path(lattice) == (
        pytest.approx(0.9 * 0.4 * 0.9),
        ["1", "b"],
    )
    assert case_variants.compose(one_uppercase).best_path(lattice) == (
        pytest.approx(0.9 * 0.4 * 0.5),
        ["1", "B"],
    )
    assert case_variants.compose(one_uppercase).best_path(lattice[:1]) == (0.0, [])


@pytest.mark.parametrize(
    ("clause", "weight", "kind"),
    [
        ("you are an idiot", 1.0, "insult"),
        ("what an idiot you are", 1.0, "insult"),
        ("du bist ein trottel", 1.0, "insult"),
        ("you a b c idiot", 1.0, "insult"),
        ("you a b c d idiot", 0.4, "insult"),
        ("idiot a b c you", 1.0, "insult"),
        ("idiot a b c d e f g you", 0.4, "insult"),
        ("idiot and moron", 0.8, "insult"),
        ("you are not an idiot", 0.05, "insult"),
        ("not an idiot but you are a moron", 1.0, "insult"),
        ("she said you are an idiot", 0.15, "insult"),
        ('the words " you idiot "', 0.15, "insult"),
        ('" fine " you idiot', 1.0, "insult"),
        ("you snarg", 0.7, "insult"),
        ("i will kill you", 1.0, "threat"),
        ("i will never hurt you", 0.05, "threat"),
        ("kill the process", 0.3 * 0.05, "threat"),
        ("you are welcome", 0.0, None),
        ("", 0.0, None),
    ],
)
def test_match_clause_scores_words_in_context(clause, weight, kind):
    assert match_clause(clause.split(), {"snarg": 0.7}) == (pytest.approx(weight), kind)


def test_document_scores_reflect_matched_clauses(documents):
    texts = [
        "Not so. You’re an IDIOT!",
        "You are not an idiot.",
        "idiot, " * 30_000,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(
        [*enumerate(texts), (0, texts[0]), (0, "fine"), (None, "I'll kill you")]
    )
    actual = rows(
        score_toxicity(docs_df).selectExpr("doc_id", "score >= 0.5", "n_clauses")
    )
    expected_matches = [
        (None, True, 1),
        (0, False, 0),
        (0, True, 1),
        (0, True, 1),
        (1, False, 1),
        (2, True, 1),
    ]
    assert actual == [*expected_matches, *[(n, False, 0) for n in range(3, len(texts))]]
    assert rows(find_abusive_clauses(docs_df.filter("doc_id = 0"))) == [
        (0, 1, ["you're", "an", "idiot"], "insult", 1.0)
    ]


def test_learned_insults_generalize_to_unlabelled_documents(documents, table):
    rng = random.Random(0)
    insults = ["snarg", "blorp", "quib", "zonk"]
    is_toxic = {n: n % 7 == 0 for n in range(400)}
    texts = [
        ". ".join(
            f"{generate_text(8, 5 * n + k)} {rng.choice(insults) * is_toxic[n]}"
            for k in range(4)
        )
        for n in is_toxic
    ]
    docs_df = documents(list(enumerate(texts)))
    labels = [
        *[(n, int(is_toxic[n])) for n in range(300)],
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity(docs_df, documents(labels, "doc_id bigint, toxic int"))
    assert {word for word, weight in model.insults.items() if weight > 0.9} == set(
        insults
    )
    assert (
        as_dict(score_toxicity(docs_df, model).selectExpr("doc_id", "score >= 0.5"))
        == is_toxic
    )


def test_fit_learns_all_qualifying_words(documents):
    insults, neutral_words = (
        [f"{stem}{n:05}" for n in range(20_050)] for stem in ("snarg", "kalo")
    )
    labelled_rows = [
        (
            n,
            ". ".join([f"text{n}", *(insults if n < 10 else neutral_words)]),
            int(n < 10),
        )
        for n in range(22)
    ]
    docs_df = documents(labelled_rows, "doc_id bigint, text string, toxic int")
    model = fit_toxicity(docs_df, docs_df.select("doc_id", "toxic"))
    assert len(model.insults) == len(insults) and set(model.insults) == set(insults)
    assert rows(
        score_toxicity(documents([(1, f"you {insults[-1]}")]), model).drop("score")
    ) == [(1, 1)]


def test_fit_without_labels_returns_default_model(documents, table):
    assert (
        fit_toxicity(documents([(1, "text")]), table("doc_id bigint, toxic int", []))
        == ToxicityModel()
    )
