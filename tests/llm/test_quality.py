import math
from collections import Counter, defaultdict

import pytest

from lexitally.llm.kneser_ney import train_model, with_perplexity
from lexitally.llm.quality import QualityConfig, classify_quality, drop_low_quality
from tests.brute_force import as_dict, rows
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text

LANGUAGE_SCHEMA = "doc_id bigint, text string, lang string"


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts if text for ngram in self.grams(text))
        for size in range(order, 0, -1):
            n = Counter(counts.values())
            self.discounts[size] = [0, 0.5, 1.0, 1.5]
            if n[1] and n[2] and n[3] and n[4]:
                estimates = [
                    j - (j + 1) * n[1] / (n[1] + 2 * n[2]) * n[j + 1] / n[j]
                    for j in (1, 2, 3)
                ]
                if min(estimates) > 0:
                    self.discounts[size] = [0, *estimates]
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = b"\xfe" * (self.order - 1) + text.encode() + b"\xff"
        return [
            padded[start : start + self.order]
            for start in range(len(padded) - self.order + 1)
        ]

    def chance(self, ngram):
        if not ngram:
            return 1 / 256
        backoff_prob = self.chance(ngram[1:])
        next_counts = self.following[ngram[:-1]]
        discount = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        discounted_mass = sum(
            discount[min(next_count, 3)] for next_count in next_counts.values()
        )
        return (
            (count - discount[min(count, 3)] + discounted_mass * backoff_prob)
            / sum(next_counts.values())
            if next_counts
            else backoff_prob
        )

    def perplexity(self, text):
        ngrams = self.grams(text)
        return math.exp(
            -sum(math.log(self.chance(ngram)) for ngram in ngrams) / len(ngrams)
        )


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 1 << 20), (5, 500), (7, 1 << 20)]
)
def test_perplexities_match_reference_model(documents, order, block_bytes):
    training_texts = [*EDGE_CASE_TEXTS, *[generate_text(60, seed) for seed in range(6)]]
    reference_model = ReferenceKneserNeyModel(training_texts, order)
    assert sum(
        reference_model.chance(b" kalomi"[: order - 1] + bytes([byte]))
        for byte in range(256)
    ) == pytest.approx(1)
    texts = [
        *EDGE_CASE_TEXTS,
        training_texts[-1],
        "NEVER SEEN!!",
        generate_text(2000, 9),
        *[generate_text(30, seed) for seed in range(10, 30)],
    ]
    model = train_model(documents(list(enumerate(training_texts))), order)
    result_df = with_perplexity(
        documents(list(enumerate(texts))), model, block_bytes
    ).select("doc_id", "perplexity")
    expected = {
        doc_id: reference_model.perplexity(text) if text else None
        for doc_id, text in enumerate(texts)
    }
    assert as_dict(result_df) == pytest.approx(expected)


def test_applies_quantile_threshold_per_language(documents):
    low_perplexity = [
        (n, "la lo " * 40 + generate_text(2, n), "easy") for n in range(200)
    ]
    high_perplexity = [(n, generate_text(60, n), None) for n in range(200, 400)]
    mislabeled = [(n, generate_text(60, n), "easy") for n in range(400, 500)]
    low_quality = [
        (n, generate_text(60, n).upper().replace(" ", "!! "), None)
        for n in range(500, 510)
    ]
    docs_df = documents(
        [
            *low_perplexity,
            *high_perplexity,
            *mislabeled,
            *low_quality,
            (600, None, "easy"),
            (601, "", None),
        ],
        LANGUAGE_SCHEMA,
    )
    filtered_df = drop_low_quality(
        docs_df,
        docs_df.filter("doc_id < 400 AND doc_id % 4 > 0"),
        QualityConfig(min_held_out=10),
    )
    ids = [row.doc_id for row in filtered_df.collect()]
    assert filtered_df.columns == docs_df.columns
    assert max(ids) < 400 and len(ids) > 370


def test_low_resource_languages_keep_clean_text_and_drop_low_quality_text(documents):
    # The low-quality and Cyrillic texts are synthetic.
    to_cyrillic = str.maketrans("kalomirenstuv", "каломиренстув")
    counts_by_lang = {
        "big": (400, 0),
        "clean": (40, 0),
        "dirty": (28, 12),
        None: (16, 24),
        "new": (40, 0),
        "foreign": (40, 0),
    }
    docs = []
    for lang, (clean_count, low_quality_count) in counts_by_lang.items():
        for n in range(clean_count + low_quality_count):
            text = generate_text(60, len(docs)).translate(
                to_cyrillic if lang == "foreign" else {}
            )
            is_trusted = lang == "big" or (lang in ("clean", "dirty") and n < 15)
            docs.append(
                (
                    len(docs),
                    text if n < clean_count else text.upper(),
                    lang,
                    n < clean_count,
                    is_trusted,
                )
            )
    docs_df = documents(docs, f"{LANGUAGE_SCHEMA}, clean boolean, trusted boolean")
    retained_counts = as_dict(
        drop_low_quality(docs_df, docs_df.filter("trusted"))
        .groupBy("lang", "clean")
        .count()
    )
    assert set(retained_counts) == {(lang, True) for lang in counts_by_lang}
    assert all(
        retained_counts[lang, True] >= 0.97 * clean_count
        for lang, (clean_count, _) in counts_by_lang.items()
    ), retained_counts


def test_keeps_all_documents_in_clean_corpus_with_few_labels(documents):
    docs_df = documents(
        [(n, generate_text(200, n), "en") for n in range(100)], LANGUAGE_SCHEMA
    )
    assert drop_low_quality(docs_df, docs_df.filter("doc_id < 20")).count() == 100


def test_keeps_all_nonempty_texts_without_training_data(documents):
    docs_df = documents(
        [
            (1, "one", "en"),
            (1, "one", "en"),
            (None, generate_text(40_000, 1), "en"),
            (2, None, None),
        ],
        LANGUAGE_SCHEMA,
    )
    result_df = classify_quality(docs_df, docs_df.filter("false")).selectExpr(
        "doc_id", "round(perplexity, 6)", "kept"
    )
    assert rows(result_df) == [
        (None, 256.0, True),
        (1, 256.0, True),
        (1, 256.0, True),
        (2, None, False),
    ]
