"""Synthetic text generators for tests. No real-world text is used."""

from __future__ import annotations

import random

SYLLABLES = ("ka", "lo", "mi", "ren", "sa", "tu", "vé", "on")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00",
    "É é 日本語 🙂 ▁",
    "  <s> padded  ",
    "x" * 3000,
]


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed))


def replace_random_words(text: str, edit_count: int, seed: int) -> str:
    """Return the text with `edit_count` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in random.Random(seed).sample(range(len(tokens)), edit_count):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def generate_documents_with_duplicates() -> list[tuple[int | None, str | None]]:
    """Generate (doc_id, text) rows for deduplication tests.

    Covers exact and near duplicates, a shared line and passage, periodic and very long text, and duplicate or null IDs.
    """
    original = generate_text(150, 1)
    line = generate_text(9, 2)
    passage = generate_text(60, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        *[original] * 12,
        *[replace_random_words(original, 3, seed) for seed in range(12)],
        *[
            f"{generate_text(40, 100 + n)}\n{line}\n{generate_text(40, 200 + n)}"
            for n in range(20)
        ],
        *[
            f"{generate_text(n, 300 + n)} {passage} {generate_text(20, 400 + n)}"
            for n in range(20)
        ],
        *[
            "ab " * 400,
            "ab\t" * 30,
            "é" * 150,
            "ã" + "é" * 100 + "è",
            original.replace(" ", " \n"),
        ],
        f"{generate_text(50_000, 4)} {passage}",
    ]
    random.Random(0).shuffle(texts)
    duplicate_text = generate_text(50, 5)
    null_id_text = generate_text(50, 6)
    return [
        *enumerate(texts),
        (900, duplicate_text),
        (900, duplicate_text),
        (900, passage),
        (None, null_id_text),
        (None, original),
    ]
