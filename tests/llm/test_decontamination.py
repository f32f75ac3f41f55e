import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lexitally.llm import decontamination
from lexitally.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_leaks,
)
from lexitally.llm.simhash import block_keys, probe_masks, with_fingerprints
from tests.brute_force import as_dict, rows
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text

ITEM_SCHEMA = "item_id bigint, text string"


def test_fingerprint_is_bitwise_majority_of_hashes(table):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 50)
    windows_df = table(
        "hashes array<bigint>, start int",
        [(hashes.tolist(), start) for start in range(3)],
    )
    fingerprints = as_dict(
        with_fingerprints(windows_df, decontamination.WINDOW_SIZES).drop("hashes")
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    assert len(fingerprints) == 3 * len(decontamination.WINDOW_SIZES)
    for (start, size), fingerprint in fingerprints.items():
        assert (
            fingerprint
            == np.packbits(bits[start : start + size].mean(axis=0) > 0.5).view(
                np.int64
            )[0]
        )


@pytest.mark.parametrize("radius", [3, 7, 11])
def test_fingerprints_within_hamming_radius_share_a_block_key(table, radius):
    rng = random.Random(radius)
    masks = [sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(500)]
    neighbors_df = table(
        "fingerprint bigint", [(mask - 2**64 * (mask >> 63),) for mask in masks]
    )
    keys_df = neighbors_df.select(
        block_keys(lit(5), lit(0).cast("long")), block_keys(lit(5), col("fingerprint"))
    )
    for query_keys, neighbor_keys in keys_df.collect():
        assert {
            key ^ probe_mask for key in query_keys for probe_mask in probe_masks(radius)
        } & set(neighbor_keys)


@pytest.mark.parametrize(
    ("lengths", "index_entries"),
    [((5, 6, 9), 2_000_000), ((14, 17, 25, 49, 50, 200), 8000)],
)
def test_detects_exact_matches_at_any_offset_without_false_positives(
    documents, lengths, index_entries
):
    items = [(length, generate_text(length, length)) for length in lengths]
    leaks = [(length, offset, item) for length, item in items for offset in range(6)]
    docs = [
        (
            10 * n + offset,
            f"{generate_text(offset, 1)} {item} {generate_text(offset % 2 * 30, 2)}",
        )
        for n, offset, item in leaks
    ]
    clean_docs = [
        (-1, generate_text(40_000, 3)),
        *[(-n, " ".join(reversed(item.split()))) for n, item in items],
    ]
    result_df = find_leaks(
        documents(docs + clean_docs),
        documents(items, ITEM_SCHEMA),
        ContaminationConfig(index_entries=index_entries),
    )
    assert rows(result_df) == [
        (10 * length + offset, length, offset, 1.0) for length, offset, _ in leaks
    ]


def test_detects_partial_matches_down_to_similarity_threshold(documents):
    items = {
        length: [f"i{length}w{n}" for n in range(length)]
        for length in (18, 26, 34, 42, 50, 51)
    }
    docs, expected = [], []
    for length, words in items.items():
        max_trim = (length - 4) // 5
        for start, offset in product((0, max_trim // 2, max_trim), range(4)):
            excerpt = words[start : start + length - max_trim]
            expected.append((len(docs), length, offset))
            docs += [
                f"{generate_text(offset, 1)} {' '.join(part)} {generate_text(20, len(docs))}"
                for part in (excerpt, excerpt[:-1])
            ]
    benchmark_df = documents(
        [(length, " ".join(words)) for length, words in items.items()], ITEM_SCHEMA
    )
    assert (
        rows(
            find_leaks(documents(list(enumerate(docs))), benchmark_df).drop(
                "similarity"
            )
        )
        == expected
    )


def test_detects_leaks_that_omit_shared_template(documents):
    questions = [
        " ".join(f"q{item_id}w{n}" for n in range(34)) for item_id in range(100)
    ]
    benchmark_df = documents(
        [
            (item_id, f"{question} {generate_text(24, 1)}")
            for item_id, question in enumerate(questions)
        ],
        ITEM_SCHEMA,
    )
    docs_df = documents(
        [
            (
                item_id,
                f"{generate_text(item_id, 2)} {questions[item_id]} {generate_text(30, 3)}",
            )
            for item_id in range(8)
        ]
    )
    assert rows(find_leaks(docs_df, benchmark_df).drop("similarity")) == [
        (item_id, item_id, item_id) for item_id in range(8)
    ]


def test_scores_edits_and_templates_by_weighted_shingles(documents):
    words = [f"w{number}" for number in range(54)]
    template = generate_text(24, 1)
    items = [
        (1, " ".join(words)),
        *[(10 + n, f"{template} q{n} r{n} s{n} t{n}") for n in range(20)],
    ]
    items += [(1, " ".join(words)), (None, generate_text(20, 2)), (2, None), (3, "one")]
    docs = [
        (1, "!! ".join(words).upper()),
        (2, " ".join([*words[:20], "changed", *words[21:]])),
        (3, " ".join([*words[:50], "inserted", *words[50:]])),
        (4, " ".join(words[:30])),
        (5, f"{template} is only the wording that all items have"),
        *[(None, generate_text(20, 2))] * 2,
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    docs = documents(docs)
    benchmark_df = documents(items, ITEM_SCHEMA)
    similarities = as_dict(find_leaks(docs, benchmark_df).drop("first_word"))
    assert similarities == {
        (1, 1): 1.0,
        (2, 1): 45 / 50,
        (3, 1): 46 / 50,
        (None, None): 1.0,
    }
    assert rows(drop_contaminated(docs, benchmark_df)) == rows(docs.where("doc_id > 3"))


def test_query_plans_avoid_python_udfs_and_cross_joins(documents, monkeypatch, capsys):
    original_settle = decontamination.settle
    monkeypatch.setattr(
        decontamination, "settle", lambda df: df.explain() or original_settle(df)
    )
    find_leaks(
        documents([(1, generate_text(30, 1))]),
        documents([(1, generate_text(20, 1))], ITEM_SCHEMA),
    ).explain()
    plans = capsys.readouterr().out
    assert "BroadcastHashJoin" in plans
    assert not any(
        name in plans
        for name in ("Python", "Arrow", "Pandas", "NestedLoop", "Cartesian")
    )
