import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from lexitally.llm.buffers import TextBuffer
from lexitally.llm.pieces import DEFAULT_MODEL, decode, encode, load_vocabulary
from tests.brute_force import as_dict, rows
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def sample_piece_ids(vocabulary, texts, alpha):
    ids, offsets = vocabulary.sample(
        TextBuffer.of(pa.array(texts)), np.arange(len(texts), dtype=np.uint64), alpha
    )
    return [piece_ids.tolist() for piece_ids in np.split(ids, offsets[1:-1])]


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for size in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:size])) != processor.unk_id():
            yield from (
                (piece_id, *suffix_ids)
                for suffix_ids in enumerate_segmentations(processor, text[size:])
            )


@pytest.mark.parametrize("alpha", [0.0, 0.15, 1.0])
def test_sampled_segmentations_match_exact_distribution(vocabulary, processor, alpha):
    paths = list(enumerate_segmentations(processor, "▁café▁▁on"))
    weights = np.exp(
        [alpha * vocabulary.log_chances[list(path)].sum() for path in paths]
    )
    observed = Counter(
        map(tuple, sample_piece_ids(vocabulary, ["café  on"] * 40_000, alpha))
    )
    expected = 40_000 * weights / weights.sum()
    assert len(paths) > 20 and observed.keys() <= set(paths)
    assert np.all(
        np.abs([observed[path] for path in paths] - expected)
        < 4.5 * np.sqrt(expected) + 2
    )


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁a\n日🙂"), min_size=1, max_size=4))
def test_sentencepiece_decodes_samples_to_original_text(vocabulary, processor, texts):
    assert [
        processor.decode(ids) for ids in sample_piece_ids(vocabulary, texts, 0.1)
    ] == texts


@settings(deadline=None)
@given(st.lists(st.binary(), min_size=1, max_size=3), st.integers(1, 200))
def test_invalid_utf8_round_trips(vocabulary, blobs, repeat_count):
    texts = TextBuffer.of(pa.array([blob * repeat_count for blob in blobs]))
    ids, offsets = vocabulary.sample(texts, np.zeros(len(blobs), np.uint64), 0.5)
    assert vocabulary.decode(ids, offsets).to_arrow() == texts.to_arrow()


def test_dataframe_round_trip_is_lossless(documents, vocabulary):
    docs_df = documents(
        [
            *enumerate(
                [*EDGE_CASE_TEXTS, generate_text(30_000, 1), "日本" * 50_000, " " * 999]
            ),
            *[(None, "no id")] * 2,
        ]
    )
    encoded_df = encode(docs_df, vocabulary)
    assert all(
        row.lossless and row.n_pieces == len(row.piece_ids or [])
        for row in encoded_df.collect()
    )
    columns = ["doc_id", "text", "row"]
    assert rows(decode(encoded_df, vocabulary).select(columns)) == rows(
        docs_df.select(columns)
    )


def test_sampling_depends_on_key_and_seed_but_not_other_rows(documents, vocabulary):
    docs_df = documents(
        [(doc_id, generate_text(100, doc_id // 2)) for doc_id in range(8)]
    )
    baseline, single_doc, next_epoch = (
        as_dict(encode(df, vocabulary, seed=seed).select("doc_id", "piece_ids"))
        for df, seed in ((docs_df, 0), (docs_df.filter("doc_id = 5"), 0), (docs_df, 1))
    )
    assert single_doc[5] == baseline[5] and baseline[4] != baseline[5] != next_epoch[5]


def test_decode_rejects_unknown_piece_id(vocabulary):
    with pytest.raises(ValueError, match="piece ids must be"):
        vocabulary.decode(np.array([-1]), np.array([0, 1]))
