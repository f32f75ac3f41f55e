"""Sampled SentencePiece encoding (subword regularization: Kudo, 2018), and lossless decoding."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from lexitally.llm.buffers import TextBuffer, split_batches, sizes_to_offsets
from lexitally.llm.frames import pack_row
from lexitally.llm.lattice import Vocabulary
from lexitally.sources.tables import repartition_if_needed

DEFAULT_MODEL = "piece_bpe_32k.model"

_CHUNK_BYTES = 2 << 20


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load the vocabulary from a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Replace ``text`` with the ``piece_ids`` of one sampled segmentation, and add ``n_pieces`` and ``lossless``.

    Sampling depends only on the text, the ``key`` column and ``seed``, so reruns and task retries produce the
    same ids. Use a different seed for each epoch. A larger ``alpha`` favours the most likely segmentation more
    strongly; at 0 sampling is uniform. ``lossless`` indicates whether decoding the ids reproduced the text
    byte for byte.

    Null text yields null ids, and empty text yields an empty array. Null keys are treated like any other key,
    and duplicate rows get the same ids.
    """
    if alpha < 0:
        raise ValueError(f"alpha must not be negative, not {alpha}")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", _CHUNK_BYTES):
            texts = TextBuffer.of(chunk["text"])
            ids, offsets = broadcast_vocab.value.sample(
                texts, chunk["seed"].to_numpy().view(np.uint64), alpha
            )
            columns = {
                "row": chunk["row"],
                "piece_ids": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids, mask=chunk["text"].is_null()
                ),
                "n_pieces": np.diff(offsets),
                "lossless": pc.equal(
                    broadcast_vocab.value.decode(ids, offsets).to_arrow(),
                    texts.to_arrow(),
                ),
            }
            yield pa.record_batch(columns)

    row_struct = pack_row(docs, without=("text", "piece_ids", "n_pieces", "lossless"))
    rows = repartition_if_needed(
        docs.select(
            row_struct, xxhash64(key, lit(seed).cast("long")).alias("seed"), "text"
        )
    )
    schema = f"{rows.select('row').schema.toDDL()}, piece_ids array<int>, n_pieces long, lossless boolean"
    return rows.mapInArrow(encode_batches, schema).select(
        "row.*", "piece_ids", "n_pieces", "lossless"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column. A null array yields null; a null or unknown id raises an error."""
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = broadcast_vocab.value.decode(
            id_lists.flatten().fill_null(-1).to_numpy(), offsets
        )
        return pc.if_else(id_lists.is_valid(), texts.to_arrow(), None)

    return encoded.withColumn("text", decode_ids("piece_ids").cast("string"))
