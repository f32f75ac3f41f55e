"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998) with counts stored in a DataFrame.

The model works on UTF-8 bytes, so it needs no tokenizer, has no out-of-vocabulary words and is script-agnostic.
Each n-gram is encoded as a base-256 integer: a leading 1 followed by its bytes. This lets n-grams of all orders
share one column without collisions, and dropping the last digit gives an n-gram's context.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from lexitally.llm.buffers import (
    TextBuffer,
    split_batches,
    uint64_windows,
    window_starts,
)
from lexitally.llm.frames import pack_row, settle
from lexitally.plans.scratch import release, summarize

# Start and end markers. Neither byte occurs in valid UTF-8.
TEXT_START, TEXT_END = 0xFE, 0xFF

# Standard discounts for counts of 1, 2 and 3+, used when an order has too few n-grams to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_CHUNK_BYTES = 2 << 20


class NgramModel(NamedTuple):
    """N-gram ``counts`` and the ``discounts`` for counts of 0, 1, 2 and 3+ at each order, starting from 1.

    Each row of ``counts`` has a ``gram`` and its ``count``: the raw count at the highest order, and the
    continuation count (distinct preceding bytes) at lower orders. For a gram used as a context, ``total`` sums
    the counts of its extensions, and ``once``, ``twice`` and ``more`` give how many have a count of 1, 2 and 3+.
    """

    counts: DataFrame
    discounts: np.ndarray


def train_model(train_df: DataFrame, order: int = 5) -> NgramModel:
    """Train a model of ``order`` 1 to 7 on the ``text`` column. Empty input gives a uniform byte distribution."""
    if not 1 <= order <= 7:
        raise ValueError(f"order must be from 1 to 7, not {order}")
    texts_df = train_df.select("text").where(col("text") != "")
    partial_counts_df = texts_df.mapInArrow(
        partial(_count_ngram_batches, order), "gram long, count long"
    )
    highest_order_df = settle(
        partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count"))
    )
    per_order_dfs = [highest_order_df.withColumn("order", lit(order))]
    for lower_order in range(order - 1, 0, -1):
        suffix = (
            col("gram")
            .bitwiseAND(256**lower_order - 1)
            .bitwiseOR(256**lower_order)
            .alias("gram")
        )
        per_order_dfs.append(
            per_order_dfs[-1]
            .groupBy(suffix)
            .count()
            .withColumn("order", lit(lower_order))
        )
    ngrams_df = settle(reduce(DataFrame.union, per_order_dfs))

    low_count_rows = (
        ngrams_df.where(col("count") <= 4)
        .groupBy("order", "count")
        .agg(F.count("*"))
        .collect()
    )
    count_of_counts = Counter(
        {(n, count): num_ngrams for n, count, num_ngrams in low_count_rows}
    )
    discounts = [
        _estimate_discounts([count_of_counts[n, count] for count in range(1, 5)])
        for n in range(1, order + 1)
    ]

    contexts_df = ngrams_df.groupBy(shiftright("gram", 8).alias("gram")).agg(
        F.sum("count").alias("total"),
        count_if(col("count") == 1).alias("once"),
        count_if(col("count") == 2).alias("twice"),
        count_if(col("count") > 2).alias("more"),
    )
    counts_df = settle(
        ngrams_df.drop("order").join(contexts_df, "gram", "full").fillna(0)
    )
    release(highest_order_df, ngrams_df)
    return NgramModel(
        counts_df, np.array([(0.0, *order_discounts) for order_discounts in discounts])
    )


def with_perplexity(
    docs: DataFrame, model: NgramModel, block_bytes: int = 16 << 20, passes: int = 3
) -> DataFrame:
    """Replace ``text`` with its per-byte ``perplexity``, which is null for null or empty text.

    Documents are hashed into blocks of about ``block_bytes``. Each block's distinct n-grams are joined with the
    sharded counts, and the block is scored from the result. This keeps frequent n-grams from becoming hot keys,
    and each task loads only the part of the model its block needs. Blocks are processed in several ``passes``;
    each pass rereads the documents but needs only its fraction of the shuffle space.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    total_bytes = summarize(docs, size=F.sum(octet_length("text")))["size"] or 0
    num_blocks = max(math.ceil(total_bytes / block_bytes), parallelism)
    passes = min(passes, num_blocks // parallelism)
    block_id = (
        pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int").alias("block")
    )
    packed_df = docs.select(
        block_id, pack_row(docs, without=("text", "perplexity")), "text"
    )
    scored_dfs = [
        settle(_score_blocks(packed_df.where(col("block") % passes == i), model))
        for i in range(passes)
    ]
    return reduce(DataFrame.union, scored_dfs).select("row.*", "perplexity")


def _score_blocks(packed_df: DataFrame, model: NgramModel) -> DataFrame:
    discounts = model.discounts

    def emit_join_keys(block: pa.Table) -> pa.Table:
        ngrams = _required_ngrams(block, len(discounts))
        return pa.table(
            {"block": pa.repeat(block["block"][0], len(ngrams)), "gram": ngrams}
        )

    def score_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        return pa.table(
            {
                "row": block["row"],
                "perplexity": _compute_perplexities(block, block_counts, discounts),
            }
        )

    blocks = packed_df.repartition("block").groupBy("block")
    counts_df = blocks.applyInArrow(emit_join_keys, "block int, gram long").join(
        model.counts.hint("shuffle_hash"), "gram"
    )
    schema = f"{packed_df.select('row').schema.toDDL()}, perplexity double"
    return blocks.cogroup(counts_df.groupBy("block")).applyInArrow(score_block, schema)


def _estimate_discounts(count_of_counts: Sequence[int]) -> Sequence[float]:
    """Estimate the three discounts for one order from the number of n-grams with counts 1 through 4."""
    if not all(count_of_counts):
        return _FALLBACK_DISCOUNTS
    base_discount = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = [
        k - (k + 1) * base_discount * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _extract_ngrams(column: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and each end marker, and per-text offsets into them."""
    texts = TextBuffer.of(column)
    padding = np.array([TEXT_END, *[TEXT_START] * (order - 1)], np.uint8)
    padded = np.insert(
        texts.data,
        np.repeat(texts.offsets, order),
        np.tile(padding, len(texts.offsets)),
    )[1:]
    starts, offsets = window_starts(
        texts.offsets + order * np.arange(len(texts.offsets)), order
    )
    return (uint64_windows(padded, ">") >> 64 - 8 * order).view(np.int64)[
        starts
    ] | 256**order, offsets


def _ngram_suffixes(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (256**order - 1) | 256**order


def _count_ngram_batches(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        codes, ngrams = pd.factorize(_extract_ngrams(chunk["text"], order)[0])
        yield pa.record_batch({"gram": ngrams, "count": np.bincount(codes)})


def _required_ngrams(block: pa.Table, order: int) -> np.ndarray:
    """Return a block's distinct n-grams of all orders, along with their contexts."""
    ngrams = np.empty(0, np.int64)
    for chunk in split_batches(block.to_batches(), "text", _CHUNK_BYTES):
        ngrams = pd.unique(
            np.concatenate([ngrams, _extract_ngrams(chunk["text"], order)[0]])
        )
    ngrams = pd.unique(
        np.concatenate([_ngram_suffixes(ngrams, n) for n in range(1, order + 1)])
    )
    return pd.unique(np.concatenate([ngrams, ngrams >> 8]))


def _compute_perplexities(
    block: pa.Table, block_counts: pa.Table, discounts: np.ndarray
) -> pa.Array:
    # get_indexer returns -1 for unseen n-grams, which selects the zero appended to each array.
    ngram_index = pd.Index(block_counts["gram"].to_numpy())
    counts, totals, once, twice, more = (
        np.append(block_counts[name].to_numpy(), 0)
        for name in ("count", "total", "once", "twice", "more")
    )
    perplexities = [np.empty(0)]
    for chunk in split_batches(block.to_batches(), "text", _CHUNK_BYTES):
        occurrences, offsets = _extract_ngrams(chunk["text"], len(discounts))
        codes, ngrams = pd.factorize(occurrences)
        probs = np.full(len(ngrams), 1 / 256)
        for order, discount in enumerate(discounts, 1):
            suffixes = _ngram_suffixes(ngrams, order)
            count = counts[ngram_index.get_indexer(suffixes)]
            context = ngram_index.get_indexer(suffixes >> 8)
            backoff_mass = (
                discount[1] * once[context]
                + discount[2] * twice[context]
                + discount[3] * more[context]
            )
            smoothed_count = (
                count - discount[np.minimum(count, 3)] + backoff_mass * probs
            )
            np.divide(
                smoothed_count, totals[context], out=probs, where=totals[context] > 0
            )
        perplexities.append(
            np.exp(
                -np.add.reduceat(np.log(probs)[codes], offsets[:-1]) / np.diff(offsets)
            )
        )
    return pc.if_else(
        pc.greater(pc.binary_length(block["text"]), 0),
        pa.array(np.concatenate(perplexities)),
        None,
    )
