"""Exact cosine similarity between words, computed over their full stripes (co-occurrence vectors)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from lexitally.functions.terms import frequency_sort_keys, score_sort_keys
from lexitally.functions.tokens import SIGN_EXCLUDED_RULES, TokenRules
from lexitally.operators.graph.token_graph import TokenGraph
from lexitally.plans.joins import LookupSize, lookup_join, split_lookup_join
from lexitally.plans.running import running_totals
from lexitally.plans.scratch import materialize, summarize
from lexitally.plans.sparse import SparseMatrix
from lexitally.plans.top_k import top_k

# Probe words per row of the matrix product. Kept small so that the aggregation stays in whole-stage codegen.
_PROBES_PER_BLOCK = 25

# Maximum number of stripe entries in one materialized row.
SECTION_ENTRIES = 1_000_000

# Target number of entry lookups per batch of pairwise dot products.
BATCH_ENTRIES = 500_000


class WordStripes:
    """The full stripes of the words that occur at least ``min_count`` times.

    ``entries`` holds their edges, and ``words`` holds ``id, word, cnt, norm, degree`` for those with any edges.
    To keep stripes small, ``target`` is the neighbour's 1-based index among all ids. Stripes are stored as
    arrays, split into sections by neighbour if there are more than ``section_entries`` distinct neighbours.
    """

    def __init__(
        self, graph: TokenGraph, min_count: int, section_entries: int = SECTION_ENTRIES
    ) -> None:
        vocabulary = graph.words(min_count)
        tokens_size = LookupSize.of(graph.tokens, "cnt")
        self._sections = tokens_size.entries // section_entries + 1
        self._cores = vocabulary.sparkSession.sparkContext.defaultParallelism
        ranked = running_totals(
            graph.tokens.select("id", "cnt", lit(1).alias("place")), ["place"], ["id"]
        )
        token_idx = col("place_running").cast(
            "int" if tokens_size.entries < 2**31 else "bigint"
        )
        indexed_tokens = materialize(
            ranked.select("id", "cnt", token_idx).toDF("target", "cnt", "place")
        )

        sources = vocabulary.select("id", "cnt").toDF("source", "cnt")
        edges = split_lookup_join(graph.edges(), sources, ["source"], "cnt").drop("cnt")
        self._stripes = materialize(
            split_lookup_join(
                edges, indexed_tokens, ["target"], "cnt", size=tokens_size
            )
            .select(
                "source",
                (col("place") % self._sections).cast("int").alias("section"),
                "weight",
                "place",
            )
            .repartition(
                max(self._cores, (tokens_size.weight or 0) // SECTION_ENTRIES),
                "source",
                "section",
            )
            .groupBy("source", "section")
            .agg(
                sort_array(
                    collect_list(struct("weight", col("place").alias("target")))
                ).alias("stripe")
            )
            .select("source", "section", "stripe.target", "stripe.weight")
        )
        self.entries = self._stripes.select(
            "source", inline(arrays_zip("target", "weight"))
        )
        stripe_stats = self.entries.groupBy(col("source").alias("id")).agg(
            sqrt(F.sum(F.pow("weight", 2))).alias("norm"), count("*").alias("degree")
        )
        self.words = materialize(vocabulary.join(stripe_stats, "id"))

    def best_matches(self, probes: DataFrame, k: int, min_count: int) -> DataFrame:
        """Return the exact top ``k`` matches for each probe word as ``word, other_word, cosine, other_rank``.

        ``probes`` is a small, fixed-size top-N list with an ``id`` and a 1-based ``probe`` index. The probe
        stripes become the columns of a matrix, so a single sparse multiplication gives all dot products.
        This avoids a join that produces one row per word pair and shared neighbour.
        """
        probes = broadcast(probes.select("id", "probe"))
        candidates = self.words.filter(col("cnt") >= min_count).select(
            "id", "word", "norm"
        )
        scored = (
            _probe_dot_products(
                self.entries, probes, candidates.toDF("id", "other_word", "other_norm")
            )
            .join(broadcast(self.words.join(probes, "id")), "probe")
            .filter(col("word") != col("other_word"))
            .withColumn("cosine", col("dot") / (col("norm") * col("other_norm")))
        )
        ranked = top_k(
            scored,
            k,
            score_sort_keys("cosine", 9, "other_word"),
            ["probe"],
            rank="other_rank",
        )
        return ranked.select("word", "other_word", "cosine", "other_rank")

    def cosines(
        self, pairs: DataFrame, batch_entries: int = BATCH_ENTRIES
    ) -> DataFrame:
        """Return ``word, other_word, cosine`` for each ``id, other_id`` pair that shares a neighbour.

        Entries of the shorter stripe are looked up in the longer one, so a very large stripe is not copied
        for every word it is paired with.
        """
        words = self.words.select(
            "id", "word", "norm", "degree", struct("degree", "id").alias("length")
        )
        other_words = words.toDF(*[f"other_{column}" for column in words.columns])
        ordered_pairs = materialize(
            lookup_join(
                pairs.join(words, "id"), other_words, ["other_id"], "other_degree"
            ).select(
                "word",
                "other_word",
                least("length", "other_length")["id"].alias("id"),
                greatest("length", "other_length")["id"].alias("longer"),
                least("degree", "other_degree").alias("lookups"),
                (col("norm") * col("other_norm")).alias("norms"),
            )
        )
        dot_products = self._dots(
            ordered_pairs.select("id", "longer", "lookups").distinct(), batch_entries
        )
        scored = ordered_pairs.join(dot_products, ["id", "longer"])
        return scored.select(
            "word", "other_word", (col("dot") / col("norms")).alias("cosine")
        )

    def _dots(self, pairs: DataFrame, batch_entries: int) -> DataFrame:
        """Compute the ``dot`` product of the ``id`` and ``longer`` stripes of each pair, keeping positive results.

        Stripes are shuffled as arrays, once per batch that needs them. Pairs with the same longer stripe share a
        batch, or are salted across several if their total ``lookups`` exceed the capacity of one.
        """
        loads = materialize(pairs.groupBy("longer").agg(F.sum("lookups").alias("load")))
        batch_capacity = batch_entries * self._sections
        num_batches = (
            summarize(loads, load=F.sum("load"))["load"] or 0
        ) // batch_capacity + 1
        salt = pmod(xxhash64("id"), ceil(col("load") / batch_capacity))
        batch_id = pmod(xxhash64("longer", salt), lit(num_batches)).alias("batch")
        batched_pairs = materialize(
            lookup_join(pairs, loads, ["longer"], "load").select(
                batch_id, "id", "longer"
            )
        )

        num_partitions = max(self._cores, num_batches * self._sections // 4)
        batch_sources = batched_pairs.select(
            "batch", explode(array("id", "longer")).alias("source")
        ).distinct()
        section_id = explode(sequence(lit(0), lit(self._sections - 1)))
        stripes = self._stripes.join(batch_sources, "source")
        pair_groups, stripe_groups = (
            side.repartition(num_partitions, "batch", "section")
            .toDF(*side.columns)
            .groupBy("batch", "section")
            for side in (batched_pairs.withColumn("section", section_id), stripes)
        )
        partials = pair_groups.cogroup(stripe_groups).applyInArrow(
            _batch_dot_products, "id bigint, longer bigint, dot double"
        )
        return (
            partials.filter(col("dot") > 0)
            .groupBy("id", "longer")
            .agg(F.sum("dot").alias("dot"))
        )


def similar_words(
    lines: DataFrame,
    top_words: int = 100,
    k: int = 10,
    min_count: int = 10,
    rules: TokenRules = SIGN_EXCLUDED_RULES,
) -> DataFrame:
    """Return the ``k`` most similar words for each of the ``top_words`` most frequent words.

    Only words that occur at least ``min_count`` times are considered as matches.
    """
    graph = TokenGraph(lines, rules)
    probes = materialize(
        top_k(graph.words(), top_words, frequency_sort_keys("word"), rank="probe")
    )
    min_probe_count = summarize(probes, cnt=F.min("cnt"))["cnt"] or min_count
    return WordStripes(graph, min(min_count, min_probe_count)).best_matches(
        probes, k, min_count
    )


def _batch_dot_products(pairs: pa.Table, stripes: pa.Table) -> pa.Table:
    """Compute ``dot`` for each ``id, longer`` pair from the ``target`` and ``weight`` arrays of each ``source``."""
    pair_ids = pairs.select(["id", "longer"])
    if not len(stripes):
        return pair_ids.append_column("dot", pa.array(np.zeros(len(pairs))))
    stripes = stripes.sort_by("source")
    sources = stripes["source"].to_numpy()
    targets = stripes["target"].combine_chunks()
    weights = stripes["weight"].combine_chunks().flatten().to_numpy().astype(float)
    lengths = targets.value_lengths().to_numpy()
    neighbors = targets.flatten().dictionary_encode().indices.to_numpy()
    entry_keys = (
        np.repeat(np.arange(len(sources)), lengths) * len(neighbors) + neighbors
    )
    order = np.argsort(entry_keys)
    entry_keys = entry_keys[order]
    neighbors = neighbors[order]
    weights = weights[order]

    pair_ids = pair_ids.filter(
        np.isin(pair_ids["id"].to_numpy(), sources)
        & np.isin(pair_ids["longer"].to_numpy(), sources)
    )
    shorter_idx, longer_idx = (
        np.searchsorted(sources, column.to_numpy()) for column in pair_ids.columns
    )
    pair_idx = np.repeat(np.arange(len(pair_ids)), lengths[shorter_idx])
    entry_idx = (
        np.arange(len(pair_idx))
        + (lengths.cumsum()[shorter_idx] - lengths[shorter_idx].cumsum())[pair_idx]
    )
    lookup_keys = longer_idx[pair_idx] * len(neighbors) + neighbors[entry_idx]
    match_idx = np.minimum(
        np.searchsorted(entry_keys, lookup_keys), len(entry_keys) - 1
    )
    products = np.where(
        entry_keys[match_idx] == lookup_keys, weights[entry_idx] * weights[match_idx], 0
    )
    return pair_ids.append_column(
        "dot", pa.array(np.bincount(pair_idx, products, len(pair_ids)), pa.float64())
    )


def _probe_dot_products(
    entries: DataFrame, probes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute the ``dot`` product of each candidate with each ``probe``, keeping positive results."""
    slot_cols = [f"slot_{slot}" for slot in range(_PROBES_PER_BLOCK)]
    probe_idx = col("probe") - 1
    slot_idx = probe_idx % _PROBES_PER_BLOCK
    weight = col("weight")
    probe_matrix = (
        entries.join(probes.toDF("source", "probe"), "source")
        .groupBy(
            col("target").alias("id"),
            floor(probe_idx / _PROBES_PER_BLOCK).alias("block"),
        )
        .agg(
            *[
                F.sum(when(slot_idx == slot, weight).otherwise(0.0)).alias(name)
                for slot, name in enumerate(slot_cols)
            ]
        )
    )
    width = probes.count() + _PROBES_PER_BLOCK
    transposed = SparseMatrix(
        entries.toDF("target", "source", "weight"), width=width, by_target=True
    )
    return (
        transposed.times(probe_matrix, slot_cols, ["block"])
        .join(candidates, "id")
        .select(
            *candidates.columns[1:],
            "block",
            posexplode(array(*slot_cols)).alias("slot", "dot"),
        )
        .filter(col("dot") > 0)
        .withColumn("probe", col("block") * _PROBES_PER_BLOCK + col("slot") + 1)
    )
