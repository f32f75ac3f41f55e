"""Near-duplicate detection using similarity sketches, LSH banding, and exact verification of candidate pairs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    min_by,
    monotonically_increasing_id,
    struct,
)

from lexitally.llm.buffers import TextBuffer, split_batches
from lexitally.llm.frames import ROW_KEY, pack_row, row_key, settle
from lexitally.llm.prefix_filter import pairs_across_components
from lexitally.llm.sketch import (
    band_buckets,
    compute_similarity_sketches,
    hashed_shingle_sets,
    shingle_set,
)
from lexitally.operators.graph.components import connected_components
from lexitally.plans.joins import lookup_join
from lexitally.plans.scratch import release
from lexitally.plans.top_k import top_k
from lexitally.sources.tables import repartition_if_needed

_SKETCH_SCHEMA = "doc_id long, doc long, variant int, n_shingles long, digest binary, buckets array<long>"
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are near-duplicates if the Jaccard similarity of their word shingles is at least ``similarity``.

    LSH misses such a pair with probability about ``(1 - similarity ** band_size) ** bands``: three in a
    million for the defaults, and far less above the threshold. Lower thresholds need smaller bands.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 32
    band_size: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "similarity must be above 0 and at most 1, and the sizes at least 1"
            )

    @property
    def threshold(self) -> Fraction:
        """``similarity`` as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.similarity).limit_denominator(10_000)


def find_near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates and return ``doc_id, n_shingles, component_id, kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the document with that id.
    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle yields one shingle.
    A null or blank text yields none and matches nothing. Each row is compared by its own text, even if its id
    is duplicated. Null ids sort last.
    """
    return _assign_groups(docs, likeness).drop(*ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``find_near_duplicate_groups`` keeps, deduplicated by id and text."""
    dropped_keys = _assign_groups(docs, likeness).filter(~col("kept")).select(*ROW_KEY)
    deduplicated = top_k(
        docs.select(*row_key(), pack_row(docs)), 1, ["doc"], by=ROW_KEY
    )
    return deduplicated.join(dropped_keys, ROW_KEY, "left_anti").select("row.*")


def _assign_groups(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long"), *row_key(), col("text").cast("binary")
    )
    sketches = settle(
        repartition_if_needed(texts).mapInArrow(
            partial(_sketch_batches, likeness), _SKETCH_SCHEMA
        )
    )
    has_words = col("n_shingles") > 0
    # Collapse documents with identical shingle sets into one equivalence class, regardless of their number.
    by_digest = sketches.filter(has_words).groupBy("digest")
    representatives = by_digest.agg(
        F.min(struct(*ROW_KEY, "doc_id", "buckets")).alias("first"),
        count("*").alias("copies"),
    )
    classes = settle(
        representatives.select(
            monotonically_increasing_id().alias("id"), "digest", "copies", "first.*"
        )
    )

    labels = _assign_component_ids(classes, _find_components(classes, texts, likeness))
    labelled = lookup_join(
        sketches.filter(has_words), labels, ["digest"], "copies", keep_unmatched=True
    )
    labelled = labelled.unionByName(
        sketches.filter(~has_words), allowMissingColumns=True
    )
    component = coalesce("component_id", "doc_id")
    is_kept = component.eqNullSafe(col("doc_id")).alias("kept")
    groups = settle(
        labelled.select(
            "doc_id", *ROW_KEY, "n_shingles", component.alias("component_id"), is_kept
        )
    )
    release(sketches, classes, labels)
    return groups


def _find_components(
    classes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``id, component`` for each equivalence class that shares an LSH bucket with another.

    To avoid all-pairs comparison, bucket members are compared with a single hub, which connects a whole group of
    duplicates in one pass. If they still span several components, exact prefix filtering finds the remaining edges.
    """
    members = _members_with_hubs(classes)
    candidates = settle(
        classes.join(members.select("id").distinct(), "id").select(
            *ROW_KEY, "id", "copies"
        )
    )
    texts = settle(
        top_k(
            lookup_join(texts, candidates, ROW_KEY, "copies").select("id", "text"),
            1,
            ["id"],
            by=["id"],
        )
    )

    non_hubs = members.filter(col("id") != col("hub"))
    hub_pairs = non_hubs.select(
        col("id").alias("source"), col("hub").alias("target")
    ).distinct()
    components = _merge_components(
        candidates.select("id", col("id").alias("component")),
        _verify_pairs(hub_pairs, texts, likeness),
    )

    by_bucket = non_hubs.join(components, "id").groupBy("bucket")
    bucket_stats = by_bucket.agg(
        count("*").alias("size"),
        (F.min("component") < F.max("component")).alias("divided"),
    )
    split_buckets = settle(bucket_stats.filter("divided"))
    if not split_buckets.isEmpty():
        unresolved_texts = texts.join(
            lookup_join(non_hubs, split_buckets, ["bucket"], "size"), "id", "left_semi"
        )
        pairs = pairs_across_components(
            unresolved_texts, components, likeness.shingle_words, likeness.threshold
        )
        components = _merge_components(
            components, _verify_pairs(pairs, texts, likeness)
        )
    release(members, candidates, texts, split_buckets)
    return components


def _members_with_hubs(classes: DataFrame) -> DataFrame:
    """Return ``bucket, id, hub`` for multi-member buckets. The hub is the member with the most LSH collisions."""
    entries = classes.select("id", explode("buckets").alias("bucket"))
    shared_buckets = settle(
        entries.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    total_bucket_size = F.sum("size").over(Window.partitionBy("id"))
    members = settle(
        lookup_join(entries, shared_buckets, ["bucket"], "size").withColumn(
            "reach", total_bucket_size
        )
    )
    hub = min_by("id", struct(-col("reach"), "id")).alias("hub")
    hubs = settle(members.groupBy("bucket").agg(hub, count("*").alias("size")))
    with_hubs = settle(
        lookup_join(members.select("bucket", "id"), hubs, ["bucket"], "size").drop(
            "size"
        )
    )
    release(shared_buckets, members, hubs)
    return with_hubs


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``source, target`` pairs whose exact similarity meets the threshold. AQE handles skew from large hubs."""
    for endpoint in ("source", "target"):
        pairs = pairs.join(
            texts.select(
                col("id").alias(endpoint), col("text").alias(f"{endpoint}_text")
            ),
            endpoint,
        )
    return pairs.mapInArrow(
        partial(_filter_similar_batches, likeness), "source long, target long"
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` and return the updated ``id, component`` mapping."""
    for endpoint in ("source", "target"):
        edges = (
            edges.join(components.toDF(endpoint, "joined"), endpoint)
            .withColumn(endpoint, col("joined"))
            .drop("joined")
        )
    symmetric_edges = inline(
        expr("array((source, target), (target AS source, source AS target))")
    )
    merged = settle(
        connected_components(edges.select(symmetric_edges).distinct()).toDF(
            "component", "merged"
        )
    )
    component = coalesce("merged", "component").alias("component")
    return settle(components.join(merged, "component", "left").select("id", component))


def _assign_component_ids(classes: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``digest, copies, component_id`` for each equivalence class, excluding isolated single documents."""
    non_isolated = classes.join(components, "id", "left").filter(
        col("component").isNotNull() | (col("copies") > 1)
    )
    assigned = non_isolated.withColumn("component", coalesce("component", "id"))
    min_ids = assigned.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("size")
    )
    return settle(
        lookup_join(assigned, settle(min_ids), ["component"], "size").select(
            "digest", "copies", "component_id"
        )
    )


def _sketch_batches(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        shingle_sets = hashed_shingle_sets(
            TextBuffer.of(chunk["text"]), likeness.shingle_words
        )
        buckets = band_buckets(
            compute_similarity_sketches(
                shingle_sets, likeness.bands * likeness.band_size
            ),
            likeness.bands,
        )
        offsets = likeness.bands * np.arange(len(shingle_sets) + 1, dtype=np.int32)
        columns = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                [
                    blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ]
            ),
            "buckets": pa.ListArray.from_arrays(
                offsets, buckets.view(np.int64).ravel()
            ),
        }
        yield pa.record_batch(
            {name: chunk[name] for name in ("doc_id", *ROW_KEY)} | columns
        )


def _filter_similar_batches(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_shingles = lru_cache(maxsize=4)(
        partial(shingle_set, size=likeness.shingle_words)
    )
    threshold = likeness.threshold

    def is_similar(source_text: bytes, target_text: bytes) -> bool:
        source_shingles = get_shingles(source_text)
        target_shingles = get_shingles(target_text)
        overlap = len(source_shingles & target_shingles)
        return overlap >= threshold * (
            len(source_shingles) + len(target_shingles) - overlap
        )

    for batch in batches:
        mask = map(
            is_similar,
            batch["source_text"].to_pylist(),
            batch["target_text"].to_pylist(),
        )
        yield batch.select(["source", "target"]).filter(pa.array(mask, pa.bool_()))
