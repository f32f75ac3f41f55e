"""Queries that run the document operators on a directory of Parquet tables. Each takes ``(spark, data_dir)``.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``. Each ``*_SQL``
constant is the DuckDB reference implementation of the preceding query, and the tests compare their results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    regexp_replace,
    sha1,
    sha2,
    size,
    transform,
    trim,
    when,
)

from lexitally.llm.decontamination import find_leaks
from lexitally.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from lexitally.llm.pieces import encode, load_vocabulary
from lexitally.llm.quality import classify_quality
from lexitally.llm.search import top_inner_products
from lexitally.llm.sharding import assign_shards, shard_for_key
from lexitally.llm.substring_dedup import remove_repeated_words
from lexitally.llm.suffix_dedup import remove_repeated_bytes
from lexitally.llm.toxicity import fit_toxicity, score_toxicity
from lexitally.llm.warc import read_warc, resolve_revisits, write_warc
from lexitally.plans.scratch import scratch_path
from lexitally.sources.filesystem import escape_glob
from lexitally.sources.tables import get_table_path

SHARDS = 16


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table in the data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of each document labelled as high quality."""
    return read(spark, data_dir, "labels").filter(col("quality") == 1).select("doc_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document that contains a benchmark item, with the item, its position and its similarity."""
    return find_leaks(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicate_groups(
        read(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, similarity=0.85),
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 2, least(len(words), 1))), lambda i: array_to_string(words[i + 1:i + 3], ' ')
    )) AS shingles
    FROM worded
), shingles AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard out of 16, its slot in that shard, and its shard after adding a 17th."""
    text = coalesce("text", lit("")).cast("binary")
    doc_sizes = read(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    sharded = assign_shards(
        doc_sizes.withColumn("law", lit("key")), SHARDS, ties=["text_crc32", "size"]
    )
    return sharded.withColumn("grown_shard", shard_for_key("doc_id", SHARDS + 1))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as the piece ids of a sampled segmentation, with a round-trip decoding check."""
    return encode(
        read(spark, data_dir, "documents").select("doc_id", "text"), load_vocabulary()
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with payload deduplication, then read them back."""
    warc_dir = scratch_path(spark)
    write_warc(read(spark, data_dir, "pages"), warc_dir)
    return resolve_revisits(read_warc(spark, escape_glob(warc_dir)).records).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
), marked AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 AND page_id != last_id THEN last_id END AS refers_to FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM marked
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, with components quantized to 1/64."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(64 * value))

    vectors = read(spark, data_dir, "embeddings").withColumn(
        "embedding", transform("embedding", quantize)
    )
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.steps, other.steps)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and ``kept`` flag, using a model trained on those labelled as high quality."""
    return classify_quality(
        read(spark, data_dir, "documents"), trusted_ids(spark, data_dir)
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for 20% of ids, selected by hash, are held out to measure accuracy."""
    docs = read(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, read(spark, data_dir, "labels").filter(~is_held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "n_clauses"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once, and summarize the result per document."""
    deduplicated = remove_repeated_bytes(
        read(spark, data_dir, "documents").select("doc_id", "text"), min_bytes=200
    )
    n_spans = size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences that occur in an earlier document, and summarize the result per document."""
    deduplicated = remove_repeated_words(
        read(spark, data_dir, "documents").select("doc_id", "text"), min_words=13
    )
    normalized_text = trim(regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_WORDS_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS size FROM worded
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS run
    FROM places
), judged AS (
    SELECT *, place + 13 <= size AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeated FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM marked WHERE NOT removed GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""
