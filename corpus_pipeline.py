"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves the input columns.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, lit, when

from lexitally.llm.decontamination import drop_contaminated
from lexitally.llm.frames import pack_row, settle
from lexitally.llm.near_duplicates import drop_near_duplicates
from lexitally.llm.pieces import encode, load_vocabulary
from lexitally.llm.quality import drop_low_quality
from lexitally.llm.queries import read, trusted_ids
from lexitally.llm.stages import run_stages
from lexitally.llm.suffix_dedup import remove_repeated_bytes
from lexitally.plans.scratch import release
from lexitally.session import session_builder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty or do not resemble the trusted documents in their language."""
    return drop_low_quality(docs, trusted_ids(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings, recompute ``n_chars``, and drop documents that become blank as a result.

    Documents with no duplicate substrings are unchanged, even if their text is null or empty.
    """
    packed_df = docs.select(
        "doc_id",
        "text",
        pack_row(docs).withField("text", left("text", lit(0))).alias("source"),
    )
    is_modified = col("n_removed") > 0
    row = col("source").withField(
        "text", when(col("source.text").isNotNull(), col("text"))
    )
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(is_modified, length("text")).otherwise(col("source.n_chars")),
        )
    deduped_df = remove_repeated_bytes(packed_df).filter(
        ~is_modified | col("text").rlike(r"\S")
    )
    return deduped_df.select(row.alias("row")).select("row.*")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as sampled subword ids and verify that they decode to the original text."""
    return encode(docs, load_vocabulary())


STAGES = [
    ("quality classifier", filter_quality),
    ("minhash near-dedup", keep_one_of_each),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", decontaminate),
    ("sentencepiece encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage reads the previous stage's output from shared storage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = settle(stage(spark, docs, sf_dir))
        release(previous_df)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline as a resumable job and print the document count after each stage."""
    parser = ArgumentParser(
        description="Turn raw documents into training tokens. Run it again to resume."
    )
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="the folder that gets a Parquet table for each stage"
    )
    options = parser.parse_args(argv)
    spark = session_builder("lexitally corpus pipeline").getOrCreate()
    for stage_name, stage_df in run_stages(
        spark, STAGES, options.data_dir, options.output
    ).items():
        print(f"{stage_name}\t{stage_df.count()}")


if __name__ == "__main__":
    main()
