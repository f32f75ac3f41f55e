"""Quality filter that drops documents with high perplexity for their language under a model of trusted text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    greatest,
    lit,
    log,
    median,
    octet_length,
    percentile,
    pmod,
    sqrt,
)

from lexitally.llm.frames import ROW_KEY, row_key, settle, exclude_documents
from lexitally.llm.kneser_ney import train_model, with_perplexity
from lexitally.plans.joins import null_safe_join, lookup_join
from lexitally.plans.running import running_totals
from lexitally.plans.scratch import summarize

# Log perplexities within a relative difference of about 1 / _RESOLUTION tie, bounding each language's histogram size.
_RESOLUTION = 1000

# Assumed mean excess of a clean text that scores worse than all held-out texts, as a fraction of its baseline.
_TAIL_WIDTH = 0.05


@dataclass(frozen=True)
class QualityConfig:
    """Settings for model training and per-language cutoffs.

    One in ``hold_out_one_in`` trusted texts is held out from training. Each language's cutoff is the document
    quantile that retains the fraction ``trusted_kept`` of held-out texts, so clean text is kept regardless of how
    much low-quality text there is. A language's own held-out texts are blended with those pooled from all
    languages, each normalized by its language's baseline. The pool is weighted as ``min_held_out`` texts, so it
    sets the cutoff for a language with no held-out texts and has less influence the more a language has.

    Scores of short texts are noisy, so each score is smoothed with ``prior_bytes`` of text at the baseline.
    """

    order: int = 5
    hold_out_one_in: int = 5
    trusted_kept: float = 0.995
    min_held_out: int = 50
    prior_bytes: int = 100


def classify_quality(
    docs: DataFrame, trusted_ids: DataFrame, rules: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return ``doc_id, lang, perplexity, quantile, kept`` for each row.

    The model is trained on documents whose ``doc_id`` is in ``trusted_ids`` and scores every document. ``quantile``
    is the fraction of same-language documents that rank better, and a document is kept if that is within the
    language's cutoff. Ties and duplicate rows therefore get the same result. Without trusted text, all are kept.
    A null ``lang`` is treated as a separate language. A null or empty text has no perplexity and is not kept.
    For a language without held-out trusted text, the best-scoring quartile is assumed to be clean.
    """
    return _classify_documents(docs, trusted_ids, rules).drop(*ROW_KEY)


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, rules: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the documents that ``classify_quality`` keeps, unchanged."""
    return exclude_documents(
        docs, _classify_documents(docs, trusted_ids, rules).filter(~col("kept"))
    )


def _classify_documents(
    docs: DataFrame, trusted_ids: DataFrame, rules: QualityConfig
) -> DataFrame:
    trusted_counts = (
        trusted_ids.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(count("*").alias("vouched"))
    )
    rows = docs.select("doc_id", "lang", *row_key(), "text")
    rows = lookup_join(
        rows, settle(trusted_counts), ["doc_id"], "vouched", keep_unmatched=True
    )
    # Split by text content so that exact duplicates of held-out texts cannot leak into training.
    is_trusted = col("vouched").isNotNull()
    in_holdout = pmod("variant", lit(rules.hold_out_one_in)) == 0
    model = train_model(rows.filter(is_trusted & ~in_holdout), rules.order)
    flagged = rows.withColumns(
        {"held_out": is_trusted & in_holdout, "bytes": octet_length("text")}
    ).drop("vouched")
    scaled_log_perplexity = F.round(log("perplexity") * _RESOLUTION).cast("long")
    scored = with_perplexity(flagged, model).withColumn(
        "surprise", scaled_log_perplexity
    )

    has_text = col("perplexity").isNotNull()
    texts = scored.filter(has_text)
    with_baseline = lookup_join(
        texts, settle(_language_baselines(texts)), ["lang"], "texts"
    )
    length_weight = (col("bytes") + 1) / (col("bytes") + rules.prior_bytes + 1)
    # A baseline estimated from few texts is itself uncertain, so clean text deviates further from it.
    scale = greatest("level", lit(1)) * sqrt(1 + 1 / col("votes"))
    binned = with_baseline.withColumn(
        "bin",
        floor(_RESOLUTION * length_weight * (col("surprise") - col("level")) / scale),
    )
    classified = lookup_join(
        binned, settle(_compute_quantiles(binned, rules)), ["lang", "bin"], "documents"
    )
    all_rows = classified.unionByName(
        scored.filter(~has_text), allowMissingColumns=True
    ).fillna({"kept": False})
    return all_rows.select("doc_id", *ROW_KEY, "lang", "perplexity", "quantile", "kept")


def _language_baselines(texts: DataFrame) -> DataFrame:
    """Return each ``lang`` with its number of ``texts``, its baseline ``level``, and the sample size ``votes``.

    The baseline estimates the scaled log perplexity of clean text: the upper median of the language's held-out
    scores and one prior. The prior is the median of all held-out scores, or the language's lower quartile if
    higher, so that a language unseen in training is not mistaken for low-quality text.
    """
    held_out = texts.filter("held_out").select("lang", "surprise")
    pooled_median = summarize(held_out, level=median("surprise"))["level"] or 0
    prior = greatest(percentile("surprise", 0.25), lit(pooled_median))
    priors = texts.groupBy("lang").agg(
        prior.alias("surprise"), count("*").alias("texts")
    )
    samples = priors.unionByName(held_out, allowMissingColumns=True)
    baseline = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY surprise DESC)")
    return samples.groupBy("lang").agg(
        F.max("texts").alias("texts"),
        baseline.alias("level"),
        count("*").alias("votes"),
    )


def _compute_quantiles(binned: DataFrame, rules: QualityConfig) -> DataFrame:
    """Return the ``documents`` count, ``quantile`` and ``kept`` flag for each ``lang, bin``."""
    counts = count("*").alias("documents"), count_if("held_out").alias("held_out")
    bins = settle(binned.groupBy("lang", "bin").agg(*counts))
    ranked = running_totals(bins, ["documents", "held_out"], ["bin"], by=["lang"])
    ranked = null_safe_join(ranked, broadcast(_compute_pooled_quantiles(bins)), ["bin"])
    pooled_weight = max(rules.min_held_out, 1)
    trusted_quantile = (_before("held_out") + pooled_weight * col("pooled")) / (
        col("held_out_total") + pooled_weight
    )
    quantile = _before("documents") / col("documents_total")
    is_kept = trusted_quantile < rules.trusted_kept
    return ranked.select(
        "lang", "bin", "documents", quantile.alias("quantile"), is_kept.alias("kept")
    )


def _compute_pooled_quantiles(bins: DataFrame) -> DataFrame:
    """Return each ``bin`` with ``pooled``, the fraction of held-out texts across all languages that rank better."""
    ranked = running_totals(
        bins.groupBy("bin").agg(F.sum("held_out").alias("held_out")),
        ["held_out"],
        ["bin"],
    )
    # A clean text ranks worse than all n held-out texts with probability 1 / (n + 1). Model this as an exponential tail.
    max_held_out_bin = (
        summarize(bins.filter(col("held_out") > 0), bin=F.max("bin"))["bin"] or 0
    )
    tail_cdf = 1 - exp(
        -greatest(col("bin") - max_held_out_bin, lit(0)) / (_RESOLUTION * _TAIL_WIDTH)
    )
    return ranked.select(
        "bin",
        ((_before("held_out") + tail_cdf) / (col("held_out_total") + 1)).alias(
            "pooled"
        ),
    )


def _before(count_col: str) -> Column:
    return col(f"{count_col}_running") - col(count_col)
