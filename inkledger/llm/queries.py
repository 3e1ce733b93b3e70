"""Run each operator on the full ``documents`` table with production settings and return a per-document report.

Texts and spans are summarised as counts and digests to keep reports small and easy to compare across runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.llm import (
    decontamination,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    secret_scans,
    substring_dedup,
    suffix_dedup,
    token_counts,
    toxicity,
)
from inkledger.llm.arrays import count_matching
from inkledger.llm.corpus import read_table
from inkledger.llm.spans import format_spans


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _span_report_columns(base_kinds: Sequence[str]) -> list[Column]:
    """Build the report columns: a span count per base kind, a digest of those spans, and all spans as a string."""
    counts = [
        count_matching(F.col("spans"), lambda span: span["kind"] == kind).alias(
            f"n_{kind}"
        )
        for kind in base_kinds
    ]
    base_spans = F.filter("spans", lambda span: span["kind"].isin(*base_kinds))
    return [
        *counts,
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% ``held_out`` split."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.train_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~toxicity.held_out())
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        toxicity.held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster of exact and near-duplicates, and whether the document is kept."""
    return near_duplicates.find_near_duplicates(_read_documents(spark, data_dir))


def run_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a context length of ``limit`` tokens."""
    tokenizer_path = token_counts.get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    counts_df = token_counts.count_tokens(
        _read_documents(spark, data_dir), tokenizer_path
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic text statistics, its quality score, and whether it is kept."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = quality.assess_quality(_read_documents(spark, data_dir))
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def run_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and summarise the matched items."""
    contamination_df = decontamination.find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.array_max(
            F.transform("matches", lambda match: match["end"] - match["start"])
        ).alias("longest_match"),
    )


def run_suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 400-byte substrings that occur more than once."""
    return suffix_dedup.remove_repeated_strings(
        _read_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: addresses, numbers and discovered identifiers."""
    pii_df = personal_data.find_personal_data(_read_documents(spark, data_dir))
    return pii_df.select("doc_id", *_span_report_columns(personal_data.SEED_KINDS))


def run_secret_scans(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report the credentials in each document. With ``ledger_dir``, scan incrementally, reusing earlier results."""
    secrets_df = secret_scans.scan_secrets(_read_documents(spark, data_dir), ledger_dir)
    return secrets_df.select(
        "doc_id", *_span_report_columns([rule.kind for rule in secret_scans.BASE_RULES])
    )


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 20-word passages that already occurred earlier."""
    deduplicated_df = substring_dedup.remove_repeated_passages(
        _read_documents(spark, data_dir)
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the curriculum samples from each document, and the position of its first use."""
    sampled_words = F.col("size") * F.size("positions")
    return mixing.plan_mix(_read_documents(spark, data_dir)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        F.get("positions", 0).alias("first_position"),
    )
