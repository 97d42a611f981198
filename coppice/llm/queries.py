"""Predefined corpus jobs. Each applies one operator to a full table in a data directory.

Jobs return digests in place of large outputs so that runs are cheap to compare.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.llm import (
    bpe,
    embeddings,
    html_text,
    language,
    mixing,
    quality_rules,
    simhash,
    substrings,
    warc,
)
from coppice.llm.documents import words
from coppice.runtime import run_folder
from coppice.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
MIX_SETTINGS = mixing.MixSettings(weights=(5, 2, 1), budget_share=1.0, max_epochs=3)


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> Path:
    """Return the tokenizer file path in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    return bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(tokenizer_dir)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive with deduplicated payloads, then read it back and list its records."""
    archive_dir = f"{run_folder(spark, output_dir)}/archive"
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archive(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document's repeated passages and hash the remaining words."""
    repeats = substrings.find_repeats(read_table(spark, data_dir, "documents"))
    kept_digest = F.sha2(F.concat_ws(" ", words("kept_text")), 256)
    return repeats.select(
        "doc_id", "n_words", "n_removed", kept_digest.alias("kept_sha256")
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.9, and keep the first in each group."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), MIX_SETTINGS)
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _write_quality_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    path = f"{run_folder(spark, output_dir)}/quality_ledger"
    return quality_rules.write_ledger(read_table(spark, data_dir, "documents"), path)


def evaluate_document_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the quality ledger and evaluate each document against the base and current policies."""
    evaluated = quality_rules.apply_policy(
        _write_quality_ledger(spark, data_dir, output_dir)
    )
    base_failed = ~quality_rules.BASE_POLICY.keeps(F.col("failure_bits"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_cols = ["kept", "policy_version", "failure_bits", "failed_rules"]
    return evaluated.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), *result_cols
    )


def compute_quality_rule_ablations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report how many documents each rule affects under each quality policy version."""
    return quality_rules.compute_ablations(
        _write_quality_ledger(spark, data_dir, output_dir)
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    texts = html_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "content_path",
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on a 75% split of the documents, then predict the language of every document."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.where(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "family_pred")
