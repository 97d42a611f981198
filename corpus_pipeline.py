"""Corpus preprocessing: quality filtering, near-duplicate removal, substring dedup, source mixing and tokenization.

Each stage processes the full output of the previous one. Results are written to Parquet and read back, so losing an
executor only requires recomputing the current stage. All stages except the last preserve their input columns.
Stages accept nulls in any column, duplicate rows, extra columns and empty tables.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.llm import bpe, mixing, quality_rules, simhash, substrings
from coppice.llm.documents import WORD_PATTERN
from coppice.llm.queries import MIX_SETTINGS, resolve_tokenizer_path
from coppice.runtime import run_folder
from coppice.session import build_session
from coppice.sources.sinks import store
from coppice.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text."""
    return quality_rules.filter_by_policy(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance of at most 2), keeping the row with the lowest ID per cluster."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages of at least 35 words, drop documents with no words left, and update ``n_chars``."""
    deduped_df = substrings.remove_repeats(docs)
    return deduped_df.where(F.col("text").rlike(WORD_PATTERN)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Upsampled documents keep their original ID."""
    return mixing.mix_sources(docs, MIX_SETTINGS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, a token count and a hash of the decoded text. Null text yields no tokens."""
    summary_cols = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        bpe.encode_and_decode(docs, resolve_tokenizer_path())
        .withColumns(summary_cols)
        .drop("text", "packed_ids", "decoded")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing an output table named after each stage."""
    docs = read_table(spark, sf_dir, "documents")
    run_dir = run_folder(spark, output_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the tables of the stages"
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.output).agg(
        F.count("*"), F.sum("n_tokens")
    ).show()
