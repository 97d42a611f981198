"""Tests that each pipeline stage's output feeds the next stage and that all stages handle edge-case input."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from coppice.llm.queries import resolve_tokenizer_path
from tests.llm.support import DOCUMENT_SCHEMA, prose, with_conflicting_columns
from tests.support import collect_sorted_tuples


def run(spark, docs, data_dir):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    return [
        spark.read.parquet(str(data_dir / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]


def test_removes_low_quality_and_duplicate_text_and_keeps_clean_documents(
    spark, tmp_path
):
    clean_texts = {n: prose(60, n) for n in range(20)}
    passage = prose(55, "passage")
    dirty_texts = {
        20: None,
        21: "",
        22: "spam " * 99,
        23: clean_texts[0],
        24: clean_texts[1].capitalize(),
    }
    dirty_texts |= {25: f"{prose(70, 25)} {passage}", 26: passage}
    rows = [
        (n, text, None, ["a", None][n % 2], None)
        for n, text in (clean_texts | dirty_texts).items()
    ]
    docs = spark.createDataFrame(
        [*rows, rows[2], (None, prose(20_000, "long"), "en", "b", 1)], DOCUMENT_SCHEMA
    )
    docs = with_conflicting_columns(
        docs, "n_words", "fingerprint", "copies", "token_ids", "n_tokens"
    )
    *intermediate_dfs, encoded_df = filtered_df, deduped_df, trimmed_df, mixed_df, _ = (
        run(spark, docs, tmp_path)
    )

    assert all(df.dtypes == docs.dtypes for df in intermediate_dfs)
    assert {row.doc_id for row in filtered_df.collect()} == {
        None,
        *clean_texts,
        23,
        24,
        25,
        26,
    }
    assert collect_sorted_tuples(deduped_df, "doc_id") == [
        (n,) for n in (None, *clean_texts, 25, 26)
    ]
    remaining_texts = {None: prose(20_000, "long")} | clean_texts | {25: prose(70, 25)}
    assert collect_sorted_tuples(trimmed_df, "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in remaining_texts.items()
    ]
    assert collect_sorted_tuples(mixed_df, "doc_id") == [
        (None,),
        *sorted([(n,) for n in (*clean_texts, 25)] * 3),
    ]
    reference_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path()))
    expected = [
        (n, reference_tokenizer.encode(text).ids)
        for n, text in collect_sorted_tuples(mixed_df, "doc_id", "text")
    ]
    assert collect_sorted_tuples(encoded_df, "doc_id", "token_ids") == expected


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_all_null_rows(spark, stage):
    docs = spark.createDataFrame([(None,) * 5] * 2, DOCUMENT_SCHEMA)
    expected_counts = {corpus_pipeline.drop_near_copies: 1, corpus_pipeline.tokenize: 2}
    assert len(stage(spark, docs, "").collect()) == expected_counts.get(stage, 0)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert [
        df.count()
        for df in run(spark, spark.createDataFrame([], DOCUMENT_SCHEMA), tmp_path)
    ] == [0] * 5
