"""Tests that the corpus jobs match SQL or plain Python reference implementations on full tables."""

import hashlib
import html
import re
import struct

import pytest
from tokenizers import Tokenizer

from coppice.llm import queries
from coppice.queries.expected import expected_sql
from coppice.sources.tables import read_table
from tests.support import assert_matches_sql, get_final_plan, collect_sorted_tuples


@pytest.mark.parametrize("job", [queries.archive_pages, queries.repeated_passages])
def test_job_matches_reference_sql(spark, small_data, job):
    assert_matches_sql(
        job(spark, small_data), small_data, expected_sql(job.__name__, "coppice.llm")
    )


def test_token_digests_match_reference_and_each_text_is_encoded_once(spark, small_data):
    reference_tokenizer = Tokenizer.from_file(str(queries.resolve_tokenizer_path()))
    expected = []
    for doc_id, text in collect_sorted_tuples(
        read_table(spark, small_data, "documents"), "doc_id", "text"
    ):
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    digests = queries.tokenize_documents(spark, small_data)
    assert collect_sorted_tuples(digests) == expected
    assert get_final_plan(digests).count("bpe_") == 1


def test_extracted_page_text_matches_article_blocks(spark, medium_data):
    expected = []
    for page_id, url, page in collect_sorted_tuples(
        read_table(spark, medium_data, "pages")
    ):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search("<article>(.*?)(?:</article>|$)", page, re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text), "/article"))
    assert (
        collect_sorted_tuples(queries.extract_page_texts(spark, medium_data))
        == expected
    )
