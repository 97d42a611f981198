"""Tests that BPE matches the tokenizers library and that the merge trees apply merges in the correct order."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coppice.llm import bpe
from coppice.llm.merge_tree import EMPTY, MergeTable
from coppice.llm.queries import resolve_tokenizer_path
from coppice.llm.vocabulary import load_vocabulary
from tests.llm.support import prose, make_text_table, with_conflicting_columns
from tests.support import get_final_plan, collect_sorted_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t ",
    "a",
    "It's DON'T we'll ''s",
    "ΟΔΟΣ Σ ΑΣ.",
    "İstanbul ǅ ẞ",
    "e\u0301 A\u030a \u0301",
    "한글 \u1112\u1161",
    "a\u00a0b\u2003c\u0085d\x1ce\u200bf\ufeff",
    "12345 ½ ٣",
    "👩\u200d👩\u200d👧 !!!???",
    "\x00\x7f",
    "x<|endoftext|>y <|startoftext|><|endoftext|>",
    "<|ENDOFTEXT|> <|endoftext",
    "<|endoftext|>\u0338",
    "  two  spaces \n\n",
    "ab" * 4,
    "a" * 63,
    "a" * 64,
    "漢字" * 300,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    path = resolve_tokenizer_path().with_name(request.param)
    return path, load_vocabulary(path), Tokenizer.from_file(str(path))


def reference_encode_decode(reference_tokenizer, text):
    ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, reference_tokenizer.decode(ids, skip_special_tokens=False)


def test_edge_case_and_long_texts_match_reference_tokenizer(spark, tokenizer):
    path, _, reference_tokenizer = tokenizer
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(40_000, 1),
        prose(20_000, 2).replace(" ", ""),
        "a" * 100_000,
    ]
    docs = with_conflicting_columns(
        make_text_table(spark, texts), "token_ids", "decoded"
    )
    decoded = bpe.decode(bpe.encode(docs, path), path)
    expected = [
        (doc_id, *reference_encode_decode(reference_tokenizer, text))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_tuples(decoded, "doc_id", "token_ids", "decoded") == expected


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(
            st.characters(exclude_categories=["Cs", "Cn"])
            | st.sampled_from("aeth 's\n")
        ),
        max_size=6,
    )
)
def test_arbitrary_batches_match_reference_tokenizer(tokenizer, texts):
    _, vocabulary, reference_tokenizer = tokenizer
    ids = bpe.encode_batch(pa.array(texts, pa.string()), vocabulary)
    actual = zip(
        ids.to_pylist(), bpe.decode_batch(ids, vocabulary).to_pylist(), strict=True
    )
    assert list(actual) == [
        reference_encode_decode(reference_tokenizer, text) for text in texts
    ]


def test_decode_skips_null_and_out_of_range_ids(spark, tokenizer):
    path, _, reference_tokenizer = tokenizer
    df = spark.createDataFrame(
        [(0, None), (1, []), (2, [None, -5, 320, 10**6, 127])],
        "n int, token_ids array<int>",
    )
    assert collect_sorted_tuples(bpe.decode(df, path), "n", "decoded") == [
        (0, ""),
        (1, ""),
        (2, reference_tokenizer.decode([320, 127])),
    ]


def test_encode_avoids_shuffle_and_empty_input_round_trips(spark, tokenizer):
    assert "Exchange" not in get_final_plan(
        bpe.encode(make_text_table(spark, ["a b"]), tokenizer[0])
    )
    assert (
        bpe.decode(
            bpe.encode(make_text_table(spark, []), tokenizer[0]), tokenizer[0]
        ).collect()
        == []
    )


def test_both_merge_trees_apply_leftmost_lowest_rank_merge_first():
    rng, merges = random.Random(0), {}
    while len(merges) < 40:
        merges.setdefault(
            (rng.randrange(3 + len(merges) // 3), rng.randrange(3 + len(merges) // 3)),
            3 + len(merges),
        )
    merges = dict(rng.sample(sorted(merges.items()), len(merges)))
    ranks = {pair: rank for rank, pair in enumerate(merges)}

    def reference_merge(piece):
        while candidates := [
            (ranks[pair], i, pair)
            for i, pair in enumerate(zip(piece, piece[1:]))
            if pair in merges
        ]:
            _, i, pair = min(candidates)
            piece = [*piece[:i], merges[pair], *piece[i + 2 :]]
        return piece

    pieces = [
        rng.choices(range(3), k=length) for length in range(1, 140) for _ in range(3)
    ]
    offsets = np.cumsum([0, *map(len, pieces)])
    merged = np.split(
        MergeTable(merges).apply(np.concatenate(pieces), offsets), offsets[1:-1]
    )
    assert [piece[piece != EMPTY].tolist() for piece in merged] == list(
        map(reference_merge, pieces)
    )


def test_load_vocabulary_rejects_unsupported_normalizer(tmp_path):
    spec = json.loads(resolve_tokenizer_path().read_text("utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "StripAccents"}})
    )
    with pytest.raises(ValueError, match="normalizer"):
        load_vocabulary(tmp_path / "other.json")
