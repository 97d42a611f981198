"""Encode text as BPE token IDs and decode it, without a shuffle.

Each task processes one Arrow batch at a time. Within a batch, each distinct word is pre-tokenized once and each
distinct piece is merged once using the segment trees in :mod:`coppice.llm.merge_tree`. The token IDs are then
reassembled for each text.

Output matches the ``tokenizers`` library, except that characters newer than this Python version's Unicode tables
may differ in case mapping or character class.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.llm.batches import limit_arrow_batch_size
from coppice.llm.documents import text_or_empty
from coppice.llm.merge_tree import EMPTY
from coppice.llm.vocabulary import Vocabulary, load_vocabulary
from coppice.operators.joins import unused_column_name

# This byte never occurs in valid UTF-8, so it unambiguously marks a piece as a special token.
_SPECIAL_TOKEN_MARKER = b"\xff"


def _lengths_to_offsets(lengths: pa.Array) -> np.ndarray:
    return np.concatenate([[0], lengths.fill_null(0).to_numpy().cumsum()]).astype(
        np.int32
    )


def _filter_list_elements(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> pa.ListArray:
    """Build a list array from ``values`` and ``offsets``, keeping only the elements where ``mask`` is true."""
    indices = np.flatnonzero(mask)
    return pa.ListArray.from_arrays(
        np.searchsorted(indices, offsets).astype(np.int32),
        values[indices].astype(np.int32),
    )


def _encode_parts(
    parts: pa.ListArray, encode_distinct: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated token IDs of each list's parts, encoding each distinct part only once."""
    distinct = parts.flatten().dictionary_encode()
    ids = encode_distinct(distinct.dictionary).take(distinct.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)


def _pre_tokenize(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    pieces, offsets = [], [0]
    for text in texts.to_numpy(zero_copy_only=False):
        for i, part in enumerate(vocabulary.special_pattern.split(text)):
            if i % 2:
                pieces.append(_SPECIAL_TOKEN_MARKER + part.encode())
            else:
                for normalize in vocabulary.normalizers:
                    part = normalize(part)
                pieces += vocabulary.pattern.findall(part)
        offsets.append(len(pieces))
    return pa.ListArray.from_arrays(offsets, pa.array(pieces, pa.binary()))


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    offsets = _lengths_to_offsets(pc.binary_length(pieces))
    data = np.frombuffer(pieces.buffers()[2], np.uint8, offsets[-1])
    symbols = vocabulary.byte_ids[data]
    last_byte_indices = offsets[1:] - 1
    symbols[last_byte_indices] = vocabulary.last_byte_ids[data[last_byte_indices]]
    for special_index in np.flatnonzero(data[offsets[:-1]] == _SPECIAL_TOKEN_MARKER[0]):
        symbols[offsets[special_index] : offsets[special_index + 1]] = EMPTY
        symbols[offsets[special_index]] = vocabulary.special_ids[
            pieces[special_index].as_py()[1:].decode()
        ]
    merged = vocabulary.merges.apply(symbols, offsets)
    return _filter_list_elements(merged, offsets, merged != EMPTY)


def encode_batch(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each text as a list of token IDs. ``texts`` must not contain nulls."""

    def encode_chunks(chunks: pa.Array) -> pa.ListArray:
        return _encode_parts(
            _pre_tokenize(chunks, vocabulary),
            lambda pieces: _encode_pieces(pieces, vocabulary),
        )

    if vocabulary.drops_spaces:
        return _encode_parts(pc.ascii_split_whitespace(texts), encode_chunks)
    return encode_chunks(texts)


def decode_batch(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token IDs to a string."""
    flat_ids = ids.flatten().fill_null(EMPTY).to_numpy()
    in_vocab = np.append(
        vocabulary.spellings.is_valid().to_numpy(zero_copy_only=False), False
    )
    known_ids = _filter_list_elements(
        flat_ids,
        _lengths_to_offsets(ids.value_lengths()),
        in_vocab[flat_ids.clip(EMPTY, len(in_vocab) - 1)],
    )
    tokens = pa.ListArray.from_arrays(
        known_ids.offsets, vocabulary.spellings.take(known_ids.values)
    )
    joined = pc.binary_join(tokens, pa.scalar(vocabulary.separator, pa.binary()))
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def encode(
    df: DataFrame,
    tokenizer_path: str | Path,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Tokenize ``text_col`` and write the token IDs to ``ids_col``, replacing any existing column of that name.

    No special tokens, padding or truncation are applied, but a special token that appears literally in the text is
    mapped to its ID. Null or empty text yields an empty array. Rows are processed independently, so duplicates are
    preserved and empty input produces empty output.
    """
    limit_arrow_batch_size(df.sparkSession)
    vocabulary = load_vocabulary(tokenizer_path)

    @F.arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        return encode_batch(texts, vocabulary)

    return df.withColumn(
        ids_col, bpe_encode(F.make_valid_utf8(text_or_empty(text_col)))
    )


def decode(
    df: DataFrame,
    tokenizer_path: str | Path,
    ids_col: str = "token_ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Decode ``ids_col``, including special tokens, into ``text_col``, replacing any existing column of that name.

    If the tokenizer has no decoder, the raw tokens are joined with spaces. Null and unknown IDs are skipped, a null
    array yields an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    limit_arrow_batch_size(df.sparkSession)
    vocabulary = load_vocabulary(tokenizer_path)

    @F.arrow_udf("string")
    def bpe_decode(ids: pa.Array) -> pa.Array:
        return decode_batch(ids, vocabulary)

    return df.withColumn(text_col, bpe_decode(ids_col))


def encode_and_decode(
    df: DataFrame, tokenizer_path: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` in one pass, with the same semantics as :func:`encode` and :func:`decode`.

    Also adds ``packed_ids``, the IDs as little-endian 32-bit integers, which is the format trainers memory-map.
    Prefer this to chaining the two operators, which makes Catalyst re-encode the text for each reference to its IDs.
    """
    limit_arrow_batch_size(df.sparkSession)
    vocabulary = load_vocabulary(tokenizer_path)
    output_cols = ("token_ids", "packed_ids", "decoded")

    @F.arrow_udf("token_ids array<int>, packed_ids binary, decoded string")
    def bpe_round_trip(texts: pa.Array) -> pa.Array:
        ids = encode_batch(texts, vocabulary)
        packed_ids = pa.array(
            [row.values.to_numpy().astype("<u4").tobytes() for row in ids], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [ids, packed_ids, decode_batch(ids, vocabulary)], output_cols
        )

    result_col = unused_column_name(df, "result")
    encoded_df = df.withColumn(
        result_col, bpe_round_trip(F.make_valid_utf8(text_or_empty(text_col)))
    )
    return encoded_df.withColumns(
        {name: F.col(result_col)[name] for name in output_cols}
    ).drop(result_col)
