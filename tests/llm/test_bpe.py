"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import struct
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from pulseward.llm import bpe, queries
from pulseward.llm.pretokenize import SURROGATES, PieceScanner
from pulseward.llm.texts import flatten_bytes
from tests.llm.corpus import (
    make_documents,
    has_clashing_columns,
    make_edge_case_documents,
    table,
)

# Pre-tokenization regex for the vocabulary.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXT_STRATEGY = st.text("'' \n\t \x1cstrevmldSaé中1²!.😀́", max_size=24)


@pytest.fixture(scope="module")
def ranks():
    return queries.multilingual_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def scanner():
    return PieceScanner()


def pretokenize(scanner, texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    raw_bytes = data.tobytes()
    return [
        raw_bytes[start:end]
        for start, end in pairwise([*scanner.piece_starts(data, offsets), len(data)])
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
def test_scanner_matches_reference_regex(scanner, texts):
    assert pretokenize(scanner, texts) == [
        piece.encode() for text in texts for piece in regex.findall(PATTERN, text)
    ]


@pytest.mark.parametrize(
    ("member", "pattern"), [("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")]
)
def test_character_classes_match_tiktoken_for_all_code_points(scanner, member, pattern):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if code_point not in SURROGATES
    ]
    data, offsets = flatten_bytes(
        pa.array([member + character for character in characters])
    )
    in_same_piece = ~np.isin(offsets[:-1] + 1, scanner.piece_starts(data, offsets))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    expected = bytes(matcher.encode_ordinary("".join(characters))).decode()
    assert {characters[index] for index in np.flatnonzero(in_same_piece)} ^ set(
        expected
    ) == set()


@settings(max_examples=500, deadline=None)
@given(st.text("aaeinrstßé中", min_size=1, max_size=60))
def test_merge_pairs_matches_tiktoken(ranks, library, word):
    assert bpe.merge_pairs(word.encode(), ranks) == library.encode_ordinary(word)


def test_edge_case_documents_round_trip(spark, ranks, library):
    encoded_df = bpe.with_tokens(make_edge_case_documents(spark), ranks)
    rows = encoded_df.withColumn(
        "decoded", bpe.decoded(spark, F.col("tokens.ids"), ranks)
    ).collect()
    assert len(rows) == make_edge_case_documents(spark).count()
    for row in rows:
        text_bytes = (row.text or "").encode()
        assert row.tokens.ids == library.encode_ordinary(row.text or "")
        assert row.decoded == text_bytes and has_clashing_columns(row)
        token_bytes = [
            text_bytes[start:end]
            for start, end in pairwise([*row.tokens.offsets, len(text_bytes)])
        ]
        assert token_bytes == library.decode_tokens_bytes(row.tokens.ids)


def test_invalid_utf8_is_encoded_as_replacement_characters(spark, ranks, library):
    invalid_df = table(spark, [(1, b"ab\xff c")], "doc_id long, text binary")
    assert bpe.with_tokens(
        invalid_df, ranks
    ).first().tokens.ids == library.encode_ordinary("ab� c")


def test_encodes_empty_input_and_null_or_empty_texts(spark, ranks):
    assert bpe.with_tokens(make_documents(spark, []), ranks).collect() == []
    assert [
        row.tokens.ids
        for row in bpe.with_tokens(make_documents(spark, [None, ""]), ranks).collect()
    ] == [[], []]


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark, ranks):
    decoded_col = bpe.decoded(spark, F.col("ids"), ranks)
    assert (
        table(spark, [(None,)], "ids array<int>").select(decoded_col).first()[0] == b""
    )
    with pytest.raises(PythonException):
        table(spark, [([10**6],)], "ids array<int>").select(decoded_col).collect()


def test_sample_corpus_digests_match_tiktoken(spark, sample_tables, library):
    expected = {}
    for doc in pq.read_table(f"{sample_tables}/documents.parquet").to_pylist():
        ids = library.encode_ordinary(doc["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        expected[doc["doc_id"]] = (
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )
    assert {
        row[0]: row[1:] for row in queries.token_digests(spark, sample_tables).collect()
    } == expected
