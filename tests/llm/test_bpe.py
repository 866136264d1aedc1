"""Tests for byte-level BPE, using tiktoken on unsplit texts as the reference."""

import base64
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from civitally.llm import jobs
from civitally.llm.bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    split_at_safe_boundaries,
    resolve_tokenizer_file,
)
from civitally.sources.tables import from_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, query_duckdb
from tests.support import assert_same_rows, rows


@cache
def library():
    lines = map(
        bytes.split,
        Path(resolve_tokenizer_file(jobs.RANK_FILE)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_tokenizer(**options):
    return ByteBpe(resolve_tokenizer_file(jobs.RANK_FILE), **options)


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.text("ab's 1.\n\t\x1c\x85\xa0\u3000é漢", max_size=40), st.integers(1, 5))
def test_chunked_encoding_matches_full_text_encoding(text, chunk_length):
    encode = library().encode_ordinary
    assert [
        token
        for chunk in split_at_safe_boundaries(text, chunk_length)
        for token in encode(chunk)
    ] == encode(text)


def test_round_trip_preserves_edge_case_and_duplicate_rows(spark):
    records = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (9, "twice"), (9, "twice")]
    tokenizer = make_tokenizer(piece_length=50)
    result = tokenizer.decode(
        tokenizer.encode(documents(spark, records)), keep_ids=True
    )
    assert_same_rows(
        result.select("doc_id", "token_ids", "decoded"),
        [
            (doc_id, library().encode_ordinary(text or ""), (text or "").encode())
            for doc_id, text in records
        ],
    )


def test_encodes_very_long_whitespace_runs(spark):
    text = "a" + " " * 1_200_000 + "b" + "\n" * 5_000
    (row,) = (
        make_tokenizer()
        .decode(make_tokenizer().encode(documents(spark, [(1, text)])))
        .collect()
    )
    assert row.decoded == text.encode()


def test_decode_returns_raw_bytes_for_partial_utf8_character(spark):
    lead_byte_id = library().encode_single_token(b"\xe6")
    encoded = from_rows(
        spark, [(1, [lead_byte_id]), (2, None)], "doc_id long, token_ids array<int>"
    )
    assert_same_rows(
        make_tokenizer().decode(encoded).select("doc_id", "decoded"),
        [(1, b"\xe6"), (2, b"")],
    )


def test_empty_table(spark):
    assert (
        rows(make_tokenizer().decode(make_tokenizer().encode(documents(spark, []))))
        == []
    )


def test_job_returns_token_id_and_text_digests(spark, tiny_data):
    def compute_digests(text):
        ids = np.array(library().encode_ordinary(text), "<u4")
        return len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()

    records = query_duckdb(tiny_data, "SELECT doc_id, text FROM documents")
    assert_same_rows(
        jobs.bpe_round_trip(spark, tiny_data),
        [(doc_id, *compute_digests(text)) for doc_id, text in records],
    )
