"""Lossless round-trip tests for token files. Data corruption is simulated."""

import io
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from civitally.llm import jobs
from civitally.llm.bpe import resolve_tokenizer_file
from civitally.llm.range_coder import MAX_VOCABULARY, decode_blocks, encode_blocks
from civitally.llm.token_files import (
    serialize_frame,
    read_frame,
    read_tokens,
    write_tokens,
)
from civitally.llm.word_encoder import WordEncoder
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, query_duckdb
from tests.support import assert_same_rows, rows


@cache
def encoders(name=jobs.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer, WordEncoder(Path(resolve_tokenizer_file(name)).read_text())


def ids_of(text, name=jobs.TOKENIZER_FILE):
    return encoders(name)[0].encode(text or "", add_special_tokens=False).ids


def bits_per_id(blocks, vocab_size=50_000):
    blocks = np.asarray(blocks, np.int32)
    encoded = encode_blocks(blocks, vocab_size)
    assert (decode_blocks(encoded, blocks.shape[1], vocab_size) == blocks).all()
    assert (
        decode_blocks(encoded[-1:], blocks.shape[1], vocab_size) == blocks[-1:]
    ).all()
    return 8 * sum(map(len, encoded)) / blocks.size


@pytest.mark.parametrize("vocabulary", [1, 2, 50_257, MAX_VOCABULARY])
@pytest.mark.parametrize("length", [1, 33, 700])
def test_decodes_blocks_in_batch_and_individually(vocabulary, length):
    blocks = np.random.default_rng(length).integers(0, vocabulary, (40, length))
    blocks[0], blocks[1], blocks[2, :-1] = 0, vocabulary - 1, 0
    bits_per_id(blocks, vocabulary)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    low_cardinality_ids = rng.choice(rng.integers(0, 50_000, 16), 3_000)
    assert bits_per_id([low_cardinality_ids]) < 4.6
    # Order 1: every second ID is determined by the previous ID.
    context_ids = rng.integers(0, 64, 1_500)
    assert (
        bits_per_id([np.column_stack([context_ids, context_ids + 100]).ravel()]) < 4.6
    )
    # Order 2: predicting an ID in this cycle requires the previous two IDs.
    cycle = [x for a in range(8) for b in range(8) for x in (a, 10 + b)]
    assert bits_per_id([cycle * 24]) < 2


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text("ab's 1.\n\r\t\x1c\x85\xa0\u3000«é漢", max_size=30),
        min_size=1,
        max_size=4,
    )
)
@example(["\n\n", "1"])
def test_cached_word_encoding_matches_full_text_encoding(texts):
    actual = encoders()[1].encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in actual] == list(map(ids_of, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    name = "word_bpe_49k.json"
    text = "Other  Kinds\nof text"
    assert encoders(name)[1].encode([text.encode()])[0].tolist() == ids_of(text, name)


@pytest.mark.parametrize("place", [0, 30, -3])
def test_detects_corrupt_frame(place):
    frame = bytearray(serialize_frame([(1, np.arange(2_000, dtype=np.int32))], 50_000))
    frame[place] ^= 1
    with pytest.raises(ValueError, match="token frame"):
        read_frame(io.BytesIO(frame))


def test_edge_case_rows_round_trip_in_id_order_across_files_and_frames(
    spark, output, as_if_large
):
    records = [*enumerate(EDGE_CASE_TEXTS, start=-3), (9, "twice"), (9, "twice")]
    records += [*((n, f"text number {n}") for n in range(10, 200)), (None, "no id")]
    shuffled = documents(spark, records[::-1]).repartition(3)
    manifest = write_tokens(
        shuffled,
        output,
        resolve_tokenizer_file(jobs.TOKENIZER_FILE),
        2,
        frame_tokens=400,
    )
    assert manifest.count() > manifest.select("file").distinct().count() > 1
    token_ids = [[*ids_of(text), 2] for _, text in records]
    expected = zip(
        [doc_id for doc_id, _ in records],
        accumulate(map(len, token_ids), initial=0),
        token_ids,
    )
    assert_same_rows(
        read_tokens(spark, output).select("doc_id", "start", "token_ids"), expected
    )


def test_empty_table(spark, output):
    write_tokens(
        documents(spark, []),
        output,
        resolve_tokenizer_file(jobs.TOKENIZER_FILE),
        end_id=2,
    )
    assert rows(read_tokens(spark, output)) == []


def test_job_compresses_sample_to_under_twelve_bits_per_token(spark, tiny_data, output):
    doc_ids, texts = zip(
        *query_duckdb(tiny_data, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )
    token_ids = [np.array([*ids_of(text), 2], "<u4") for text in texts]
    lengths = list(map(len, token_ids))
    expected = zip(
        doc_ids, accumulate(lengths, initial=0), lengths, map(zlib.crc32, token_ids)
    )
    assert_same_rows(jobs.token_file_round_trip(spark, tiny_data, output), expected)
    stored_bytes = sum(file.stat().st_size for file in Path(output).rglob("*.tokens"))
    assert 8 * stored_bytes < 12 * sum(lengths)
