"""WARC round-trip and file format tests. All pages and corrupt records are synthetic."""

import gzip
import re
import zlib
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from civitally.llm import jobs, jobs_sql
from civitally.llm.warc import (
    CHUNK_BYTES,
    summarize_page_records,
    read_pages,
    read_warc,
    write_warc,
)
from tests.llm.corpora import LONG_TEXT, pages, query_duckdb
from tests.support import assert_same_rows, collect_records, rows


def test_job_matches_sql(spark, sample_data):
    assert_same_rows(
        jobs.warc_round_trip(spark, sample_data),
        query_duckdb(sample_data, jobs_sql.WARC_ROUND_TRIP),
    )


def test_round_trip_handles_revisits_and_edge_cases(spark, tmp_path, any_size):
    warc_dir = str(tmp_path / "a folder 100%")
    url = "http://example.org/é"
    small = "x" * 99
    large = "é" * 50
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    cases = [
        (1, None, None),
        (2, "", None),
        (3, small, None),
        (4, small, None),
        (5, fake_header, None),
    ]
    cases += [
        (7, large, 6),
        (7, large, 6),
        (6, large, None),
        (6, large, None),
        (None, large, 6),
    ]
    cases += [
        (9, LONG_TEXT, 8),
        (8, LONG_TEXT, None),
        *[(n, large, 6) for n in range(100, 400)],
    ]
    page_rows = [(n, url, html) for n, html, _ in cases] + [
        (10, None, ""),
        (11, "a b\r\nWARC-Type: x", ""),
    ]
    write_warc(pages(spark, page_rows), warc_dir, chunk_bytes=5_000)

    def build_expected_row(page_id, html, original_id, target_uri=url):
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        return (
            page_id,
            len(payload),
            sha256(payload).hexdigest(),
            record_type,
            original_id,
            target_uri,
        )

    sanitized_url_rows = [
        build_expected_row(10, "", None, "about:blank"),
        build_expected_row(11, "", None, "a%20b%0D%0AWARC-Type:%20x"),
    ]
    actual_df = summarize_page_records(read_warc(spark, warc_dir, chunk_bytes=777))
    assert_same_rows(
        actual_df, [build_expected_row(*case) for case in cases] + sanitized_url_rows
    )


def test_chunks_have_bounded_size_and_cumulative_digest(spark, output):
    write_warc(pages(spark, [(1, "u", LONG_TEXT)]), output)
    chunks = collect_records(
        read_warc(spark, output, chunk_bytes=10_000).orderBy("chunk_number")
    )
    payload = b""
    for index, chunk in enumerate(chunks):
        payload += chunk["data"]
        assert len(chunk["data"]) <= 10_000
        assert (chunk["chunk_number"], chunk["is_last"]) == (
            index,
            index == len(chunks) - 1,
        )
        assert (chunk["bytes_so_far"], chunk["digest_so_far"]) == (
            len(payload),
            sha256(payload).hexdigest(),
        )
    assert payload == LONG_TEXT.encode()


def test_read_pages_reassembles_response_records(spark, output):
    # The chunk boundary falls inside a multibyte character.
    oversized = "x" + "é" * CHUNK_BYTES
    page_rows = [(1, "a", oversized), (None, "b", "<p>x</p>"), (3, "c", "")]
    write_warc(
        pages(spark, [*page_rows, (4, "revisit", oversized)]).coalesce(1), output
    )
    external_record = (
        b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 2\r\n\r\na\xff\r\n\r\n"
    )
    Path(output, "foreign.warc").write_bytes(external_record)
    assert_same_rows(read_pages(spark, output), [*page_rows, (None, None, "a\ufffd")])


def test_each_record_is_a_well_formed_gzip_member(spark, output):
    write_warc(pages(spark, [(n, "u", "x" * 200) for n in (1, 2)]).coalesce(1), output)
    (file,) = Path(output).glob("*.warc.gz")
    remaining, blocks = file.read_bytes(), {}
    while remaining:
        decompressor = zlib.decompressobj(31)
        header_text, _, block = (
            decompressor.decompress(remaining).decode().partition("\r\n\r\n")
        )
        headers = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header_text))
        remaining = decompressor.unused_data
        assert (
            header_text.startswith("WARC/1.1\r\n")
            and {"WARC-Record-ID", "WARC-Date"} <= headers.keys()
        )
        assert block[int(headers["Content-Length"]) :] == "\r\n\r\n"
        blocks[headers["WARC-Type"]] = block
    assert "x" * 200 in blocks["response"] and "xx" not in blocks["revisit"]


@pytest.mark.parametrize(
    ("body", "error"), [("hello", None), ("hellO", "digest"), ("", "cut off")]
)
def test_reads_and_validates_external_archives(spark, tmp_path, body, error):
    digest = sha256(b"hello").hexdigest()
    header_text = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Payload-Digest:\r\n sha256:{digest}\r\n"
    record = f"{header_text}content-length: 5\r\n\r\n{body}\r\n\r\n".encode()
    (tmp_path / "plain.warc").write_bytes(record)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(record))
    chunks_df = read_warc(spark, str(tmp_path))
    if error:
        with pytest.raises(PythonException, match=error):
            chunks_df.collect()
    else:
        assert rows(chunks_df.select("data")) == [(b"hello",)] * 2


def test_handles_empty_input_and_rejects_existing_output(spark, output):
    assert rows(write_warc(pages(spark, []), output)) == []
    assert (
        rows(summarize_page_records(read_warc(spark, output)))
        == rows(read_pages(spark, output))
        == []
    )
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, []), output)
