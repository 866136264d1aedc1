"""Read and write WARC 1.1 archives through a DataFrame of chunks.

A record is a sequence of rows with the same ``record_id`` and increasing ``chunk_number``. The
writer and reader stream one chunk at a time, and the reader hashes the payload incrementally, so
neither buffers a whole record. Each record is a separate gzip member, as archive tools expect.
"""

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import sha256
from io import BufferedReader
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.llm import shard_files
from civitally.llm.corpus import coalesce_to_empty
from civitally.llm.joins import prefiltered_left_join, join_to_groups
from civitally.llm.tasks import Rows, map_rows
from civitally.sources.scratch import materialize, release

CHUNK_BYTES = 2**20
MIN_REVISIT_BYTES = 100
CHUNK_SCHEMA = """
    record_id string, chunk_number int, is_last boolean, data binary, bytes_so_far bigint,
    digest_so_far string, headers map<string, string>"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_RECORD_END = b"\r\n\r\n"
_GZIP_LEVEL = 3
_MAX_HEAD_BYTES = 2**24


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page to a new folder and return a manifest of ``file`` and ``records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id``
    gets the response record and the others get revisit records. Each task writes one archive.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and spaces and control
    characters in urls are percent-encoded. Null ids rank last when choosing the response.
    Duplicate rows produce identical records. Other columns are ignored, and empty input produces
    no archives.
    """
    folder = shard_files.require_empty_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce_to_empty("html").cast("binary")
    capture = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce(F.col("url").cast("string"), F.lit("about:blank")).alias("url"),
        F.sha2(payload, 256).alias("digest"),
        F.length(payload).alias("size"),
    )
    records = pages.select(capture.alias("capture"), payload.alias("payload"))
    records = prefiltered_left_join(
        records, _find_revisits(records, min_revisit_bytes), "capture"
    )
    stored_payload = F.when(F.col("original").isNull(), F.col("payload")).otherwise(
        F.lit(b"")
    )
    chunks = records.select(
        "capture", "original", F.posexplode(_split_payload(stored_payload, chunk_bytes))
    )
    write_partition = partial(_write_archive, folder=folder, date=date)
    return shard_files.write_manifest(
        map_rows(chunks, write_partition, "file string, records long"), folder
    )


def read_warc(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read every record in a folder's ``.warc`` and ``.warc.gz`` files as ``CHUNK_SCHEMA`` rows.

    ``data`` is the payload without HTTP headers. Each chunk carries the payload's cumulative size
    and SHA-256; the last chunk also has the WARC ``headers``, with lowercase names. An empty
    payload yields one empty chunk. A truncated record or a SHA-256 mismatch raises an error.
    """
    return map_rows(
        _list_archives(spark, folder),
        partial(_read_chunks, chunk_bytes=chunk_bytes),
        CHUNK_SCHEMA,
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` from every response in a folder, for text extraction.

    Each page is reassembled by the task that reads it. Invalid UTF-8 is replaced with U+FFFD, and
    ``page_id`` is null for third-party archives. Revisit records are skipped as duplicates.
    """

    def assemble_pages(paths: Rows) -> Rows:
        payload = bytearray()
        for _, _, is_last, data, _, _, headers in _read_chunks(paths, CHUNK_BYTES):
            payload += data
            if is_last:
                if headers.get("warc-type") == "response":
                    html = payload.decode(errors="replace")
                    yield headers.get("page-id"), headers.get("warc-target-uri"), html
                payload.clear()

    pages = map_rows(
        _list_archives(spark, folder),
        assemble_pages,
        "page_id string, url string, html string",
    )
    return pages.withColumn("page_id", F.col("page_id").try_cast("long"))


def summarize_page_records(chunks: DataFrame) -> DataFrame:
    """Return the page, payload size, digest, type and original page of each response and revisit.

    A revisit takes the size and digest computed for the response it refers to; both are null if
    that response is missing from ``chunks``.
    """
    headers = F.col("headers")
    records = materialize(
        chunks.filter("is_last").select(
            "record_id",
            headers["page-id"].try_cast("long").alias("page_id"),
            F.col("bytes_so_far").alias("payload_bytes"),
            F.col("digest_so_far").alias("payload_digest"),
            headers["warc-type"].alias("record_type"),
            headers["warc-refers-to"].alias("original"),
            headers["warc-target-uri"].alias("url"),
        )
    )
    responses = records.filter(F.col("record_type") == "response")
    revisits = records.filter(F.col("record_type") == "revisit")
    payload_columns = ["payload_bytes", "payload_digest"]
    originals = materialize(
        responses.select(
            F.col("record_id").alias("original"), F.col("page_id"), *payload_columns
        )
        .withColumnRenamed("page_id", "refers_to")
        .dropDuplicates(["original"])
        .join(revisits.groupBy("original").count(), "original")
    )
    resolved_revisits = join_to_groups(
        revisits.drop(*payload_columns),
        originals,
        "original",
        "count",
        "record_id",
        how="left",
    )
    page_records = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return page_records.select(
        "page_id", *payload_columns, "record_type", "refers_to", "url"
    )


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Return the captures that duplicate another page's payload, each with its ``original``."""
    all_captures = materialize(records.select("capture"))
    candidates = all_captures.filter(F.col("capture.size") >= min_bytes).select(
        "*", "capture.digest"
    )
    original = F.min_by(
        "capture", F.struct(F.col("capture.page_id").isNull(), "capture")
    )
    payload_groups = candidates.groupBy("digest").agg(
        original.alias("original"), F.count("*").alias("pages")
    )
    duplicate_groups = materialize(payload_groups.filter(F.col("pages") > 1))
    revisits = materialize(
        join_to_groups(
            candidates, duplicate_groups, "digest", "pages", spread_by="capture"
        )
        .filter(F.col("capture") != F.col("original"))
        .select("capture", "original")
        .distinct()
    )
    release(all_captures, duplicate_groups)
    return revisits


def _split_payload(payload: Column, chunk_bytes: int) -> Column:
    starts = F.sequence(
        F.lit(1), F.greatest(F.length(payload), F.lit(1)), F.lit(chunk_bytes)
    )
    return F.transform(starts, lambda start: F.substring(payload, start, chunk_bytes))


def _write_archive(chunks: Rows, folder: str, date: str) -> Rows:
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    file_name = shard_files.shard_name(".warc.gz")
    num_records = 0
    with shard_files.create(folder, file_name) as file:
        for capture, original, chunk_number, data in chain([first_chunk], chunks):
            if chunk_number == 0:
                compressor = zlib.compressobj(_GZIP_LEVEL, wbits=zlib.MAX_WBITS + 16)
                remaining_bytes = 0 if original else capture["size"]
                file.write(
                    compressor.compress(_build_record_header(capture, original, date))
                )
            file.write(compressor.compress(data))
            remaining_bytes -= len(data)
            if not remaining_bytes:
                file.write(compressor.compress(_RECORD_END) + compressor.flush())
                num_records += 1
    yield file_name, num_records


def _build_record_header(capture: dict, original: dict | None, date: str) -> bytes:
    http_header = _HTTP_HEAD.format(capture["size"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(capture),
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (0 if original else capture["size"]),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    lines = (
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{''.join(lines)}\r\n{http_header}".encode()


def _record_id(capture: dict) -> str:
    name = f"{capture['page_id']} {capture['digest']} {capture['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_target_uri(capture: dict) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), capture["url"])


def _list_archives(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).select("path")


def _read_chunks(paths: Rows, chunk_bytes: int) -> Rows:
    for (path,) in paths:
        with shard_files.open_file(unquote(path)) as file:
            yield from _read_archive(_open_stream(file, path), chunk_bytes)


def _open_stream(file: BinaryIO, path: str) -> BinaryIO:
    return (
        gzip.GzipFile(fileobj=file, mode="rb")
        if path.endswith(".gz")
        else BufferedReader(file)
    )


def _read_archive(stream: BinaryIO, chunk_bytes: int) -> Rows:
    while line := stream.readline(_MAX_HEAD_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}.")
        headers = _parse_headers(b"".join(_read_header_lines(stream, _MAX_HEAD_BYTES)))
        if not headers.get("content-length", "").isdigit():
            raise ValueError("A WARC record has no Content-Length.")
        size = int(headers["content-length"])
        if headers.get("content-type", "").startswith("application/http"):
            size -= sum(
                map(len, _read_header_lines(stream, min(size, _MAX_HEAD_BYTES)))
            )
        yield from _read_payload(stream, headers, size, chunk_bytes)


def _read_header_lines(stream: BinaryIO, limit: int) -> Iterator[bytes]:
    """Yield lines up to and including the next empty line, reading at most ``limit`` bytes."""
    while limit and (line := stream.readline(limit)):
        yield line
        limit = limit - len(line) if line.strip(b"\r\n") else 0


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\n"))
    return {
        name.lower(): value.strip(" \t\r") for name, colon, value in fields if colon
    }


def _read_payload(
    stream: BinaryIO, headers: dict[str, str], size: int, chunk_bytes: int
) -> Rows:
    record_id = headers.get("warc-record-id")
    hasher = sha256()
    expected = re.fullmatch(
        "sha256:([0-9a-f]{64})", headers.get("warc-payload-digest", "")
    )
    for chunk_number, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ValueError(f"Record {record_id} is cut off.")
        hasher.update(data)
        is_last, digest = end == size, hasher.hexdigest()
        if (
            is_last
            and expected
            and headers.get("warc-type") != "revisit"
            and expected[1] != digest
        ):
            raise ValueError(
                f"The payload of record {record_id} does not match its digest."
            )
        yield record_id, chunk_number, is_last, data, end, digest, (
            headers if is_last else None
        )
