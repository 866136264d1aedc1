"""Read and write token ids as compressed binary files, sorted by document id.

Each task writes one file as a sequence of frames, and a manifest table lists the frames. A frame
holds whole documents and can be decoded independently. All numbers are little-endian:

    "CVTK", version, vocabulary size, block length, documents, blocks    4 bytes, then 5 x uint32
    per document: id, non-null id flag, token count                      int64, uint8, int64
    per block: encoded size, CRC-32 of encoded bytes, CRC-32 of ids      3 x uint32
    CRC-32 of the above                                                  uint32
    the blocks, encoded by ``range_coder``; the last block is zero-padded
"""

import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from pathlib import Path
from typing import BinaryIO

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.llm import shard_files
from civitally.llm.corpus import select_id_and_text
from civitally.llm.range_coder import decode_blocks, encode_blocks
from civitally.llm.tasks import Rows, batch_by_weight, map_rows
from civitally.llm.word_encoder import shared_encoder
from civitally.operators.ordering import with_running_total
from civitally.session import shuffle_partitions

FRAME_TOKENS = 2**23
MAX_BLOCK_LENGTH = 4_000
# Small frames use shorter blocks, so there are enough blocks to encode in parallel.
_MIN_BLOCK_LENGTH, _WANTED_BLOCKS = 500, 256
_TEXT_BATCH_BYTES = 8 * 2**20
_ROW_OVERHEAD_BYTES = 32

_MAGIC, _VERSION = b"CVTK", 1
_HEADER = struct.Struct("<4s5I")
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "u1"), ("length", "<i8")])
_BLOCK_DTYPE = np.dtype([("size", "<u4"), ("code_crc", "<u4"), ("ids_crc", "<u4")])
_FRAME_SCHEMA = """
    file string, offset bigint, size bigint, documents bigint, tokens bigint,
    first_id bigint, last_id bigint"""

Document = tuple[int | None, np.ndarray]


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    frame_tokens: int = FRAME_TOKENS,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, write to a new folder and return its manifest.

    A null or empty text yields only ``end_id``, and special-token strings are treated as plain
    text. Rows sharing an id, including exact duplicates, are all written, ordered by text hash;
    null ids sort last. A frame can exceed ``frame_tokens`` to fit a long text. Other columns are
    ignored, and empty input produces no token files.
    """
    spark = docs.sparkSession
    folder = shard_files.require_empty_folder(spark, folder)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "tie"]
    sorted_docs = (
        select_id_and_text(docs)
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", F.col("text").cast("binary"))
    )
    write_partition = partial(
        _write_file,
        folder=folder,
        definition=definition,
        end_id=end_id,
        frame_tokens=frame_tokens,
    )
    return shard_files.write_manifest(
        map_rows(sorted_docs, write_partition, _FRAME_SCHEMA), folder
    )


def read_tokens(spark: SparkSession, folder: str, keep_ids: bool = True) -> DataFrame:
    """Decode a folder of token files into one row per document.

    The columns are ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32``
    (checksum of the ids as 32-bit integers) and, if ``keep_ids`` is set, ``token_ids``. A checksum
    mismatch in any frame raises an error.
    """
    folder = shard_files.qualify_path(spark, folder)
    frames = shard_files.read_manifest(spark, folder).withColumns(
        {"folder": F.lit(0), "place": F.struct("file", "offset")}
    )
    frames = with_running_total(frames, ["folder"], "place", "tokens")

    def read_partition(rows: Rows) -> Rows:
        for file_name, offset, start in rows:
            with shard_files.open_file(f"{folder}/{file_name}") as file:
                file.seek(offset)
                for doc_id, ids in read_frame(file):
                    row = (doc_id, start, len(ids), _ids_crc(ids))
                    yield (*row, ids) if keep_ids else row
                    start += len(ids)

    frame_starts = frames.select("file", "offset", F.col("running") - F.col("tokens"))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    schema += ", token_ids array<int>" if keep_ids else ""
    partitioned = frame_starts.repartitionByRange(
        shuffle_partitions(spark), "file", "offset"
    )
    return map_rows(partitioned, read_partition, schema)


def serialize_frame(documents: Sequence[Document], vocab_size: int) -> bytes:
    """Serialize documents into one frame. They must contain at least one token in total."""
    num_tokens = sum(len(ids) for _, ids in documents)
    block_length = min(
        max(num_tokens // _WANTED_BLOCKS, _MIN_BLOCK_LENGTH),
        MAX_BLOCK_LENGTH,
        num_tokens,
    )
    padding = np.zeros(-num_tokens % block_length, np.int32)
    blocks = np.concatenate([*(ids for _, ids in documents), padding]).reshape(
        -1, block_length
    )
    encoded_blocks = encode_blocks(blocks, vocab_size)
    doc_index = [
        (doc_id or 0, doc_id is not None, len(ids)) for doc_id, ids in documents
    ]
    block_index = [
        (len(data), zlib.crc32(data), _ids_crc(ids))
        for data, ids in zip(encoded_blocks, blocks)
    ]
    metadata = (
        _HEADER.pack(
            _MAGIC,
            _VERSION,
            vocab_size,
            block_length,
            len(documents),
            len(encoded_blocks),
        )
        + np.array(doc_index, _DOCUMENT_DTYPE).tobytes()
        + np.array(block_index, _BLOCK_DTYPE).tobytes()
    )
    return b"".join([metadata, _crc_bytes(metadata), *encoded_blocks])


def read_frame(file: BinaryIO) -> Iterator[Document]:
    """Read and verify the frame at the current file position, and return its documents."""
    header = file.read(_HEADER.size)
    magic, version, vocab_size, block_length, num_docs, num_blocks = _HEADER.unpack(
        header
    )
    if (magic, version) != (_MAGIC, _VERSION):
        raise ValueError("This is not a token frame of a known version.")
    doc_index, block_index = file.read(num_docs * _DOCUMENT_DTYPE.itemsize), file.read(
        num_blocks * _BLOCK_DTYPE.itemsize
    )
    if file.read(4) != _crc_bytes(header + doc_index + block_index):
        raise ValueError("The head of a token frame fails its checksum.")
    doc_index, block_index = np.frombuffer(doc_index, _DOCUMENT_DTYPE), np.frombuffer(
        block_index, _BLOCK_DTYPE
    )
    encoded_blocks = [file.read(size) for size in block_index["size"].tolist()]
    _verify_checksums(map(zlib.crc32, encoded_blocks), block_index["code_crc"])
    ids = np.ascontiguousarray(decode_blocks(encoded_blocks, block_length, vocab_size))
    _verify_checksums(map(_ids_crc, ids), block_index["ids_crc"])
    doc_ids = (doc_id if has_id else None for doc_id, has_id, _ in doc_index.tolist())
    return zip(doc_ids, np.split(ids.ravel(), np.cumsum(doc_index["length"])))


def _write_file(
    rows: Rows, folder: str, definition: Broadcast[str], end_id: int, frame_tokens: int
) -> Rows:
    first_row = next(rows, None)
    if first_row is None:
        return
    encoder = shared_encoder(definition.value)
    end_token = np.array([end_id], np.int32)
    batches = batch_by_weight(
        chain([first_row], rows), _estimate_row_bytes, _TEXT_BATCH_BYTES
    )
    documents = (
        (doc_id, np.concatenate([ids, end_token]))
        for batch in batches
        for (doc_id, _), ids in zip(batch, encoder.encode([text for _, text in batch]))
    )
    file_name = shard_files.shard_name(".tokens")
    offset = 0
    frames = []
    with shard_files.create(folder, file_name) as file:
        for frame_docs in batch_by_weight(documents, _estimate_row_bytes, frame_tokens):
            size = file.write(
                serialize_frame(frame_docs, max(encoder.vocabulary_size, end_id + 1))
            )
            num_tokens = sum(len(ids) for _, ids in frame_docs)
            frames.append(
                (
                    file_name,
                    offset,
                    size,
                    len(frame_docs),
                    num_tokens,
                    frame_docs[0][0],
                    frame_docs[-1][0],
                )
            )
            offset += size
    yield from frames


def _estimate_row_bytes(row: tuple) -> int:
    return len(row[1]) + _ROW_OVERHEAD_BYTES


def _ids_crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4"))


def _crc_bytes(data: bytes) -> bytes:
    return zlib.crc32(data).to_bytes(4, "little")


def _verify_checksums(actual: Iterator[int], expected: np.ndarray) -> None:
    mismatches = np.flatnonzero(np.fromiter(actual, np.uint32) != expected)
    if len(mismatches):
        raise ValueError(f"Block {mismatches[0]} of a token frame fails its checksum.")
