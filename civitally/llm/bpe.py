"""Byte-level BPE with tiktoken and a local rank file."""

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from hashlib import sha256
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.llm.corpus import select_id_and_text
from civitally.llm.tasks import Rows, map_rows

# The split pattern that the byte-level rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PIECE_LENGTH = 2**16

_DECODED_SCHEMA = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded binary"
_TOKEN_IDS_FIELD = ", token_ids array<int>"

# Whitespace as SPLIT_PATTERN defines it; Python's \s also matches four separator control codes.
_SPACE = r"[^\S\x1c-\x1f]"
# No SPLIT_PATTERN match spans a transition from non-whitespace to whitespace.
_SAFE_BOUNDARY = re.compile(rf"(?<!{_SPACE}){_SPACE}")
# A full match of the pattern's lookahead branch, long enough to risk a tiktoken regex stack overflow.
_LONG_WHITESPACE = re.compile(rf"(?<!{_SPACE})({_SPACE}{{4096,}})(?={_SPACE}|\Z)")


def resolve_tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


def split_at_safe_boundaries(text: str, length: int = PIECE_LENGTH) -> Iterator[str]:
    """Split text into pieces that can be encoded separately without changing its tokens.

    Each piece ends at the first safe boundary after ``length`` characters.
    """
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + length):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer for DataFrames. Only the driver needs the rank file."""

    rank_file: str
    piece_length: int = PIECE_LENGTH

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize the full text of each row, returning ``doc_id`` and ``token_ids``.

        Null or empty text produces no tokens, and special tokens are encoded as ordinary text.
        Long texts are chunked with ``split_at_safe_boundaries``. Null ids and duplicate rows pass
        through, other columns are ignored, and empty input gives an empty result.
        """
        encode = partial(
            _encode_rows, ranks=self._ranks(docs), piece_length=self.piece_length
        )
        return map_rows(
            select_id_and_text(docs), encode, f"doc_id bigint{_TOKEN_IDS_FIELD}"
        )

    def decode(self, encoded_df: DataFrame, keep_ids: bool = False) -> DataFrame:
        """Decode each row's ``token_ids`` to raw bytes, which need not be valid UTF-8.

        Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit
        integers) and ``decoded``, plus ``token_ids`` if ``keep_ids`` is set. A null array is
        treated as empty.
        """
        decode = partial(_decode_rows, ranks=self._ranks(encoded_df), keep_ids=keep_ids)
        tokens_df = encoded_df.select("doc_id", F.coalesce("token_ids", F.array()))
        return map_rows(
            tokens_df,
            decode,
            _DECODED_SCHEMA + _TOKEN_IDS_FIELD if keep_ids else _DECODED_SCHEMA,
        )

    def round_trip(self, docs: DataFrame, keep_ids: bool = False) -> DataFrame:
        """Encode and then decode in one Python worker, avoiding two transfers of the token ids."""
        ranks = self._ranks(docs)

        def encode_and_decode(rows: Rows) -> Rows:
            return _decode_rows(
                _encode_rows(rows, ranks, self.piece_length), ranks, keep_ids
            )

        return map_rows(
            select_id_and_text(docs),
            encode_and_decode,
            _DECODED_SCHEMA + _TOKEN_IDS_FIELD if keep_ids else _DECODED_SCHEMA,
        )

    def _ranks(self, df: DataFrame) -> Broadcast[bytes]:
        return df.sparkSession.sparkContext.broadcast(Path(self.rank_file).read_bytes())


def _encode_rows(rows: Rows, ranks: Broadcast[bytes], piece_length: int) -> Rows:
    encoding = _load_encoding(ranks.value)
    for doc_id, text in rows:
        id_chunks = [
            ids
            for piece in split_at_safe_boundaries(text, piece_length)
            for ids in _encode(encoding, piece)
        ]
        yield doc_id, np.concatenate(id_chunks).view(np.int32)


def _decode_rows(rows: Rows, ranks: Broadcast[bytes], keep_ids: bool) -> Rows:
    encoding = _load_encoding(ranks.value)
    for doc_id, ids in rows:
        id_chunks = (
            ids[i : i + PIECE_LENGTH] for i in range(0, len(ids), PIECE_LENGTH)
        )
        decoded = b"".join(encoding.decode_bytes(chunk.tolist()) for chunk in id_chunks)
        row = (doc_id, len(ids), sha256(ids.astype("<u4")).hexdigest(), decoded)
        yield (*row, ids) if keep_ids else row


@lru_cache(maxsize=2)
def _load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    entries = (line.split() for line in rank_file.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _encode(encoding: tiktoken.Encoding, piece: str) -> Iterator[np.ndarray]:
    parts = _LONG_WHITESPACE.split(piece) if len(piece) > 2 * PIECE_LENGTH else [piece]
    for index, part in enumerate(parts):
        if index % 2:
            yield np.array(encoding._encode_single_piece(part), np.uint32)
        elif part:
            yield encoding.encode_to_numpy(part, disallowed_special=())
        else:
            yield np.empty(0, np.uint32)
