"""Hash word shingles to 63-bit tokens and order them by corpus frequency, rarest first."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from civitally.llm.corpus import WHITE_SPACE
from civitally.llm.tasks import Rows, batch_by_weight, map_rows

_HASH_BITS = 56
_MAX_ENCODED_LENGTH = 127
_NUM_COUNTERS = 2**22
_NUM_SEGMENTS = 64
_BATCH_BYTES = 2**17
_SHORT_WORD_BYTES = 24
_IS_WORD_BYTE = bytes(byte not in WHITE_SPACE for byte in range(256))
_BYTE_MASKS = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
# The multipliers of the SplitMix64 finaliser.
_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def with_shingle_sets(rows: Rows, width: int) -> Rows:
    """Replace each row's last field, a UTF-8 text, with its distinct ``width``-word shingles.

    ASCII letters are lowercased, and a text shorter than ``width`` words forms a single shingle.
    Each token encodes the shingle's length in its high bits and a hash of its words in its low
    bits. Sets are sorted longest first, since two texts rarely share a long shingle by chance.
    """
    for batch in batch_by_weight(rows, lambda row: len(row[-1]) + 64, _BATCH_BYTES):
        for row, tokens in zip(
            batch, _build_shingle_sets([row[-1] for row in batch], width)
        ):
            yield *row[:-1], tokens


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    for multiplier in _MULTIPLIERS:
        values = (values ^ (values >> 30)) * multiplier
    return values


def build_frequency_sketch(texts: DataFrame, width: int) -> Broadcast[np.ndarray]:
    """Build and broadcast a fixed-size frequency sketch of the shingles in a binary column.

    Each entry is the log2 of its counter's excess over the median count, rounded up. The resulting
    token order affects only the cost of a join, never its results.
    """
    schema = "segment int, counts binary"
    partial_counts = map_rows(texts, partial(_count_shingles, width=width), schema)
    counts = np.zeros((_NUM_SEGMENTS, _NUM_COUNTERS // _NUM_SEGMENTS), np.uint32)
    for segment, totals in map_rows(
        partial_counts.repartition("segment"), _sum_segment_counts, schema
    ).collect():
        counts[segment] = np.frombuffer(totals, np.uint32)
    excess = np.maximum(counts.ravel().astype(np.float32) - float(np.median(counts)), 1)
    return texts.sparkSession.sparkContext.broadcast(
        np.ceil(np.log2(excess)).astype(np.uint8)
    )


def select_rarest_tokens(
    tokens: np.ndarray, sketch: np.ndarray, count: int
) -> np.ndarray:
    """Return the ``count`` rarest tokens of a set according to the frequency sketch."""
    return tokens[
        np.argsort(sketch[tokens & (_NUM_COUNTERS - 1)], kind="stable")[:count]
    ]


def _build_shingle_sets(texts: Sequence[bytes], width: int) -> Iterator[np.ndarray]:
    data = b" ".join([b"", *texts, b" " * 8]).lower()
    in_word = np.frombuffer(data.translate(_IS_WORD_BYTE), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    hashes = _hash_words(data, starts, lengths)
    shingles = _hash_shingles(hashes, lengths, width)
    text_offsets = np.searchsorted(
        starts, np.cumsum([1, *(len(text) + 1 for text in texts)])
    )
    for start, end in pairwise(text_offsets.tolist()):
        if end - start < width:
            yield _hash_shingles(
                hashes[start:end], lengths[start:end], max(end - start, 1)
            )
            continue
        tokens = np.sort(shingles[start : end - width + 1])
        duplicate_indices = (tokens[1:] == tokens[:-1]).nonzero()[0]
        yield np.delete(tokens, duplicate_indices) if len(duplicate_indices) else tokens


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash short words in vectorised 8-byte chunks, and longer words individually with xxHash."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = lengths.view(np.uint64) * _MULTIPLIERS[0]
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        word_indices = np.flatnonzero(lengths > offset) if offset else slice(None)
        byte_mask = _BYTE_MASKS.take(lengths[word_indices] - offset, mode="clip")
        chunk = uint64_view[starts[word_indices] + offset] & byte_mask
        hashes[word_indices] = mix_hash64(hashes[word_indices] ^ chunk)
    for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[i] = xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def _hash_shingles(
    word_hashes: np.ndarray, word_lengths: np.ndarray, width: int
) -> np.ndarray:
    count = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    lengths = np.zeros(count, np.int64)
    for offset in range(width):
        hashes = (
            (hashes ^ (hashes >> 32)) + word_hashes[offset : offset + count]
        ) * _MULTIPLIERS[0]
        lengths += word_lengths[offset : offset + count]
    inverted_lengths = np.maximum(_MAX_ENCODED_LENGTH - lengths, 0)
    return inverted_lengths << _HASH_BITS | (hashes >> (64 - _HASH_BITS)).view(np.int64)


def _count_shingles(rows: Rows, width: int) -> Rows:
    counts = np.zeros(_NUM_COUNTERS, np.uint32)
    for (tokens,) in with_shingle_sets(rows, width):
        counts[tokens & (_NUM_COUNTERS - 1)] += 1
    for segment, segment_counts in enumerate(counts.reshape(_NUM_SEGMENTS, -1)):
        if segment_counts.any():
            yield segment, _to_saturated_bytes(segment_counts, np.uint16)


def _sum_segment_counts(rows: Rows) -> Rows:
    sums = defaultdict(lambda: np.zeros(_NUM_COUNTERS // _NUM_SEGMENTS, np.uint64))
    for segment, counts in rows:
        sums[segment] += np.frombuffer(counts, np.uint16)
    for segment, counts in sums.items():
        yield segment, _to_saturated_bytes(counts, np.uint32)


def _to_saturated_bytes(counts: np.ndarray, dtype: type) -> bytes:
    return np.minimum(counts, np.iinfo(dtype).max).astype(dtype).tobytes()
