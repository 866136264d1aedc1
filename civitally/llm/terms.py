"""Feature hashing for the words and word prefixes of texts."""

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

TERM_BITS = 24
MAX_TERM_OCCURRENCES = 4
# Prefix lengths, in bytes, that are hashed as terms. The word terminator counts as a byte, so a
# whole word hashes differently from the same letters as the prefix of a longer word.
_TERM_BYTES = range(3, 17)
# The 64-bit FNV offset basis, and an odd multiplier that mixes every byte into the high bits.
_OFFSET = np.uint64(0xCBF29CE484222325)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BYTES_ONLY = bytes(x if x > 0x7F or chr(x).isalnum() else 0 for x in range(256))
# Latin-1, general and CJK punctuation and spaces.
_WIDE_PUNCTUATION = re.compile(r"[\x80-\xbf\u2000-\u206f\u3000-\u303f]")


def hash_terms(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, term hashes) arrays per prefix length, ignoring case and punctuation.

    Prefixes let a model recognise inflected and compound forms that it was not trained on.
    """
    encoded = [
        _WIDE_PUNCTUATION.sub(" ", text).lower().encode() + b" " for text in texts
    ]
    data = np.frombuffer(
        b"".join([b" ", *encoded]).translate(_WORD_BYTES_ONLY), np.uint8
    )
    positions = np.flatnonzero((data[1:] != 0) & (data[:-1] == 0)) + 1
    word_offsets = np.searchsorted(
        positions, np.cumsum([0, *map(len, encoded)]), side="right"
    )
    text_indices = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    hashes = np.full(len(positions), _OFFSET)
    for length in range(1, _TERM_BYTES.stop):
        byte = data.take(positions)
        hashes = (hashes ^ byte) * _MULTIPLIER
        if length in _TERM_BYTES:
            yield text_indices, (hashes >> (64 - TERM_BITS)).view(np.int64)
        active = np.flatnonzero(byte)
        positions = positions.take(active) + 1
        text_indices = text_indices.take(active)
        hashes = hashes.take(active)


def encode_term_occurrences(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Convert ``hash_terms`` output to (text indices, features) arrays, sorted by text index.

    Each occurrence is its own feature: ``hash * MAX_TERM_OCCURRENCES + prior occurrences in the
    text``. Occurrences beyond ``MAX_TERM_OCCURRENCES`` are dropped.
    """
    packed = np.concatenate(
        [text_indices << TERM_BITS | terms for text_indices, terms in pairs]
    )
    packed.sort()
    positions = np.arange(len(packed))
    occurrence = positions - np.maximum.accumulate(
        positions * (np.diff(packed, prepend=-1) != 0)
    )
    packed = packed[occurrence < MAX_TERM_OCCURRENCES]
    occurrence = occurrence[occurrence < MAX_TERM_OCCURRENCES]
    return (
        packed >> TERM_BITS,
        (packed & (2**TERM_BITS - 1)) * MAX_TERM_OCCURRENCES + occurrence,
    )
