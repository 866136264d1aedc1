"""Detect candidate duplicate hashes with a pair of Bloom filters: seen-once and seen-twice.

Each task builds its own pair of filters. The executors merge the pairs segment by segment, as
``twice = twice1 | twice2 | once1 & once2`` and ``once = once1 | once2``. Only the seen-twice
filter is broadcast, and its size is bounded.

If a corpus needs larger filters, they are sharded by hash range and each pair stays on its
executor. Tasks shuffle their hashes (eight bytes each) to the shards and get back the unique ones.
Neither strategy has false negatives; undersized filters only produce more false positives.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Protocol

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.llm import shard_files
from civitally.llm.tasks import Rows, batch_by_weight, map_rows
from civitally.session import shuffle_partitions
from civitally.sources.scratch import (
    delete_scratch_folder,
    new_folder_path,
    get_scratch_root,
)

HashExtractor = Callable[[Rows], Iterable[int]]

MAX_FILTER_BYTES = 128 * 2**20
BITS_PER_KEY = 16
_NUM_PROBES = 4
_SEGMENT_WORDS = 2**15
_HASH_BATCH_SIZE = 2**19


class DuplicateFilter(Protocol):
    """Interface that tasks use to check their row hashes for possible duplicates."""

    def suspects(self, hashes: Iterable[int]) -> np.ndarray:
        """Return a boolean mask of the unsigned 64-bit hashes that may occur more than once."""


def build_duplicate_filter(
    df: DataFrame,
    hashes_of: HashExtractor,
    expected_keys: int,
    max_bytes: int = MAX_FILTER_BYTES,
) -> AbstractContextManager[DuplicateFilter]:
    """Build a duplicate filter from the hashes that ``hashes_of`` yields for each partition.

    The filter is valid for further passes over the same rows inside the ``with`` block. No single
    Bloom filter exceeds ``max_bytes``.
    """
    num_words = expected_keys * BITS_PER_KEY // 64
    max_words = max(max_bytes // 8, 1)
    if num_words <= max_words:
        return _build_broadcast_filter(
            df, hashes_of, min(max(num_words, _SEGMENT_WORDS), max_words)
        )
    shards = shuffle_partitions(df.sparkSession)
    return _build_sharded_filter(
        df, hashes_of, shards, min(-(-num_words // shards), max_words)
    )


@dataclass(frozen=True)
class _BroadcastDuplicateFilter:
    words: Broadcast[np.ndarray]

    def suspects(self, hashes: Iterable[int]) -> np.ndarray:
        return _might_contain(self.words.value, np.fromiter(hashes, np.uint64))


@dataclass(frozen=True)
class _ShardedDuplicateFilter:
    """A duplicate filter backed by one file per partition, listing its globally unique hashes.

    Rows that move to another partition between passes are not found in that partition's file,
    which only adds false positives.
    """

    folder: str

    def suspects(self, hashes: Iterable[int]) -> np.ndarray:
        queries = np.fromiter(hashes, np.uint64)
        return self._own.searchsorted(queries, "left") == self._own.searchsorted(
            queries, "right"
        )

    @cached_property
    def _own(self) -> np.ndarray:
        try:
            with shard_files.open_file(
                f"{self.folder}/{TaskContext.get().partitionId()}"
            ) as file:
                return np.sort(np.frombuffer(file.read(), np.uint64))
        except FileNotFoundError:
            return np.empty(0, np.uint64)


@contextmanager
def _build_broadcast_filter(
    df: DataFrame, hashes_of: HashExtractor, size: int
) -> Iterator[DuplicateFilter]:
    filters_df = map_rows(
        df,
        lambda rows: _build_partition_filters(hashes_of(rows), size),
        "segment int, offsets binary, once binary, twice binary",
    )
    merge = partial(_merge_filter_segments, length=min(size, _SEGMENT_WORDS))
    merged_df = map_rows(
        filters_df.repartition("segment"), merge, "segment int, twice binary"
    )
    words = np.zeros(size, np.uint64)
    for segment, twice in merged_df.collect():
        segment_words = words[segment * _SEGMENT_WORDS : (segment + 1) * _SEGMENT_WORDS]
        segment_words[:] = np.frombuffer(twice, np.uint64, len(segment_words))
    broadcast_words = df.sparkSession.sparkContext.broadcast(words)
    try:
        yield _BroadcastDuplicateFilter(broadcast_words)
    finally:
        broadcast_words.destroy()


@contextmanager
def _build_sharded_filter(
    df: DataFrame, hashes_of: HashExtractor, shards: int, size: int
) -> Iterator[DuplicateFilter]:
    spark = df.sparkSession
    sharded_df = map_rows(
        df,
        lambda rows: _shard_hashes(hashes_of(rows), shards),
        "shard int, origin int, hashes binary",
    )
    # Each shard scans its hashes twice: first to build its filters, then to probe them.
    two_pass_df = (
        sharded_df.repartition(shards, "shard")
        .select(
            "shard", F.explode(F.lit([False, True])).alias("asking"), "origin", "hashes"
        )
        .sortWithinPartitions("shard", "asking")
    )
    unique_df = map_rows(
        two_pass_df,
        partial(_find_unique_hashes, size=size),
        "origin int, hashes binary",
    )
    by_origin_df = unique_df.repartition("origin").sortWithinPartitions("origin")
    scratch_path = new_folder_path(get_scratch_root(spark), "cleared")
    folder = shard_files.qualify_path(spark, scratch_path)
    try:
        files_df = map_rows(
            by_origin_df, partial(_write_unique_hashes, folder=folder), "origin int"
        )
        shard_files.write_manifest(files_df, folder)
        yield _ShardedDuplicateFilter(folder)
    finally:
        delete_scratch_folder(spark, scratch_path)


def _batch_hashes(hashes: Iterable[int]) -> Iterator[np.ndarray]:
    hash_iter = iter(hashes)
    while len(batch := np.fromiter(islice(hash_iter, _HASH_BATCH_SIZE), np.uint64)):
        yield batch


def _bit_positions(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a row of bit positions per hash: one in each 16-bit lane of a single 64-bit word."""
    lane = np.arange(_NUM_PROBES, dtype=np.uint64)
    word_index = (hashes[:, None] >> 16) % size
    return word_index * 64 + lane * 16 + ((hashes[:, None] >> (lane * 4)) & 15)


def _might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = _bit_positions(hashes, len(words))
    return ((words[bits >> 6] >> (bits & 63)) & 1).all(axis=1)


def _build_sparse_filters(
    hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of the words the hashes map to, and their values in both filters."""
    bits, counts = np.unique(_bit_positions(hashes, size), return_counts=True)
    indices, starts = np.unique(bits >> 6, return_index=True)
    masks = np.uint64(1) << (bits & 63)
    once = np.bitwise_or.reduceat(masks, starts)
    return indices, once, np.bitwise_or.reduceat(masks * (counts > 1), starts)


def _update_filters(
    filters: np.ndarray, indices: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> None:
    seen_once, seen_twice = filters
    seen_twice[indices] |= twice | (seen_once[indices] & once)
    seen_once[indices] |= once


def _pack_by_owner(owners: np.ndarray, *columns: np.ndarray) -> Rows:
    """Yield each owner with its slice of every column as bytes. ``owners`` must be ascending."""
    unique_owners, starts = np.unique(owners, return_index=True)
    column_slices = (np.split(column, starts[1:]) for column in columns)
    for owner, *parts in zip(unique_owners.tolist(), *column_slices):
        yield owner, *(part.tobytes() for part in parts)


def _build_partition_filters(hashes: Iterable[int], size: int) -> Rows:
    """Yield a partition's filters in sparse form, keeping only the non-zero words."""
    for batch in _batch_hashes(hashes):
        indices, once, twice = _build_sparse_filters(batch, size)
        offsets = (indices % _SEGMENT_WORDS).astype(np.uint16)
        yield from _pack_by_owner(indices // _SEGMENT_WORDS, offsets, once, twice)


def _merge_filter_segments(rows: Rows, length: int) -> Rows:
    filters = defaultdict(lambda: np.zeros((2, length), np.uint64))
    for segment, offsets, *words in rows:
        once, twice = (np.frombuffer(packed, np.uint64) for packed in words)
        _update_filters(
            filters[segment], np.frombuffer(offsets, np.uint16), once, twice
        )
    for segment, (_, seen_twice) in filters.items():
        yield segment, seen_twice.tobytes()


def _shard_hashes(hashes: Iterable[int], shards: int) -> Rows:
    """Pack a partition's hashes into per-shard batches, each holding a hash at most twice."""
    origin = TaskContext.get().partitionId()
    for batch in _batch_hashes(hashes):
        distinct_hashes, counts = np.unique(batch, return_counts=True)
        capped_hashes = np.repeat(distinct_hashes, np.minimum(counts, 2))
        for shard, packed in _pack_by_owner(
            ((capped_hashes >> 40) * shards) >> 24, capped_hashes
        ):
            yield shard, origin, packed


def _find_unique_hashes(rows: Rows, size: int) -> Rows:
    for (_, is_probe_pass), group in groupby(rows, itemgetter(0, 1)):
        if not is_probe_pass:
            filters = np.zeros((2, size), np.uint64)
            for batch in batch_by_weight(
                map(itemgetter(3), group), len, 8 * _HASH_BATCH_SIZE
            ):
                _update_filters(
                    filters,
                    *_build_sparse_filters(
                        np.frombuffer(b"".join(batch), np.uint64), size
                    ),
                )
            continue
        for _, _, origin, packed in group:
            hashes = np.frombuffer(packed, np.uint64)
            yield origin, hashes[~_might_contain(filters[1], hashes)].tobytes()


def _write_unique_hashes(rows: Rows, folder: str) -> Rows:
    for origin, group in groupby(rows, itemgetter(0)):
        with shard_files.create(folder, str(origin)) as file:
            for _, hashes in group:
                file.write(hashes)
        yield (origin,)
