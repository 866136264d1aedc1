"""Skew-resistant exact deduplication.

Duplicates are aggregated in three stages: within each task, within each salt bucket of a digest,
and across the winners of those buckets. Every stage groups by both digest and full content, so a
digest collision cannot merge different texts. A text whose digest is known to be unique needs no
comparison, so its content is dropped before the shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from civitally.llm.bloom import (
    MAX_FILTER_BYTES,
    DuplicateFilter,
    build_duplicate_filter,
)
from civitally.llm.corpus import WHITE_SPACE, document_key, coalesce_to_empty
from civitally.llm.joins import deduplicate_or_drop
from civitally.llm.tasks import Rows, batch_by_weight, map_rows
from civitally.operators.sizing import estimate_size_bytes
from civitally.sources.scratch import materialize

NUM_SALTS = 256
_MAX_BUFFER_BYTES = 32 * 2**20
_MEMBER_BYTES = 256
_STORED_BYTES_PER_DOCUMENT = 512
_LOCAL_GROUPS_SCHEMA = """
    digest binary, content binary,
    members array<struct<id: bigint, fingerprint: bigint, length: int>>"""


def _sha256(content: bytes) -> bytes:
    return sha256(content).digest()


@dataclass
class _LocalGroups:
    """A per-task buffer of the rows seen since the last flush, grouped by content."""

    members: dict[tuple[bytes, bytes], list[tuple]] = field(default_factory=dict)
    held_bytes: int = 0

    def add(self, digest: bytes, content: bytes, member: tuple) -> None:
        group = self.members.setdefault((digest, content), [])
        self.held_bytes += _MEMBER_BYTES + (0 if group else len(content))
        group.append(member)

    def drain(self) -> Rows:
        members, self.members, self.held_bytes = self.members, {}, 0
        return ((*group_key, group) for group_key, group in members.items())


def duplicate_groups(
    docs: DataFrame,
    salts: int = NUM_SALTS,
    digest_of: Callable[[bytes], bytes] = _sha256,
    filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Group documents whose texts are identical after removing all whitespace.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the
    hexadecimal ``digest`` of the text without whitespace, and the row's ``key``. Each group keeps
    the longest original text, breaking ties by smallest id. ``filter_bytes`` caps the size of each
    Bloom filter used to find unique digests and does not affect the result.

    Null, empty and blank texts form one group. Null ids rank last in ties. Duplicate rows all
    count towards the group size, and only one is kept. Texts are compared in full, regardless of
    length. Other columns are ignored, and empty input gives an empty result.
    """
    text = coalesce_to_empty()
    keyed_df = docs.select(document_key(), F.length(text), text.cast("binary"))
    with build_duplicate_filter(
        docs.select(text.cast("binary")),
        lambda texts: (
            xxh3_64_intdigest(digest_of(_remove_whitespace(raw))) for (raw,) in texts
        ),
        estimate_size_bytes(docs) // _STORED_BYTES_PER_DOCUMENT,
        filter_bytes,
    ) as duplicate_filter:
        combine = partial(
            _combine_locally, repeats=duplicate_filter, digest_of=digest_of
        )
        salted_df = materialize(
            _merge_salted(map_rows(keyed_df, combine, _LOCAL_GROUPS_SCHEMA), salts)
        )
    content_window = Window.partitionBy("digest", "content")
    winners_df = salted_df.filter(F.col("best") == F.col("salt_best")).select(
        "salt_best",
        F.min("salt_best").over(content_window).alias("winner"),
        F.sum("salt_size").over(content_window).alias("group_size"),
    )
    members_df = salted_df.join(winners_df, "salt_best").select(
        "digest",
        "best",
        "winner",
        "group_size",
        F.posexplode("members").alias("place", "member"),
    )
    return members_df.select(
        F.col("member.id").alias("doc_id"),
        F.col("winner.id").alias("keep_id"),
        "group_size",
        ((F.col("best") == F.col("winner")) & (F.col("place") == 0)).alias("kept"),
        F.lower(F.hex("digest")).alias("digest"),
        F.struct("member.id", F.col("member.fingerprint").alias("content")).alias(
            "key"
        ),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``duplicate_groups`` marks as kept, with all their columns."""
    duplicates_df = duplicate_groups(docs).filter(F.col("group_size") > 1)
    return deduplicate_or_drop(docs, document_key(), duplicates_df, "kept")


def _remove_whitespace(text: bytes) -> bytes:
    return text.translate(None, WHITE_SPACE)


def _combine_locally(
    rows: Rows, repeats: DuplicateFilter, digest_of: Callable[[bytes], bytes]
) -> Rows:
    groups = _LocalGroups()
    for batch in batch_by_weight(rows, lambda row: len(row[2]) + _MEMBER_BYTES, 2**20):
        contents = [_remove_whitespace(text) for _, _, text in batch]
        digests = list(map(digest_of, contents))
        candidate_mask = repeats.suspects(map(xxh3_64_intdigest, digests))
        for (key, length, _), content, digest, is_candidate in zip(
            batch, contents, digests, candidate_mask
        ):
            member = (key["id"], key["content"], length)
            if is_candidate:
                groups.add(digest, content, member)
            else:
                yield digest, None, [member]
        if groups.held_bytes >= _MAX_BUFFER_BYTES:
            yield from groups.drain()
    yield from groups.drain()


def _merge_salted(groups_df: DataFrame, salts: int) -> DataFrame:
    """Annotate each local group with the best member and total size of its salt bucket.

    Only the group containing that member retains its content.
    """
    sort_keys = F.transform(
        "members",
        lambda member: F.struct(
            (-member.length).alias("shortness"),
            member.id.isNull().alias("nameless"),
            member.id.alias("id"),
            member.fingerprint.alias("fingerprint"),
        ),
    )
    ranked_df = groups_df.withColumn("members", F.sort_array(sort_keys)).withColumns(
        {
            "first": F.col("members")[0],
            "salt": F.spark_partition_id() % salts,
            # Break ties between local groups whose first members are duplicates of the same row.
            "serial": F.monotonically_increasing_id(),
        }
    )
    salt_window = Window.partitionBy("digest", "salt", "content")
    merged_df = ranked_df.withColumn("best", F.struct("first.*", "serial")).withColumns(
        {
            "salt_best": F.min("best").over(salt_window),
            "salt_size": F.sum(F.size("members")).over(salt_window),
        }
    )
    content = F.when(F.col("best") == F.col("salt_best"), F.col("content")).alias(
        "content"
    )
    return merged_df.select(
        "digest", content, "members", "best", "salt_best", "salt_size"
    )
