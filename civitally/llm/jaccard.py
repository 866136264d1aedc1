"""Near-duplicate detection using an exact Jaccard self-join on word shingles with signature trees.

1. Identical shingle sets are deduplicated.
2. Prefix filtering: two similar sets must share several of their rarest tokens. Sets sharing such a
   token are assigned to the block of their lowest node id, so every edge lies within some block. A
   block whose lowest node also belongs to a lower block is merged into it, which leaves about one
   block per cluster of near duplicates.
3. Blocks are split into tiles of bounded size, and each tile is self-joined by ``SignatureTree``.
4. In a multi-tile block, the tiles form the upper nodes of its tree. Tile pairs are pruned if their
   maximum overlap is too small or they are already connected; the rest are joined as in step 3.

Only enough edges to span each group are emitted, so the cost of a large cluster of near duplicates
is linear rather than quadratic in its size.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from civitally.llm.components import connected_components
from civitally.llm.corpus import KEY_FIELD, document_key, coalesce_to_empty
from civitally.llm.joins import (
    prefiltered_left_join,
    join_to_groups,
    deduplicate_or_drop,
    join_and_deduplicate,
    prefiltered_inner_join,
)
from civitally.llm.shingles import (
    build_frequency_sketch,
    select_rarest_tokens,
    with_shingle_sets,
)
from civitally.llm.signature_tree import SignatureTree
from civitally.llm.tasks import Rows, map_rows
from civitally.operators.joins import split_by_keys
from civitally.operators.ordering import with_running_total
from civitally.sources.scratch import materialize, release

_SETS_PER_TILE = 512
_MIXED_COMPONENT = -1
# Extend the minimum prefix by one token per this many; the required overlap grows accordingly.
_TOKENS_PER_EXTRA = 25


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for matching documents by the Jaccard similarity of their ``width``-word shingles.

    ``tile_tokens`` limits how many tokens a task compares at a time and does not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    tile_tokens: int = 2**19

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be positive and the threshold above 0 and at most 1."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors for pairs exactly at it."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Group documents into the connected components of their similarity graph.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its group), ``component_size``, ``leads`` (whether it represents the group) and ``key``.

    Null, empty and blank texts have no shingles and match nothing. The threshold is inclusive, and
    texts are never truncated. Duplicate rows belong to the same group; a null id can be a member
    but is never chosen as the group's id. Other columns are ignored, and empty input produces an
    empty result.
    """
    texts = docs.select(
        document_key(), coalesce_to_empty().cast("binary").alias("text")
    )
    summaries = _summarize_shingle_sets(texts, similarity)
    documents = materialize(summaries.drop("prefix"))
    sets = _deduplicate_sets(documents)
    candidates = _candidates(_find_shared_prefix_tokens(summaries, sets), similarity)
    members = _select_block_members(_merge_blocks(candidates), similarity)
    release(summaries, candidates)
    tokens = _compute_member_tokens(texts, sets, members, similarity)

    edges = _find_spanning_edges(_assign_tiles(tokens), similarity)
    labels = connected_components(edges)
    multi_tile_members = members.filter(F.col("tiles") > 1)
    if not multi_tile_members.isEmpty():
        tasks = materialize(
            _find_unresolved_tile_pairs(multi_tile_members, labels, similarity)
        )
        extra_edges = _find_spanning_edges(
            prefiltered_inner_join(tokens, tasks, "node"), similarity
        )
        if not extra_edges.isEmpty():
            labels = connected_components(edges.union(extra_edges))
        release(extra_edges)
    groups = _summarize_groups(sets, labels)
    release(sets, members, tokens, edges, labels)

    representative_key = F.coalesce("first.key", "key")
    return join_to_groups(
        documents, groups, "digest", "copies", "key", how="left"
    ).select(
        F.col("key.id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        representative_key["id"].alias("component_id"),
        F.coalesce("documents", F.lit(1)).alias("component_size"),
        (representative_key == F.col("key")).alias("leads"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns."""
    duplicates = group_near_duplicates(docs, similarity).filter(
        F.col("component_size") > 1
    )
    return deduplicate_or_drop(docs, document_key(), duplicates, "leads")


def _summarize_shingle_sets(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each document's ``node`` id and its set's ``size``, ``digest`` and rarest tokens."""
    frequency_sketch = build_frequency_sketch(texts.select("text"), similarity.width)
    ratio = similarity.ratio

    def summarize_partition(rows: Rows) -> Rows:
        for key, tokens in with_shingle_sets(rows, similarity.width):
            size = len(tokens)
            prefix_length = (
                size - math.ceil(size * ratio) + 1 + size // _TOKENS_PER_EXTRA
            )
            yield key, size, xxh3_128_digest(tokens), select_rarest_tokens(
                tokens, frequency_sketch.value, prefix_length
            )

    schema = f"{KEY_FIELD}, size bigint, digest binary, prefix array<bigint>"
    with_node_ids = map_rows(texts, summarize_partition, schema).withColumn(
        "node", F.monotonically_increasing_id()
    )
    summaries = materialize(with_node_ids)
    frequency_sketch.destroy()
    return summaries


def _deduplicate_sets(documents: DataFrame) -> DataFrame:
    """Return each distinct set's ``copies`` count, ``first`` document and that document's ``node``.

    ``repeated`` is true if multiple rows share that document's key.
    """
    sort_keys = [F.col("key.id").isNull().alias("nameless"), "key"]
    first = F.min(F.struct(*sort_keys, "node"))
    is_duplicate = first["node"] != F.min_by(
        "node", F.struct(*sort_keys, -F.col("node"))
    )
    return materialize(
        documents.filter(F.col("size") > 0)
        .groupBy("digest")
        .agg(
            first.alias("first"),
            F.count("*").alias("copies"),
            is_duplicate.alias("repeated"),
        )
        .select("*", "first.node")
    )


def _find_shared_prefix_tokens(summaries: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one row per shared token in each set's prefix, with its position and ``block``."""
    duplicates = summaries.join(sets, "node", "left_anti").select(
        "node", F.lit(True).alias("copy")
    )
    representatives = prefiltered_left_join(
        summaries, materialize(duplicates), "node"
    ).filter(F.isnull("copy"))
    postings = representatives.select(
        "node", "size", F.posexplode("prefix").alias("place", "token")
    )
    token_stats = postings.groupBy("token").agg(
        F.min("node").alias("block"), F.count("*").alias("sets")
    )
    shared_tokens = materialize(token_stats.filter(F.col("sets") > 1))
    candidates, _ = split_by_keys(postings, shared_tokens, ["token"])
    return join_to_groups(candidates, shared_tokens, "token", "sets", spread_by="node")


def _candidates(shared_tokens: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each block's nodes, with the largest set size each could match (``largest_partner``).

    The ``place`` tokens before the first token two sets share cannot contribute to their overlap.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()
    min_overlap = F.ceil(F.col("size") * numerator / denominator)
    n_shared = F.count("*").over(Window.partitionBy("node"))
    max_combined_size = F.floor(
        (F.col("size") - F.min("place")) * (numerator + denominator) / numerator
    )
    return materialize(
        shared_tokens.withColumn("enough", n_shared * _TOKENS_PER_EXTRA > min_overlap)
        .filter(F.col("enough") & (F.col("size") - F.col("place") >= min_overlap))
        .groupBy("node", "size", "block")
        .agg((max_combined_size - F.col("size")).alias("largest_partner"))
    )


def _merge_blocks(candidates: DataFrame) -> DataFrame:
    target_blocks = candidates.groupBy("node").agg(F.min("block")).toDF("block", "home")
    merges = materialize(
        candidates.groupBy("block")
        .count()
        .join(target_blocks, "block")
        .filter("home < block")
    )
    return (
        join_to_groups(
            candidates, merges, "block", "count", spread_by="node", how="left"
        )
        .groupBy("node", "size", F.coalesce("home", "block").alias("block"))
        .agg(F.max("largest_partner").alias("largest_partner"))
    )


def _select_block_members(
    candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the candidates that pass their block's size filter, with the block's tile count."""
    weight = F.greatest("size", F.lit(similarity.tile_tokens // _SETS_PER_TILE))
    candidates = materialize(candidates.withColumn("weight", weight))
    blocks = materialize(
        candidates.groupBy("block").agg(
            *_size_bounds(),
            F.count("*").alias("sets"),
            F.ceil(F.sum("weight") / similarity.tile_tokens).alias("tiles"),
        )
    )
    in_size_bounds = (F.col("size") <= F.col("max_partner")) & (
        F.col("largest_partner") >= F.col("min_size")
    )
    members = materialize(
        join_to_groups(candidates, blocks, "block", "sets", spread_by="node")
        .filter(in_size_bounds & (F.col("sets") > 1))
        .select(*candidates.columns, "tiles")
    )
    release(candidates, blocks)
    return members


def _size_bounds() -> list[Column]:
    return [
        F.min("size").alias("min_size"),
        F.max("largest_partner").alias("max_partner"),
    ]


def _compute_member_tokens(
    texts: DataFrame,
    sets: DataFrame,
    members: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Return each member's ``blocks`` and full shingle set.

    The sets are recomputed because that is cheaper than storing them for every document.
    """
    blocks = members.groupBy("node").agg(
        F.collect_list(F.struct("block", "tiles")).alias("blocks")
    )
    member_keys = materialize(
        sets.select("node", "first.key", "repeated").join(blocks, "node")
    )

    def shingle_partition(rows: Rows) -> Rows:
        return (
            (*row, tokens.tobytes())
            for *row, tokens in with_shingle_sets(rows, similarity.width)
        )

    member_texts = join_and_deduplicate(texts, member_keys, F.col("repeated")).select(
        "node", "blocks", "text"
    )
    schema = (
        "node bigint, blocks array<struct<block: bigint, tiles: bigint>>, tokens binary"
    )
    return materialize(map_rows(member_texts, shingle_partition, schema))


def _assign_tiles(tokens: DataFrame) -> DataFrame:
    """Hash-partition each block into tiles.

    The block's lowest node is replicated to every tile to keep its cluster connected.
    """
    hashed_tile = F.array(F.pmod(F.xxhash64("block", "node"), "tiles"))
    all_tiles = F.sequence(F.lit(0), F.col("tiles") - 1)
    return (
        tokens.select("node", "tokens", F.inline("blocks"))
        .withColumn(
            "tile",
            F.explode(
                F.when(F.col("node") == F.col("block"), all_tiles).otherwise(
                    hashed_tile
                )
            ),
        )
        .select(
            F.struct("block", "tile").alias("task"),
            F.col("node").alias("component"),
            "tokens",
        )
    )


def _find_unresolved_tile_pairs(
    members: DataFrame, labels: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build a comparison task for each tile pair that may contain an undiscovered edge."""
    tiled = _retile_by_component(members, labels, similarity)
    tiles = materialize(tiled.groupBy("tile").agg(*_size_bounds()))
    parts = tiles.select("tile.block", "tile.part").distinct()
    part_pairs = (
        parts.toDF("block", "one")
        .join(parts.toDF("block", "other"), "block")
        .filter(
            (F.col("one") < F.col("other"))
            | (F.greatest("one", "other") == _MIXED_COMPONENT)
        )
    )

    def alias_tiles(part_col: str, alias: str) -> DataFrame:
        return tiles.select(
            "tile.block", F.col("tile.part").alias(part_col), F.struct("*").alias(alias)
        )

    a, b = F.col("a"), F.col("b")
    pairs = (
        part_pairs.join(alias_tiles("one", "a"), ["block", "one"])
        .join(alias_tiles("other", "b"), ["block", "other"])
        .filter(
            (a.tile <= b.tile)
            & (a.min_size <= b.max_partner)
            & (b.min_size <= a.max_partner)
        )
        .select(
            F.struct(a.tile.alias("one"), b.tile.alias("other")).alias("task"),
            F.explode(F.array_distinct(F.array(a.tile, b.tile))).alias("tile"),
        )
    )
    return tiled.join(materialize(pairs), "tile").select("task", "node", "component")


def _retile_by_component(
    members: DataFrame, labels: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Retile blocks so that each large component gets dedicated tiles.

    Tiles of the same component do not need to be compared with each other.
    """
    component = F.coalesce("component", "node")
    labelled = materialize(
        members.join(labels, "node", "left").withColumns(
            {
                "component": component,
                "piece": F.struct("block", component.alias("component")),
            }
        )
    )
    large_components = materialize(
        labelled.groupBy("piece")
        .agg(F.sum("weight").alias("load"), F.count("*").alias("sets"))
        .filter(F.col("load") * 2 > similarity.tile_tokens)
    )
    partitioned = join_to_groups(
        labelled, large_components, "piece", "sets", "node", how="left"
    ).withColumns(
        {
            "part": F.when(F.col("load").isNull(), _MIXED_COMPONENT).otherwise(
                F.col("component")
            ),
            "turn": F.struct("largest_partner", "node"),
        }
    )
    tile_index = F.floor((F.col("running") - F.col("weight")) / similarity.tile_tokens)
    tile = F.struct("block", "part", tile_index.alias("number")).alias("tile")
    running_totals = with_running_total(
        partitioned, ["block", "part"], "turn", "weight"
    )
    return materialize(
        running_totals.select(tile, "node", "component", "size", "largest_partner")
    )


def _find_spanning_edges(tasks: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return edges that span the connected components found within each ``task``."""
    ratio = similarity.ratio

    def join_tiles(rows: Rows) -> Rows:
        for _, tile in groupby(rows, itemgetter(0)):
            _, components, buffers = zip(*tile)
            if len(set(components)) > 1:
                sets = [np.frombuffer(buffer, np.int64) for buffer in buffers]
                merged_labels = (
                    SignatureTree(sets, np.array(components)).connect(ratio).tolist()
                )
                yield from sorted(
                    {(a, b) for a, b in zip(components, merged_labels) if a != b}
                )

    task_inputs = tasks.select("task", "component", "tokens")
    by_task = task_inputs.repartition("task").sortWithinPartitions("task")
    return materialize(map_rows(by_task, join_tiles, "a bigint, b bigint"))


def _summarize_groups(sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each set in a multi-document group, with the group's ``first`` document and size."""
    grouped = materialize(
        sets.select("node", "digest", "copies", "first")
        .join(labels, "node", "left")
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .withColumn("component", F.coalesce("component", "node"))
    )
    totals = materialize(
        grouped.groupBy("component").agg(
            F.min("first").alias("first"),
            F.sum("copies").alias("documents"),
            F.count("*").alias("sets"),
        )
    )
    joined = join_to_groups(
        grouped.drop("first"), totals, "component", "sets", spread_by="node"
    )
    groups = materialize(joined.select("digest", "copies", "first", "documents"))
    release(grouped, totals)
    return groups
