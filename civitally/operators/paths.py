"""Distributed single-source shortest paths for graphs of any size."""

import heapq
import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civitally.operators.joins import join_dimension
from civitally.operators.ordering import with_row_number
from civitally.operators.rows import union_all
from civitally.sources.scratch import materialize, release

BLOCK_EDGES = 250_000
MIN_BLOCKS = 4

# A node's distance label within a block; `offered` marks a candidate sent by another block.
_LABELS = "block bigint, node string, penalty bigint, cost double, previous string, offered boolean"


def shortest_paths(
    edges: DataFrame, origins: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return each reachable ``node`` with its best ``penalty``, ``cost`` and ``previous`` node.

    ``edges`` has ``source``, ``target``, a non-negative ``penalty``, a positive ``cost`` and a
    ``locality`` sort key that clusters neighbouring edges. Paths are compared by total penalty,
    then by total cost. ``origins`` has a ``node`` column.

    Relaxing one edge per shuffle would take as many shuffles as the longest route has edges:
    thousands, on a road network. Instead, edges are partitioned into blocks of bounded size. Each
    iteration runs Dijkstra's algorithm within the active blocks, and only labels that cross a block
    boundary trigger another iteration. The edges of a high-degree node can span several blocks.
    Labels are stored by block, and an iteration reads and writes only those of its active blocks.
    """
    numbered = with_row_number(edges, ["locality", "source", "target"], "position")
    block_size = max(1, min(block_edges, math.ceil(numbered.count() / MIN_BLOCKS)))
    block_id = F.floor((F.col("position") - 1) / block_size).alias("block")
    edges_with_block = numbered.select(block_id, "source", "target", "penalty", "cost")
    outgoing_blocks = materialize(
        edges_with_block.groupBy(F.col("source").alias("target")).agg(
            F.collect_set("block").alias("onward")
        )
    )
    partitioned_edges = materialize(
        join_dimension(
            edges_with_block, outgoing_blocks, ["target"]
        ).repartitionByRange("block")
    )

    initial_labels = origins.select(
        "node",
        F.lit(0).cast("bigint").alias("penalty"),
        F.lit(0.0).alias("cost"),
        F.lit(None).cast("string").alias("previous"),
    )
    frontier = initial_labels.join(
        outgoing_blocks, F.col("node") == F.col("target")
    ).select(
        F.explode("onward").alias("block"),
        *initial_labels.columns,
        F.lit(True).alias("offered"),
    )
    labels = _BlockLabelIndex()
    while active_blocks := {
        row.block for row in frontier.select("block").distinct().collect()
    }:
        # Edges are stored in block order, so the scan skips the files of inactive blocks.
        grouped_labels = union_all([frontier, *labels.of(active_blocks)]).groupBy(
            "block"
        )
        cogrouped = (
            _filter_blocks(partitioned_edges, active_blocks)
            .groupBy("block")
            .cogroup(grouped_labels)
        )
        updated_labels = materialize(
            cogrouped.applyInArrow(_make_block_dijkstra(), _LABELS)
        )
        labels.replace(active_blocks, updated_labels)
        frontier = updated_labels.filter("offered")
    best_label = F.min(F.struct("penalty", "cost", "previous")).alias("best")
    all_labels = union_all([initial_labels, *labels.of(None)])
    return materialize(
        all_labels.groupBy("node").agg(best_label).select("node", "best.*")
    )


def backtrack_paths(labels: DataFrame, destinations: DataFrame) -> DataFrame:
    """Follow ``previous`` from each ``node`` of ``destinations``, returning the destination as
    ``end``, every ``node`` on its path and the number of ``steps`` back to that node.

    Uses pointer jumping: each iteration doubles both the known path length and the jump length,
    so a path of a thousand edges takes ten iterations.
    """
    paths = materialize(
        destinations.select(F.col("node").alias("end"), "node", F.lit(0).alias("steps"))
    )
    jumps = labels.select("node", F.col("previous").alias("landing")).dropna()
    jump_length = 1
    while True:
        joined = join_dimension(paths, jumps, ["node"], "inner")
        ancestors = materialize(
            joined.select(
                "end", "landing", (F.col("steps") + jump_length).alias("steps")
            )
        )
        if ancestors.isEmpty():
            return paths
        paths = paths.union(ancestors)
        jump_length = 2 * jump_length
        doubled_jumps = join_dimension(
            jumps.toDF("node", "via"), jumps.toDF("via", "landing"), ["via"], "inner"
        )
        previous_jumps = jumps
        jumps = materialize(doubled_jumps.select("node", "landing"))
        release(previous_jumps)


def get_path_to(labels: DataFrame, destination: DataFrame) -> DataFrame:
    """Return the ``shortest_paths`` rows on the path to the ``node`` of ``destination``."""
    return labels.join(backtrack_paths(labels, destination), "node", "left_semi")


class _BlockLabelIndex:
    """Tracks which iteration's table holds the current labels of each block."""

    def __init__(self) -> None:
        self._tables: list[tuple[set[int], DataFrame]] = []

    def of(self, block_ids: set[int] | None) -> list[DataFrame]:
        matches = (
            (ids if block_ids is None else ids & block_ids, table)
            for ids, table in self._tables
        )
        return [
            _filter_blocks(table, ids).filter(~F.col("offered"))
            for ids, table in matches
            if ids
        ]

    def replace(self, block_ids: set[int], table: DataFrame) -> None:
        remaining = [(ids - block_ids, old_table) for ids, old_table in self._tables]
        release(*(old_table for ids, old_table in remaining if not ids))
        self._tables = [*(entry for entry in remaining if entry[0]), (block_ids, table)]


def _filter_blocks(df: DataFrame, block_ids: set[int]) -> DataFrame:
    return df.filter(F.col("block").isin(sorted(block_ids)))


def _make_block_dijkstra() -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-block Dijkstra function as a closure, so executors don't need this package."""
    schema = to_arrow_schema(StructType.fromDDL(_LABELS))

    def iter_rows(table: pa.Table, *columns: str) -> Iterator[tuple]:
        return zip(*table.select(columns).to_pydict().values())

    def run_dijkstra(edges: pa.Table, block_labels: pa.Table) -> pa.Table:
        adjacency = defaultdict(list)
        outgoing_blocks = dict(iter_rows(edges, "target", "onward"))
        for source, *edge in iter_rows(edges, "source", "target", "penalty", "cost"):
            adjacency[source].append(edge)
        best_labels, queue, improved_nodes = {}, [], set()
        for in_frontier, node, *label in iter_rows(
            block_labels.sort_by("offered"), "offered", *schema.names[1:5]
        ):
            if node not in best_labels or label[:2] < best_labels[node][:2]:
                best_labels[node] = label
                if in_frontier:
                    heapq.heappush(queue, (label[:2], node))
        while queue:
            distance, node = heapq.heappop(queue)
            if distance > best_labels[node][:2]:
                continue
            for target, penalty, cost in adjacency[node]:
                new_distance = [distance[0] + penalty, distance[1] + cost]
                if target not in best_labels or new_distance < best_labels[target][:2]:
                    best_labels[target] = [*new_distance, node]
                    improved_nodes.add(target)
                    heapq.heappush(queue, (new_distance, target))
        block_id = block_labels["block"][0].as_py()
        rows = [(block_id, node, *label, False) for node, label in best_labels.items()]
        rows += [
            (target_block, node, *best_labels[node], True)
            for node in improved_nodes
            for target_block in outgoing_blocks[node] or ()
            if target_block != block_id
        ]
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )

    return run_dijkstra
