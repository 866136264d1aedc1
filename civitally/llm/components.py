"""Connected components of an edge list, computed by iterative graph contraction.

In each step, every task contracts a bounded partition of the edges and picks a root for each local
component. Nodes in several local components connect their roots, forming the next, smaller graph.
Roots are chosen by a hash seeded with the step number, so a steady fraction of the nodes is
eliminated each time, even in a path graph. High-degree nodes cause no skew, because their edges
are never grouped into one task.
"""

from functools import partial
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitally.llm.shingles import mix_hash64
from civitally.llm.tasks import Rows, map_rows
from civitally.operators.joins import join_dimension
from civitally.sources.scratch import materialize, release

EDGES_PER_TASK = 250_000


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``, identified by one
    representative node. ``links`` is read twice.
    """
    steps = []
    while num_edges := links.count():
        edges_df = links.select("a", "b").repartition(-(-num_edges // links_per_task))
        roots_df = map_rows(
            edges_df,
            partial(_contract_edges, step=len(steps)),
            "node bigint, root bigint",
        )
        parent = F.min("root").over(Window.partitionBy("node"))
        steps.append(materialize(roots_df.withColumn("parent", parent).distinct()))
        cross_edges_df = steps[-1].filter(F.col("root") != F.col("parent"))
        links = cross_edges_df.select(
            F.col("parent").alias("a"), F.col("root").alias("b")
        )

    labels_df = links.select(
        F.col("a").alias("node"), F.col("b").alias("component")
    ).limit(0)
    for step in reversed(steps):
        parents_df = step.filter(F.col("root") == F.col("parent"))
        joined_df = join_dimension(
            parents_df, labels_df.withColumnRenamed("node", "root"), ["root"]
        )
        previous_labels_df = labels_df
        labels_df = materialize(
            joined_df.select("node", F.coalesce("component", "root").alias("component"))
        )
        release(step, previous_labels_df)
    return labels_df


def _contract_edges(links: Rows, step: int) -> Rows:
    endpoints = np.fromiter(chain.from_iterable(links), np.int64)
    priorities = mix_hash64(mix_hash64(endpoints.view(np.uint64)) + np.uint64(step))
    _, first_indices, node_indices = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = nodes[
        _find_component_roots(node_indices[::2], node_indices[1::2], len(nodes))
    ]
    return zip(nodes.tolist(), roots.tolist())


def _find_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Attach each root to its smallest neighbour and compress paths until no edges remain."""
    root = np.arange(num_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return root
