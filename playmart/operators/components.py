"""Connected components by iterative graph contraction.

In each iteration, every task runs union-find on its partition of the edges, and each node is mapped
to the lowest-ranked node that any task found it connected to. The graph of those representatives is
smaller by a constant factor, so even a very long chain needs only O(log n) iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, xxhash64

from playmart import scratch
from playmart.functions.aggregates import first_by
from playmart.operators.joins import skew_join
from playmart.operators.pairs import symmetrize_pairs


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node of ``edges`` to a node of the same component, as ``(node, parent)``."""

    # Nested functions are serialized with the task, so executors need not import this package.
    def find_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
        """Return the smallest node index reachable from each node. Indices start at 0."""
        parent = np.arange(num_nodes)
        while (parent[src] != parent[dst]).any():
            # Attach each edge's larger root to its smaller root, then apply path compression.
            roots = parent[src], parent[dst]
            np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        return parent

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map each node in a partition to the lowest-ranked node of its local component."""
        partition_batches = list(batches)
        if not partition_batches:
            return
        table = pa.Table.from_batches(partition_batches)
        endpoints = pa.chunked_array(table["first"].chunks + table["second"].chunks)
        encoded = endpoints.combine_chunks().dictionary_encode()
        nodes = encoded.dictionary
        codes = encoded.indices.to_numpy()

        ranks = np.empty(len(nodes), dtype=np.int64)
        ranks[codes] = np.concatenate([table["first_rank"], table["second_rank"]])
        by_rank = np.argsort(ranks)
        positions = np.argsort(by_rank)
        root = by_rank[find_roots(*np.split(positions[codes], 2), len(nodes))]
        yield pa.record_batch(
            {
                "node": nodes.take(by_rank),
                "rank": ranks[root],
                "parent": nodes.take(root),
            }
        )

    node_type = edges.schema["first"].dataType.simpleString()
    # Reseed the ranks in each iteration; with a fixed order, a sorted chain would barely shrink.
    ranks = (
        xxhash64(side, lit(seed)).alias(f"{side}_rank") for side in ("first", "second")
    )
    return (
        symmetrize_pairs(edges)
        .hint("rebalance", "first")
        .select("first", "second", *ranks)
        .mapInArrow(
            label_partition, f"node {node_type}, rank bigint, parent {node_type}"
        )
        .groupBy("node")
        .agg(first_by("parent", "rank").alias("parent"))
    )


def _replace_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their parents, where they have one."""
    joined = skew_join(df, parents.toDF(column, "_parent"), [column], "left")
    return joined.withColumn(column, coalesce("_parent", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the ``(first, second)`` edges with its component's representative node.

    Returns ``(node, component)``. Each task loads one rebalanced shuffle partition, so the edges of
    a high-degree node are spread across many tasks.
    """
    parent_maps: list[DataFrame] = []
    for seed in count():
        parents = scratch.materialize(_find_representatives(edges, seed))
        parent_maps.append(parents)
        contracted = _replace_with_parents(
            _replace_with_parents(edges, "first", parents), "second", parents
        )
        edges = scratch.materialize(
            contracted.filter("first != second")
            .selectExpr(
                "least(first, second) AS first", "greatest(first, second) AS second"
            )
            .distinct()
        )
        if edges.isEmpty():
            break

    # Resolve labels in reverse iteration order, so each table is only joined to a smaller one.
    labels = parent_maps.pop()
    while parent_maps:
        labels = _replace_with_parents(parent_maps.pop(), "parent", labels)
    return labels.toDF("node", "component")
