"""Connected components by iterative graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from airloom.workspace import materialize

EDGES_PER_TASK = 500_000


def min_connected_nodes(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to `num_nodes` - 1, given the edges (a, b)."""
    root = np.arange(num_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return root


def _local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the node with the smallest hash in its partition-local component."""
    if pdfs := list(batches):
        edges = pd.concat(pdfs)
        endpoints = pd.concat(
            [
                edges[[f"hash_{end}", end]].set_axis(["hash", "component"], axis=1)
                for end in "ab"
            ]
        )
        nodes = endpoints.drop_duplicates().sort_values(["hash", "component"])
        node_index = pd.Index(nodes["component"])
        roots = nodes.iloc[
            min_connected_nodes(
                node_index.get_indexer(edges["a"]),
                node_index.get_indexer(edges["b"]),
                len(nodes),
            )
        ]
        yield roots.assign(node=node_index)[["node", "hash", "component"]]


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    hashed = edges.withColumns(
        {f"hash_{end}": xxhash64(lit(seed), end) for end in "ab"}
    )
    roots = hashed.mapInPandas(
        _local_roots,
        hashed.selectExpr("a AS node", "hash_a AS hash", "b AS component").schema,
    )
    return materialize(
        roots.groupBy("node").agg(min_by("component", "hash").alias("component"))
    )


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component label. Unlabelled nodes are left unchanged."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_label", column))
        .select(*df.columns)
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.where(col("a") != col("b"))
    return materialize(
        without_self_loops.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`, identified by one of its nodes.

    Edges are partitioned evenly at about `edges_per_task` per task, including those of high-degree nodes. Each
    iteration merges every node into the node with the smallest hash across its partition-local components. Reseeding
    the hash shrinks the graph by a steady factor for any topology, so even long paths take O(log n) iterations.
    """
    contractions = []
    while True:
        edges = _distinct_edges(edges)
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        local_labels = _find_local_components(
            edges.repartition(num_partitions), seed=len(contractions)
        )
        contractions.append(local_labels)
        if num_partitions == 1:
            break
        edges = relabel(relabel(edges, "a", local_labels), "b", local_labels)

    labels = contractions.pop()
    for local_labels in reversed(contractions):
        labels = relabel(local_labels, "component", labels)
    return labels
