"""Connected components by iterative graph contraction.

Each iteration splits the edges into bounded-size partitions and finds the components within each.
Every node takes the proposed leader with the lowest random priority across partitions, and the
edges between different leaders form the next, smaller graph. Even with worst-case partitioning, an
iteration removes a constant fraction of the nodes in expectation (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020), so long chains converge in few iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.schemas import BIGINT, struct
from daybook.workspace import stage, stage_and_count

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a ``component``.

    The label is one of the component's nodes. Nodes with no edge to another node are omitted.
    """
    leader_maps: list[DataFrame] = []
    while True:
        edges, edge_count = stage_and_count(_to_simple_graph(edges))
        num_partitions = max(1, math.ceil(edge_count / edges_per_task))
        leader_maps.append(
            stage(_elect_leaders(edges, num_partitions, seed=len(leader_maps)))
        )
        if num_partitions == 1:
            break
        edges = _contract_edges(edges, leader_maps[-1])

    labels = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        final_leaders = labels.toDF("leader", "final_leader")
        labels = leader_map.join(final_leaders, "leader", "left").select(
            "node", F.coalesce("final_leader", "leader").alias("leader")
        )
    return labels.toDF("node", "component")


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "a_leader"), "a")
        .join(leaders.toDF("b", "b_leader"), "b")
        .select(F.col("a_leader").alias("a"), F.col("b_leader").alias("b"))
    )


def _elect_leaders(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Return one ``(node, leader)`` row per node.

    Range partitioning co-locates nearby IDs and splits high-degree nodes across partitions.
    """
    node_type = edges.schema["a"].dataType
    partitioned = (
        edges.repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    priorities = {
        f"{endpoint}_priority": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"
    }
    proposals = partitioned.withColumns(priorities).mapInPandas(
        _propose_leaders, struct(node=node_type, leader=node_type, priority=BIGINT)
    )
    return proposals.groupBy("node").agg(F.min_by("leader", "priority").alias("leader"))


def _propose_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-priority node in its partition-local component."""
    frames = list(batches)
    if not frames:
        return
    edges = pd.concat(frames)
    endpoints = np.concatenate([edges["a"], edges["b"]])
    priority = pd.Series(
        np.concatenate([edges["a_priority"], edges["b_priority"]]), index=endpoints
    )
    priority = priority[~priority.index.duplicated()].sort_values()
    nodes = priority.index
    a, b = np.split(nodes.get_indexer(endpoints), 2)
    root = min_reachable_nodes(a, b, len(nodes))
    yield pd.DataFrame(
        {"node": nodes, "leader": nodes[root], "priority": priority.values[root]}
    )


def min_reachable_nodes(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Return the minimum node ID in each node's component. Nodes are numbered from 0."""
    root = np.arange(node_count)
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    return root
