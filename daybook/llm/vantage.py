"""Exact Hamming radius search over 64-bit fingerprints using vantage-point trees.

Each node partitions fingerprints by distance to its vantage point (Yianilos, SODA 1993). By the
triangle inequality, that distance differs by at most the radius for any matching pair, so a query
only searches both sides of a boundary if it is within the radius of that boundary.

The top of the tree is built from a sample, and its leaves are shards. A fingerprint is indexed in
one primary shard and replicated as a query to every later shard that its search radius overlaps.
Each task builds and searches the subtree for one shard. The sample only affects load balancing,
never which fingerprints are connected.

Replication multiplies with each level, so beyond a few shards the bits are split into
``radius + 1`` bands with one tree each, whose first levels measure distance within that band only.
A matching pair is identical in at least one band and is co-located there without replication, so
only the lower levels need to overlap.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.llm.arrays import splitmix64, sizes_to_offsets, segment_ids, concat_ranges
from daybook.llm.documents import group_by_task
from daybook.operators.components import min_reachable_nodes
from daybook.schemas import BIGINT, BOOLEAN, INT, struct

SHARD_SIZE = 1 << 18
ALL_BITS = (1 << 64) - 1

_MIN_SHARD_SIZE = 1 << 10
_MAX_SINGLE_TREE_SHARDS = 16
_SAMPLES_PER_SHARD = 128
_MAX_SAMPLE_SIZE = 1 << 22
_QUERIES_PER_INDEXED_POINT = 2
_LEAF_SIZE = 64
_QUERIES_PER_BATCH = 2048
_EDGES_PER_BATCH = 1 << 20

_SHARD_ASSIGNMENT_SCHEMA = struct(task=INT, tree=INT, point=BIGINT, resident=BOOLEAN)

# A point is inside if its Hamming distance to ``vantage``, masked by ``bits``, is <= ``border``.
SPLIT_DTYPE = np.dtype(
    [("vantage", np.uint64), ("bits", np.uint64), ("border", np.int8)]
)


def find_balanced_split(points: np.ndarray, band: int) -> np.ndarray:
    """Pick a vantage point from distinct ``points`` and return its most balanced split.

    The result is a ``SPLIT_DTYPE`` record that uses only the bits in ``band`` if possible.
    """
    vantage = points[splitmix64(points + len(points)).argmin()]
    mask = band if np.ptp(points & band) else ALL_BITS
    inside_counts = np.cumsum(np.bincount(np.bitwise_count((points ^ vantage) & mask)))[
        :-1
    ]
    return np.array(
        (vantage, mask, np.abs(2 * inside_counts - len(points)).argmin()), SPLIT_DTYPE
    )


def distance_past_boundary(split: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return each point's signed distance to the split boundary, where <= 0 means inside.

    ``split`` is either a single split or one split per point.
    """
    distances = np.bitwise_count((points ^ split["vantage"]) & split["bits"])
    return distances.view(np.int8) - split["border"]


def search_margin(split: np.ndarray, radius: int) -> np.ndarray:
    """Return how far to search across a boundary: ``radius``, or 0 for exact band matching."""
    return np.where(split["bits"] == ALL_BITS, radius, 0).astype(np.int8)


def band_masks(num_bands: int) -> list[int]:
    """Distribute the 64 bits round-robin across ``num_bands`` bitmasks."""
    return [
        sum(1 << bit for bit in range(start, 64, num_bands))
        for start in range(num_bands)
    ]


@dataclass(frozen=True)
class ShardTree:
    """Vantage-point tree whose leaves are shards.

    Node ``n`` has children ``inner[n]`` and ``inner[n] + 1``, or is a leaf if ``inner[n]`` is 0.
    """

    splits: np.ndarray
    inner: np.ndarray

    @classmethod
    def grow(
        cls, sample: np.ndarray, leaf_size: float, band: int = ALL_BITS
    ) -> "ShardTree":
        """Build a tree with at most ``leaf_size`` points per leaf, preferring ``band`` splits."""
        splits, inner, queue = [], [], deque([sample])
        while queue:
            points = queue.popleft()
            if len(points) <= max(leaf_size, 1):
                splits.append(np.zeros((), SPLIT_DTYPE))
                inner.append(0)
                continue
            splits.append(find_balanced_split(points, band))
            inner.append(len(splits) + len(queue))
            outside = distance_past_boundary(splits[-1], points) > 0
            queue += points[~outside], points[outside]
        return cls(np.stack(splits), np.array(inner))

    def route(self, points: np.ndarray, radius: int) -> tuple[np.ndarray, ...]:
        """Return ``(shard, point, is_primary)`` arrays with one entry per shard assignment.

        A pair only needs to be compared once, so a point only branches off its primary path
        towards the outer child.
        """
        frontier, assignments = (
            np.zeros(len(points), np.int64),
            points,
            np.ones(len(points), bool),
        ), []
        while True:
            is_leaf = self.inner[frontier[0]] == 0
            assignments.append([column[is_leaf] for column in frontier])
            if is_leaf.all():
                return tuple(map(np.concatenate, zip(*assignments)))
            node, points, is_primary = (column[~is_leaf] for column in frontier)
            signed_dist = distance_past_boundary(self.splits[node], points)
            margin = search_margin(self.splits[node], radius)
            branch, row = np.nonzero(
                [signed_dist <= margin * ~is_primary, signed_dist > -margin]
            )
            is_primary = is_primary[row] & (branch == (signed_dist[row] > 0))
            frontier = self.inner[node[row]] + branch, points[row], is_primary

    def visits(self, points: np.ndarray, radius: int) -> np.ndarray:
        """Count the replicated queries (non-primary assignments) for each node."""
        counts = np.zeros(len(self.inner), np.int64)
        for start in range(0, len(points), _QUERIES_PER_BATCH):
            shard, _, is_primary = self.route(
                points[start : start + _QUERIES_PER_BATCH], radius
            )
            np.add.at(counts, shard[~is_primary], 1)
        return counts


def find_spanning_edges(
    fingerprints: DataFrame, count: int, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``radius``.

    ``fingerprints`` must have ``count`` distinct values in its ``fingerprint`` column. Each task
    reduces its matches to at most one edge per fingerprint, so dense clusters never emit all pairs.
    """
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    shard_size = min(shard_size, max(count // parallelism, _MIN_SHARD_SIZE))
    fraction = min(
        _SAMPLES_PER_SHARD / shard_size, _MAX_SAMPLE_SIZE / max(count, 1), 0.5
    )
    sample = _to_uint64(fingerprints.sample(fraction, seed=1).toArrow()["fingerprint"])
    masks = band_masks(
        1 if count <= _MAX_SINGLE_TREE_SHARDS * shard_size else radius + 1
    )
    trees = [ShardTree.grow(sample, shard_size * fraction, band) for band in masks]
    # Salt hot shards: spread their queries across tasks and replicate their indexed points to each.
    samples_per_task = fraction * shard_size * _QUERIES_PER_INDEXED_POINT
    task_counts = [
        (tree.visits(sample, radius) // samples_per_task).astype(np.int64)
        + (tree.inner == 0)
        for tree in trees
    ]
    tree_offsets = sizes_to_offsets([counts.sum() for counts in task_counts])
    task_offsets = [
        offset + sizes_to_offsets(counts)
        for offset, counts in zip(tree_offsets, task_counts)
    ]

    def assign_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_id, tree in enumerate(trees):
                shard, points, is_primary = tree.route(
                    _to_uint64(batch["fingerprint"]), radius
                )
                replicas = np.where(is_primary, task_counts[tree_id][shard], 1)
                shard, points, is_primary = (
                    column[segment_ids(replicas)]
                    for column in (shard, points, is_primary)
                )
                salt = (
                    concat_ranges(0, replicas) + splitmix64(points).astype(np.uint32)
                ) % task_counts[tree_id][shard]
                task = (task_offsets[tree_id][shard] + salt).astype(np.int32)
                columns = [
                    task,
                    np.full_like(task, tree_id),
                    points.view(np.int64),
                    is_primary,
                ]
                yield pa.record_batch(columns, names=_SHARD_ASSIGNMENT_SCHEMA.names)

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        points = _to_uint64(shard["point"])
        band = masks[shard["tree"][0].as_py()]
        pairs = find_pairs_within_radius(
            points[shard["resident"].to_numpy()], points, radius, band
        )
        a, b = _spanning_forest(np.sort(points), pairs)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    task_groups = group_by_task(
        fingerprints.mapInArrow(assign_tasks, _SHARD_ASSIGNMENT_SCHEMA),
        int(tree_offsets[-1]),
    )
    return task_groups.applyInArrow(find_shard_edges, struct(a=BIGINT, b=BIGINT))


def find_pairs_within_radius(
    points: np.ndarray, queries: np.ndarray, radius: int, band: int = ALL_BITS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all (point, query) pairs within Hamming distance ``radius``, in bounded-size batches.

    ``points`` must be distinct. If ``band`` is given, pairs that differ within it may be skipped,
    since the trees for the other bands cover them.
    """
    stack = [(points, queries)]
    while stack:
        points, queries = stack.pop()
        if len(points) > _LEAF_SIZE and len(queries):
            split = find_balanced_split(points, band)
            outside = distance_past_boundary(split, points) > 0
            signed_dist = distance_past_boundary(split, queries)
            stack.append(
                (points[~outside], queries[signed_dist <= search_margin(split, radius)])
            )
            stack.append(
                (points[outside], queries[signed_dist > -search_margin(split, radius)])
            )
            continue
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = queries[start : start + _QUERIES_PER_BATCH]
            matches = np.flatnonzero(
                np.bitwise_count(points[:, None] ^ batch) <= radius
            )
            yield points[matches // len(batch)], batch[matches % len(batch)]


def _spanning_forest(
    nodes: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Link each of the sorted ``nodes`` to its component's minimum node, omitting self-loops."""

    def compact_edges(
        batches: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        a, b = (
            np.searchsorted(nodes, np.concatenate(endpoints))
            for endpoints in zip(*batches)
        )
        roots = nodes[min_reachable_nodes(a, b, len(nodes))]
        return nodes[roots != nodes], roots[roots != nodes]

    buffer, size = [(nodes[:0], nodes[:0])], 0
    for batch in pairs:
        buffer.append(batch)
        size += len(batch[0])
        if size > _EDGES_PER_BATCH:
            buffer, size = [compact_edges(buffer)], 0
    return compact_edges(buffer)


def _to_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)
