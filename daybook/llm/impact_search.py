"""Exact top-k inner-product search using score-at-a-time traversal of an impact-ordered index.

Each dimension and sign has a posting list, split into segments by quantised impact (Anh and
Moffat, "Pruned query evaluation using pre-computed impacts", SIGIR 2006). A query reads the
segments of all lists in descending order of impact times query weight. A vector's accumulator plus
the maximum contribution of the unread segments is an upper bound on its score, and the exact scores
of the current top k set a pruning threshold. Traversal stops once all but a few vectors have an
upper bound below the threshold. The remaining candidates are rescored exactly.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
searches one shard for one block. Nothing is broadcast or collected.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from daybook.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges, find_runs
from daybook.llm.documents import group_by_task
from daybook.schemas import BIGINT, struct
from daybook.workspace import stage_with_metrics

SHARD_COMPONENTS = 1 << 21
QUERIES_PER_BLOCK = 4096

_IMPACT_LEVELS = 64
_SCORING_ROUNDS = 8
_RESCORED_PER_RESULT = 32
_MIN_SHARD_SIZE = 1024
_MAX_SCORE = (1 << 63) - 1


def quantise(vector: Column | str, scale: int = 1024) -> Column:
    """Quantise each component to ``floor(scale * x)``, or null if non-finite or out of range."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector, quantise_component)


class ImpactIndex:
    """Impact-ordered index of one shard, built from ascending ``ids`` and integer ``vectors``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        row, dimension = np.nonzero(vectors)
        value = vectors[row, dimension]
        self.extent = np.abs(vectors).max(axis=0, initial=0)
        step = self.extent // _IMPACT_LEVELS + 1
        key = (2 * dimension + (value < 0)) * _IMPACT_LEVELS - np.abs(value) // step[
            dimension
        ]
        order = np.argsort(key, kind="stable")
        self.postings, value = row[order], value[order]
        self.starts, self.sizes = find_runs(key[order])
        self.dimension = dimension[order[self.starts]]
        self.least = np.minimum.reduceat(value, self.starts)
        self.greatest = np.maximum.reduceat(value, self.starts)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors, breaking ties by smallest id."""
        if np.abs(query) @ self.extent.astype(np.float64) > _MAX_SCORE / 4:
            # The bounds could overflow int64, so use Python's arbitrary-precision integers.
            query = query.astype(object)
        candidates, _ = self.possible_members(query, k)
        scores = self._scores(candidates, query)
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return self.ids[candidates[top_indices]], scores[top_indices]

    def possible_members(self, query: np.ndarray, k: int) -> tuple[np.ndarray, int]:
        """Return the top-``k`` candidate rows after pruning, and the number of postings read."""
        k = min(k, len(self.ids))
        weight = query[self.dimension]
        impact = np.maximum(weight * self.least, weight * self.greatest)
        order = np.argsort(-np.abs(impact))[: np.count_nonzero(impact)]
        posting_offsets = sizes_to_offsets(self.sizes[order])
        stops = np.linspace(0, posting_offsets[-1], _SCORING_ROUNDS + 1)[1:]

        accumulators = np.zeros(len(self.ids), query.dtype)
        cursor = 0
        for stop in np.searchsorted(posting_offsets, stops):
            segments = order[cursor:stop]
            unread = order[stop:]
            cursor = stop
            rows = self.postings[
                concat_ranges(self.starts[segments], self.sizes[segments])
            ]
            np.add.at(
                accumulators, rows, np.repeat(impact[segments], self.sizes[segments])
            )

            max_remaining = np.zeros_like(query)
            np.maximum.at(max_remaining, self.dimension[unread], impact[unread])
            top_rows = np.argpartition(accumulators, -k)[-k:]
            threshold = self._scores(top_rows, query).min()
            candidates = np.flatnonzero(
                (accumulators + max_remaining.sum()).clip(-_MAX_SCORE) >= threshold
            )
            if len(candidates) <= _RESCORED_PER_RESULT * k:
                break
        return candidates, posting_offsets[cursor]

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return (
            (self.vectors[rows] @ query).clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    skip_own_id: bool = False,
    shard_components: int = SHARD_COMPONENTS,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the ``k`` vectors with the highest inner product for each query.

    ``vectors`` has ``vec_id`` and ``queries`` has ``query_id``, each with an integer ``vector``
    column. The result has ``query_id``, ``rank``, ``vec_id`` and ``score``. Ties are broken by
    smallest ``vec_id``, and a query with fewer than ``k`` candidates returns all of them.

    Shorter vectors are zero-padded, and scores are clamped to 64 bits. Rows with a null id, vector
    or component are dropped. Duplicate ids keep the lexicographically greatest vector. Other
    columns are ignored, and empty input produces no rows.
    """
    vectors, vector_metrics = _stage_valid_vectors(vectors, "vec_id")
    queries, query_metrics = _stage_valid_vectors(queries, "query_id")
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(query_metrics["count"] / queries_per_block), 1)
    min_parallel_shards = min(
        num_cores // num_blocks, vector_metrics["count"] // _MIN_SHARD_SIZE
    )
    num_shards = max(
        math.ceil(vector_metrics["components"] / shard_components),
        min_parallel_shards,
        1,
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard.sort_by("id"), block, k + skip_own_id)

    def assign_tasks(df: DataFrame, bucket_col: str, replica_col: str) -> GroupedData:
        counts = {"shard": num_shards, "block": num_blocks}
        bucketed_df = df.withColumn(
            bucket_col, F.pmod(F.hash("id"), F.lit(counts[bucket_col]))
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(counts[replica_col] - 1)))
        )
        task = (F.col("shard") * num_blocks + F.col("block")).alias("task")
        return group_by_task(
            replicated_df.select(task, "id", "vector"), num_shards * num_blocks
        )

    cogrouped = assign_tasks(vectors, "shard", "block").cogroup(
        assign_tasks(queries, "block", "shard")
    )
    matches_df = cogrouped.applyInArrow(
        search, struct(query_id=BIGINT, vec_id=BIGINT, score=BIGINT)
    )
    if skip_own_id:
        matches_df = matches_df.filter(F.col("query_id") != F.col("vec_id"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _stage_valid_vectors(
    df: DataFrame, id_col: str
) -> tuple[DataFrame, dict[str, int]]:
    valid_df = (
        df.select(
            F.col(id_col).cast("long").alias("id"), F.col("vector").cast("array<long>")
        )
        .filter(F.isnotnull("id") & ~F.exists("vector", F.isnull))
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    num_components = F.count("*") * F.greatest(F.max(F.size("vector")), F.lit(1))
    return stage_with_metrics(valid_df, count=F.count("*"), components=num_components)


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    hits = np.zeros((2, len(block), min(k, len(shard))), np.int64)
    if hits.size:
        vectors = _to_padded_matrix(shard["vector"])
        index = ImpactIndex(shard["id"].to_numpy(), vectors)
        for i, query in enumerate(
            _to_padded_matrix(block["vector"], width=vectors.shape[1])
        ):
            hits[:, i] = index.search(query, k)
    query_ids = np.repeat(block["id"].to_numpy(), hits.shape[2])
    return pa.table(
        {"query_id": query_ids, "vec_id": hits[0].ravel(), "score": hits[1].ravel()}
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded to the longest, or padded or truncated to ``width``."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), max(sizes.max(), width or 0)), np.int64)
    matrix[segment_ids(sizes), concat_ranges(0, sizes)] = lists.flatten().to_numpy()
    return matrix[:, :width]
