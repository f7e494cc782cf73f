"""Corpus sampling that meets target token shares by source, language and topic simultaneously.

Tokens are summed per cell, a combination of one group from each margin. Iterative proportional
fitting, or raking (Deming and Stephan, 1940), scales the cells margin by margin until all targets
hold, capping each cell at its available tokens. The fitted fraction of a cell's tokens is the
sampling probability for each of its documents. The corpus is scanned twice, and shuffled only if
the cell table is too large to broadcast.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from daybook.llm.arrays import run_start_mask, segment_ids
from daybook.llm.documents import doc_key_columns, temp_column_name
from daybook.llm.text import Symbols, apply_to_texts, word_character
from daybook.operators.joins import null_safe_join
from daybook.schemas import BIGINT, INT, struct
from daybook.sources.files import HadoopFileSystem
from daybook.workspace import new_folder, stage

PROFILE = struct(n_tokens=BIGINT, topic=INT)

_TOLERANCE = 1e-6
_MAX_SWEEPS = 2_000
_MAX_FACTOR = 1e100
_DRAW_BITS = 53
_UNMET = "no sample meets all targets; a share is off by %.4f"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MarginalTarget:
    """The target token share for each value of ``column``.

    ``shares`` maps values to their shares. All other values, including null, form one extra group
    that gets the remaining share. Without ``shares``, every value, including null, is its own group
    and is allocated tokens in proportion to its token count raised to ``exponent``, capped at that
    count: 1 preserves the corpus distribution and 0 flattens it. The share of an empty group is
    redistributed to the others.
    """

    column: str
    shares: Mapping[object, float] | None = None
    exponent: float = 1.0

    def __post_init__(self):
        shares = list((self.shares or {}).values())
        if min(shares, default=0) < 0 or sum(shares) > 1 + _TOLERANCE:
            raise ValueError(
                f"shares of {self.column} must be non-negative and total 1 at most"
            )

    def group(self) -> Column:
        """Return the group key: the value or, with ``shares``, its 1-based index (0 if absent)."""
        value = F.col(self.column).cast("string")
        if self.shares is None:
            return value
        share_keys = F.lit([str(name) for name in self.shares]).cast("array<string>")
        return F.zeroifnull(F.array_position(share_keys, value))

    def numbers(self, groups: pa.ChunkedArray) -> np.ndarray:
        """Map ``group`` keys to indices into the arrays used by ``targets``."""
        if self.shares is None:
            return (
                groups.combine_chunks().dictionary_encode("encode").indices.to_numpy()
            )
        return groups.to_numpy()

    def targets(self, token_counts: np.ndarray, token_share: float) -> np.ndarray:
        """Return each group's target share, given its token count."""
        if self.shares is None:
            weights = _allocate_budget(
                token_share * token_counts.sum(),
                token_counts**self.exponent,
                token_counts,
            )
        else:
            weights = np.array(self._given_weights())
        weights = weights * (token_counts > 0)
        return weights / (weights.sum() or 1)

    def target_table(self, groups: DataFrame, budget: float) -> DataFrame:
        """Compute ``targets`` as ``(group, share)`` rows from ``(group, tokens)`` rows."""
        token_count = F.col("tokens")
        if self.shares is None:
            weight = _allocate_budget_distributed(
                groups.filter(token_count > 0),
                budget,
                token_count**self.exponent,
                token_count,
            )
        else:
            weight = F.lit(self._given_weights())[F.col("group").cast("int")]
        weight = F.when(token_count > 0, weight).otherwise(0.0)
        (total,) = groups.agg(F.sum(weight)).first()
        return groups.select("group", (weight / (total or 1)).alias("share"))

    def _given_weights(self) -> list[float]:
        remainder = 1 - sum(self.shares.values())
        return [
            float(share)
            for share in (
                remainder if remainder > _TOLERANCE else 0,
                *self.shares.values(),
            )
        ]


def text_profile(
    text: Column | str = "text", topics: int = 8, min_keyword_length: int = 6
) -> Column:
    """Return a struct of ``n_tokens`` and ``topic``, for a corpus that lacks these columns.

    Tokens are runs of letters and digits. The topic is a hash bucket of the text's keyword: its
    most frequent word of at least ``min_keyword_length`` characters. A text without one has a null
    topic.
    """

    def compute_profiles(texts: list[bytes]) -> pa.Array:
        words = Symbols.decode(texts).translate(word_character).words()
        token_counts = np.diff(words.offsets)
        word_keys = segment_ids(token_counts) << 32 | (words.hashes >> 32).view(
            np.int64
        )
        is_long = words.end - words.begin >= min_keyword_length
        unique_keys, counts = np.unique(word_keys[is_long], return_counts=True)
        ranked = unique_keys[np.lexsort([-counts, unique_keys >> 32])]
        keywords = ranked[run_start_mask(ranked >> 32)]
        topic = np.full(len(texts), -1, np.int32)
        topic[keywords >> 32] = (keywords & 0xFFFFFFFF) % topics
        return pa.StructArray.from_arrays(
            [token_counts, pa.array(topic, mask=topic < 0)], PROFILE.names
        )

    return apply_to_texts(compute_profiles, text, PROFILE)


def with_sampling_plan(
    docs: DataFrame,
    margins: Sequence[MarginalTarget],
    token_share: float,
    tokens_column: str = "n_tokens",
    seed: int = 0,
    plan_bytes: int = 16 << 20,
) -> DataFrame:
    """Add ``keep_probability`` and ``sampled``, using a deterministic draw per document and seed.

    The sample is expected to contain ``token_share`` of all tokens, or less if a group has too few
    to meet its target. If the targets conflict, the first margin takes priority and a warning is
    logged. Null or negative token counts are treated as 0, and cells without tokens are not
    sampled. Duplicate rows all count and share one draw. See the package docs for other edge cases.

    A cell table of up to ``plan_bytes`` is raked on the driver and broadcast. A larger one is raked
    on the executors, with the same result, at the cost of one pass per margin per iteration.
    """
    margins_by_column = {
        temp_column_name(docs, f"group_{n}"): margin for n, margin in enumerate(margins)
    }
    group_columns = [
        margin.group().alias(name) for name, margin in margins_by_column.items()
    ]
    token_sum = F.sum(F.greatest(F.col(tokens_column), F.lit(0))).cast("double")
    cells = stage(docs.groupBy(*group_columns).agg(token_sum.alias("tokens")))
    key_sizes = (
        F.zeroifnull(F.octet_length(F.col(name).cast("string"))) + 8
        for name in margins_by_column
    )
    (estimated_bytes,) = cells.agg(
        F.zeroifnull(F.sum(sum(key_sizes, F.lit(8))))
    ).first()
    if estimated_bytes <= plan_bytes:
        plan = F.broadcast(_plan_in_memory(cells, margins_by_column, token_share))
    else:
        plan = _plan_on_executors(cells, margins_by_column, token_share).hint("merge")

    draw_column = temp_column_name(docs, "draw")
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *doc_key_columns()), 64 - _DRAW_BITS
    )
    join_conditions = [
        margin.group().eqNullSafe(F.col(name))
        for name, margin in margins_by_column.items()
    ]
    return (
        docs.drop("keep_probability")
        .withColumn(draw_column, hash_bits)
        .join(plan, join_conditions, "left")
        .withColumn(
            "sampled",
            F.col(draw_column) < F.col("keep_probability") * (1 << _DRAW_BITS),
        )
        .drop(draw_column, *margins_by_column)
    )


def rake(
    token_counts: np.ndarray,
    groups: Sequence[np.ndarray],
    targets: Sequence[np.ndarray],
    token_share: float,
    max_iterations: int = _MAX_SWEEPS,
) -> np.ndarray:
    """Return the fraction of each cell's tokens to sample so that all margins meet ``targets``.

    ``groups`` gives, for each margin, the group of every cell. The result is the product of one
    factor per group, capped at 1.
    """
    has_target = [shares[group] > 0 for group, shares in zip(groups, targets)]
    factors = np.all([token_counts > 0, *has_target], axis=0).astype(np.float64)
    budget = token_share * token_counts.sum()
    for group, shares in zip(groups, targets):
        available = np.bincount(group, token_counts * factors, len(shares))
        budget = np.min(
            available[available > 0] / shares[available > 0], initial=budget
        )

    for _ in range(max_iterations):
        max_error = 0.0
        for group, shares in reversed(list(zip(groups, targets))):
            allocated = np.bincount(
                group, token_counts * np.minimum(factors, 1), len(shares)
            )
            max_error = max(max_error, np.abs(allocated - budget * shares).max())
            scale = np.divide(
                budget * shares,
                allocated,
                out=np.ones(len(shares)),
                where=allocated > 0,
            )
            factors = np.minimum(factors * scale[group], _MAX_FACTOR)
        if max_error <= _TOLERANCE * budget:
            break
    else:
        logger.warning(_UNMET, max_error / budget)
    return np.minimum(factors, 1)


def _allocate_budget(
    budget: float, weights: np.ndarray, capacity: np.ndarray
) -> np.ndarray:
    """Split ``budget`` by weight, capping groups at ``capacity`` and redistributing the excess."""
    allocations = np.zeros(len(capacity))
    non_empty = np.flatnonzero(capacity)
    allocation_order = non_empty[np.argsort(capacity[non_empty] / weights[non_empty])]
    remaining_weights = np.cumsum(weights[allocation_order][::-1])[::-1]
    for group, remaining_weight in zip(allocation_order, remaining_weights):
        allocations[group] = min(
            capacity[group], budget * weights[group] / remaining_weight
        )
        budget -= allocations[group]
    return allocations


def _allocate_budget_distributed(
    groups: DataFrame, budget: float, weight: Column, capacity: Column
) -> Column:
    """Distributed ``_allocate_budget``: raise tokens per unit weight until no new group is capped."""
    rate, previous_count = 0.0, -1
    while True:
        is_capped = capacity <= rate * weight
        capped_count, capped_tokens, remaining_weight = groups.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count <= previous_count or not remaining_weight:
            return F.least(capacity, rate * weight)
        rate = (budget - (capped_tokens or 0)) / remaining_weight
        previous_count = capped_count


def _plan_in_memory(
    cells: DataFrame, margins: Mapping[str, MarginalTarget], token_share: float
) -> DataFrame:
    """Return each cell's groups and ``keep_probability``. ``margins`` is keyed by group column."""
    table = cells.toArrow().sort_by([(name, "ascending") for name in margins])
    token_counts = table["tokens"].to_numpy()
    groups = [margin.numbers(table[name]) for name, margin in margins.items()]
    targets = [
        margin.targets(
            np.bincount(group, token_counts, len(margin.shares or ()) + 1), token_share
        )
        for margin, group in zip(margins.values(), groups)
    ]
    probabilities = pa.array(rake(token_counts, groups, targets, token_share))
    plan = table.drop_columns("tokens").append_column("keep_probability", probabilities)
    return cells.sparkSession.createDataFrame(plan)


def _plan_on_executors(
    cells: DataFrame, margins: Mapping[str, MarginalTarget], token_share: float
) -> DataFrame:
    """Build the same plan as ``_plan_in_memory`` without collecting cells or groups."""
    budget = token_share * cells.agg(F.sum("tokens")).first()[0]
    share_columns = {name: f"{name}_share" for name in margins}
    cells_with_targets = cells
    for name, margin in margins.items():
        groups = stage(cells.groupBy(name).agg(F.sum("tokens")).toDF("group", "tokens"))
        targets = margin.target_table(groups, budget).toDF(name, share_columns[name])
        cells_with_targets = null_safe_join(cells_with_targets, targets, [name])
    return _rake_distributed(cells_with_targets, share_columns, budget)


def _rake_distributed(
    cells: DataFrame, share_columns: Mapping[str, str], budget: float
) -> DataFrame:
    """Distributed ``rake``. ``share_columns`` maps each group column to its target share column."""
    spark = cells.sparkSession
    factor = F.col("factor")
    allocated = F.col("taken")
    probability = F.least(factor, F.lit(1.0))
    allocated_sum = F.sum(F.col("tokens") * probability).alias("taken")
    is_eligible = F.least("tokens", *share_columns.values()) > 0
    cells = stage(cells.withColumn("factor", is_eligible.cast("double")))
    for group, share in share_columns.items():
        available = cells.groupBy(group, share).agg(allocated_sum).filter(allocated > 0)
        (budget,) = available.agg(
            F.least(F.min(allocated / F.col(share)), F.lit(budget))
        ).first()

    previous_path = None
    for _ in range(_MAX_SWEEPS):
        max_error = 0.0
        for group, share in reversed(share_columns.items()):
            target = budget * F.col(share)
            observation = Observation()
            path = new_folder(spark, "rake")
            scale = F.when(allocated > 0, target / allocated).otherwise(1.0)
            scaled = (
                null_safe_join(cells, cells.groupBy(group).agg(allocated_sum), [group])
                .observe(observation, F.max(F.abs(allocated - target)).alias("miss"))
                .withColumn("factor", F.least(factor * scale, F.lit(_MAX_FACTOR)))
                .drop("taken")
            )
            scaled.write.parquet(path)
            cells = spark.read.schema(scaled.schema).parquet(path)
            max_error = max(max_error, observation.get["miss"])
            # Delete the previous checkpoint so that disk usage does not grow with each iteration.
            if previous_path:
                HadoopFileSystem(spark, previous_path).remove(previous_path)
            previous_path = path
        if max_error <= _TOLERANCE * budget:
            break
    else:
        logger.warning(_UNMET, max_error / budget)
    return cells.select(*share_columns, probability.alias("keep_probability"))
