"""Helpers for joining aggregates back to their source rows and prefiltering join inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_SLOTS = 1 << 22


def null_safe_join(
    df: DataFrame, agg_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping keys using null-safe equality, consistent with ``groupBy``.

    Spark does not reuse an aggregate's partitioning for a null-safe join on nullable keys. This
    lets adaptive query execution broadcast ``agg_df`` if it is small at runtime, or otherwise
    split skewed partitions of ``df``.
    """
    aliases = {name: f"_group_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return df.join(agg_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def prefilter_by_join_key(
    df: DataFrame, other_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep the rows whose join key may be in ``other_df``, without shuffling ``df``.

    False positives are possible, but false negatives are not. Only the occupied hash slots are
    broadcast, which is at most ``FILTER_SLOTS`` integers.
    """
    slot = F.pmod(F.xxhash64(*on), F.lit(FILTER_SLOTS))
    keys = other_df.select(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in on)
    )
    occupied_slots = keys.select(slot.alias("_slot")).distinct()
    return df.join(F.broadcast(occupied_slots), slot == F.col("_slot"), "left_semi")
