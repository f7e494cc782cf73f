"""Deduplicate a DataFrame to one complete row per key.

Implemented with aggregations, so each task shuffles a single candidate per key, even for hot keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_cols`` ascending with nulls first."""
    return _deduplicate_by_key(df, key_cols, order_cols, F.min_by)


def keep_last(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_cols`` ascending with nulls first."""
    return _deduplicate_by_key(df, key_cols, order_cols, F.max_by)


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    deduped = df.groupBy(*key_cols).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_cols)).alias("_row")
    )
    return deduped.select(*key_cols, "_row.*").select(*df.columns)
