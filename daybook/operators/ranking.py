"""Top-k and ranking operators within groups.

``top_k`` assigns unique row numbers. The other operators rank by a measure with SQL semantics for
``DESC NULLS FIRST``: equal values tie, and null ranks above any number. They rank distinct values
and join the ranks back to the rows, so a large group or tie does not skew a single task.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.joins import null_safe_join
from daybook.operators.ordering import SLICE, with_sums_before
from daybook.schemas import MONTH_KEY

VALUES_PER_BUCKET = 100_000


def top_k(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position`` column.

    Spark also applies the limit before the shuffle, so a task emits at most ``k`` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def max_nulls_first(measure: str) -> Column:
    """Return an aggregate for the maximum of ``measure``, or null if any value is null."""
    return F.when(F.bool_and(F.isnotnull(measure)), F.max(measure))


def top_ranked_per_month(df: DataFrame, measure: str) -> DataFrame:
    """Return the top-ranked rows for each ``year`` and ``month``, including ties.

    Broadcasts one value per calendar month to avoid shuffling the input rows.
    """
    monthly_max = df.groupBy(*MONTH_KEY).agg(max_nulls_first(measure).alias(measure))
    return null_safe_join(
        df, F.broadcast(monthly_max), [*MONTH_KEY, measure], "left_semi"
    )


def top_ranked(
    df: DataFrame, by: Sequence[str], measure: str, rank_col: str, k: int
) -> DataFrame:
    """Return rows with a rank of at most ``k``, added as ``rank_col``. Ties leave rank gaps."""
    value_counts = df.groupBy(*by, measure).agg(F.count("*").alias("_ties"))
    running_window = Window.partitionBy(*by).orderBy("position")
    rank = F.sum("_ties").over(running_window) - F.col("_ties") + 1
    ranks = (
        top_k(value_counts, by, [F.desc_nulls_first(measure)], k)
        .select(*by, measure, rank.alias(rank_col))
        .filter(F.col(rank_col) <= k)
    )
    return _join_ranks(df, ranks, [*by, measure], rank_col)


def with_rank(
    df: DataFrame,
    by: Sequence[str],
    measure: str,
    rank_col: str,
    dense: bool = False,
    values_per_slice: int = VALUES_PER_BUCKET,
) -> DataFrame:
    """Add each row's rank by an integer or decimal measure. Ties leave rank gaps unless ``dense``.

    Values are split into fixed-width range buckets of at most ``values_per_slice`` distinct
    values, which bounds how much of a group one task processes without scanning the data first.
    """
    scale = getattr(df.schema[measure].dataType, "scale", 0)
    bucket_width = Decimal(values_per_slice).scaleb(-scale)
    value_counts = (
        df.groupBy(*by, measure)
        .agg(F.count("*").alias("_ties"))
        .withColumn(SLICE, -F.floor(F.col(measure) / bucket_width))
    )
    rank_step = F.lit(1) if dense else F.col("_ties")
    offsets = with_sums_before(
        value_counts, by, [F.desc_nulls_first(measure)], _above=rank_step
    )
    ranks = offsets.select(*by, measure, (F.col("_above") + 1).alias(rank_col))
    return _join_ranks(df, ranks, [*by, measure], rank_col)


def _join_ranks(
    df: DataFrame, ranks: DataFrame, on: Sequence[str], rank_col: str
) -> DataFrame:
    return null_safe_join(
        df, ranks.withColumn(rank_col, F.col(rank_col).cast("int")), on
    )
