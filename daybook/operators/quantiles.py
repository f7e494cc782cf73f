"""Weighted quantiles for groups of any size. Spark's built-in sketch does not support weights."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.joins import null_safe_join, prefilter_by_join_key
from daybook.workspace import stage

# Approximate relative tolerance within which values may be treated as equal.
PRECISION = 5e-10
BUCKET_WIDTH = 1 / 64


def weighted_quantiles(
    df: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute per-group quantiles of ``value``, weighted by ``weight``, which must be positive.

    Returns the grouping columns, the total ``weight`` and one column per entry in ``quantiles``.
    Quantile ``q > 0`` is the smallest value whose cumulative weight reaches ``q`` times the total.

    Avoids sorting entire groups: a log-scale histogram locates the bucket containing each quantile,
    and a second pass shuffles and sorts only the values in that bucket. ``df`` is evaluated once.
    """
    cum_weight = F.col("_reached")
    total = F.col("_total")
    bucket_cols = [*group_cols, "_bucket"]
    df = stage(
        df.select(
            *group_cols, "value", "weight", _log_bucket(BUCKET_WIDTH).alias("_bucket")
        )
    )

    cum_window = Window.partitionBy(*group_cols).orderBy("_bucket")
    group_window = cum_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    contains_quantile = (
        (F.col("_below") < total * q) & (total * q <= cum_weight)
        for q in quantiles.values()
    )
    target_buckets = stage(
        df.groupBy(*bucket_cols)
        .agg(F.sum("weight").alias("weight"))
        .withColumns(
            {
                "_reached": F.sum("weight").over(cum_window),
                "_total": F.sum("weight").over(group_window),
            }
        )
        .withColumn("_below", cum_weight - F.col("weight"))
        .filter(reduce(or_, contains_quantile))
        .select(*bucket_cols, "_below", "_total")
    )
    bucket_cum_weight = F.sum("weight").over(
        Window.partitionBy(*bucket_cols).orderBy("value")
    )
    quantile_exprs = (
        F.min(F.when(total * q <= cum_weight, F.col("value"))).alias(name)
        for name, q in quantiles.items()
    )
    return (
        null_safe_join(
            prefilter_by_join_key(df, target_buckets, bucket_cols),
            target_buckets,
            bucket_cols,
        )
        .groupBy(*bucket_cols, "_below", "_total", _log_bucket(PRECISION))
        .agg(F.max("value").alias("value"), F.sum("weight").alias("weight"))
        .withColumn("_reached", F.col("_below") + bucket_cum_weight)
        .groupBy(*group_cols)
        .agg(F.max(total).alias("weight"), *quantile_exprs)
    )


def _log_bucket(width: float) -> Column:
    """Map ``value`` to an order-preserving, log-scale bucket index with relative ``width``."""
    # The log of any positive double exceeds -1000, so the offset keeps the magnitude positive and
    # preserves the value's sign.
    magnitude = F.zeroifnull(F.log(F.abs("value"))) + 1000
    return F.floor(F.signum("value") * magnitude / width)
