"""Count duplicate rows in a table where most rows are distinct.

Grouping by all columns makes each scan task hold its entire input in a hash table for a partial
aggregation that barely reduces it. Instead, rows are repartitioned first, with a partition count
that scales with the row count. Only heavily duplicated (hot) rows use map-side aggregation.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000

_SAMPLES_PER_TASK = 200


def count_row_occurrences(
    df: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each distinct row with its exact count in ``copies``. Nulls compare as equal.

    ``df`` is evaluated more than once, so it should be a plain scan. Hashing and sampling only
    affect where a row is aggregated, not the result.
    """
    columns = df.columns
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(df.count() / rows_per_task), parallelism)
    is_hot = _is_hot(df, rows_per_task)
    hot_groups = df.filter(is_hot).groupBy(*columns)
    cold_groups = (
        df.filter(~is_hot).repartition(num_partitions, *columns).groupBy(*columns)
    )
    count_expr = F.count("*").alias("copies")
    return cold_groups.agg(count_expr).union(hot_groups.agg(count_expr))


def _is_hot(df: DataFrame, rows_per_task: int) -> Column:
    """Build a predicate for rows whose estimated count exceeds half of ``rows_per_task``.

    At most about two distinct rows per task can qualify, which bounds the collected hashes.
    """
    row_hash = F.xxhash64(*df.columns)
    fraction = min(_SAMPLES_PER_TASK / rows_per_task, 1.0)
    sample_counts = (
        df.sample(fraction, seed=0).groupBy(row_hash.alias("digest")).count()
    )
    hot_hashes = sample_counts.filter(F.col("count") > fraction * rows_per_task / 2)
    return row_hash.isin([row.digest for row in hot_hashes.collect()])
