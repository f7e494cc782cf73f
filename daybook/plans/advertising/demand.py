"""Daily click demand index, adjusted for the mix of active campaigns.

The model is ``clicks = campaign size * day index``, fitted by alternately estimating each factor.
Campaign data stays on the executors, one row per campaign. The driver sends them only the index,
which has one value per calendar date regardless of the number of campaigns.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.plans.advertising.totals import filter_attributed, daily_totals
from daybook.schemas import DOUBLE, INT, struct
from daybook.workspace import stage


def demand_index(stats: DataFrame, iterations: int = 20) -> DataFrame:
    """Return each date's index, scaled to a mean of 1, and its count of campaigns with clicks."""
    daily = stage(
        daily_totals(filter_attributed(stats))
        .filter(F.col("total_clicks") > 0)
        .select("campaign_id", F.unix_date("date").alias("day"), "total_clicks")
    )
    clicks = F.sum("total_clicks").alias("clicks")
    campaigns = stage(
        daily.groupBy("campaign_id").agg(clicks, F.collect_list("day").alias("days"))
    )
    date_totals = daily.groupBy("day").agg(clicks, F.count("*").alias("campaign_count"))

    days, day_clicks = _collect_daily_values(date_totals, "clicks")
    index = np.ones(len(days))
    # Each task emits one value per day, far too little data to need all shuffle partitions.
    num_partitions = math.isqrt(stats.sparkSession.sparkContext.defaultParallelism)
    campaigns.persist()
    for _ in range(iterations):
        sum_sizes = partial(_sum_campaign_sizes, days=days, index=index)
        sizes = (
            campaigns.mapInArrow(sum_sizes, struct(day=INT, size=DOUBLE))
            .repartition(num_partitions, "day")
            .groupBy("day")
            .agg(F.sum("size").alias("size"))
        )
        _, day_sizes = _collect_daily_values(sizes, "size")
        index = day_clicks / day_sizes
    campaigns.unpersist()

    fitted = pa.table({"day": days, "demand_index": index * len(index) / index.sum()})
    return date_totals.join(stats.sparkSession.createDataFrame(fitted), "day").select(
        F.date_from_unix_date("day").alias("date"), "campaign_count", "demand_index"
    )


def _collect_daily_values(
    df: DataFrame, value_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a DataFrame with one row per day into arrays of days and values, sorted by day."""
    table = df.select("day", value_col).toArrow().sort_by("day")
    return table["day"].to_numpy(), table[value_col].to_numpy()


def _sum_campaign_sizes(
    batches: Iterator[pa.RecordBatch], days: np.ndarray, index: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Estimate a partition's campaign sizes given ``index``, and sum them per active day."""
    partial_sums = np.zeros(len(days))
    for batch in batches:
        campaign_idx = batch["days"].value_parent_indices().to_numpy()
        day_idx = np.searchsorted(days, batch["days"].flatten().to_numpy())
        sizes = batch["clicks"].to_numpy() / np.bincount(campaign_idx, index[day_idx])
        partial_sums += np.bincount(day_idx, sizes[campaign_idx], minlength=len(days))
    yield pa.record_batch({"day": days, "size": partial_sums})
