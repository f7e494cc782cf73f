"""Approximate aggregations over rows with clicks, each with a stated error bound."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import null_safe_join
from daybook.operators.quantiles import weighted_quantiles
from daybook.plans.advertising.totals import filter_attributed, monthly_totals
from daybook.schemas import MONTH_KEY

# HyperLogLog with 2^14 registers: a standard error of 0.8%, in 8 KiB per day.
HLL_LG_CONFIG_K = 14


def estimate_active_campaigns(stats: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct campaigns with clicks per date and over a trailing window of ``days``.

    Only sketches are shuffled; each window is the union of its daily sketches.
    """
    sketches = (
        _filter_rows_with_clicks(filter_attributed(stats))
        .groupBy(F.col("date").alias("clicked_on"))
        .agg(F.hll_sketch_agg("campaign_id", HLL_LG_CONFIG_K).alias("campaigns"))
    )
    window_end_date = F.explode(
        F.sequence("clicked_on", F.date_add("clicked_on", days - 1))
    )
    same_day_sketch = F.when(F.col("clicked_on") == F.col("date"), F.col("campaigns"))
    return (
        sketches.withColumn("date", window_end_date)
        .groupBy("date")
        .agg(
            _estimate_union_cardinality(same_day_sketch).alias("campaigns_1d"),
            _estimate_union_cardinality(F.col("campaigns")).alias(f"campaigns_{days}d"),
        )
        .filter(F.col("campaigns_1d") > 0)
    )


def _estimate_union_cardinality(sketches: Column) -> Column:
    # The estimate of a sketch that has never been merged depends on input order. Merging it
    # with itself makes the estimate depend only on the set of campaigns.
    union = F.hll_union_agg(sketches)
    return F.hll_sketch_estimate(F.hll_union(union, union))


def find_heavy_hitter_campaigns(
    stats: DataFrame, share: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return the campaigns that account for at least ``share`` of a month's clicks.

    Partial aggregation already reduces each task to one counter per campaign and month, so a
    frequent-items sketch would add nothing. The results are therefore exact.
    """
    # Totals are never null. Marking them non-nullable lets both plan branches reuse one scan.
    totals = monthly_totals(_filter_rows_with_clicks(filter_attributed(stats))).select(
        *MONTH_KEY,
        "campaign_id",
        F.zeroifnull("total_clicks").alias("estimated_clicks"),
    )
    month_clicks = F.sum("estimated_clicks").alias("month_clicks")
    clicks_by_month = totals.groupBy(*MONTH_KEY).agg(month_clicks)
    is_heavy_hitter = F.col("estimated_clicks") >= F.col("month_clicks") * share
    return null_safe_join(totals, F.broadcast(clicks_by_month), MONTH_KEY).filter(
        is_heavy_hitter
    )


def click_price_quantiles(stats: DataFrame) -> DataFrame:
    """Return each campaign's median and 90th percentile cost per click, to nine digits."""
    priced_df = _filter_rows_with_clicks(stats).filter(
        F.isnotnull("campaign_id") & F.isnotnull("cost")
    )
    prices = priced_df.select(
        "campaign_id",
        (F.col("cost").cast("double") / F.col("clicks")).alias("value"),
        F.col("clicks").alias("weight"),
    )
    quantiles = weighted_quantiles(
        prices, ["campaign_id"], {"median_price": 0.5, "p90_price": 0.9}
    )
    return quantiles.withColumnRenamed("weight", "priced_clicks")


def _filter_rows_with_clicks(stats: DataFrame) -> DataFrame:
    return stats.filter(F.col("clicks") > 0)
