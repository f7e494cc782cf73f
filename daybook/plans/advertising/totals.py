"""Clicks and cost aggregated by day, month, campaign and device.

The stats have no primary key, so every row is counted, including duplicates. Null grouping keys
form their own groups. Sums ignore nulls and return null if all values are null. Each report starts
with one of these aggregations, whose partial aggregation reduces a skewed campaign to one row per
day before the shuffle.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import year_and_month
from daybook.schemas import BIGINT, MONEY_TOTAL

MAIN_DEVICES = ("desktop", "mobile", "tablet")

TOTAL_COLUMN_NAMES = {"clicks": "total_clicks", "cost": "total_cost"}
TOTAL_TYPES = {"total_clicks": BIGINT, "total_cost": MONEY_TOTAL}


def sum_metrics(stats: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``total_clicks`` and ``total_cost``, grouped by ``keys``."""
    return stats.groupBy(*keys).agg(
        F.sum("clicks").alias("total_clicks"), F.sum("cost").alias("total_cost")
    )


def rollup_aggregates() -> list[Column]:
    """Return aggregates that roll totals up to a coarser grain, preserving names and types."""
    return [
        F.sum("total_clicks").alias("total_clicks"),
        F.sum("total_cost").cast(MONEY_TOTAL).alias("total_cost"),
    ]


def filter_attributed(stats: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``date`` and ``campaign_id``."""
    return stats.filter(F.isnotnull("date") & F.isnotnull("campaign_id"))


def daily_totals(stats: DataFrame) -> DataFrame:
    """Sum clicks and cost per date and campaign."""
    return sum_metrics(stats, "date", "campaign_id")


def monthly_totals(stats: DataFrame) -> DataFrame:
    """Sum clicks and cost per year, month and campaign."""
    return sum_metrics(stats, *year_and_month("date"), "campaign_id")


def with_cost_per_click(totals: DataFrame) -> DataFrame:
    """Add the average ``cost_per_click``, which is null unless total clicks are positive."""
    clicks = F.col("total_clicks")
    cost = F.col("total_cost").cast("double")
    return totals.withColumn("cost_per_click", F.when(clicks > 0, cost / clicks))


def device_clicks(stats: DataFrame) -> DataFrame:
    """Sum clicks per campaign and device, without normalizing device names."""
    return stats.groupBy("campaign_id", "device").agg(
        F.sum("clicks").alias("total_clicks")
    )


def device_shares(stats: DataFrame) -> DataFrame:
    """Compute each campaign's clicks and click share for each main device and for all others.

    Device names are trimmed and ASCII-lowercased. Shares are null unless the total is positive.
    """
    device = F.translate(F.trim("device"), ascii_uppercase, ascii_lowercase)
    categories = (*MAIN_DEVICES, "other")
    category = F.when(device.isin(*MAIN_DEVICES), device).otherwise("other")
    pivoted_df = (
        device_clicks(stats)
        .withColumn("kind", category)
        .groupBy("campaign_id")
        .agg(*(_sum_device_clicks(name).alias(f"{name}_clicks") for name in categories))
    )
    total = sum(F.col(f"{name}_clicks") for name in categories)
    return pivoted_df.withColumns(
        {
            f"{name}_share": F.when(total > 0, F.col(f"{name}_clicks") / total)
            for name in categories
        }
    )


def _sum_device_clicks(category: str) -> Column:
    return F.zeroifnull(F.sum(F.when(F.col("kind") == category, F.col("total_clicks"))))


def subtotals(stats: DataFrame) -> DataFrame:
    """Compute totals for all eight grouping sets of month, campaign and device.

    The ``by_`` flags distinguish a rolled-up dimension from a null value. The cube expands each
    input row eight times, so it runs on pre-aggregated totals rather than raw rows.
    """
    flags = {
        "by_month": "month_start",
        "by_campaign": "campaign_id",
        "by_device": "device",
    }
    month_start = F.trunc("date", "month").alias("month_start")
    flag_columns = [
        (F.grouping(dimension) == 0).alias(flag) for flag, dimension in flags.items()
    ]
    return (
        sum_metrics(stats, month_start, "campaign_id", "device")
        .cube(*flags.values())
        .agg(*flag_columns, *rollup_aggregates())
        .select(*flags, *flags.values(), "total_clicks", "total_cost")
    )
