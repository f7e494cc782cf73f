"""Trends in campaign totals over time.

Windows run over one row per campaign and day or month, so the date range bounds their size.
Periods use calendar time: a missing day is not treated as zero and does not extend the window.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import floor_div
from daybook.plans.advertising.totals import (
    filter_attributed,
    daily_totals,
    monthly_totals,
)
from daybook.schemas import MONEY_TOTAL, MONTH_KEY


def month_over_month(stats: DataFrame) -> DataFrame:
    """Compute monthly totals and the change from the previous month, null if it has no data."""
    month_number = F.col("year") * 12 + F.col("month")
    campaign_window = Window.partitionBy("campaign_id").orderBy(*MONTH_KEY)
    is_consecutive = F.lag(month_number).over(campaign_window) == month_number - 1
    click_change, cost_change = (
        F.when(is_consecutive, F.col(metric) - F.lag(metric).over(campaign_window))
        for metric in ("total_clicks", "total_cost")
    )
    return monthly_totals(filter_attributed(stats)).select(
        "campaign_id",
        *MONTH_KEY,
        "total_clicks",
        "total_cost",
        click_change.alias("click_change"),
        cost_change.cast(MONEY_TOTAL).alias("cost_change"),
    )


def rolling_totals(stats: DataFrame, days: int = 7) -> DataFrame:
    """Compute rolling ``days``-day totals and month-to-date cost per campaign and date."""
    rolling_window = (
        Window.partitionBy("campaign_id").orderBy("day").rangeBetween(1 - days, 0)
    )
    mtd_window = Window.partitionBy("campaign_id", F.trunc("date", "month")).orderBy(
        "day"
    )
    return (
        _daily_totals_with_epoch_day(stats)
        .withColumns(
            {
                f"clicks_{days}d": F.sum("total_clicks").over(rolling_window),
                f"cost_{days}d": F.sum("total_cost")
                .over(rolling_window)
                .cast(MONEY_TOTAL),
            }
        )
        .withColumn(
            "month_to_date_cost", F.sum("total_cost").over(mtd_window).cast(MONEY_TOTAL)
        )
        .select(
            "campaign_id",
            "date",
            f"clicks_{days}d",
            f"cost_{days}d",
            "month_to_date_cost",
        )
    )


def spend_outliers(
    stats: DataFrame,
    lookback_days: int = 28,
    min_history_days: int = 14,
    factor: int = 3,
) -> DataFrame:
    """Find days when a campaign's cost exceeds ``factor`` times its trailing median.

    The median is exact, covers days with a non-null cost in the preceding ``lookback_days``, and
    must be positive.
    """
    lookback_window = (
        Window.partitionBy("campaign_id")
        .orderBy("day")
        .rangeBetween(-lookback_days, -1)
    )
    cost = F.col("total_cost")
    history_days = F.size("history")
    history = F.sort_array("history")
    lower, upper = (
        F.get(history, floor_div(n, 2)) for n in (history_days - 1, history_days)
    )
    twice_median = lower + upper
    return (
        _daily_totals_with_epoch_day(stats.filter(F.isnotnull("cost")))
        .withColumn("history", F.collect_list(cost).over(lookback_window))
        # Prefilter on the minimum cost, so only the few remaining rows need a sort for the median.
        .filter(
            (history_days >= min_history_days)
            & (cost > F.array_min("history") * factor)
        )
        .filter((cost * 2 > twice_median * factor) & (twice_median > 0))
        .select(
            "campaign_id",
            "date",
            "total_cost",
            history_days.alias("history_days"),
            (twice_median / 2).cast("decimal(29,3)").alias("median_cost"),
        )
    )


def _daily_totals_with_epoch_day(stats: DataFrame) -> DataFrame:
    return daily_totals(filter_attributed(stats)).withColumn("day", F.unix_date("date"))
