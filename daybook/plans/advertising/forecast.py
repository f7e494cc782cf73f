"""Daily click forecasts for active campaigns.

A forecast is the campaign's recent level times its weekday seasonality factor. Outliers are capped
first, since spikes are poor predictors of the following weeks. The constants were tuned by
backtesting on periods before the holdout period used in the tests.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.plans.advertising.totals import filter_attributed, daily_totals

# A campaign is active if it has a click total on at least MIN_RECENT_DAYS of the last RECENT_DAYS.
RECENT_DAYS = 28
MIN_RECENT_DAYS = 14

LEVEL_HALF_LIFE_DAYS = 14
OUTLIER_CAP_IN_MEDIANS = 2
# Each weekday factor is shrunk towards 1 by a prior equivalent to this many average days.
WEEKDAY_PRIOR_DAYS = 2


def fit_click_model(stats: DataFrame, as_of: dt.date) -> DataFrame:
    """Return one row per active campaign with its fitted ``level`` and weekday ``factors`` map.

    Trains on all rows dated on or before ``as_of``; later rows are not read.
    """
    campaign_window = Window.partitionBy("campaign_id")
    clicks = F.greatest("total_clicks", F.lit(0))
    capped_clicks = F.col("capped")
    age_days = F.datediff(F.lit(as_of), "date")
    is_recent = age_days < RECENT_DAYS
    weight = F.pow(0.5, age_days / LEVEL_HALF_LIFE_DAYS)

    # Include the recent median so that a sustained increase is not capped as an outlier.
    medians = (
        F.median(col).over(campaign_window)
        for col in (clicks, F.when(is_recent, clicks))
    )
    cap = OUTLIER_CAP_IN_MEDIANS * F.greatest(*medians, F.lit(1))
    weekday_totals = (
        _daily_clicks(stats.filter(F.col("date") <= as_of))
        .withColumn("capped", F.least(clicks, cap))
        .groupBy("campaign_id", F.weekday("date").alias("weekday"))
        .agg(
            F.count("*").alias("days"),
            F.count_if(is_recent).alias("recent_days"),
            F.sum(capped_clicks).alias("clicks"),
            F.sum(weight).alias("weight"),
            F.sum(weight * capped_clicks).alias("weighted_clicks"),
        )
    )
    avg_daily_clicks = F.sum("clicks").over(campaign_window) / F.sum("days").over(
        campaign_window
    )
    normalised_clicks = F.coalesce(F.try_divide("clicks", avg_daily_clicks), "days")
    factor = (normalised_clicks + WEEKDAY_PRIOR_DAYS) / (
        F.col("days") + WEEKDAY_PRIOR_DAYS
    )
    return (
        weekday_totals.withColumn("factor", factor)
        .groupBy("campaign_id")
        .agg(
            F.sum("recent_days").alias("recent_days"),
            (F.sum("weighted_clicks") / F.sum(F.col("weight") * F.col("factor"))).alias(
                "level"
            ),
            F.map_from_entries(F.collect_list(F.struct("weekday", "factor"))).alias(
                "factors"
            ),
        )
        .filter(F.col("recent_days") >= MIN_RECENT_DAYS)
        .drop("recent_days")
    )


def forecast_clicks(
    stats: DataFrame, as_of: dt.date, horizon_days: int = 14
) -> DataFrame:
    """Forecast daily clicks after ``as_of``, alongside actual clicks where available."""
    start_date = as_of + dt.timedelta(1)
    end_date = as_of + dt.timedelta(horizon_days)
    factor = F.coalesce(F.try_element_at("factors", F.weekday("date")), F.lit(1.0))
    actuals = _daily_clicks(stats.filter(F.col("date").between(start_date, end_date)))
    return (
        fit_click_model(stats, as_of)
        .withColumn("date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date))))
        .select(
            "campaign_id", "date", (F.col("level") * factor).alias("forecast_clicks")
        )
        .join(actuals, ["date", "campaign_id"], "left")
        .withColumnRenamed("total_clicks", "actual_clicks")
        .select("campaign_id", "date", "actual_clicks", "forecast_clicks")
    )


def _daily_clicks(stats: DataFrame) -> DataFrame:
    return daily_totals(filter_attributed(stats).filter(F.isnotnull("clicks"))).drop(
        "total_cost"
    )
