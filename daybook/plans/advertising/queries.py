"""Advertising queries over the datasets in ``data_dir``.

Queries that write use a new directory under the session's shared directory and read the result
back. To customise output locations or parameters, call the underlying functions directly.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from daybook.plans.advertising import (
    archive,
    corrections,
    demand,
    estimates,
    forecast,
    quality,
    stored_totals,
    totals,
    trends,
    weather_effects,
)
from daybook.sources.catalog_table import create_unique_namespace
from daybook.sources.datasets import read_dataset
from daybook.workspace import new_folder

FORECAST_AS_OF = dt.date(2024, 8, 17)
SECOND_REFRESH_FROM = dt.datetime(2024, 8, 15, tzinfo=dt.timezone.utc)
LOAD_BORDERS = (dt.datetime(2023, 9, 1, tzinfo=dt.timezone.utc), SECOND_REFRESH_FROM)


def _read_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "ad_stats")


def _compute_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.monthly_totals(_read_stats(spark, data_dir))


def _read_stats_campaigns_weather(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    names = ("ad_stats", "campaigns", "daily_weather")
    return [read_dataset(spark, data_dir, name) for name in names]


def campaign_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's monthly clicks, cost and cost per click."""
    return totals.with_cost_per_click(_compute_monthly_totals(spark, data_dir))


def campaign_device_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's click share for desktop, mobile, tablet and other devices."""
    return totals.device_shares(_read_stats(spark, data_dir))


def ad_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard cube of clicks and cost over month, campaign and device."""
    return totals.subtotals(_read_stats(spark, data_dir))


def campaign_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's monthly totals with the previous month's."""
    return trends.month_over_month(_read_stats(spark, data_dir))


def campaign_rolling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling seven-day and month-to-date totals for each campaign and date."""
    return trends.rolling_totals(_read_stats(spark, data_dir))


def campaign_spend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a campaign's cost exceeded three times its median of the prior four weeks."""
    return trends.spend_outliers(_read_stats(spark, data_dir))


def ad_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, negative, late and duplicate rows per load date."""
    return quality.quality_profile(_read_stats(spark, data_dir))


def ad_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's data completeness by reporting lag in days."""
    return quality.reporting_lag(_read_stats(spark, data_dir))


def approx_active_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct campaigns with clicks, per day and over a trailing 30-day window."""
    return estimates.estimate_active_campaigns(_read_stats(spark, data_dir))


def approx_heavy_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns with at least 1% of a month's clicks."""
    return estimates.find_heavy_hitter_campaigns(_read_stats(spark, data_dir))


def approx_click_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's median and 90th percentile cost per click."""
    return estimates.click_price_quantiles(_read_stats(spark, data_dir))


def daily_demand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily demand index, adjusted for the mix of active campaigns."""
    return demand.demand_index(_read_stats(spark, data_dir))


def campaign_click_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two weeks of forecast and actual clicks for each active campaign."""
    return forecast.forecast_clicks(_read_stats(spark, data_dir), FORECAST_AS_OF)


def campaign_clicks_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's totals, grouped by whether the day was sunny and warm."""
    return weather_effects.clicks_by_weather(
        *_read_stats_campaigns_weather(spark, data_dir)
    )


def campaign_weather_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of sunshine and temperature on each campaign's clicks."""
    return weather_effects.weather_response(
        *_read_stats_campaigns_weather(spark, data_dir)
    )


def ad_table_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the statistics in three loads, run table maintenance, and return control totals."""
    stats = _read_stats(spark, data_dir)
    stats_archive = archive.StatisticsArchive(spark, new_folder(spark, "ad-archive"))
    for load_id in range(1, len(LOAD_BORDERS) + 2):
        stats_archive.load(
            stats.filter(archive.load_number(LOAD_BORDERS) == load_id), load_id
        )
    stats_archive.maintain(expire=True)
    return stats_archive.control_totals(LOAD_BORDERS)


def ad_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the corrections would change each campaign's monthly clicks and cost."""
    corrections_df = read_dataset(spark, data_dir, "ad_corrections")
    return corrections.correction_impact(_read_stats(spark, data_dir), corrections_df)


def ad_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store totals by date, campaign and device, and apply the corrections to them."""
    table = corrections.metrics_table(spark, new_folder(spark, "figures"))
    corrections.initialise_metrics(table, _read_stats(spark, data_dir))
    corrections.apply_corrections(
        table, read_dataset(spark, data_dir, "ad_corrections")
    )
    return corrections.read_current_metrics(table)


def ad_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly totals in two incremental refreshes, and flag rows changed by the second."""
    table = stored_totals.monthly_totals_table(
        spark, new_folder(spark, "monthly-totals")
    )
    stats = _read_stats(spark, data_dir)
    stored_totals.refresh_totals(table, stats, before=SECOND_REFRESH_FROM)
    stored_totals.refresh_totals(table, stats)
    is_refreshed = F.col("last_loaded_at") >= SECOND_REFRESH_FROM
    return table.read().withColumn("refreshed", is_refreshed).drop("last_loaded_at")
