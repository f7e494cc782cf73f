"""Queries that run each streaming job to completion on a replay of the datasets in ``data_dir``.

Each job writes to a new folder under the session's shared folder. To process files as they arrive,
start a job on ``watch_folder`` with a folder of your own.
"""

from pyspark.sql import DataFrame, SparkSession

from daybook.streaming.advertising import (
    DailyTotalsJob,
    MonthlyLeadersJob,
    SlidingClicksJob,
)
from daybook.streaming.files import replay_dataset
from daybook.streaming.weather import (
    RequestOutcomesJob,
    WeatherReportJob,
    WeatherUpsertJob,
    union_request_events,
)
from daybook.workspace import new_folder


def stream_campaign_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily totals per campaign."""
    job = DailyTotalsJob(spark, new_folder(spark, "stream-daily-totals"))
    return job.catch_up(replay_dataset(spark, data_dir, "ad_stats"))


def stream_monthly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each month's top campaigns by clicks and by cost."""
    job = MonthlyLeadersJob(spark, new_folder(spark, "stream-leaders"))
    return job.catch_up(replay_dataset(spark, data_dir, "ad_stats"))


def stream_device_sliding_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute clicks per device over a seven-day sliding window."""
    job = SlidingClicksJob(spark, new_folder(spark, "stream-sliding-clicks"))
    return job.catch_up(replay_dataset(spark, data_dir, "ad_stats"))


def stream_weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily weather table by upserting responses that may arrive out of order."""
    job = WeatherUpsertJob(spark, new_folder(spark, "stream-weather-history"))
    return job.catch_up(replay_dataset(spark, data_dir, "weather_responses"))


def stream_weather_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each location's weather report from daily rows that may be late or duplicated."""
    job = WeatherReportJob(spark, new_folder(spark, "stream-weather-report"))
    return job.catch_up(replay_dataset(spark, data_dir, "daily_weather"))


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the request and response streams to flag requests answered within an hour."""
    job = RequestOutcomesJob(spark, new_folder(spark, "stream-request-outcomes"))
    requests_df = replay_dataset(spark, data_dir, "weather_requests")
    responses_df = replay_dataset(spark, data_dir, "weather_responses")
    return job.catch_up(union_request_events(requests_df, responses_df))
