"""Weather queries that run on the datasets in ``data_dir``.

Queries that write output use a new folder under the session's shared folder and return the data
read back. To customize targets and parameters, call the underlying functions directly.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.dates import format_date_label
from daybook.functions.measures import is_not_null_or_nan
from daybook.plans.weather import (
    audits,
    climate,
    days,
    extremes,
    frames,
    ingest,
    job,
    regions,
    report,
    requests,
    revisions,
    series,
    sunny_model,
    temperature_models,
)
from daybook.plans.weather.history import WeatherHistory
from daybook.schemas import DAY_KEY, APPARENT_TEMP_MAX, TEMP_MAX, WIND_SPEED_MAX
from daybook.sources.database import session_database
from daybook.sources.datasets import read_dataset
from daybook.sources.fetch import FetchPolicy, fetch_weather
from daybook.sources.parquet_table import ParquetTable, publish
from daybook.sources.service import (
    DEFAULT_MONTHS,
    HttpService,
    RecordedService,
    WeatherService,
)
from daybook.workspace import new_folder, stage

# The period that the stored history should cover, and when the service's replies were recorded.
HISTORY_START = dt.date(2022, 9, 1)
HISTORY_END = dt.date(2024, 8, 31)
RECORDED_AT = dt.datetime(2024, 10, 12, tzinfo=dt.timezone.utc)

HELD_OUT_FROM = dt.date(2024, 6, 1)


def _read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "daily_weather")


def _read_distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return days.deduplicate_days(_read_weather(spark, data_dir))


def _read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "locations")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "weather_requests")


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "weather_responses")


def _load_recorded_service(
    spark: SparkSession, data_dir: str
) -> tuple[RecordedService, FetchPolicy]:
    """Return the recorded service and a policy that uses all cores, as replay has no rate limit."""
    policy = FetchPolicy(max_concurrent_calls=spark.sparkContext.defaultParallelism)
    return RecordedService(read_dataset(spark, data_dir, "service_replies")), policy


def weather_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch weather for every location, with retries, and write the results to a landing folder."""
    service, policy = _load_recorded_service(spark, data_dir)
    landing_dir = new_folder(spark, "replies")
    return fetch_weather(
        _read_locations(spark, data_dir),
        service,
        landing_dir,
        RECORDED_AT.date(),
        policy=policy,
    )


def weather_request_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service parameters for each logged request."""
    return requests.build_logged_request_parameters(
        _read_requests(spark, data_dir), _read_locations(spark, data_dir)
    )


def pending_weather_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that have no valid response yet."""
    return requests.find_pending_requests(
        _read_requests(spark, data_dir), _read_responses(spark, data_dir)
    )


def weather_request_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests that could have been served by a response cached in the preceding hour."""
    return requests.flag_cache_hits(
        _read_requests(spark, data_dir), _read_responses(spark, data_dir)
    )


def response_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw replies into typed responses and quarantine malformed records."""
    replies = read_dataset(spark, data_dir, "service_replies")
    return ingest.ingest_replies(replies, new_folder(spark, "ingest"))


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each response can be decoded and quarantine the invalid ones."""
    return ingest.validate_responses(
        _read_responses(spark, data_dir), new_folder(spark, "quarantine")
    )


def response_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported grid point and time zone for each location."""
    return audits.latest_metadata(_read_responses(spark, data_dir))


def decode_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each response into one row per time step."""
    return ingest.decode_series(
        _read_responses(spark, data_dir), new_folder(spark, "quarantine")
    )


def weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed responses into a copy of the stored history."""
    history = WeatherHistory(spark, new_folder(spark, "weather-history"))
    history.start_from(_read_weather(spark, data_dir))
    history.merge(_read_responses(spark, data_dir))
    return history.read()


def weather_frame_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load frames with string dates into a keyed table, keeping the first row per key."""
    folder = new_folder(spark, "frames")
    target = ParquetTable(
        spark, f"{folder}/daily_weather", frames.FRAME_DAYS_SCHEMA, DAY_KEY
    )
    pending_frames = read_dataset(spark, data_dir, "weather_frames")
    frames.load_frames(pending_frames, target, f"{folder}/quarantine")
    return target.read()


def frame_date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each frame row's date string into a timestamp, a Moscow date and a Russian label."""
    return frames.parse_frame_dates(read_dataset(spark, data_dir, "weather_frames"))


def weather_load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored history with each location's latest valid response."""
    return audits.reconcile(
        _read_responses(spark, data_dir), _read_weather(spark, data_dir)
    )


def weather_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each location's history for duplicate, missing, incomplete and invalid days."""
    return audits.quality_profile(_read_weather(spark, data_dir))


def weather_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of each reported day with their validity intervals."""
    return revisions.build_revision_history(_read_responses(spark, data_dir))


def trailing_months_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last two months of history, with sunny and warm days flagged."""
    return days.filter_trailing_months(
        _read_distinct_days(spark, data_dir), HISTORY_END, DEFAULT_MONTHS
    )


def sunny_warm_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days that were sunny, warm, and both for each location."""
    return days.count_days(_read_weather(spark, data_dir))


def weather_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day counts, means and extremes for each location and month."""
    return days.build_monthly_summary(_read_distinct_days(spark, data_dir))


def sunniest_location_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations with the most sunny days in each month, including ties."""
    return days.find_sunniest_locations(
        _read_weather(spark, data_dir), _read_locations(spark, data_dir)
    )


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of daily highs and wind speed across all locations."""
    return days.estimate_monthly_quantiles(_read_distinct_days(spark, data_dir))


def hottest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three hottest days per location, with Russian date labels."""
    hottest = extremes.get_top_days(_read_weather(spark, data_dir), TEMP_MAX)
    return hottest.withColumn("formatted_date", format_date_label("date"))


def windiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three windiest days per location."""
    return extremes.get_top_days(_read_weather(spark, data_dir), WIND_SPEED_MAX)


def top_day_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each location's hottest and windiest days and flag duplicate dates."""
    return extremes.top_day_candidates(_read_weather(spark, data_dir))


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select three extreme days per location from its hottest and windiest days."""
    return extremes.extreme_days(_read_weather(spark, data_dir))


def extreme_days_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select three extreme dates across all locations: hottest first, then windiest."""
    return extremes.get_overall_extreme_days(_read_weather(spark, data_dir))


def hot_and_windy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's Pareto-optimal days by temperature and wind speed."""
    return extremes.find_pareto_optimal_days(_read_distinct_days(spark, data_dir))


def weather_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each location's two-month report for every past month end."""
    return report.build_month_end_reports(
        _read_weather(spark, data_dir), DEFAULT_MONTHS
    )


def warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive warm days for each location."""
    return series.find_warm_spells(_read_weather(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each high's deviation from the location's monthly mean and flag record highs."""
    return series.compute_temperature_anomalies(_read_distinct_days(spark, data_dir))


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges missing from each location's history."""
    locations = _read_locations(spark, data_dir)
    return series.find_gaps(
        _read_weather(spark, data_dir), locations, HISTORY_START, HISTORY_END
    )


def weather_backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the requests to backfill missing dates, merging nearby gaps into one request."""
    return requests.build_backfill_requests(
        weather_gaps(spark, data_dir), _read_locations(spark, data_dir)
    )


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's daily highs with missing values interpolated."""
    return series.interpolate_gaps(_read_distinct_days(spark, data_dir))


def nearby_location_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into connected components, linking those at most 5 km apart."""
    return regions.group_nearby_locations(_read_locations(spark, data_dir))


def regional_warm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warm episodes spanning consecutive dates and neighbouring locations."""
    return regions.find_warm_episodes(
        _read_weather(spark, data_dir), _read_locations(spark, data_dir)
    )


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each location's climate profile and assign it to one of five clusters."""
    return climate.with_climate_cluster(
        climate.build_climate_profiles(_read_distinct_days(spark, data_dir))
    )


def seasonal_temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an annual seasonal curve to each location's daily highs."""
    return temperature_models.fit_seasonal_temperature(
        _read_distinct_days(spark, data_dir)
    )


def apparent_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model of maximum apparent temperature, then impute missing values."""
    weather = _read_weather(spark, data_dir)
    fitted_model = temperature_models.fit_apparent_temperature(
        days.deduplicate_days(weather)
    )
    model_table = publish(fitted_model, new_folder(spark, "apparent-temperature-model"))
    days_to_impute = days.deduplicate_days(
        weather.filter(~is_not_null_or_nan(APPARENT_TEMP_MAX))
    )
    return temperature_models.estimate_apparent_temperature(
        days_to_impute, model_table.read()
    )


def next_day_sunny_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model of next-day sunshine probability, then score the held-out summer."""
    history = _read_distinct_days(spark, data_dir)
    fitted_model = sunny_model.train_sunny_model(history, before=HELD_OUT_FROM)
    model_table = publish(fitted_model, new_folder(spark, "sunny-model"))
    return sunny_model.score_days(history, model_table.read(), since=HELD_OUT_FROM)
