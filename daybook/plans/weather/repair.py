"""Backfill gaps in the stored history without modifying existing rows."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.errors import require_equal_counts
from daybook.functions.geo import has_coordinates
from daybook.plans.weather.days import deduplicate_days
from daybook.plans.weather.requests import build_backfill_requests
from daybook.plans.weather.series import find_gaps
from daybook.schemas import BOOLEAN, DAILY_WEATHER_SCHEMA, DAY_KEY, extend_schema
from daybook.sources.fetch import DEFAULT_POLICY, FetchPolicy, fetch_and_land
from daybook.sources.parquet_table import ParquetTable, publish
from daybook.sources.replies import judge_dated_replies, explode_reply_days
from daybook.sources.responses import VALID
from daybook.sources.service import WeatherService
from daybook.workspace import stage, stage_and_count

REPAIRED_DAYS_SCHEMA = extend_schema(DAILY_WEATHER_SCHEMA, inserted=BOOLEAN)

_REQUEST_KEY = ("location_id", "start_date", "end_date")


def get_or_create_history_table(
    spark: SparkSession, path: str, weather: DataFrame
) -> ParquetTable:
    """Return the table at ``path``, seeding it from ``weather`` if it is empty."""
    table = ParquetTable(spark, path, REPAIRED_DAYS_SCHEMA, DAY_KEY)
    if table.is_empty():
        table.replace(deduplicate_days(weather).withColumn("inserted", F.lit(False)))
    return table


def repair_history(
    locations: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
    service: WeatherService,
    target: ParquetTable,
    output_dir: str,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> int:
    """Fetch and append the days missing from ``target`` from ``start_date`` through ``end_date``.

    Returns the number of rows inserted. Under ``output_dir``, raw replies land in ``replies``,
    failed and unreadable ones go to ``rejected`` with their ``verdict``, and remaining gaps go to
    ``absent``. Locations without valid coordinates are skipped. A rerun resumes from the stored
    rows and landed replies, so no data is lost or duplicated.
    """
    target.ensure()
    valid_locations = locations.filter(has_coordinates())
    existing_days = target.read()
    requests = stage(
        build_backfill_requests(
            find_gaps(existing_days, valid_locations, start_date, end_date),
            valid_locations,
        )
    )
    raw_replies = fetch_and_land(
        requests,
        _REQUEST_KEY,
        service,
        f"{output_dir}/replies",
        policy,
        judge_dated_replies,
    )
    replies = stage(judge_dated_replies(raw_replies))
    is_valid = F.col("verdict") == VALID
    publish(
        replies.filter(~is_valid).select(*raw_replies.columns, "verdict"),
        f"{output_dir}/rejected",
    )

    new_days, insert_count = stage_and_count(
        explode_reply_days(replies.filter(is_valid), *_REQUEST_KEY)
        .filter(F.col("date").between(F.to_date("start_date"), F.to_date("end_date")))
        .join(existing_days, list(DAY_KEY), "left_anti")
    )
    if insert_count:
        target.append(new_days.withColumn("inserted", F.lit(True)))
    require_equal_counts(
        target.name, existing_days.count() + insert_count, target.read().count()
    )
    publish(
        find_gaps(target.read(), valid_locations, start_date, end_date),
        f"{output_dir}/absent",
    )
    return insert_count
