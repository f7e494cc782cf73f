"""Analyze logged weather service requests and plan retries and backfills."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import floor_div, subtract_months, utc_date
from daybook.functions.geo import has_coordinates
from daybook.operators.joins import null_safe_join
from daybook.sources.responses import VALID, filter_valid_responses, check_response
from daybook.sources.service import DEFAULT_MONTHS, request_parameters

CACHE_LIFETIME = dt.timedelta(hours=1)


def build_logged_request_parameters(
    requests: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build service parameters per logged request, skipping locations without valid coordinates."""
    request_date = F.col("asked_on")
    parameters = request_parameters(
        subtract_months(request_date, F.col("months")), request_date
    )
    return (
        _deduplicate_requests(requests)
        .join(locations.filter(has_coordinates()), "location_id")
        .select("request_id", "location_id", *parameters)
    )


def find_pending_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return requests to retry, with a ``reason``: no response, or only invalid responses."""
    response_status = responses.groupBy("request_id").agg(
        F.bool_or(check_response() == VALID).alias("sound")
    )
    reason = F.when(F.isnull("sound"), "unanswered").otherwise("unsound")
    return (
        _deduplicate_requests(requests)
        .join(response_status, "request_id", "left")
        .filter(~F.col("sound").eqNullSafe(True))
        .select(
            "request_id",
            "location_id",
            "requested_at",
            "months",
            reason.alias("reason"),
        )
    )


def flag_cache_hits(
    requests: DataFrame, responses: DataFrame, ttl: dt.timedelta = CACHE_LIFETIME
) -> DataFrame:
    """Flag as ``cached`` each request that could have been served from a cache.

    A request is a hit if one with the same parameters got a valid response within the preceding
    ``ttl``. Time is bucketed into slots of that length, so only the first response in the request's
    slot and the last one in the previous slot need checking, regardless of request volume.
    """
    ttl_micros = ttl // dt.timedelta(microseconds=1)
    requested_micros = F.unix_micros("requested_at")
    fetched_micros = F.unix_micros("fetched_at")
    join_keys = ["location_id", "asked_on", "months", "slot"]
    response_slot = floor_div(fetched_micros, ttl_micros)

    requests = _deduplicate_requests(requests)
    fetch_times_by_slot = (
        filter_valid_responses(responses)
        .groupBy("request_id")
        .agg(F.min("fetched_at").alias("fetched_at"))
        .join(requests, "request_id")
        .withColumn("slot", F.explode(F.array(response_slot, response_slot + 1)))
        .groupBy(*join_keys)
        .agg(
            F.min(F.when(response_slot == F.col("slot"), fetched_micros)).alias(
                "first_in_slot"
            ),
            F.max(F.when(response_slot < F.col("slot"), fetched_micros)).alias(
                "last_before_slot"
            ),
        )
    )
    is_cache_hit = (F.col("first_in_slot") < requested_micros) | (
        F.col("last_before_slot") >= requested_micros - ttl_micros
    )
    requests_with_slot = requests.withColumn(
        "slot", floor_div(requested_micros, ttl_micros)
    )
    return null_safe_join(
        requests_with_slot, fetch_times_by_slot, join_keys, "left"
    ).select(
        "request_id",
        "location_id",
        "requested_at",
        is_cache_hit.eqNullSafe(True).alias("cached"),
    )


def build_backfill_requests(
    gaps: DataFrame, locations: DataFrame, max_days_between: int = 30
) -> DataFrame:
    """Build the requests to backfill ``gaps``, each with its count of ``absent_days``.

    An extra call costs more than refetching a few days, so gaps separated by at most
    ``max_days_between`` stored days share a request. Locations without valid coordinates are
    skipped.
    """
    location_window = Window.partitionBy("location_id").orderBy("start_date")
    days_between_gaps = (
        F.datediff("start_date", F.lag("end_date").over(location_window)) - 1
    )
    parameters = request_parameters(F.col("first_day"), F.col("last_day"))
    return (
        gaps.withColumn("far_apart", days_between_gaps > max_days_between)
        .withColumn("call", F.count_if("far_apart").over(location_window))
        .groupBy("location_id", "call")
        .agg(
            F.min("start_date").alias("first_day"),
            F.max("end_date").alias("last_day"),
            F.sum("day_count").alias("absent_days"),
        )
        .join(locations.filter(has_coordinates()), "location_id")
        .select("location_id", *parameters, "absent_days")
    )


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, fill null ``months`` and add the UTC request date as ``asked_on``."""
    months = F.coalesce("months", F.lit(DEFAULT_MONTHS))
    deduplicated = requests.dropDuplicates(["request_id"])
    return deduplicated.withColumns(
        {"months": months, "asked_on": utc_date("requested_at")}
    )
