"""The end-to-end weather job: fetch, validate, decode, load, verify and report."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.concurrency import run_concurrently
from daybook.errors import LoadError
from daybook.functions.measures import DEFAULT_RULES, DayRules
from daybook.plans.weather.report import build_weather_report
from daybook.sources.fetch import DEFAULT_POLICY, FetchPolicy, fetch_weather
from daybook.sources.parquet_table import publish
from daybook.sources.replies import judge_replies
from daybook.sources.responses import VALID, time_axis_length, decode_days
from daybook.sources.service import DEFAULT_MONTHS, HttpService, WeatherService
from daybook.sources.table import Table
from daybook.workspace import stage_with_metrics

SCHEDULED_MIN_VALID_RATIO = 0.5


@dataclass(frozen=True)
class WeatherRunResult:
    """Result of a run: the ``days`` read back from the target and per-location ``outcomes``."""

    days: DataFrame
    outcomes: DataFrame

    def report(self, rules: DayRules = DEFAULT_RULES) -> DataFrame:
        """Report sunny, warm and extreme days for each location with a valid response."""
        return (
            self.outcomes.filter(F.col("verdict") == VALID)
            .select("location_id")
            .join(build_weather_report(self.days, rules=rules), "location_id", "left")
            .fillna({"sunny_days": 0, "warm_days": 0, "extreme_days": ""})
        )

    def status(self) -> DataFrame:
        """Return each location's outcome, stored day count and date range, for monitoring."""
        coverage_df = self.days.groupBy("location_id").agg(
            F.count("*").alias("day_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        return self.outcomes.join(coverage_df, "location_id", "left").fillna(
            {"day_count": 0}
        )


def run_weather_job(
    locations: DataFrame,
    service: WeatherService,
    target: Table,
    folder: str,
    as_of: dt.date,
    months: int = DEFAULT_MONTHS,
    policy: FetchPolicy = DEFAULT_POLICY,
    min_sound_share: float = 0.0,
    retry_failed: bool = False,
) -> WeatherRunResult:
    """Overwrite ``target`` with every location's weather for the ``months`` up to ``as_of``.

    Replies land under ``folder``, so an interrupted run resumes without repeating requests. With
    ``retry_failed``, locations that have no valid response yet are fetched again. Any still without
    one are written with their ``verdict`` to the ``rejected`` table under ``folder``. If the share
    of valid locations is below ``min_sound_share``, the job fails and ``target`` is left unchanged.
    """
    landing_path = f"{folder}/replies"
    replies = fetch_weather(
        locations, service, landing_path, as_of, months, policy, retry_failed
    )
    is_valid = F.col("verdict") == VALID
    responses, metrics = stage_with_metrics(
        judge_replies(replies).withColumn("body", F.when(~is_valid, F.col("body"))),
        locations=F.count("*"),
        sound=F.count_if(is_valid),
        days=F.zeroifnull(F.sum(F.when(is_valid, time_axis_length()))),
    )
    outcome_columns = ["location_id", "attempts", "last_status", "verdict"]
    rejected_df = responses.filter(~is_valid).select(*outcome_columns, "body")

    def load_target() -> None:
        if metrics["sound"] < min_sound_share * metrics["locations"]:
            raise LoadError(
                f"only {metrics['sound']} of {metrics['locations']} locations have a sound response;"
                f" the others are in {folder}/rejected"
            )
        target.replace(
            decode_days(responses.filter(is_valid)), expected_rows=metrics["days"]
        )

    run_concurrently(
        locations.sparkSession,
        load_target,
        lambda: publish(rejected_df, f"{folder}/rejected"),
    )
    return WeatherRunResult(target.read(), responses.select(*outcome_columns))


def refresh_weather(
    locations: DataFrame,
    target: Table,
    folder: str,
    service: WeatherService = HttpService(),
    now: dt.datetime | None = None,
    months: int = DEFAULT_MONTHS,
    policy: FetchPolicy = DEFAULT_POLICY,
    min_sound_share: float = SCHEDULED_MIN_VALID_RATIO,
) -> WeatherRunResult:
    """Run the weather job up to the current UTC date. This is the entry point for scheduled runs.

    Scheduled runs are unattended, so a service outage fails the job and leaves the table unchanged.
    A rerun within the same clock hour retries only the failed locations; a later run refetches
    everything.
    """
    now = (now or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc)
    job_args = (locations, service, target, f"{folder}/{now:%Y-%m-%dT%H}", now.date())
    return run_weather_job(
        *job_args, months, policy, min_sound_share, retry_failed=True
    )


def build_recovery_report(
    first_run: WeatherRunResult, rerun: WeatherRunResult
) -> DataFrame:
    """Label each location ``loaded`` by the first run, ``recovered`` by the rerun, or ``failed``."""
    is_valid = F.col("verdict") == VALID
    outcome = (
        F.when(F.col("at_once"), "loaded")
        .when(is_valid, "recovered")
        .otherwise("failed")
    )
    first_run_df = first_run.outcomes.select("location_id", is_valid.alias("at_once"))
    return (
        rerun.status()
        .join(first_run_df, "location_id", "left")
        .select(
            "location_id",
            F.col("attempts").alias("calls"),
            "last_status",
            outcome.alias("outcome"),
            F.col("day_count").alias("stored_days"),
        )
    )
