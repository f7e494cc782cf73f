"""Per-location time series analysis: warm spells, gaps and temperature anomalies."""

import datetime as dt

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daybook.functions.measures import DEFAULT_RULES, DayRules
from daybook.plans.weather.days import get_distinct_dates, deduplicate_days
from daybook.schemas import DAY_KEY, TEMP_MAX


def _location_date_window() -> WindowSpec:
    return Window.partitionBy("location_id").orderBy("date")


def find_warm_spells(weather: DataFrame, rules: DayRules = DEFAULT_RULES) -> DataFrame:
    """Find each maximal run of consecutive warm days, with its length and peak temperature."""
    # Gaps and islands: date minus row number is constant within a run, so it identifies the run.
    run_id = F.unix_date("date") - F.row_number().over(_location_date_window())
    return (
        deduplicate_days(weather.filter(rules.warm))
        .withColumn("run", run_id)
        .groupBy("location_id", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("day_count"),
            F.max(TEMP_MAX).alias("peak_high"),
        )
        .drop("run")
    )


def find_gaps(
    weather: DataFrame, locations: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Find each location's missing date ranges from ``start_date`` through ``end_date``."""
    # A sentinel row just after the period closes a location's last gap, even if it has no data.
    sentinels = locations.select(
        "location_id", F.date_add(F.lit(end_date), 1).alias("date")
    )
    existing_dates = weather.filter(F.col("date").between(start_date, end_date)).select(
        *DAY_KEY
    )
    gap_start = F.coalesce(
        F.date_add(F.lag("date").over(_location_date_window()), 1), F.lit(start_date)
    )
    return (
        get_distinct_dates(existing_dates.union(sentinels))
        .select(
            "location_id",
            gap_start.alias("start_date"),
            F.date_sub("date", 1).alias("end_date"),
        )
        .withColumn(
            "day_count", (F.datediff("end_date", "start_date") + 1).cast("bigint")
        )
        .filter(F.col("day_count") > 0)
        .join(locations.select("location_id"), "location_id")
    )


def interpolate_gaps(days: DataFrame, measure: str = TEMP_MAX) -> DataFrame:
    """Linearly interpolate daily ``measure`` between a location's first and last non-null values."""
    value = F.col(measure)
    span = F.col("span")
    step = F.col("step")
    interpolated_value = value + (F.col("next_value") - value) * (step / span)
    return (
        days.filter(value.isNotNull())
        .withColumns(
            {
                "next_value": F.lead(value).over(_location_date_window()),
                "span": F.coalesce(
                    F.datediff(F.lead("date").over(_location_date_window()), "date"),
                    F.lit(1),
                ),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), span - 1)))
        .select(
            "location_id",
            F.date_add("date", step).alias("date"),
            F.when(step > 0, interpolated_value).otherwise(value).alias(measure),
            (step > 0).alias("filled"),
        )
    )


def compute_temperature_anomalies(days: DataFrame) -> DataFrame:
    """Compare each non-null high with the location's calendar-month mean and previous record.

    Both baselines use the same calendar month across years.
    """
    month_window = Window.partitionBy("location_id", "month").orderBy("date")
    unbounded_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    high = F.col(TEMP_MAX)
    return (
        days.filter(high.isNotNull())
        .withColumn("month", F.month("date"))
        .withColumns(
            {
                "normal_high": F.avg(high).over(unbounded_window),
                "record": F.max(high).over(preceding_window),
            }
        )
        .select(
            *DAY_KEY,
            TEMP_MAX,
            "normal_high",
            (high - F.col("normal_high")).alias("anomaly"),
            (high > F.col("record")).eqNullSafe(True).alias("record_high"),
        )
    )
