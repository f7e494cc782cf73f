"""The daily time series behind the weather reports, and basic aggregations over it.

Functions that take ``days`` expect the output of ``deduplicate_days``: one row per location and
date. The date range then bounds each location's row count, regardless of how many duplicates were
stored, so a window partitioned by location always fits in a task.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import in_trailing_months, year_and_month
from daybook.functions.measures import DEFAULT_RULES, DayRules, typed_measure
from daybook.operators.ranking import top_ranked_per_month
from daybook.schemas import (
    WEATHER_CODE,
    DAY_KEY,
    TEMP_MAX,
    TEMP_MIN,
    MEASURES,
    WIND_SPEED_MAX,
)

DAY_COUNT_COLUMNS = ("day_count", "sunny_days", "warm_days", "sunny_warm_days")
QUANTILE_ACCURACY = 2_000


def deduplicate_days(weather: DataFrame) -> DataFrame:
    """Drop the exact duplicates left by retried writes and convert NaN to null."""
    return weather.select(*DAY_KEY, *map(typed_measure, MEASURES)).dropDuplicates(
        list(DAY_KEY)
    )


def filter_trailing_months(
    days: DataFrame, as_of: dt.date, months: int, rules: DayRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the trailing calendar months up to ``as_of`` and add ``sunny`` and ``warm`` flags."""
    return days.filter(in_trailing_months(F.col("date"), as_of, months)).withColumns(
        {"sunny": rules.sunny.eqNullSafe(True), "warm": rules.warm.eqNullSafe(True)}
    )


def day_bitmask(condition: Column) -> Column:
    """Aggregate one location's month into a bitmask of the days that meet ``condition``.

    Duplicate rows set the same bit, so the input does not need to be deduplicated.
    """
    return F.bit_or(F.when(condition, F.expr("shiftleft(1L, day(date))")).otherwise(0))


def get_distinct_dates(weather: DataFrame) -> DataFrame:
    """Return distinct (location, date) keys, partitioned by location and shuffled as bitmasks."""
    date = F.expr("date_add(month_start, day - 1)")
    # Without an explicit count, Spark would size partitions for the bitmasks, not the exploded rows.
    num_partitions = int(weather.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        weather.groupBy("location_id", F.trunc("date", "month").alias("month_start"))
        .agg(day_bitmask(F.lit(True)).alias("days"))
        .repartition(num_partitions, "location_id")
        .withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(31))))
        .filter(F.bit_get("days", "day") == 1)
        .select("location_id", date.alias("date"))
    )


def count_days_by_month(
    weather: DataFrame, rules: DayRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``DAY_COUNT_COLUMNS`` per location and month directly from stored weather.

    Counting with ``day_bitmask`` avoids the full shuffle that ``deduplicate_days`` would require.
    """
    conditions = (F.lit(True), rules.sunny, rules.warm, rules.sunny & rules.warm)
    counts = (
        F.bit_count(day_bitmask(condition)).cast("bigint") for condition in conditions
    )
    return weather.groupBy(*year_and_month("date"), "location_id").agg(
        *(count.alias(name) for name, count in zip(DAY_COUNT_COLUMNS, counts))
    )


def count_days(
    weather: DataFrame,
    by: Sequence[str] = ("location_id",),
    rules: DayRules = DEFAULT_RULES,
) -> DataFrame:
    """Count total, sunny, warm, and sunny-and-warm days in stored weather."""
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in DAY_COUNT_COLUMNS)
    return count_days_by_month(weather, rules).groupBy(*by).agg(*totals)


def find_sunniest_locations(
    weather: DataFrame, locations: DataFrame, rules: DayRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ID and name of the location with the most sunny days per month, including ties."""
    return (
        top_ranked_per_month(count_days_by_month(weather, rules), "sunny_days")
        .join(locations.select("location_id", "name"), "location_id", "left")
        .select("year", "month", "location_id", "name", "sunny_days")
    )


def build_monthly_summary(
    days: DataFrame, rules: DayRules = DEFAULT_RULES
) -> DataFrame:
    """Compute counts, means and extremes per location and month.

    ``usual_code`` is the most frequent weather code, with ties broken by the lowest code.
    """
    # Repartition first: a month's rows are spread across partitions, so partial aggregation would
    # not reduce the row count and would make the rows much wider.
    by_month = days.repartition("location_id").groupBy(
        "location_id", *year_and_month("date")
    )
    return by_month.agg(
        F.count("*").alias("day_count"),
        F.count_if(rules.sunny).alias("sunny_days"),
        F.count_if(rules.warm).alias("warm_days"),
        F.avg(TEMP_MAX).alias("mean_high"),
        F.max(TEMP_MAX).alias("max_high"),
        F.min(TEMP_MIN).alias("min_low"),
        F.max(WIND_SPEED_MAX).alias("max_wind"),
        F.mode(WEATHER_CODE, deterministic=True).alias("usual_code"),
    )


def estimate_monthly_quantiles(
    days: DataFrame,
    measures: Sequence[str] = (TEMP_MAX, WIND_SPEED_MAX),
    percentiles: Sequence[int] = (5, 50, 95, 99),
) -> DataFrame:
    """Compute approximate monthly percentiles across all locations using mergeable sketches.

    Each estimate is an input value with a relative rank error of at most ``1 / QUANTILE_ACCURACY``.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    measure_aggregates = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            F.percentile_approx(measure, quantiles, QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        for measure in measures
    ]
    percentile_rows = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("percent"), "estimate")
    )
    return (
        days.groupBy(*year_and_month("date"))
        .agg(F.array(*measure_aggregates).alias("measures"))
        .select("year", "month", F.inline("measures"))
        .select("year", "month", "measure", "value_count", percentile_rows)
        .select("year", "month", "measure", "percent", "value_count", "estimate")
    )
