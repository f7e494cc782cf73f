"""Build the weather report: sunny and warm day counts, and date labels for the extreme days.

Within one location, the extreme days are the hottest ones. Each location and month can therefore be
pre-aggregated into a small digest: bitmasks of sunny and warm days, plus the hottest few days.
Digests are mergeable and unaffected by duplicate rows, so single runs, multi-period backfills and
streaming share one code path.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from daybook.functions.dates import format_date_label, in_trailing_months
from daybook.functions.measures import DEFAULT_RULES, DayRules, nan_to_null
from daybook.plans.weather.days import day_bitmask
from daybook.schemas import BIGINT, DATE, DOUBLE, TEMP_MAX, STRING, struct

REPORT_SCHEMA = struct(
    location_id=BIGINT, sunny_days=BIGINT, warm_days=BIGINT, extreme_days=STRING
)
DIGEST_SCHEMA = struct(
    location_id=BIGINT,
    month_end=DATE,
    sunny=BIGINT,
    warm=BIGINT,
    hottest=ArrayType(struct(coldness=DOUBLE, date=DATE)),
)


def build_monthly_digests(
    weather: DataFrame, rules: DayRules, *extra_keys: Column
) -> DataFrame:
    """Aggregate weather into ``DIGEST_SCHEMA`` rows by location, month and any ``extra_keys``."""
    # Ascending order puts the hottest day first and missing highs last. Ties are broken by date.
    sort_key = F.coalesce(-nan_to_null(TEMP_MAX), F.lit(float("inf"))).alias("coldness")
    return weather.groupBy(
        "location_id", F.last_day("date").alias("month_end"), *extra_keys
    ).agg(
        day_bitmask(rules.sunny).alias("sunny"),
        day_bitmask(rules.warm).alias("warm"),
        _take_hottest(F.collect_set(F.struct(sort_key, "date")), rules).alias(
            "hottest"
        ),
    )


def merge_digests(digests: DataFrame, rules: DayRules) -> DataFrame:
    """Merge possibly overlapping digests into one per location and month."""
    return digests.groupBy("location_id", "month_end").agg(
        F.bit_or("sunny").alias("sunny"),
        F.bit_or("warm").alias("warm"),
        _merge_hottest_days(rules).alias("hottest"),
    )


def build_report_from_digests(digests: DataFrame, rules: DayRules) -> DataFrame:
    """Build one ``REPORT_SCHEMA`` row per location. Expects one digest per location and month."""
    return digests.groupBy("location_id").agg(*_report_columns(rules))


def build_weather_report(
    weather: DataFrame, rules: DayRules = DEFAULT_RULES
) -> DataFrame:
    """Build one ``REPORT_SCHEMA`` row per location from all its stored days."""
    return build_report_from_digests(build_monthly_digests(weather, rules), rules)


def build_month_end_reports(
    weather: DataFrame, months: int, rules: DayRules = DEFAULT_RULES
) -> DataFrame:
    """Build each location's report as of the end of every month in which it has data.

    Each period covers ``months`` full months plus the tail of the preceding month. Each month is
    aggregated once, with a separate digest for its tail, and only the digests are replicated
    across periods.
    """
    last_period_end = F.last_day(F.add_months("date", months))
    is_tail = in_trailing_months(F.col("date"), last_period_end, months).alias(
        "is_tail"
    )
    return (
        build_monthly_digests(weather, rules, is_tail)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(months))))
        .filter(F.col("is_tail") | (F.col("ahead") < months))
        .groupBy(
            "location_id", F.last_day(F.add_months("month_end", "ahead")).alias("as_of")
        )
        .agg(
            *_report_columns(rules),
            F.bool_or(F.col("ahead") == 0).alias("has_own_days")
        )
        .filter("has_own_days")
        .drop("has_own_days")
    )


def _report_columns(rules: DayRules) -> list[Column]:
    labels = F.transform(
        _merge_hottest_days(rules), lambda entry: format_date_label(entry["date"])
    )
    return [
        F.sum(F.bit_count("sunny")).alias("sunny_days"),
        F.sum(F.bit_count("warm")).alias("warm_days"),
        F.array_join(labels, ", ").alias("extreme_days"),
    ]


def _merge_hottest_days(rules: DayRules) -> Column:
    """Merge the hottest days of one location's digests. The date range bounds the collected set."""
    return _take_hottest(F.array_distinct(F.flatten(F.collect_set("hottest"))), rules)


def _take_hottest(entries: Column, rules: DayRules) -> Column:
    return F.slice(F.sort_array(entries), 1, rules.extreme_days)
