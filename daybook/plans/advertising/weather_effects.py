"""Advertising performance by the weather at each campaign's target location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.measures import DEFAULT_RULES, DayRules, typed_measure
from daybook.operators.regression import fit_plane
from daybook.plans.advertising.totals import daily_totals, rollup_aggregates
from daybook.schemas import WEATHER_CODE, DAY_KEY, TEMP_MAX


def clicks_by_weather(
    stats: DataFrame,
    campaigns: DataFrame,
    weather: DataFrame,
    rules: DayRules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate days, clicks and cost by campaign, ``sunny`` and ``warm`` (null if unknown)."""
    return (
        _daily_totals_with_weather(stats, campaigns, weather)
        .groupBy("campaign_id", rules.sunny.alias("sunny"), rules.warm.alias("warm"))
        .agg(F.count("date").alias("day_count"), *rollup_aggregates())
    )


def weather_response(
    stats: DataFrame,
    campaigns: DataFrame,
    weather: DataFrame,
    min_days: int = 30,
    rules: DayRules = DEFAULT_RULES,
) -> DataFrame:
    """Regress each campaign's daily clicks on the sunny flag and max temperature (least squares).

    Campaigns with too few observations or with collinear predictors are excluded.
    """
    daily_df = _daily_totals_with_weather(stats, campaigns, weather)
    fits = fit_plane(
        daily_df, ["campaign_id"], F.col("total_clicks"), rules.sunny, F.col(TEMP_MAX)
    )
    return fits.filter(
        (F.col("observations") >= min_days) & F.isnotnull("intercept")
    ).select(
        "campaign_id",
        F.col("observations").alias("day_count"),
        "intercept",
        F.col("u_slope").alias("sunny_effect"),
        F.col("v_slope").alias("degree_effect"),
    )


def _daily_totals_with_weather(
    stats: DataFrame, campaigns: DataFrame, weather: DataFrame
) -> DataFrame:
    """Left-join daily totals with the weather code and max temperature.

    Duplicate weather rows are identical, so they can be deduplicated on all columns rather than
    on the join key. The join then gets its own shuffle, in which Spark can split skewed locations.
    """
    deduplicated_df = weather.select(
        *DAY_KEY, WEATHER_CODE, typed_measure(TEMP_MAX)
    ).distinct()
    return (
        daily_totals(stats)
        .join(campaigns.select("campaign_id", "location_id"), "campaign_id", "left")
        .join(deduplicated_df, list(DAY_KEY), "left")
    )
