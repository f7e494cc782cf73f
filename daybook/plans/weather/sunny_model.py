"""Predict the probability that a day is sunny from the preceding days.

The features are the previous day's weather code and the location's recent sunny-day rate, bucketed.
The model is the sunny-day rate for each feature combination, smoothed towards the rate for that
weather code when examples are sparse. Training is a single-pass count aggregation that produces a
human-readable lookup table of 500 rows.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.measures import DEFAULT_RULES, DayRules
from daybook.schemas import WEATHER_CODE, DAY_KEY
from daybook.workspace import stage_with_metrics

WEATHER_CODES = 100
LOOKBACK_DAYS = 90
SUNNINESS_BANDS = 5
# Smoothing pseudo-count: the prior is weighted as this many additional examples.
PRIOR_EXAMPLES = 20

_FEATURE_COLUMNS = ["previous_code", "sunniness"]


def train_sunny_model(
    days: DataFrame, before: dt.date, rules: DayRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate ``probability`` for every feature combination from days earlier than ``before``."""
    counts, metrics = stage_with_metrics(
        _build_examples(days.filter(F.col("date") < before), rules)
        .groupBy(*_FEATURE_COLUMNS)
        .agg(
            F.count("*").alias("examples"), F.count_if("sunny").alias("sunny_examples")
        ),
        share=F.coalesce(F.sum("sunny_examples") / F.sum("examples"), F.lit(0.5)),
    )
    feature_grid = days.sparkSession.range(WEATHER_CODES).select(
        F.col("id").cast("int").alias("previous_code"),
        F.explode(F.lit(list(range(SUNNINESS_BANDS)))).alias("sunniness"),
    )
    code_window = Window.partitionBy("previous_code")
    code_prior = _smoothed_probability(
        F.sum("sunny_examples").over(code_window),
        F.sum("examples").over(code_window),
        metrics["share"],
    )
    probability = _smoothed_probability(
        F.col("sunny_examples"), F.col("examples"), code_prior
    )
    grid_counts = feature_grid.join(counts, _FEATURE_COLUMNS, "left").fillna(0)
    return grid_counts.withColumn("probability", probability)


def score_days(
    days: DataFrame, model: DataFrame, since: dt.date, rules: DayRules = DEFAULT_RULES
) -> DataFrame:
    """Return the predicted ``probability`` and ``sunny`` label for days on or after ``since``."""
    with_history = days.filter(F.col("date") >= since - dt.timedelta(LOOKBACK_DAYS))
    return (
        _build_examples(with_history, rules)
        .filter(F.col("date") >= since)
        .join(F.broadcast(model), _FEATURE_COLUMNS, "left")
        .select(
            *DAY_KEY,
            "sunny",
            F.coalesce("probability", F.lit(0.5)).alias("probability")
        )
    )


def _smoothed_probability(
    successes: Column, trials: Column, prior: Column | float
) -> Column:
    return (successes + PRIOR_EXAMPLES * prior) / (trials + PRIOR_EXAMPLES)


def _build_examples(days: DataFrame, rules: DayRules) -> DataFrame:
    """Build labelled examples where both the day and the previous day have a weather code.

    Features are computed from earlier days only.
    """
    location_window = Window.partitionBy("location_id").orderBy("day")

    def rolling_count(count: Column) -> Column:
        # Two cumulative frames update incrementally; a sliding frame is recomputed for every row.
        until_yesterday = location_window.rangeBetween(Window.unboundedPreceding, -1)
        before_lookback = location_window.rangeBetween(
            Window.unboundedPreceding, -LOOKBACK_DAYS - 1
        )
        return count.over(until_yesterday) - count.over(before_lookback)

    recent_rate = _smoothed_probability(
        rolling_count(F.count_if("sunny")), rolling_count(F.count("*")), 0.5
    )
    return (
        days.filter(F.isnotnull(WEATHER_CODE))
        .select(
            *DAY_KEY,
            WEATHER_CODE,
            F.unix_date("date").alias("day"),
            rules.sunny.alias("sunny")
        )
        .withColumns(
            {
                "previous_day": F.lag("day").over(location_window),
                "previous_code": F.lag(WEATHER_CODE).over(location_window),
                "sunniness": F.floor(recent_rate * SUNNINESS_BANDS).cast("int"),
            }
        )
        .filter(F.col("previous_day") == F.col("day") - 1)
        .select(*DAY_KEY, "sunny", *_FEATURE_COLUMNS)
    )
