"""The hottest and windiest days.

Days are ranked in descending order with nulls last, and ties are broken by the earliest date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import format_date_label
from daybook.functions.measures import (
    DEFAULT_RULES,
    is_not_null_or_nan,
    nan_to_null,
    typed_measure,
)
from daybook.operators.ranking import top_k
from daybook.schemas import DAY_KEY, TEMP_MAX, WIND_SPEED_MAX

TOP_DAYS = DEFAULT_RULES.extreme_days
PER_LOCATION = ("location_id",)

# The measure each branch is ranked by. Sorting by branch name puts the hottest days first.
BRANCH_MEASURES = {"temperature": TEMP_MAX, "wind": WIND_SPEED_MAX}


def _rank_top_days(df: DataFrame, by: Sequence[str], measure: str, k: int) -> DataFrame:
    """Return the top ``k`` distinct rows per group, with their rank as ``position``.

    Duplicates share a rank, so each task can apply the limit before the shuffle and deduplication.
    """
    window = Window.partitionBy(*by).orderBy(
        F.desc_nulls_last(measure), "date", "location_id"
    )
    ranked_df = df.withColumn("position", F.dense_rank().over(window))
    return ranked_df.filter(F.col("position") <= k).distinct()


def get_top_days(
    weather: DataFrame,
    measure: str,
    by: Sequence[str] = PER_LOCATION,
    k: int = TOP_DAYS,
) -> DataFrame:
    """Return the top ``k`` days by ``measure``; days with null values fill any remaining ranks."""
    ranked_df = _rank_top_days(
        weather.select(*DAY_KEY, typed_measure(measure)), by, measure, k
    )
    return ranked_df.select("location_id", "position", "date", measure)


def top_day_candidates(
    weather: DataFrame, by: Sequence[str] = PER_LOCATION, k: int = TOP_DAYS
) -> DataFrame:
    """Return the hottest and windiest days, with ``kept`` flagging the first row for each date.

    Each row contains only the measure for its ``branch``. Both rankings come from a single scan.
    """
    measures = [
        nan_to_null(measure).alias(branch)
        for branch, measure in BRANCH_MEASURES.items()
    ]
    unpivoted_df = weather.unpivot(list(DAY_KEY), measures, "branch", "value")
    date_window = Window.partitionBy(*by, "date").orderBy("branch", "position")
    return _rank_top_days(unpivoted_df, [*by, "branch"], "value", k).select(
        "location_id",
        "branch",
        "position",
        "date",
        *(
            F.when(F.col("branch") == branch, F.col("value")).alias(measure)
            for branch, measure in BRANCH_MEASURES.items()
        ),
        (F.row_number().over(date_window) == 1).alias("kept"),
    )


def extreme_days(
    weather: DataFrame, by: Sequence[str] = PER_LOCATION, k: int = TOP_DAYS
) -> DataFrame:
    """Return the top ``k`` distinct dates among the candidates.

    Hot days rank first, so a windy day appears only if the hottest rows have duplicate dates. That
    cannot happen within a single location, so its extreme days are simply its hottest.
    """
    candidates_df = (
        top_day_candidates(weather, by, k)
        .filter("kept")
        .withColumnRenamed("position", "listed")
    )
    return top_k(candidates_df, by, ["branch", "listed"], k).select(
        "position",
        "location_id",
        "date",
        TEMP_MAX,
        format_date_label("date").alias("formatted_date"),
    )


def get_overall_extreme_days(weather: DataFrame, k: int = TOP_DAYS) -> DataFrame:
    """Compute ``extreme_days`` across all locations without shuffling the full dataset.

    Prefilters to rows with one of a measure's top ``k`` distinct values, as no others can qualify.
    """
    is_candidate = F.lit(False)
    for measure in BRANCH_MEASURES.values():
        values_df = (
            weather.filter(is_not_null_or_nan(measure)).select(measure).distinct()
        )
        top_values = values_df.orderBy(F.desc(measure)).take(k)
        is_candidate |= (
            F.col(measure) >= top_values[-1][measure] if len(top_values) == k else True
        )
    return extreme_days(weather.filter(is_candidate), by=(), k=k)


def find_pareto_optimal_days(days: DataFrame) -> DataFrame:
    """Return the days on each location's Pareto front of max temperature and max wind speed.

    A day is on the front if it has the strongest wind of all days at least as hot, and vice versa.
    This takes two window passes instead of a pairwise comparison.
    """
    pareto_df = days.select(*DAY_KEY, TEMP_MAX, WIND_SPEED_MAX).dropna(
        subset=[TEMP_MAX, WIND_SPEED_MAX]
    )
    for order_col, value_col in (
        (TEMP_MAX, WIND_SPEED_MAX),
        (WIND_SPEED_MAX, TEMP_MAX),
    ):
        window = Window.partitionBy("location_id").orderBy(F.desc(order_col))
        running_max = F.max(value_col).over(window)
        pareto_df = (
            pareto_df.withColumn("best", running_max)
            .filter(F.col(value_col) == F.col("best"))
            .drop("best")
        )
    return pareto_df
