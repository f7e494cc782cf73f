"""Least-squares regression models for temperature."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.regression import fit_plane
from daybook.schemas import DAY_KEY, APPARENT_TEMP_MAX, TEMP_MAX, WIND_SPEED_MAX

DAYS_PER_YEAR = 365.25


def fit_apparent_temperature(days: DataFrame) -> DataFrame:
    """Regress maximum apparent temperature on maximum temperature and wind speed.

    Return one row of coefficients, which are null if there is no unique solution.
    """
    return fit_plane(
        days, [], F.col(APPARENT_TEMP_MAX), F.col(TEMP_MAX), F.col(WIND_SPEED_MAX)
    ).withColumnsRenamed({"u_slope": "per_degree", "v_slope": "per_wind_speed"})


def estimate_apparent_temperature(days: DataFrame, model: DataFrame) -> DataFrame:
    """Estimate missing maximum apparent temperatures where temperature and wind speed are known."""
    coefficients = model.first()
    estimate = (
        F.lit(coefficients["intercept"]).cast("double")
        + F.col(TEMP_MAX) * F.lit(coefficients["per_degree"])
        + F.col(WIND_SPEED_MAX) * F.lit(coefficients["per_wind_speed"])
    )
    days_to_impute = days.filter(
        F.isnull(APPARENT_TEMP_MAX)
        & F.isnotnull(TEMP_MAX)
        & F.isnotnull(WIND_SPEED_MAX)
    )
    return days_to_impute.select(*DAY_KEY, estimate.alias("estimated_apparent_max"))


def fit_seasonal_temperature(days: DataFrame, min_days: int = 180) -> DataFrame:
    """Fit each location's maximum temperature as an intercept plus an annual harmonic.

    Locations with fewer than ``min_days`` non-null observations are excluded.
    """
    angle = F.unix_date("date") * (2 * math.pi / DAYS_PER_YEAR)
    fits = fit_plane(days, ["location_id"], F.col(TEMP_MAX), F.cos(angle), F.sin(angle))
    return fits.filter(F.col("observations") >= min_days).withColumnsRenamed(
        {
            "observations": "day_count",
            "intercept": "level",
            "u_slope": "cos_weight",
            "v_slope": "sin_weight",
        }
    )
