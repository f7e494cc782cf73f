"""Column expressions for the six daily weather measures."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.schemas import WEATHER_CODE, TEMP_MAX


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number, so it would be the maximum."""
    return F.nanvl(value, F.lit(None))


def is_not_null_or_nan(value: Column | str) -> Column:
    """Check that a double is neither null nor NaN."""
    return F.isnotnull(value) & ~F.isnan(value)


def typed_measure(name: str) -> Column:
    """Return the named measure in its declared type, with NaN replaced by null."""
    value = F.col(name).try_cast("int") if name == WEATHER_CODE else nan_to_null(name)
    return value.alias(name)


@dataclass(frozen=True)
class DayRules:
    """Rules for classifying days as sunny, warm or extreme. A missing measure yields null."""

    # Weather codes for clear and mainly clear skies, the minimum high for a warm day in degrees
    # Celsius, and the number of extreme days to report.
    sunny_codes: tuple[int, ...] = (0, 1)
    warm_from: float = 20.0
    extreme_days: int = 3

    @property
    def sunny(self) -> Column:
        return F.col(WEATHER_CODE).isin(*self.sunny_codes)

    @property
    def warm(self) -> Column:
        return nan_to_null(TEMP_MAX) >= self.warm_from


DEFAULT_RULES = DayRules()
