"""Validate and decode responses, whose ``daily`` holds a time axis and one array per measure.

Values map to time steps by position only, so an array of the wrong length cannot be repaired. Such
a response yields no rows; it is never padded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import (
    SECONDS_PER_DAY,
    epoch_date,
    step_count,
    epoch_sequence,
)
from daybook.functions.measures import typed_measure
from daybook.operators.dedupe import keep_last
from daybook.schemas import MEASURES

VALID = "sound"

# Sort columns that order responses from oldest to newest.
RECENCY_COLUMNS = ("fetched_at", "request_id")

# The only columns that need to be shuffled ahead of ``decode_days``.
DECODE_INPUT_COLUMNS = ("location_id", *RECENCY_COLUMNS, "utc_offset_seconds", "daily")


def _time_axis_columns() -> tuple[Column, Column, Column]:
    return (
        F.col("daily.time_start"),
        F.col("daily.time_end"),
        F.col("daily.interval_seconds"),
    )


def time_axis_length() -> Column:
    """Return the number of steps on a response's time axis."""
    return step_count(*_time_axis_columns())


def check_response(local_days: bool = True) -> Column:
    """Return ``VALID``, or the first reason a response cannot be decoded.

    Decoding into local days requires a UTC offset and a one-day interval. If ``local_days`` is
    false, any positive interval is accepted and the offset is optional.
    """
    start, end, interval = _time_axis_columns()
    is_valid_interval = interval == SECONDS_PER_DAY if local_days else interval > 0
    return (
        F.when(start.isNull() | end.isNull(), "no_axis")
        .when(F.isnull("utc_offset_seconds") & local_days, "no_offset")
        .when(interval.isNull() | ~is_valid_interval, "bad_interval")
        .otherwise(check_measure_arrays(time_axis_length()))
    )


def check_measure_arrays(expected_length: Column) -> Column:
    """Return ``VALID`` if each measure has one array of ``expected_length``, or the failure reason."""
    arrays = F.col("daily.variables")
    has_invalid_arrays = (
        arrays.isNull() | (F.size(arrays) != len(MEASURES)) | F.exists(arrays, F.isnull)
    )
    return (
        F.when(has_invalid_arrays, "bad_variables")
        .when(
            F.exists(
                arrays, lambda values: ~F.size(values).eqNullSafe(expected_length)
            ),
            "length_mismatch",
        )
        .otherwise(VALID)
    )


def measure_arrays() -> list[Column]:
    """Return a response's value arrays, each aliased to its measure name."""
    return [
        F.col("daily.variables")[index].alias(name)
        for index, name in enumerate(MEASURES)
    ]


def filter_valid_responses(responses: DataFrame, local_days: bool = True) -> DataFrame:
    """Return the responses that can be decoded."""
    return responses.filter(check_response(local_days) == VALID)


def get_invalid_responses(responses: DataFrame, local_days: bool = True) -> DataFrame:
    """Return invalid responses with all columns and a ``verdict``, deduplicated by ``request_id``."""
    validated_df = responses.withColumn("verdict", check_response(local_days))
    return validated_df.filter(F.col("verdict") != VALID).dropDuplicates(["request_id"])


def get_latest_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the latest valid response for each location."""
    return keep_last(
        filter_valid_responses(responses).select(*DECODE_INPUT_COLUMNS),
        ["location_id"],
        RECENCY_COLUMNS,
    )


def decode_steps(
    valid_df: DataFrame, *passthrough_cols: str, keep_empty: bool = False
) -> DataFrame:
    """Explode valid responses into one row per time step.

    Rows contain ``passthrough_cols``, ``position``, ``epoch_seconds`` and the measures. With
    ``keep_empty``, a response with no steps yields one row with only ``passthrough_cols`` set.
    """
    steps = F.arrays_zip(
        epoch_sequence(*_time_axis_columns()).alias("epoch_seconds"), *measure_arrays()
    )
    explode_fn = F.posexplode_outer if keep_empty else F.posexplode
    return (
        valid_df.select(*passthrough_cols, explode_fn(steps).alias("position", "step"))
        .select(*passthrough_cols, "position", "step.*")
        .select(
            *passthrough_cols,
            "position",
            "epoch_seconds",
            *map(typed_measure, MEASURES)
        )
    )


def step_local_date() -> Column:
    """Return the local date of a decoded time step.

    Days start at local midnight, so with a positive UTC offset the UTC date would be a day early.
    """
    return epoch_date(F.try_add("epoch_seconds", "utc_offset_seconds"))


def decode_days(
    valid_df: DataFrame, *passthrough_cols: str, keep_empty: bool = False
) -> DataFrame:
    """Return one row per local day: ``location_id``, ``date``, measures and ``passthrough_cols``."""
    steps = decode_steps(
        valid_df,
        "location_id",
        "utc_offset_seconds",
        *passthrough_cols,
        keep_empty=keep_empty
    )
    return steps.select(
        "location_id", step_local_date().alias("date"), *MEASURES, *passthrough_cols
    )
