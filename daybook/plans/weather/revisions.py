"""Build the revision history (SCD Type 2) of each day reported by the service.

The data is skewed: a popular location can have thousands of responses for the same day. Responses
are therefore range-partitioned into slices by location and time, and versions are computed within
each slice. For the few locations that cross a slice boundary, the results are reconciled using one
summary row per day and slice.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.ordering import SLICE, slice_by_range
from daybook.schemas import DAY_KEY, MEASURES
from daybook.sources.responses import (
    DECODE_INPUT_COLUMNS,
    RECENCY_COLUMNS,
    decode_days,
    filter_valid_responses,
)


def build_revision_history(responses: DataFrame) -> DataFrame:
    """Return one row per location, date and ``version``, valid from its fetch to the next change."""
    deduplicated = filter_valid_responses(responses).dropDuplicates(["request_id"])
    sliced = slice_by_range(
        deduplicated.select(*DECODE_INPUT_COLUMNS), ["location_id", *RECENCY_COLUMNS]
    )
    # Safe to broadcast: at most one location per slice boundary, regardless of data size.
    boundary_locations = (
        sliced.groupBy("location_id")
        .agg((F.min(SLICE) < F.max(SLICE)).alias("cut"))
        .filter("cut")
    )
    boundary_responses = sliced.join(
        F.broadcast(boundary_locations), "location_id", "left_semi"
    )

    is_continuation = (F.col("version") == 1) & F.col("continues").eqNullSafe(True)
    return (
        _build_slice_versions(sliced)
        .join(
            _resolve_slice_boundaries(_build_slice_versions(boundary_responses)),
            [*DAY_KEY, SLICE],
            "left",
        )
        .filter(~is_continuation)
        .select(
            *DAY_KEY,
            (F.col("version") + F.zeroifnull("version_shift"))
            .cast("int")
            .alias("version"),
            "valid_from",
            F.coalesce("valid_to", "next_opening").alias("valid_to"),
            "values.*",
        )
    )


def _build_slice_versions(responses: DataFrame) -> DataFrame:
    """Build each day's version history independently within each slice."""
    recency_window = Window.partitionBy(*DAY_KEY, SLICE).orderBy(*RECENCY_COLUMNS)
    return (
        decode_days(responses, SLICE, *RECENCY_COLUMNS)
        .withColumn("values", F.struct(*MEASURES))
        .withColumn("previous", F.lag("values").over(recency_window))
        .filter(~F.col("values").eqNullSafe(F.col("previous")))
        .select(
            *DAY_KEY,
            SLICE,
            F.row_number().over(recency_window).alias("version"),
            F.col("fetched_at").alias("valid_from"),
            F.lead("fetched_at").over(recency_window).alias("valid_to"),
            "values",
        )
    )


def _resolve_slice_boundaries(versions: DataFrame) -> DataFrame:
    """Compute the adjustments per day and slice needed to merge versions across slices.

    ``continues``: whether the slice's first version matches the previous slice's last version.
    ``version_shift``: the offset to add to the slice's version numbers.
    ``next_opening``: the start time of the first new version in any later slice.
    """
    slice_window = Window.partitionBy(*DAY_KEY).orderBy(SLICE)
    reverse_slice_window = Window.partitionBy(*DAY_KEY).orderBy(F.desc(SLICE))
    later_slices_window = reverse_slice_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_last_values = F.lag("last_values").over(slice_window)
    is_continuation = F.col("continues")
    new_version_count = F.col("versions") - is_continuation.cast("int")
    first_new_version_start = F.when(is_continuation, F.col("second_from")).otherwise(
        F.col("first_from")
    )
    return (
        versions.groupBy(*DAY_KEY, SLICE)
        .agg(
            F.count("*").alias("versions"),
            F.min_by("values", "version").alias("first_values"),
            F.max_by("values", "version").alias("last_values"),
            F.min("valid_from").alias("first_from"),
            F.min("valid_to").alias("second_from"),
        )
        .withColumn("continues", previous_last_values.eqNullSafe(F.col("first_values")))
        .select(
            *DAY_KEY,
            SLICE,
            "continues",
            (F.sum(new_version_count).over(slice_window) - F.col("versions")).alias(
                "version_shift"
            ),
            F.min(first_new_version_start)
            .over(later_slices_window)
            .alias("next_opening"),
        )
    )
