"""Parse and load decoded frames, whose date is a timestamp string for the start of a local day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.errors import require_equal_counts
from daybook.functions.dates import (
    format_date_label,
    iso_date,
    local_date,
    parse_timestamp,
    year_and_month,
)
from daybook.functions.measures import typed_measure
from daybook.operators.dedupe import keep_first
from daybook.schemas import BIGINT, DATE, DAY_KEY, MEASURE_TYPES, MEASURES, struct
from daybook.sources.parquet_table import publish
from daybook.sources.service import DEFAULT_TIMEZONE
from daybook.sources.table import Table

FRAME_DAYS_SCHEMA = struct(
    location_id=BIGINT, date=DATE, row_id=BIGINT, **MEASURE_TYPES
)


def parse_frame_dates(frames: DataFrame, timezone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Parse each date string into a timestamp, with date parts and labels in ``timezone``."""
    day = F.col("local_day")
    return (
        frames.select("row_id", parse_timestamp("date").alias("instant"))
        .withColumn("local_day", local_date("instant", timezone))
        .select(
            "row_id",
            "instant",
            *year_and_month(day),
            F.day(day).alias("day"),
            iso_date(day).alias("iso_date"),
            format_date_label(day).alias("formatted_date"),
        )
    )


def load_frames(
    frames: DataFrame,
    target: Table,
    quarantine_path: str,
    timezone: str = DEFAULT_TIMEZONE,
) -> None:
    """Overwrite ``target`` (``FRAME_DAYS_SCHEMA``) with the first row per location and local date.

    All other rows are quarantined with their original values. The stored and quarantined row
    counts must add up to the input count.
    """
    day = local_date(parse_timestamp("date"), timezone)
    typed_df = frames.select(
        "location_id", day.alias("date"), "row_id", *map(typed_measure, MEASURES)
    )
    stored_count = target.replace(
        keep_first(typed_df.dropna(subset=DAY_KEY), DAY_KEY, ["row_id"])
    )

    reason = (
        F.when(F.isnull("location_id"), "no_location")
        .when(day.isNull(), "bad_date")
        .otherwise("repeated_day")
    )
    rejected_df = frames.join(target.read().select("row_id"), "row_id", "left_anti")
    rejected_count = (
        publish(rejected_df.withColumn("reason", reason), quarantine_path)
        .read()
        .count()
    )
    require_equal_counts(
        "stored and quarantined frame rows",
        frames.count(),
        stored_count + rejected_count,
    )
