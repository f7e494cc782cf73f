"""Data quality checks for service responses and stored weather data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.measures import nan_to_null, typed_measure
from daybook.operators.dedupe import keep_last
from daybook.operators.joins import prefilter_by_join_key
from daybook.plans.weather.days import deduplicate_days
from daybook.schemas import (
    DAY_KEY,
    DOUBLE,
    TEMP_MAX,
    TEMP_MIN,
    MEASURES,
    RESPONSE_METADATA,
    WIND_SPEED_MAX,
)
from daybook.sources.responses import (
    RECENCY_COLUMNS,
    decode_days,
    get_latest_valid_responses,
)
from daybook.workspace import stage


def latest_metadata(responses: DataFrame) -> DataFrame:
    """Return each location's grid point and time zone from its latest response, valid or not."""
    double_columns = [
        name for name, data_type in RESPONSE_METADATA.items() if data_type == DOUBLE
    ]
    metadata_df = responses.select(
        "location_id", *RECENCY_COLUMNS, *RESPONSE_METADATA
    ).withColumns({name: nan_to_null(name) for name in double_columns})
    return keep_last(metadata_df, ["location_id"], RECENCY_COLUMNS).drop("fetched_at")


def reconcile(responses: DataFrame, weather: DataFrame) -> DataFrame:
    """Count missing, changed and equal days against each location's latest valid response."""
    values = F.struct(*MEASURES)
    expected_df = stage(
        decode_days(
            get_latest_valid_responses(responses), "request_id", keep_empty=True
        )
    )
    prefiltered_df = prefilter_by_join_key(weather, expected_df, DAY_KEY)
    stored_df = deduplicate_days(prefiltered_df).select(
        *DAY_KEY, values.alias("stored")
    )
    return (
        expected_df.join(stored_df, list(DAY_KEY), "left")
        .groupBy("location_id", "request_id")
        .agg(
            F.count("date").alias("expected_days"),
            (F.count("date") - F.count("stored")).alias("missing_days"),
            F.count_if(F.col("stored") != values).alias("changed_days"),
            F.count_if(F.col("stored") == values).alias("equal_days"),
        )
    )


def quality_profile(weather: DataFrame) -> DataFrame:
    """Profile row counts, date coverage and duplicate, incomplete or invalid days per location."""
    is_incomplete = F.greatest(*map(F.isnull, MEASURES))
    is_invalid = (F.col(TEMP_MIN) > F.col(TEMP_MAX)) | (F.col(WIND_SPEED_MAX) < 0)
    return (
        weather.select(*DAY_KEY, *map(typed_measure, MEASURES))
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.bool_or(is_incomplete).alias("incomplete"),
            F.bool_or(is_invalid).alias("impossible"),
        )
        .groupBy("location_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("day_count"),
            F.count_if(F.col("copies") > 1).alias("repeated_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            (F.datediff(F.max("date"), F.min("date")) + 1 - F.count("*")).alias(
                "absent_days"
            ),
            F.count_if("incomplete").alias("incomplete_days"),
            F.count_if("impossible").alias("impossible_days"),
        )
    )
