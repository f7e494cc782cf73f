"""Daily weather history, built incrementally by upserting responses. Days are never deleted."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.concurrency import run_concurrently
from daybook.functions.dates import month_code_of, utc_date
from daybook.plans.weather.days import deduplicate_days
from daybook.schemas import (
    BIGINT,
    DAILY_WEATHER_SCHEMA,
    DAY_KEY,
    STRING,
    TIMESTAMP,
    WEATHER_RESPONSES_SCHEMA,
    extend_schema,
)
from daybook.sources.parquet_table import ParquetTable
from daybook.sources.responses import (
    RECENCY_COLUMNS,
    decode_days,
    filter_valid_responses,
    get_invalid_responses,
)

HISTORY_SCHEMA = extend_schema(
    DAILY_WEATHER_SCHEMA, request_id=BIGINT, fetched_at=TIMESTAMP
)
INVALID_RESPONSES_SCHEMA = extend_schema(WEATHER_RESPONSES_SCHEMA, verdict=STRING)


@dataclass(frozen=True)
class LocationBuckets:
    """Hashes locations into ``count`` buckets, so updating a location affects only its bucket.

    Choose the count at table creation, so that each bucket fills one or a few files per month.
    """

    count: int = 4

    def bucket(self) -> Column:
        return F.pmod(F.hash("location_id"), F.lit(self.count))

    def with_month(self, date_col: str) -> Column:
        """Encode a row's bucket and the month of ``date_col`` as a single partition value."""
        return month_code_of(date_col).cast("long") * self.count + self.bucket()

    def bucket_of(self, partition: str) -> str:
        """Extract the bucket from a partition value produced by ``with_month``."""
        return str(int(partition) % self.count)

    def __str__(self) -> str:
        return f"{self.count} location buckets"


class WeatherHistory:
    """Manages the ``days`` and ``quarantine`` tables under a folder.

    ``days`` is partitioned by month and location bucket, and ``quarantine`` by month. Each day
    records its source response and is overwritten only by a newer one, so merges are idempotent
    and order-independent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: LocationBuckets = LocationBuckets(),
    ):
        self.days = ParquetTable(
            spark,
            f"{folder}/days",
            HISTORY_SCHEMA,
            DAY_KEY,
            buckets.with_month("date"),
            str(buckets),
        )
        fetch_month = month_code_of(utc_date("fetched_at"))
        self.quarantine = ParquetTable(
            spark,
            f"{folder}/quarantine",
            INVALID_RESPONSES_SCHEMA,
            partition_by=fetch_month,
        )

    def start_from(self, weather: DataFrame) -> None:
        """Seed the history with rows that any response can overwrite; no-op unless it is empty."""
        if self.days.is_empty():
            null_recency_columns = dict.fromkeys(RECENCY_COLUMNS, F.lit(None))
            self.days.replace(
                deduplicate_days(weather).withColumns(null_recency_columns)
            )

    def merge(self, responses: DataFrame) -> None:
        """Upsert the days from valid responses and quarantine invalid responses."""

        def upsert_days() -> None:
            self.days.upsert(
                decode_days(filter_valid_responses(responses), *RECENCY_COLUMNS),
                RECENCY_COLUMNS,
            )

        def quarantine_invalid() -> None:
            invalid_df = get_invalid_responses(responses)
            self.quarantine.merge(
                invalid_df, lambda df: df.dropDuplicates(["request_id"])
            )

        run_concurrently(self.days.spark, upsert_days, quarantine_invalid)

    def read(self) -> DataFrame:
        """Return the current days with their source ``request_id``, null for seeded rows."""
        return self.days.read().drop("fetched_at")
