"""Incrementally maintained tables of daily and monthly totals.

They are partitioned by month, so a run rewrites only the partitions that have new data.
"""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import month_code, month_code_of, year_and_month
from daybook.plans.advertising.totals import (
    TOTAL_COLUMN_NAMES,
    TOTAL_TYPES,
    rollup_aggregates,
)
from daybook.schemas import BIGINT, DATE, INT, TIMESTAMP, struct
from daybook.sources.parquet_table import ParquetTable

_STORED_COLUMN_NAMES = TOTAL_COLUMN_NAMES | {"loaded_at": "last_loaded_at"}

DAILY_TOTALS_SCHEMA = struct(
    date=DATE, campaign_id=BIGINT, **TOTAL_TYPES, last_loaded_at=TIMESTAMP
)
MONTHLY_TOTALS_SCHEMA = struct(
    year=INT, month=INT, campaign_id=BIGINT, **TOTAL_TYPES, last_loaded_at=TIMESTAMP
)

_WATERMARK_KEY = "loaded_through_micros"


def daily_totals_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(
        spark, path, DAILY_TOTALS_SCHEMA, partition_by=month_code_of("date")
    )


def monthly_totals_table(spark: SparkSession, path: str) -> ParquetTable:
    month = month_code(F.col("year"), F.col("month"))
    return ParquetTable(spark, path, MONTHLY_TOTALS_SCHEMA, partition_by=month)


def add_statistics(
    table: ParquetTable, stats: DataFrame, progress: Mapping[str, int]
) -> set[str]:
    """Merge rows into daily or monthly totals, and return the partitions that changed.

    Not idempotent: ``progress`` must let the caller detect merged rows to avoid double counting.
    """
    key_cols = [
        name for name in table.schema.names if name not in _STORED_COLUMN_NAMES.values()
    ]

    def aggregate_totals(df: DataFrame) -> DataFrame:
        last_loaded_at = F.max("last_loaded_at").alias("last_loaded_at")
        return df.groupBy(*key_cols).agg(*rollup_aggregates(), last_loaded_at)

    changes = stats.select("*", *year_and_month("date")).withColumnsRenamed(
        _STORED_COLUMN_NAMES
    )
    return table.merge(changes, aggregate_totals, progress)


def refresh_totals(
    table: ParquetTable, stats: DataFrame, before: dt.datetime | None = None
) -> None:
    """Merge rows loaded since the last refresh, with ``before`` as an optional exclusive cutoff.

    Filters on ``loaded_at``, so late rows still update closed months. The maximum ``loaded_at`` is
    stored with the totals as a watermark; pass a ``before`` no later than any in-progress load.
    """
    loaded_at = F.col("loaded_at")
    if (watermark := table.progress().get(_WATERMARK_KEY)) is not None:
        stats = stats.filter(loaded_at > F.timestamp_micros(F.lit(watermark)))
    if before is not None:
        stats = stats.filter(loaded_at < before)
    table.ensure()
    (new_watermark,) = stats.agg(F.unix_micros(F.max(loaded_at))).first()
    if new_watermark is not None:
        new_stats = stats.filter(loaded_at <= F.timestamp_micros(F.lit(new_watermark)))
        add_statistics(table, new_stats, {_WATERMARK_KEY: new_watermark})
