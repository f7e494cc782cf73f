"""Append-only archive of raw advertising statistics, partitioned by month."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import month_code_of
from daybook.schemas import DATASET_SCHEMAS
from daybook.sources.parquet_table import ParquetTable

_LAST_LOAD_KEY = "last_load"


def load_number(boundaries: Sequence[dt.datetime]) -> Column:
    """Return a row's 1-based load number. Each ``loaded_at`` boundary starts a new load."""
    boundary_flags = (
        (F.col("loaded_at") >= boundary).cast("int") for boundary in boundaries
    )
    return sum(boundary_flags, F.lit(1)).alias("load_number")


class StatisticsArchive:
    """Append-only table. Late rows add small files to closed months; ``maintain`` compacts them."""

    def __init__(self, spark: SparkSession, path: str):
        month = month_code_of("date")
        self.table = ParquetTable(
            spark, path, DATASET_SCHEMAS["ad_stats"], partition_by=month
        )

    def load(self, stats: DataFrame, load_id: int) -> None:
        """Append a load, skipping it if already committed. Load IDs must be increasing."""
        if load_id > self.table.progress().get(_LAST_LOAD_KEY, 0):
            self.table.append(stats, {_LAST_LOAD_KEY: load_id})

    def maintain(self, expire: bool = False) -> list[str]:
        """Compact small files and, if ``expire``, delete data written and superseded by this run.

        Nothing is deleted based on age alone. Returns the remaining superseded directories.
        """
        self.table.compact()
        if expire:
            self.table.expire()
        return self.table.superseded()

    def control_totals(self, boundaries: Sequence[dt.datetime]) -> DataFrame:
        """Return the stored row count, clicks and cost per date and load."""
        return (
            self.table.read()
            .groupBy("date", load_number(boundaries))
            .agg(
                F.count("*").alias("row_count"),
                F.sum("clicks").alias("total_clicks"),
                F.sum("cost").alias("total_cost"),
            )
        )
