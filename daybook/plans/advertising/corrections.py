"""Corrections to click and cost metrics, keyed by date, campaign and device.

A correction either replaces a key's totals or deletes them. The latest correction per key applies.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import month_code_of, year_and_month
from daybook.operators.dedupe import keep_last
from daybook.operators.joins import null_safe_join, prefilter_by_join_key
from daybook.plans.advertising.totals import (
    TOTAL_COLUMN_NAMES,
    TOTAL_TYPES,
    sum_metrics,
)
from daybook.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    MONEY_TOTAL,
    STRING,
    TIMESTAMP,
    struct,
)
from daybook.sources.parquet_table import ParquetTable

METRICS_KEY = ("date", "campaign_id", "device")

_CORRECTION_TYPES = {
    "correction_id": BIGINT,
    "issued_at": TIMESTAMP,
    "withdrawn": BOOLEAN,
}
METRICS_SCHEMA = struct(
    date=DATE, campaign_id=BIGINT, device=STRING, **TOTAL_TYPES, **_CORRECTION_TYPES
)


def metrics_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the month-partitioned metrics table, which tracks each row's latest correction."""
    return ParquetTable(spark, path, METRICS_SCHEMA, partition_by=month_code_of("date"))


def initialise_metrics(table: ParquetTable, stats: DataFrame) -> None:
    """Populate an empty metrics table with uncorrected totals. No-op if the table has rows."""
    if table.is_empty():
        null_correction_cols = dict.fromkeys(_CORRECTION_TYPES, F.lit(None))
        table.replace(
            sum_metrics(stats, *METRICS_KEY).withColumns(null_correction_cols)
        )


def apply_corrections(table: ParquetTable, corrections: DataFrame) -> None:
    """Upsert and soft-delete metrics. Batches may arrive out of order or more than once.

    Deleted rows are kept as tombstones so that an older, late-arriving correction cannot
    reinsert them.
    """
    table.merge(
        corrections.withColumnsRenamed(TOTAL_COLUMN_NAMES), _keep_latest_corrections
    )


def read_current_metrics(table: ParquetTable) -> DataFrame:
    """Read the metrics, excluding tombstones, with the ``correction_id`` applied, if any."""
    return (
        table.read()
        .filter(~F.col("withdrawn").eqNullSafe(True))
        .drop("issued_at", "withdrawn")
    )


def correction_impact(stats: DataFrame, corrections: DataFrame) -> DataFrame:
    """Preview the impact of corrections per campaign and month, for sign-off before applying them.

    Counts updated, inserted and deleted rows, and sums the deltas; null metrics count as 0.
    """
    affected_stats = prefilter_by_join_key(stats, corrections, METRICS_KEY)
    reported_totals = sum_metrics(affected_stats, *METRICS_KEY).withColumn(
        "reported", F.lit(True)
    )
    is_matched = F.isnotnull("reported")
    is_withdrawn = F.col("withdrawn")

    def sum_deltas(metric: str) -> Column:
        corrected = F.zeroifnull(F.when(~is_withdrawn, F.col(metric)))
        return F.sum(corrected - F.zeroifnull(TOTAL_COLUMN_NAMES[metric]))

    return (
        null_safe_join(
            _keep_latest_corrections(corrections), reported_totals, METRICS_KEY, "left"
        )
        .groupBy(*year_and_month("date"), "campaign_id")
        .agg(
            F.count_if(is_matched & ~is_withdrawn).alias("updated_figures"),
            F.count_if(~is_matched & ~is_withdrawn).alias("inserted_figures"),
            F.count_if(is_matched & is_withdrawn).alias("deleted_figures"),
            sum_deltas("clicks").alias("click_change"),
            sum_deltas("cost").cast(MONEY_TOTAL).alias("cost_change"),
        )
    )


def _keep_latest_corrections(rows: DataFrame) -> DataFrame:
    return keep_last(rows, METRICS_KEY, ["issued_at", "correction_id"])
