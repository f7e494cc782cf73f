"""Advertising reports updated incrementally from a stream of statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import month_code, year_and_month
from daybook.operators.ranking import top_ranked_per_month
from daybook.plans.advertising.stored_totals import (
    add_statistics,
    daily_totals_table,
    monthly_totals_table,
)
from daybook.plans.advertising.totals import sum_metrics
from daybook.schemas import BIGINT, DATE, INT, MONEY_TOTAL, STRING, struct
from daybook.sources.parquet_table import ParquetTable
from daybook.streaming.job import StreamingJob

LEADERS_SCHEMA = struct(
    year=INT,
    month=INT,
    measure=STRING,
    campaign_id=BIGINT,
    total_clicks=BIGINT,
    total_cost=MONEY_TOTAL,
)
DEVICE_PERIODS_SCHEMA = struct(
    start_date=DATE, end_date=DATE, device=STRING, total_clicks=BIGINT
)


class DailyTotalsJob(StreamingJob):
    """Maintain total clicks, total cost and the latest load time per date and campaign."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = daily_totals_table(spark, f"{folder}/totals")
        self.totals.ensure()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if progress := self._mark_if_new(batch_id, self.totals):
            add_statistics(self.totals, batch_df, progress)

    def result(self) -> DataFrame:
        return self.totals.read()


class MonthlyLeadersJob(StreamingJob):
    """Maintain each month's top campaigns by clicks and by cost.

    A refund can move any other campaign to the top, so all monthly totals are stored and the
    rankings are recomputed for the months in each batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = monthly_totals_table(spark, f"{folder}/totals")
        month = month_code(F.col("year"), F.col("month"))
        self.leaders = ParquetTable(
            spark, f"{folder}/leaders", LEADERS_SCHEMA, partition_by=month
        )
        self.leaders.ensure()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if progress := self._mark_if_new(batch_id, self.totals):
            months = add_statistics(self.totals, batch_df, progress)
        else:
            # The job may have stopped after committing the totals but before updating the leaders.
            months = self.totals.partitions_of(batch_df.select(*year_and_month("date")))
        totals = self.totals.read(months)
        top_by_clicks, top_by_cost = (
            top_ranked_per_month(totals, f"total_{measure}").withColumn(
                "measure", F.lit(measure)
            )
            for measure in ("clicks", "cost")
        )
        self.leaders.replace_partitions(top_by_clicks.union(top_by_cost), months)

    def result(self) -> DataFrame:
        return self.leaders.read()


class SlidingClicksJob(StreamingJob):
    """Maintain clicks per device over sliding windows of ``days`` days, with a one-day slide.

    Each batch is pre-aggregated by date and device, so only the aggregates, not the raw rows, are
    exploded into the overlapping windows.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = 7):
        super().__init__(spark, folder)
        self.days = days
        self.periods = ParquetTable(spark, f"{folder}/periods", DEVICE_PERIODS_SCHEMA)
        self.periods.ensure()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not (progress := self._mark_if_new(batch_id, self.periods)):
            return
        window_starts = F.sequence(F.date_sub("date", self.days - 1), "date")
        changes = (
            sum_metrics(batch_df.filter(F.isnotnull("date")), "date", "device")
            .withColumn("start_date", F.explode(window_starts))
            .withColumn("end_date", F.date_add("start_date", self.days - 1))
        )
        self.periods.merge(changes, _sum_clicks_by_period, progress)

    def result(self) -> DataFrame:
        return self.periods.read()


def _sum_clicks_by_period(rows: DataFrame) -> DataFrame:
    total_clicks = F.sum("total_clicks").alias("total_clicks")
    return rows.groupBy("start_date", "end_date", "device").agg(total_clicks)
