"""Data quality checks on advertising loads, to review before relying on the reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import utc_date, year_and_month
from daybook.operators.copies import ROWS_PER_TASK, count_row_occurrences


def quality_profile(stats: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Count total rows and rows failing each quality check, per UTC load date.

    A row is late if loaded more than a day after its date, and repeated if it duplicates another.
    """
    checks = {
        "null_key_rows": F.isnull("date")
        | F.isnull("campaign_id")
        | F.isnull("device"),
        "null_amount_rows": F.isnull("clicks") | F.isnull("cost"),
        "negative_rows": (F.col("clicks") < 0) | (F.col("cost") < 0),
        "late_rows": F.datediff("load_date", "date") > 1,
    }
    count = F.col("copies")
    return (
        count_row_occurrences(stats, rows_per_task)
        .withColumn("load_date", utc_date("loaded_at"))
        .groupBy("load_date")
        .agg(
            F.sum(count).alias("row_count"),
            *(
                F.sum(F.when(cond, count).otherwise(0)).alias(name)
                for name, cond in checks.items()
            ),
            F.sum(count - 1).alias("repeated_rows"),
        )
    )


def reporting_lag(stats: DataFrame) -> DataFrame:
    """Return the rows loaded per month and ``lag_days``, with the cumulative share loaded.

    Shows how long to wait before treating a daily report as final. Shares are by row count and by
    cost; the cost share is null unless the month's cost is positive. Null dates are excluded.
    """
    running_window = Window.partitionBy("year", "month").orderBy("lag_days")
    month_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def running_share(metric: str) -> Column:
        total = F.sum(metric).over(month_window).cast("double")
        return F.when(
            total > 0, F.zeroifnull(F.sum(metric).over(running_window)) / total
        )

    lag_days = F.datediff(utc_date("loaded_at"), "date").alias("lag_days")
    return (
        stats.filter(F.isnotnull("date"))
        .groupBy(*year_and_month("date"), lag_days)
        .agg(F.count("*").alias("row_count"), F.sum("cost").alias("total_cost"))
        .withColumns(
            {
                "rows_loaded": running_share("row_count"),
                "cost_loaded": running_share("total_cost"),
            }
        )
    )
