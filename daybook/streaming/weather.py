"""Streaming jobs that maintain weather tables from requests, responses and daily records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import SECONDS_PER_DAY, floor_div
from daybook.functions.measures import DEFAULT_RULES, DayRules
from daybook.plans.weather import report
from daybook.plans.weather.history import LocationBuckets, WeatherHistory
from daybook.schemas import BIGINT, BOOLEAN, TIMESTAMP, struct
from daybook.sources.parquet_table import ParquetTable
from daybook.streaming.job import StreamingJob
from daybook.workspace import stage

REQUEST_OUTCOMES_SCHEMA = struct(
    request_id=BIGINT,
    location_id=BIGINT,
    requested_at=TIMESTAMP,
    answered=BOOLEAN,
    wait_seconds=BIGINT,
    fetched_at=TIMESTAMP,
    request_day=BIGINT,
)

_MICROS_PER_SECOND = 1_000_000


class WeatherUpsertJob(StreamingJob):
    """Upserts responses into a ``WeatherHistory`` as they arrive."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: LocationBuckets = LocationBuckets(),
    ):
        super().__init__(spark, folder)
        self.history = WeatherHistory(spark, folder, buckets)
        self.history.days.ensure()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.history.merge(batch_df)

    def result(self) -> DataFrame:
        return self.history.read()


class WeatherReportJob(StreamingJob):
    """Reports each location's sunny, warm and extreme days from possibly duplicated daily rows.

    Instead of storing every row, the job keeps a digest per location and month. Reports are
    recomputed only for the locations in a batch, and only their buckets are read and rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: DayRules = DEFAULT_RULES,
        buckets: LocationBuckets = LocationBuckets(),
    ):
        super().__init__(spark, folder)
        self.rules, self.buckets = rules, buckets
        make_table = partial(ParquetTable, spark, layout=str(buckets))
        by_month = buckets.with_month("month_end")
        self.digests = make_table(
            f"{folder}/digests", report.DIGEST_SCHEMA, partition_by=by_month
        )
        self.reports = make_table(
            f"{folder}/report", report.REPORT_SCHEMA, partition_by=buckets.bucket()
        )
        self.reports.ensure()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_digests_df = stage(report.build_monthly_digests(batch_df, self.rules))
        affected_partitions = self.digests.merge(
            new_digests_df, partial(report.merge_digests, rules=self.rules)
        )
        buckets = set(map(self.buckets.bucket_of, affected_partitions))
        bucket_partitions = {
            p for p in self.digests.partitions() if self.buckets.bucket_of(p) in buckets
        }
        changed_ids_df = new_digests_df.select("location_id").distinct()
        digests_df = self.digests.read(bucket_partitions).join(
            changed_ids_df, "location_id", "left_semi"
        )
        unchanged_df = self.reports.read(buckets).join(
            changed_ids_df, "location_id", "left_anti"
        )
        recomputed_df = report.build_report_from_digests(digests_df, self.rules)
        self.reports.replace_partitions(unchanged_df.union(recomputed_df), buckets)

    def result(self) -> DataFrame:
        return self.reports.read()


class RequestOutcomesJob(StreamingJob):
    """Tracks whether each request was answered in time, from a ``union_request_events`` stream.

    A stream-stream outer join would need a watermark, which would delay the latest requests and
    drop late responses. Instead, a request is stored as unanswered on arrival and updated when its
    response arrives; a response that arrives first is buffered in the same table. The table is
    partitioned by request day, so a response within the deadline maps to one or two partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, deadline_seconds: int = 3600):
        super().__init__(spark, folder)
        self.deadline_seconds = deadline_seconds
        self.outcomes = ParquetTable(
            spark,
            f"{folder}/outcomes",
            REQUEST_OUTCOMES_SCHEMA,
            partition_by=F.col("request_day"),
        )
        self.outcomes.ensure()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        requested_at = F.unix_seconds("requested_at")
        fetched_at = F.unix_seconds("fetched_at")
        earliest_day, latest_day = (
            floor_div(
                F.coalesce(requested_at, fetched_at - wait_seconds), SECONDS_PER_DAY
            )
            for wait_seconds in (self.deadline_seconds, 0)
        )
        events_df = batch_df.withColumn(
            "request_day", F.explode(F.sequence(earliest_day, latest_day))
        )
        self.outcomes.merge(self._with_outcome(events_df), self._match)

    def result(self) -> DataFrame:
        requests_df = self.outcomes.read().filter(F.isnotnull("requested_at"))
        return requests_df.drop("fetched_at", "request_day")

    def _match(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.max(name).alias(name)
            for name in ("location_id", "requested_at", "fetched_at")
        )
        return self._with_outcome(
            df.groupBy("request_day", "request_id").agg(*agg_exprs)
        )

    def _with_outcome(self, df: DataFrame) -> DataFrame:
        wait_micros = F.unix_micros("fetched_at") - F.unix_micros("requested_at")
        within_deadline = wait_micros.between(
            0, self.deadline_seconds * _MICROS_PER_SECOND
        ).eqNullSafe(True)
        wait_seconds = F.when(
            within_deadline, floor_div(wait_micros, _MICROS_PER_SECOND)
        )
        return df.withColumns(
            {"answered": within_deadline, "wait_seconds": wait_seconds}
        )


def union_request_events(requests_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Union the request and response streams, filling each side's missing columns with nulls."""
    return requests_df.select("request_id", "location_id", "requested_at").unionByName(
        responses_df.select("request_id", "fetched_at"), allowMissingColumns=True
    )
