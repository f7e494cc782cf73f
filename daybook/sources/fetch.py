"""Call the weather service from the executors and write the outcomes to a landing directory.

A lazy plan would call the service again on every action, so the outcomes are persisted
immediately. Downstream steps and restarts read them from the landing directory.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.functions.dates import subtract_months
from daybook.operators.dedupe import keep_last
from daybook.schemas import BOOLEAN, INT, STRING, struct
from daybook.sources.files import HadoopFileSystem
from daybook.sources.replies import judge_replies
from daybook.sources.responses import VALID
from daybook.sources.service import (
    DEFAULT_MONTHS,
    HTTP_OK,
    Reply,
    WeatherService,
    request_parameters,
)
from daybook.workspace import new_folder

# The outcome of a request. Attempts accumulate across runs, so the latest has the highest count.
OUTCOME_FIELDS = {
    "attempts": INT,
    "fetched": BOOLEAN,
    "last_status": INT,
    "body": STRING,
}


@dataclass(frozen=True)
class FetchPolicy:
    """Retry, concurrency and batching settings for service calls.

    The delay before retry n is ``backoff_factor * 2 ** (n - 1)`` seconds. Outcomes are written in
    waves of about ``calls_per_task`` requests per task; a restart repeats at most one wave.
    """

    retries: int = 5
    backoff_factor: float = 0.2
    max_concurrent_calls: int = 8
    calls_per_task: int = 10_000

    def __post_init__(self) -> None:
        if min(self.retries, self.backoff_factor) < 0:
            raise ValueError("retries and backoff_factor must not be negative")
        if min(self.max_concurrent_calls, self.calls_per_task) < 1:
            raise ValueError(
                "max_concurrent_calls and calls_per_task must be at least 1"
            )


DEFAULT_POLICY = FetchPolicy()


def fetch_weather(
    locations: DataFrame,
    service: WeatherService,
    landing_dir: str,
    as_of: dt.date,
    months: int = DEFAULT_MONTHS,
    policy: FetchPolicy = DEFAULT_POLICY,
    retry_failed: bool = False,
) -> DataFrame:
    """Fetch each location's weather, write the outcomes under ``landing_dir`` and read them back.

    Locations that already have an outcome for this period are skipped, unless ``retry_failed`` is
    set and that outcome has no valid response.
    """
    parameters = request_parameters(subtract_months(F.lit(as_of), months), F.lit(as_of))
    requests = locations.select("location_id", *parameters)
    output_dir = f"{landing_dir}/{months}-months-to-{as_of.isoformat()}"
    validator = judge_replies if retry_failed else None
    return fetch_and_land(
        requests, ["location_id"], service, output_dir, policy, validator
    )


def fetch_and_land(
    requests: DataFrame,
    key: Sequence[str],
    service: WeatherService,
    output_dir: str,
    policy: FetchPolicy = DEFAULT_POLICY,
    validator: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Fetch pending requests into ``output_dir`` and return the latest outcome of every request.

    A request is pending if it has no stored outcome. If a ``validator`` is given to add the
    ``verdict`` column, requests with an invalid outcome are retried too.
    """
    spark, key = requests.sparkSession, list(key)
    schema = struct(
        **{name: requests.schema[name].dataType for name in key}, **OUTCOME_FIELDS
    )
    is_resuming = HadoopFileSystem(spark, output_dir).exists(output_dir)

    def read_outcomes() -> DataFrame:
        outcomes = spark.read.schema(schema).parquet(output_dir)
        return keep_last(outcomes, key, ["attempts"]) if is_resuming else outcomes

    pending_df = requests.withColumn("attempts", F.lit(0))
    if is_resuming:
        previous_df = (
            validator(read_outcomes())
            if validator
            else read_outcomes().withColumn("verdict", F.lit(VALID))
        )
        joined_df = requests.join(
            previous_df.select(*key, "attempts", "verdict"), key, "left"
        )
        pending_df = joined_df.where(~F.col("verdict").eqNullSafe(VALID))
    pending_count, max_prior_attempts = pending_df.agg(
        F.count("*"), F.zeroifnull(F.max("attempts"))
    ).first()
    wave_count = math.ceil(
        pending_count / (policy.max_concurrent_calls * policy.calls_per_task)
    )
    fetch_partition = partial(
        _fetch_batches, schema, call=service.call, wait=service.wait, policy=policy
    )
    for wave in _split_into_waves(
        service.prepare(pending_df, max_prior_attempts + policy.retries + 1), wave_count
    ):
        # Each task makes one call at a time, so the partition count limits concurrency.
        outcomes = wave.repartition(policy.max_concurrent_calls).mapInArrow(
            fetch_partition, schema
        )
        outcomes.write.parquet(output_dir, mode="append")
    return (
        read_outcomes().join(requests, key, "left_semi")
        if is_resuming
        else read_outcomes()
    )


def call_with_retries(
    request: Mapping[str, Any],
    call: Callable[[Mapping[str, Any], int], Reply],
    wait: Callable[[float], None],
    policy: FetchPolicy,
) -> dict[str, Any]:
    """Call until the status is 200 or retries are exhausted, and return the ``OUTCOME_FIELDS``.

    Attempt numbers continue from the request's ``attempts`` in previous runs.
    """
    first_attempt = (request.get("attempts") or 0) + 1
    retry_count = 0
    while (
        reply := call(request, first_attempt + retry_count)
    ).status != HTTP_OK and retry_count < policy.retries:
        wait(policy.backoff_factor * 2**retry_count)
        retry_count += 1
    return {
        "attempts": first_attempt + retry_count,
        "fetched": reply.status == HTTP_OK,
        "last_status": reply.status,
        "body": reply.body if reply.status == HTTP_OK else None,
    }


def _fetch_batches(
    schema: StructType, batches: Iterator[pa.RecordBatch], **how: Any
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        outcomes = [
            request | call_with_retries(request, **how) for request in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(outcomes, to_arrow_schema(schema))


def _split_into_waves(requests: DataFrame, wave_count: int) -> Iterator[DataFrame]:
    """Hash-partition the requests into waves, each of which reads only its own files."""
    if wave_count <= 1:
        yield requests
        return
    spark = requests.sparkSession
    staging_dir = new_folder(spark, "waves")
    bucketed_df = requests.withColumn(
        "wave", F.pmod(F.xxhash64("location_id"), wave_count)
    )
    bucketed_df.hint("rebalance", "wave").write.parquet(staging_dir, partitionBy="wave")
    staged_df = spark.read.schema(bucketed_df.schema).parquet(staging_dir)
    for wave in range(wave_count):
        yield staged_df.where(F.col("wave") == wave).drop("wave")
