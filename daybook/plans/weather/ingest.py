"""Ingestion steps that parse, validate and decode raw replies into rows.

Invalid input is never silently dropped. It is written unchanged to a quarantine table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.concurrency import run_concurrently
from daybook.errors import LoadError, require_equal_counts
from daybook.functions.dates import epoch_date
from daybook.schemas import MEASURES, RESPONSE_METADATA
from daybook.sources.parquet_table import publish
from daybook.sources.replies import parse_replies
from daybook.sources.responses import (
    VALID,
    time_axis_length,
    decode_steps,
    filter_valid_responses,
    step_local_date,
    get_invalid_responses,
    check_response,
)
from daybook.sources.service import HTTP_OK
from daybook.workspace import stage_and_count

_REPLY_KEY = ["location_id", "attempt"]


def ingest_replies(replies: DataFrame, folder: str) -> DataFrame:
    """Land successful replies and split them into typed responses and quarantined raw bodies.

    Writes the ``landed``, ``responses`` and ``quarantine`` tables under ``folder``. Returns one row
    per reply, read back from the last two, with ``parsed`` indicating which table it is in.
    """
    successful_df = replies.filter(F.col("status") == HTTP_OK).select(
        *_REPLY_KEY, "body"
    )
    landing_table = publish(
        successful_df.dropDuplicates(_REPLY_KEY), f"{folder}/landed"
    )

    is_malformed = ~F.col("parsed")
    staged_df, input_count = stage_and_count(
        parse_replies(landing_table.read()).withColumn(
            "body", F.when(is_malformed, F.col("body"))
        )
    )
    responses_table, quarantine_table = run_concurrently(
        replies.sparkSession,
        lambda: publish(staged_df.filter("parsed").drop("body"), f"{folder}/responses"),
        lambda: publish(
            staged_df.filter(is_malformed).select(*_REPLY_KEY, "body"),
            f"{folder}/quarantine",
        ),
    )
    result_df = (
        responses_table.read()
        .unionByName(
            quarantine_table.read().withColumn("parsed", F.lit(False)),
            allowMissingColumns=True,
        )
        .select(*_REPLY_KEY, "parsed", *RESPONSE_METADATA, "daily.*")
    )
    require_equal_counts(
        "parsed and quarantined replies", input_count, result_df.count()
    )
    return result_df


def validate_responses(
    responses: DataFrame, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Return each response's ``verdict`` and, if it is valid, its ``day_count``.

    Invalid responses overwrite the table at ``quarantine_path``. If ``strict`` is set, any invalid
    response raises ``LoadError``.
    """
    quarantine_table = publish(get_invalid_responses(responses), quarantine_path)
    if strict and (invalid_count := quarantine_table.read().count()):
        raise LoadError(
            f"{invalid_count} responses are unsound; they are in {quarantine_path}"
        )
    return (
        responses.withColumn("verdict", check_response())
        .withColumn(
            "day_count",
            F.when(F.col("verdict") == VALID, time_axis_length()).cast("int"),
        )
        .select("request_id", "location_id", "verdict", "day_count")
        .distinct()
    )


def decode_series(responses: DataFrame, quarantine_path: str) -> DataFrame:
    """Decode responses of any interval into one row per time step, with UTC and local dates."""
    publish(get_invalid_responses(responses, local_days=False), quarantine_path)
    valid_df = filter_valid_responses(responses, local_days=False).dropDuplicates(
        ["request_id"]
    )
    return decode_steps(
        valid_df, "request_id", "location_id", "utc_offset_seconds"
    ).select(
        "request_id",
        "position",
        "location_id",
        F.timestamp_seconds("epoch_seconds").alias("instant"),
        epoch_date(F.col("epoch_seconds")).alias("utc_date"),
        step_local_date().alias("local_date"),
        *MEASURES,
    )
