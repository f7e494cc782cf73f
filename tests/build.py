"""Helpers for building small test inputs."""

import datetime as dt
import json
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.schemas import DATASET_SCHEMAS

NAN = float("nan")
MOSCOW_OFFSET = 10_800


def day(text: str | None) -> dt.date | None:
    return text and dt.date.fromisoformat(text)


def utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def money(text: str | None) -> Decimal | None:
    return text and Decimal(text)


def ad_row(date, campaign_id, device, clicks, cost, loaded_at="2024-03-01") -> tuple:
    """Build an ``ad_stats`` row."""
    return day(date), campaign_id, device, clicks, money(cost), utc(loaded_at)


def correction_row(
    number, issued_at, date, campaign_id, device, clicks, cost, withdrawn=False
) -> tuple:
    """Build an ``ad_corrections`` row."""
    return (
        number,
        utc(issued_at),
        day(date),
        campaign_id,
        device,
        clicks,
        money(cost),
        withdrawn,
    )


def weather_row(
    location_id, date, code=3, high=15.0, wind=3.0, low=5.0, felt=14.0
) -> tuple:
    """Build a ``daily_weather`` row."""
    return location_id, day(str(date)), code, high, low, felt, 4.0, wind


def location(number, latitude=59.9, longitude=30.3, zone=None) -> tuple:
    """Build a ``locations`` row."""
    return number, f"place {number}", latitude, longitude, zone


def daily_series(
    first_day: str, highs: Sequence, offset: int = MOSCOW_OFFSET, **overrides
) -> dict:
    """Build a valid ``daily`` value from ``highs``. Use ``overrides`` to make it malformed."""
    start = int(utc(first_day).timestamp()) - offset
    codes = [0.0] * len(highs)
    other_variables = [[1.5] * len(highs)] * 4
    return {
        "time_start": start,
        "time_end": start + 86_400 * len(highs),
        "interval_seconds": 86_400,
        "variables": [codes, list(highs), *other_variables],
    } | overrides


def response_row(
    request_id, location_id, fetched_at, daily, offset=MOSCOW_OFFSET, elevation=5.0
) -> tuple:
    """Build a ``weather_responses`` row."""
    return (
        request_id,
        location_id,
        utc(fetched_at),
        59.9,
        30.3,
        elevation,
        "Zone",
        "Z",
        offset,
        daily,
    )


def body(daily: dict | None, offset: int = MOSCOW_OFFSET, **fields) -> str:
    """Build a JSON response body."""
    return json.dumps({"utc_offset_seconds": offset, "daily": daily, **fields})


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a dataset name or a DDL string."""
    struct = (
        DATASET_SCHEMAS[schema]
        if schema in DATASET_SCHEMAS
        else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(make_arrow_table(struct, rows), struct)


def write_rows(path: Path, dataset: str, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(DATASET_SCHEMAS[dataset], rows), path)


def write_datasets(folder: Path, datasets: Mapping[str, Iterable[tuple]]) -> str:
    for name, rows in datasets.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)
