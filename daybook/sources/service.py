"""Weather service request parameters and clients, for live HTTP calls and recorded replies."""

from __future__ import annotations

import datetime as dt
import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import SECONDS_PER_DAY, iso_date
from daybook.schemas import MEASURES, RESPONSE_METADATA

# The public endpoint for historical daily weather.
DEFAULT_URL = "https://historical-forecast-api.open-meteo.com/v1/forecast"

# Request defaults: months of history, time zone and wind speed unit.
DEFAULT_MONTHS = 2
DEFAULT_TIMEZONE = "Europe/Moscow"
WIND_SPEED_UNIT = "ms"

HTTP_OK = 200

REQUEST_PARAMETERS = (
    "latitude",
    "longitude",
    "start_date",
    "end_date",
    "daily",
    "wind_speed_unit",
    "timezone",
)


def request_parameters(start_date: Column, end_date: Column) -> list[Column]:
    """Build a location's ``REQUEST_PARAMETERS`` columns for an inclusive date range."""
    return [
        F.col("latitude"),
        F.col("longitude"),
        iso_date(start_date).alias("start_date"),
        iso_date(end_date).alias("end_date"),
        F.lit(list(MEASURES)).alias("daily"),
        F.lit(WIND_SPEED_UNIT).alias("wind_speed_unit"),
        F.coalesce("timezone", F.lit(DEFAULT_TIMEZONE)).alias("timezone"),
    ]


class Reply(NamedTuple):
    """The result of one attempt. ``status`` is ``None`` if the connection failed."""

    status: int | None = None
    body: str | None = None


class WeatherService(Protocol):
    """Weather client interface. ``call`` and ``wait`` run on executors and must be picklable."""

    def prepare(self, requests: DataFrame, max_attempts: int) -> DataFrame:
        """Add any columns that ``call`` needs for attempts numbered up to ``max_attempts``."""

    def call(self, request: Mapping[str, Any], attempt: int) -> Reply:
        """Make one attempt, numbered from 1. A successful body is JSON in the response schema."""

    def wait(self, seconds: float) -> None:
        """Wait before the next attempt."""


@dataclass(frozen=True)
class RecordedService:
    """Offline client that replays a table of ``(location_id, attempt, status, body)``."""

    replies: DataFrame

    def prepare(self, requests: DataFrame, max_attempts: int) -> DataFrame:
        """Join each request to its recorded replies up to ``max_attempts``, nulling error bodies."""
        recorded_df = (
            self.replies.filter(F.col("attempt").between(1, max_attempts))
            .withColumn("body", F.when(F.col("status") == HTTP_OK, F.col("body")))
            .groupBy("location_id")
            .agg(F.collect_set(F.struct("attempt", "status", "body")).alias("recorded"))
        )
        return requests.join(recorded_df, "location_id", "left")

    @staticmethod
    def call(request: Mapping[str, Any], attempt: int) -> Reply:
        for reply in request["recorded"] or ():
            if reply["attempt"] == attempt:
                return Reply(reply["status"], reply["body"])
        return Reply()

    @staticmethod
    def wait(seconds: float) -> None:
        """Do nothing, since recorded replies need no backoff."""


@dataclass(frozen=True)
class HttpService:
    """HTTP client for a daily weather endpoint that takes ``REQUEST_PARAMETERS`` as a query string.

    The endpoint returns JSON whose ``daily`` object holds a ``time`` array of local dates and one
    named array per requested measure.
    """

    url: str = DEFAULT_URL
    timeout_seconds: float = 30.0
    open_url: Callable[..., Any] = urllib.request.urlopen

    def prepare(self, requests: DataFrame, max_attempts: int) -> DataFrame:
        return requests

    def call(self, request: Mapping[str, Any], attempt: int) -> Reply:
        query = {name: request[name] for name in REQUEST_PARAMETERS}
        query["daily"] = ",".join(query["daily"])
        request_url = (
            self.url + ("&" if "?" in self.url else "?") + urllib.parse.urlencode(query)
        )
        try:
            with self.open_url(request_url, timeout=self.timeout_seconds) as response:
                body = response.read().decode(errors="replace")
                return Reply(response.status, _normalize_response_body(body))
        except urllib.error.HTTPError as error:
            return Reply(error.code)
        except (OSError, http.client.HTTPException):
            return Reply()

    def wait(self, seconds: float) -> None:
        time.sleep(seconds)


def _normalize_response_body(body: str) -> str:
    """Convert named arrays to a time axis and positional arrays, keeping the original ``dates``.

    A body with any other structure is returned unchanged, to be rejected with a reason downstream.
    """
    try:
        payload = json.loads(body)
        offset = payload["utc_offset_seconds"]
        daily = payload["daily"]
        epoch_days = [
            (dt.date.fromisoformat(day) - dt.date(1970, 1, 1)).days
            for day in daily["time"]
        ]
        series = {
            "time_start": min(epoch_days, default=0) * SECONDS_PER_DAY - offset,
            "time_end": (max(epoch_days, default=-1) + 1) * SECONDS_PER_DAY - offset,
            "interval_seconds": SECONDS_PER_DAY,
            "variables": [daily[name] for name in MEASURES],
        }
    except (ValueError, KeyError, TypeError):
        return body
    metadata = {name: payload.get(name) for name in RESPONSE_METADATA}
    return json.dumps(metadata | {"daily": series, "dates": daily["time"]})
