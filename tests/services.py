"""Test doubles for the weather service that require no network access."""

import datetime as dt
import io
import json
import sys
import time
import urllib.parse
from dataclasses import dataclass
from itertools import compress
from pathlib import Path

from pyspark import cloudpickle

from daybook.sources.service import Reply

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class LoggingService:
    """Fake service that logs each call's location and timing to a file, or raises for ``broken_location``."""

    log: Path
    broken_location: int | None = None

    def prepare(self, requests, max_attempts):
        return requests

    def call(self, request, attempt):
        if request["location_id"] == self.broken_location:
            raise InterruptedError("simulated stop")
        start_time = time.time()
        time.sleep(0.02)
        with self.log.open("a") as log_file:
            log_file.write(
                json.dumps([request["location_id"], start_time, time.time()]) + "\n"
            )
        return Reply(200, request["start_date"])

    def wait(self, seconds):
        raise AssertionError("no call fails")

    def calls(self) -> list[list]:
        return [json.loads(line) for line in self.log.read_text().splitlines()]


class FakeHttpResponse(io.BytesIO):
    status = 200


def warm_endpoint(address: str, timeout: float) -> FakeHttpResponse:
    """Return a synthetic API response with clear skies and a max temperature equal to the day of the month."""
    query = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(address).query))
    start_date, end_date = (
        dt.date.fromisoformat(query[param]) for param in ("start_date", "end_date")
    )
    days = [
        start_date + dt.timedelta(n) for n in range((end_date - start_date).days + 1)
    ]
    daily = {name: [0] * len(days) for name in query["daily"].split(",")}
    daily |= {
        "time": [str(day) for day in days],
        "temperature_2m_max": [day.day for day in days],
    }
    payload = {
        "latitude": float(query["latitude"]),
        "utc_offset_seconds": 10800,
        "daily": daily,
    }
    return FakeHttpResponse(json.dumps(payload).encode())


def dead_endpoint(address: str, timeout: float) -> FakeHttpResponse:
    raise ConnectionRefusedError


def endpoint_with_northern_outage(address: str, timeout: float) -> FakeHttpResponse:
    """Delegate to ``warm_endpoint``, but refuse connections for locations at 70 degrees north."""
    return (dead_endpoint if "latitude=70" in address else warm_endpoint)(
        address, timeout
    )


def patchy_endpoint(address: str, timeout: float) -> FakeHttpResponse:
    """Wrap ``endpoint_with_northern_outage``: omit the 5th of each month and return invalid JSON at the equator."""
    if "latitude=0" in address:
        return FakeHttpResponse(b"<html>")
    payload = json.load(endpoint_with_northern_outage(address, timeout))
    keep_mask = [not day.endswith("-05") for day in payload["daily"]["time"]]
    daily = {
        name: list(compress(values, keep_mask))
        for name, values in payload["daily"].items()
    }
    return FakeHttpResponse(json.dumps(payload | {"daily": daily}).encode())
