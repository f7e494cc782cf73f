import urllib.error
import urllib.parse

import pytest
from pyspark.errors import PythonException

from daybook.schemas import MEASURES
from daybook.sources.fetch import FetchPolicy, call_with_retries, fetch_weather
from daybook.sources.service import HttpService, Reply
from tests.build import day, make_df, location
from tests.compare import assert_same_rows, collect_rows
from tests.services import FakeHttpResponse, LoggingService, dead_endpoint

AS_OF = day("2024-10-12")
REQUEST = {
    "location_id": 1,
    "latitude": 59.9,
    "longitude": 30.3,
    "start_date": "2024-08-12",
    "end_date": "2024-10-12",
    "daily": list(MEASURES),
    "wind_speed_unit": "ms",
    "timezone": "Etc/GMT+3",
}


def make_locations_df(spark, location_ids):
    return make_df(spark, "locations", map(location, location_ids))


@pytest.mark.parametrize(("failures", "fetched"), [(0, True), (5, True), (6, False)])
def test_retries_up_to_five_times_with_exponential_backoff(failures, fetched):
    def flaky_call(request, attempt):
        return Reply(200, "good") if attempt > failures else Reply(502, "bad")

    delays = []
    result = call_with_retries(REQUEST, flaky_call, delays.append, FetchPolicy())
    assert delays == pytest.approx([0.2, 0.4, 0.8, 1.6, 3.2][:failures])
    assert result["attempts"] == len(delays) + 1
    assert (result["fetched"], result["body"]) == (fetched, "good" if fetched else None)


def test_rerun_skips_already_fetched_locations(spark, tmp_path):
    service = LoggingService(tmp_path / "calls")
    landing_dir = str(tmp_path / "landing")
    first_run_df = fetch_weather(
        make_locations_df(spark, [1, 2, 3]), service, landing_dir, AS_OF
    )
    assert first_run_df.count() == first_run_df.count() == len(service.calls()) == 3

    second_run_df = fetch_weather(
        make_locations_df(spark, [2, 3, 4]), service, landing_dir, AS_OF
    )
    assert sorted(call[0] for call in service.calls()) == [1, 2, 3, 4]
    assert_same_rows(
        collect_rows(second_run_df),
        [(n, 1, True, 200, "2024-08-12") for n in (2, 3, 4)],
    )

    other_period_df = fetch_weather(
        make_locations_df(spark, [2]), service, landing_dir, AS_OF, months=1
    )
    assert collect_rows(other_period_df) == [(2, 1, True, 200, "2024-09-12")]


def test_interrupted_fetch_preserves_completed_batches(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    policy = FetchPolicy(max_concurrent_calls=2, calls_per_task=4)
    locations_df = make_locations_df(spark, range(24))
    baseline_service = LoggingService(tmp_path / "rehearsal")
    fetch_weather(
        locations_df, baseline_service, str(tmp_path / "other"), AS_OF, policy=policy
    )
    calls = baseline_service.calls()
    assert (
        max(
            sum(start <= timestamp < end for _, start, end in calls)
            for _, timestamp, _ in calls
        )
        <= 2
    )

    failing_service = LoggingService(tmp_path / "before", broken_location=calls[-1][0])
    with pytest.raises(PythonException, match="simulated stop"):
        fetch_weather(locations_df, failing_service, landing_dir, AS_OF, policy=policy)
    resumed_service = LoggingService(tmp_path / "after")
    result_df = fetch_weather(
        locations_df, resumed_service, landing_dir, AS_OF, policy=policy
    )
    assert sorted(row[0] for row in collect_rows(result_df)) == list(range(24))
    assert 0 < len(resumed_service.calls()) <= 12


def test_http_service_sends_query_params_and_passes_through_malformed_body():
    sent_params = []

    def endpoint(address, timeout):
        sent_params.append(
            dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(address).query))
        )
        return FakeHttpResponse(b"<html>")

    service = HttpService("https://weather.invalid/daily?plan=free", open_url=endpoint)
    assert service.call(REQUEST, 1) == Reply(200, "<html>")
    expected = {
        name: str(value) for name, value in REQUEST.items() if name != "location_id"
    }
    assert sent_params == [expected | {"plan": "free", "daily": ",".join(MEASURES)}]


def test_http_errors_are_returned_as_replies():
    def rate_limited_endpoint(address, timeout):
        raise urllib.error.HTTPError(address, 429, "slow down", None, None)

    url = "https://weather.invalid"
    assert HttpService(url, open_url=rate_limited_endpoint).call(REQUEST, 1) == Reply(
        429, None
    )
    assert HttpService(url, open_url=dead_endpoint).call(REQUEST, 1) == Reply(
        None, None
    )


@pytest.mark.parametrize("setting", [{"retries": -1}, {"max_concurrent_calls": 0}])
def test_rejects_invalid_fetch_policy(setting):
    with pytest.raises(ValueError):
        FetchPolicy(**setting)
