"""Tests for weather job outputs, quarantine handling and idempotency."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.errors import LoadError
from daybook.functions.measures import DayRules
from daybook.plans.weather import extremes, frames, ingest, queries, sql
from daybook.plans.weather.days import count_days, deduplicate_days
from daybook.plans.weather.history import LocationBuckets, WeatherHistory
from daybook.plans.weather.repair import repair_history, get_or_create_history_table
from daybook.plans.weather.report import build_month_end_reports, build_weather_report
from daybook.schemas import DAY_KEY
from daybook.sources.fetch import FetchPolicy
from daybook.sources.parquet_table import ParquetTable, read_published
from daybook.sources.service import HttpService
from tests import odd_rows
from tests.build import (
    NAN,
    day,
    make_df,
    location,
    response_row,
    daily_series,
    utc,
    weather_row,
    write_datasets,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.services import dead_endpoint, patchy_endpoint, warm_endpoint

EXPECTED_VALIDATION_ERRORS = {
    4: "no_axis",
    10: "no_offset",
    11: "no_axis",
    12: "bad_interval",
    13: "bad_interval",
    14: "bad_interval",
    15: "bad_variables",
    16: "bad_variables",
    17: "bad_variables",
    18: "length_mismatch",
    19: "length_mismatch",
    20: "length_mismatch",
}

NO_BACKOFF_POLICY = FetchPolicy(backoff_factor=0, max_concurrent_calls=2)


@pytest.fixture
def odd(spark):
    return lambda name: make_df(spark, name, odd_rows.DATASETS[name])


def test_single_location_report_matches_expected_values(spark):
    weather_df = make_df(
        spark,
        "daily_weather",
        [
            weather_row(0, "2024-08-30", 0, 25.0, 3.0),
            weather_row(0, "2024-08-31", 1, 20.0, 4.0),
            weather_row(0, "2024-09-01", 2, 19.5, 12.0),
            weather_row(0, "2024-09-02", 3, 25.0, 5.0),
            weather_row(0, "2024-09-03", 0, 27.5, 9.0),
            weather_row(0, "2024-09-04", 61, 25.0, 2.5),
            weather_row(0, "2024-09-05", 95, -1.5, 15.5),
            weather_row(0, "2024-09-06", None, NAN, None),
        ],
    )
    days_df = deduplicate_days(weather_df.repartition(3))
    expected_labels = "3 сентября 2024, 30 августа 2024, 2 сентября 2024"
    assert collect_rows(build_weather_report(days_df)) == [(0, 3, 5, expected_labels)]
    assert collect_rows(count_days(weather_df, by=())) == [(8, 3, 5, 3)]
    assert (
        ", ".join(
            row[-1] for row in sorted(collect_rows(extremes.extreme_days(days_df)))
        )
        == expected_labels
    )


def test_backfill_with_custom_period_and_rules(odd, odd_data):
    rules = DayRules(sunny_codes=(2,), warm_from=25, extreme_days=5)
    statement = (
        sql.WEATHER_REPORT_BACKFILL.replace("2 MONTHS", "3 MONTHS")
        .replace("IN (0, 1)", "IN (2)")
        .replace(">= 20", ">= 25")
        .replace("[:3]", "[:5]")
    )
    assert_matches_sql(
        build_month_end_reports(odd("daily_weather"), 3, rules), statement, odd_data
    )


def test_overall_extreme_days_fall_back_to_days_with_missing_highs(spark):
    highs = [30.0, None, NAN, None, None, None]
    rows = [
        weather_row(n, f"2024-01-0{n + 1}", 3, high, float(n))
        for n, high in enumerate(highs)
    ]
    result_df = extremes.get_overall_extreme_days(
        make_df(spark, "daily_weather", rows + rows[:1] * 3)
    )
    assert sorted(collect_rows(result_df.select("position", "location_id"))) == [
        (1, 0),
        (2, 1),
        (3, 2),
    ]


def test_repair_inserts_fetched_days_and_records_failures_and_gaps(
    spark, tmp_path, stop_at_commit
):
    locations = [location(1), location(2, 70.0), location(3, 0.0), location(4, None)]
    existing_rows = [weather_row(1, "2024-01-03", high=NAN)] * 2 + [
        weather_row(9, "2020-01-01")
    ]
    target = get_or_create_history_table(
        spark, f"{tmp_path}/days", make_df(spark, "daily_weather", existing_rows)
    )
    start_date = day("2024-01-02")
    end_date = day("2024-01-06")

    def run_repair(endpoint):
        locations_df = make_df(spark, "locations", locations)
        service = HttpService(open_url=endpoint)
        return repair_history(
            locations_df,
            start_date,
            end_date,
            service,
            target,
            str(tmp_path),
            NO_BACKOFF_POLICY,
        )

    def read_sorted_rows(table_name, *columns):
        return sorted(
            collect_rows(
                read_published(spark, str(tmp_path / table_name)).select(*columns)
            )
        )

    with stop_at_commit():
        run_repair(patchy_endpoint)
    assert run_repair(patchy_endpoint) == 3
    assert read_sorted_rows(
        "days", "location_id", F.day("date"), "temperature_2m_max", "inserted"
    ) == [
        (1, 2, 2.0, True),
        (1, 3, None, False),
        (1, 4, 4.0, True),
        (1, 6, 6.0, True),
        (9, 1, 15.0, False),
    ]
    rejected = read_sorted_rows("rejected", "location_id", "attempts", "verdict")
    assert rejected == [(2, 12, "not_fetched"), (3, 2, "not_parsed")]
    assert read_sorted_rows("absent", "location_id", "day_count") == [
        (1, 1),
        (2, 5),
        (3, 5),
    ]
    assert (run_repair(warm_endpoint), run_repair(dead_endpoint)) == (11, 0)
    assert (
        read_sorted_rows("absent", "location_id")
        == read_sorted_rows("rejected", "location_id")
        == []
    )


def test_strict_validation_quarantines_full_responses_before_raising(
    spark, odd, tmp_path
):
    with pytest.raises(
        LoadError, match=f"{len(EXPECTED_VALIDATION_ERRORS)} responses are unsound"
    ):
        ingest.validate_responses(odd("weather_responses"), str(tmp_path), strict=True)
    responses_by_id = {row[0]: row for row in odd_rows.WEATHER_RESPONSES}
    assert_same_rows(
        collect_rows(read_published(spark, str(tmp_path))),
        [
            (*responses_by_id[request_id], verdict)
            for request_id, verdict in EXPECTED_VALIDATION_ERRORS.items()
        ],
    )

    valid_df = make_df(spark, "weather_responses", [responses_by_id[1]])
    assert collect_rows(
        ingest.validate_responses(valid_df, str(tmp_path), strict=True)
    ) == [(1, 1, "sound", 3)]


def test_ingest_quarantines_the_original_text(spark, odd, tmp_path):
    ingest.ingest_replies(odd("service_replies"), str(tmp_path))
    invalid_keys = {(6, 1), (7, 1), (8, 1), (9, 1), (10, 1), (99, 1), (99, 3)}
    assert_same_rows(
        collect_rows(read_published(spark, str(tmp_path / "quarantine"))),
        [
            (*row[:2], row[3])
            for row in odd_rows.SERVICE_REPLIES
            if row[:2] in invalid_keys
        ],
    )


def test_load_frames_loads_or_quarantines_every_row(spark, odd, tmp_path):
    target = ParquetTable(
        spark, str(tmp_path / "days"), frames.FRAME_DAYS_SCHEMA, DAY_KEY
    )
    frames.load_frames(odd("weather_frames"), target, str(tmp_path / "quarantine"))
    reasons_df = read_published(spark, str(tmp_path / "quarantine")).select(
        "row_id", "reason"
    )
    assert sorted(collect_rows(target.read().select("row_id"))) == [
        (2,),
        (5,),
        (6,),
        (7,),
    ]
    assert dict(collect_rows(reasons_df)) == {
        1: "no_location",
        **dict.fromkeys([3, 4], "repeated_day"),
        **dict.fromkeys(range(8, 15), "bad_date"),
    }


def test_history_is_consistent_after_interruptions_reruns_and_out_of_order_batches(
    spark, odd, odd_data, tmp_path, stop_at_commit
):
    responses_df = odd("weather_responses")
    history = WeatherHistory(spark, str(tmp_path))
    history.start_from(odd("daily_weather"))
    history.merge(responses_df.filter("request_id >= 3"))
    with stop_at_commit():
        history.merge(responses_df)

    history = WeatherHistory(spark, str(tmp_path))
    history.start_from(odd("daily_weather"))
    history.merge(responses_df.filter("request_id < 3 OR request_id > 15"))
    assert_matches_sql(history.read(), sql.WEATHER_UPSERT, odd_data)
    quarantined_df = history.quarantine.read().select("request_id", "verdict")
    assert_same_rows(
        collect_rows(quarantined_df), list(EXPECTED_VALIDATION_ERRORS.items())
    )


def test_large_single_location_merge_decodes_once_and_rewrites_only_its_bucket(
    spark, tmp_path
):
    history = WeatherHistory(spark, str(tmp_path))
    history.start_from(
        make_df(
            spark, "daily_weather", [weather_row(n, "2020-01-01") for n in range(40)]
        )
    )
    folders_before = set(history.days.folders())
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    ten_year_responses = [
        response_row(1, 7, "2024-01-01", daily_series("2014-01-01", [9.0] * 3652))
    ]
    responses_df = make_df(spark, "weather_responses", ten_year_responses)
    history.merge(responses_df.mapInArrow(count_rows_read, responses_df.schema))

    assert (len(folders_before), len(folders_before & set(history.days.folders()))) == (
        4,
        3,
    )
    assert history.read().count() == 39 + 3652
    # The input is scanned twice: once to decode the days and once to find responses to quarantine.
    assert rows_read.value == 2
    with pytest.raises(LoadError, match="4 location buckets"):
        WeatherHistory(spark, str(tmp_path), LocationBuckets(8)).merge(responses_df)


def test_skewed_location_revisions_are_merged_across_slices(
    spark, tmp_path, many_partitions
):
    def make_response(n, location_id):
        """Build the nth response, with highs that never, always or rarely change, or that revert."""
        highs = [
            1.0,
            float(n),
            float(n // 50),
            float(n // 7 % 2),
            None if n % 45 < 40 else 2.0,
        ]
        fetched_at = f"2024-09-01 10:{n % 140 // 3:02}"
        return response_row(
            n, location_id, fetched_at, daily_series("2024-08-01", highs[: 3 + n % 3])
        )

    rows = [
        make_response(n, location_id)
        for n, location_id in enumerate([2] * 140 + [1, 3] * 10)
    ]
    data_dir = write_datasets(tmp_path, {"weather_responses": rows + rows[:30]})
    result_df = queries.weather_revision_history(spark, data_dir)
    assert_matches_sql(result_df, sql.WEATHER_REVISION_HISTORY, data_dir)
