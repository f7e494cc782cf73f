"""Check that streaming jobs match batch results regardless of arrival order or restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from daybook.errors import LoadError
from daybook.streaming import files, sql
from daybook.streaming.advertising import (
    DailyTotalsJob,
    MonthlyLeadersJob,
    SlidingClicksJob,
)
from daybook.streaming.files import replay_dataset, watch_folder
from daybook.streaming.weather import (
    RequestOutcomesJob,
    WeatherReportJob,
    WeatherUpsertJob,
    union_request_events,
)
from tests import odd_rows
from tests.build import (
    ad_row,
    make_df,
    money,
    response_row,
    utc,
    weather_row,
    write_rows,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows

REQUESTS_AND_RESPONSES = ["weather_requests", "weather_responses"]
JOBS = {
    DailyTotalsJob: (["ad_stats"], sql.STREAM_CAMPAIGN_DAILY_TOTALS),
    MonthlyLeadersJob: (["ad_stats"], sql.STREAM_MONTHLY_LEADERS),
    SlidingClicksJob: (["ad_stats"], sql.STREAM_DEVICE_SLIDING_CLICKS),
    WeatherUpsertJob: (["weather_responses"], sql.STREAM_WEATHER_UPSERT),
    WeatherReportJob: (["daily_weather"], sql.STREAM_WEATHER_REPORT),
    RequestOutcomesJob: (REQUESTS_AND_RESPONSES, sql.STREAM_REQUEST_OUTCOMES),
}


def read_input_stream(spark, input_dir, datasets):
    streams = [
        watch_folder(spark, str(input_dir / name), name, bytes_per_batch=1)
        for name in datasets
    ]
    return union_request_events(*streams) if len(streams) > 1 else streams[0]


@pytest.mark.parametrize("job_type", JOBS)
def test_recovers_from_failure_between_write_and_checkpoint_commit(
    spark, odd_data, tmp_path, job_type
):
    datasets, reference_sql = JOBS[job_type]
    for name in datasets:
        rows = random.Random(1).sample(
            odd_rows.DATASETS[name], len(odd_rows.DATASETS[name])
        )
        for part in range(3):
            write_rows(tmp_path / name / f"{part}.parquet", name, rows[part::3])

    class FailingJob(job_type):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("simulated stop")

    with pytest.raises(StreamingQueryException, match="simulated stop"):
        FailingJob(spark, str(tmp_path / "job")).catch_up(
            read_input_stream(spark, tmp_path, datasets)
        )
    result_df = job_type(spark, str(tmp_path / "job")).catch_up(
        read_input_stream(spark, tmp_path, datasets)
    )
    assert_matches_sql(result_df, reference_sql, odd_data)


def test_refund_changes_cost_leader_in_running_job(spark, tmp_path):
    job = MonthlyLeadersJob(spark, str(tmp_path / "job"))
    initial_rows = [
        ad_row("2024-01-01", 1, "", 9, "9.00"),
        ad_row("2024-01-02", 2, "", 5, "5.00"),
    ]
    write_rows(tmp_path / "ad_stats" / "0.parquet", "ad_stats", initial_rows)
    query = job.start(
        read_input_stream(spark, tmp_path, ["ad_stats"]), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert collect_rows(job.result().select("campaign_id")) == [(1,), (1,)]
        write_rows(
            tmp_path / "refund.parquet",
            "ad_stats",
            [ad_row("2024-01-03", 1, "", 0, "-8.00")],
        )
        (tmp_path / "refund.parquet").rename(tmp_path / "ad_stats" / "1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        collect_rows(job.result()),
        [
            (2024, 1, "clicks", 1, 9, money("1.00")),
            (2024, 1, "cost", 2, 5, money("5.00")),
        ],
    )


def test_leaders_recover_from_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    job = MonthlyLeadersJob(spark, str(tmp_path))
    batch_df = make_df(spark, "ad_stats", [ad_row(None, 1, "", 9, "9.00")])
    with monkeypatch.context() as patch:
        patch.setattr(job.leaders, "replace_partitions", lambda *args: None)
        job.apply(batch_df, 0)
    job.apply(batch_df, 0)
    assert collect_rows(job.result().select("year", "total_clicks")) == [
        (None, 9),
        (None, 9),
    ]


def test_rejects_stale_checkpoint(spark, tmp_path):
    job = DailyTotalsJob(spark, str(tmp_path))
    batch_df = make_df(spark, "ad_stats", [ad_row("2024-01-01", 1, "", 9, "9.00")])
    job.apply(batch_df, 5)
    with pytest.raises(LoadError, match="checkpoint"):
        job.apply(batch_df, 0)


def test_rejects_new_checkpoint_when_table_has_committed_batch_zero(spark, tmp_path):
    rows = [ad_row("2024-01-01", 1, "", 9, "9.00")]
    write_rows(tmp_path / "ad_stats" / "0.parquet", "ad_stats", rows)
    first_job, second_job = (
        DailyTotalsJob(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    first_job.catch_up(read_input_stream(spark, tmp_path, ["ad_stats"]))
    second_job.totals = first_job.totals
    with pytest.raises(LoadError, match="another checkpoint"):
        second_job.apply(make_df(spark, "ad_stats", rows), 0)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        second_job.catch_up(read_input_stream(spark, tmp_path, ["ad_stats"]))


def test_single_location_batch_rewrites_one_report_bucket(spark, tmp_path):
    job = WeatherReportJob(spark, str(tmp_path))
    job.apply(
        make_df(
            spark, "daily_weather", [weather_row(n, "2024-01-01", 0) for n in range(40)]
        ),
        0,
    )
    initial_dirs = set(job.reports.folders())
    job.apply(make_df(spark, "daily_weather", [weather_row(7, "2024-02-01", 0)]), 1)
    assert (len(initial_dirs), len(initial_dirs & set(job.reports.folders()))) == (4, 3)
    sunny_days = dict(collect_rows(job.result().select("location_id", "sunny_days")))
    assert sunny_days == dict.fromkeys(range(40), 1) | {7: 2}


def test_processes_late_file_regardless_of_modification_time(spark, tmp_path):
    job = DailyTotalsJob(spark, str(tmp_path / "job"))
    rows = [ad_row("2024-01-01", 1, "", 9, None)]
    for name, modified_at in [("new", "2024-06-01"), ("old", "2020-01-01")]:
        path = tmp_path / "ad_stats" / f"{name}.parquet"
        write_rows(path, "ad_stats", rows)
        os.utime(path, (utc(modified_at).timestamp(),) * 2)
        totals_df = job.catch_up(read_input_stream(spark, tmp_path, ["ad_stats"]))
    assert collect_rows(totals_df.select("total_clicks")) == [(18,)]


def test_matches_response_to_request_regardless_of_arrival_order(spark, tmp_path):
    job = RequestOutcomesJob(spark, str(tmp_path / "job"))
    requested_at = utc("2024-01-01")

    def ingest_events(request_id, answered_id):
        rows = [(request_id, 7, requested_at, 2)], [
            response_row(answered_id, 7, "2024-01-01 01:00", None)
        ]
        for name, new_rows in zip(REQUESTS_AND_RESPONSES, rows):
            write_rows(tmp_path / name / f"{request_id}.parquet", name, new_rows)
        return sorted(
            collect_rows(
                job.catch_up(read_input_stream(spark, tmp_path, REQUESTS_AND_RESPONSES))
            )
        )

    assert ingest_events(request_id=1, answered_id=2) == [
        (1, 7, requested_at, False, None)
    ]
    assert ingest_events(request_id=2, answered_id=1) == [
        (1, 7, requested_at, True, 3600),
        (2, 7, requested_at, True, 3600),
    ]


def test_replay_delivers_all_rows_across_multiple_batches(spark, odd_data, tmp_path):
    batch_sizes = []

    class RowCountingJob(SlidingClicksJob):
        def apply(self, batch_df, batch_id):
            batch_sizes.append(batch_df.count())

    RowCountingJob(spark, str(tmp_path)).catch_up(
        replay_dataset(spark, odd_data, "ad_stats")
    )
    assert len(batch_sizes) == 3
    assert sum(batch_sizes) == len(odd_rows.AD_STATS)


def test_replays_multi_file_table_in_place_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    for part in range(5):
        path = tmp_path / "ad_stats.parquet" / f"{part}.parquet"
        write_rows(path, "ad_stats", odd_rows.AD_STATS[part::5])
    monkeypatch.setattr(files, "BYTES_PER_BATCH", 100)
    monkeypatch.delattr(files, "new_folder")
    job = DailyTotalsJob(spark, str(tmp_path / "job"))
    totals_df = job.catch_up(replay_dataset(spark, str(tmp_path), "ad_stats"))
    assert list(job.totals.progress().values()) == [4]
    assert_matches_sql(totals_df, sql.STREAM_CAMPAIGN_DAILY_TOTALS, str(tmp_path))
