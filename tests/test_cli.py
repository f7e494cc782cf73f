import pytest

from daybook.cli import main
from daybook.errors import LoadError
from daybook.plans.advertising.sql import AD_REPORTS_PUBLISH
from daybook.plans.weather.sql import WEATHER_REPORT
from daybook.queries import QUERIES
from daybook.sources.database import append_rows
from daybook.sources.datasets import read_dataset
from daybook.sources.parquet_table import read_published
from tests.build import body, daily_series, write_rows
from tests.compare import assert_matches_sql


def test_list_prints_all_query_names(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_query_prints_result(spark, odd_data, capsys):
    main(["query", "hottest_days", "--data", odd_data])
    assert "3 сентября 2024" in capsys.readouterr().out


def test_weather_job_loads_single_location_as_of_today(spark, tmp_path, capsys):
    reply = (0, 1, 200, body(daily_series("2024-09-01", [19.5, 25.0])))
    write_rows(tmp_path / "replies", "service_replies", [reply])
    main(
        f"""weather --place 59.94 30.31 --replies {tmp_path}/replies --landing {tmp_path}/landing
        --catalog --table one_place""".split()
    )
    assert "2 сентября 2024, 1 сентября 2024" in capsys.readouterr().out
    assert spark.table("one_place").count() == 2


def test_weather_job_rejects_mostly_invalid_replies_unless_threshold_is_lowered(
    spark, odd_data, tmp_path
):
    command = f"""weather --locations {odd_data}/locations.parquet --as-of 2024-10-12
        --replies {odd_data}/service_replies.parquet --landing {tmp_path}/landing
        --target {tmp_path}/days --output {tmp_path}/report""".split()
    with pytest.raises(LoadError, match="only 3 of 13"):
        main(command)
    main([*command, "--min-sound-share", "0.2"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/report"), WEATHER_REPORT, odd_data
    )
    assert read_published(spark, f"{tmp_path}/days").count() == 7


def test_ad_reports_read_from_jdbc_source(spark, odd_data, database, tmp_path):
    append_rows(read_dataset(spark, odd_data, "ad_stats"), database, "ad_stats")
    command = f"ad-reports --jdbc-url {database.url} --target {tmp_path} --output {tmp_path}/out"
    main(command.split())
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), AD_REPORTS_PUBLISH, odd_data
    )
