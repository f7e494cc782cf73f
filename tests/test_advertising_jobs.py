"""Tests for the persisted output and idempotency of the advertising jobs."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from daybook.plans.advertising import corrections, sql, stored_totals, totals
from daybook.plans.advertising.archive import StatisticsArchive
from daybook.sources.database import append_rows, read_table
from tests import odd_rows
from tests.build import ad_row, make_df, money, utc
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows

REPORT_SQL = {
    "daily_totals": sql.CAMPAIGN_DAILY_TOTALS,
    "device_clicks": sql.CAMPAIGN_DEVICE_CLICKS,
    "most_clicked": sql.MOST_CLICKED_CAMPAIGN,
    "most_expensive": sql.MOST_EXPENSIVE_CAMPAIGN,
}


@pytest.fixture
def stats(spark):
    return make_df(spark, "ad_stats", odd_rows.AD_STATS)


@pytest.fixture
def source(stats, database):
    """Return a database whose statistics table uses the export column names."""
    export_df = stats.drop("loaded_at").toDF(
        "Date", "CampaignId", "Device", "Clicks", "Cost"
    )
    append_rows(export_df, database, "Statistics")
    return database


@pytest.mark.parametrize("hot_date", ["2024-01-15", None])
def test_skewed_date_is_split_across_read_partitions(spark, database, hot_date):
    rows = [ad_row(hot_date, n % 7 or None, "", n - 50, None) for n in range(600)]
    rows += [
        ad_row(f"2024-01-{n % 30 + 1:02}", n, "", None, "1.00") for n in range(400)
    ]
    append_rows(
        make_df(spark, "ad_stats", rows).drop("loaded_at").repartition(4),
        database,
        "skewed",
    )
    scan_df = read_table(spark, replace(database, readers=6), "skewed", "date")
    partition_sizes = [
        count for _, count in scan_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        database.writers == 4
        and len(partition_sizes) == 6
        and max(partition_sizes) < 250
    )
    assert_same_rows(collect_rows(scan_df), [row[:5] for row in rows])


def test_maintenance_compacts_small_files_and_expires_only_its_own_superseded_files(
    spark, tmp_path, stop_at_commit
):
    initial_rows = [
        ad_row("2001-01-01", 1, "", 1, None),
        ad_row("2024-01-01", 1, "", 2, None),
    ] * 2
    late_rows = [
        ad_row("2024-01-02", 1, " x", 3, None),
        ad_row(None, None, None, None, None),
    ]
    archive = StatisticsArchive(spark, str(tmp_path))
    for batch_id, rows in [(1, initial_rows), (2, late_rows), (2, late_rows)]:
        archive.load(make_df(spark, "ad_stats", rows), batch_id)
    unchanged_dirs = archive.table.folders({"200101", "0"})

    with stop_at_commit():
        archive.maintain(expire=True)
    assert_same_rows(collect_rows(archive.table.read()), initial_rows + late_rows)
    superseded = archive.maintain()
    assert len(superseded) == 3
    assert StatisticsArchive(spark, str(tmp_path)).maintain(expire=True) == superseded

    assert archive.maintain(expire=True) == archive.maintain(expire=True) == []
    assert archive.table.folders({"200101", "0"}) == unchanged_dirs
    files = list(tmp_path.rglob("*.parquet"))
    assert (len(files), sum(pq.read_metadata(file).num_rows for file in files)) == (
        3,
        6,
    )
    assert_same_rows(collect_rows(archive.table.read()), initial_rows + late_rows)


def test_corrections_are_order_independent(spark, stats, odd_data, tmp_path):
    corrections_df = make_df(spark, "ad_corrections", odd_rows.AD_CORRECTIONS)
    table = corrections.metrics_table(spark, str(tmp_path))
    for batch_filter in (
        "correction_id IN (3, 5, 7, 8)",
        "correction_id NOT IN (3, 5, 7)",
    ):
        corrections.initialise_metrics(table, stats)
        corrections.apply_corrections(table, corrections_df.filter(batch_filter))
    assert_matches_sql(
        corrections.read_current_metrics(table), sql.AD_CORRECTIONS_MERGE, odd_data
    )


def test_refresh_adds_late_rows_once_and_leaves_other_months_unchanged(
    spark, tmp_path, stop_at_commit
):
    initial_rows = [
        ad_row("2024-01-05", 1, "", 5, None, loaded_at="2024-01-06"),
        ad_row("2024-02-05", 1, "", 7, "7.00", loaded_at="2024-02-06"),
    ]
    late_row = ad_row("2024-01-09", 1, "", 1, "2.00", loaded_at="2024-03-01")
    all_stats_df = make_df(spark, "ad_stats", [*initial_rows, late_row])
    table = stored_totals.monthly_totals_table(spark, str(tmp_path))
    stored_totals.refresh_totals(table, make_df(spark, "ad_stats", initial_rows))
    february_dirs = table.folders({"202402"})

    with stop_at_commit():
        stored_totals.refresh_totals(table, all_stats_df)
    stored_totals.refresh_totals(table, all_stats_df)
    refreshed_dirs = table.folders()
    stored_totals.refresh_totals(table, all_stats_df)

    assert table.folders() == refreshed_dirs
    assert table.folders({"202402"}) == february_dirs != []
    assert sorted(collect_rows(table.read())) == [
        (2024, 1, 1, 6, money("2.00"), utc("2024-03-01")),
        (2024, 2, 1, 7, money("7.00"), utc("2024-02-06")),
    ]
