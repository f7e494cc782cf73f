"""Check that approximate aggregates match exact results within their stated error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from daybook.plans.advertising import estimates
from daybook.plans.advertising.queries import (
    approx_active_campaigns,
    approx_click_price_quantiles,
)
from daybook.plans.weather.queries import approx_weather_quantiles
from daybook.plans.weather.sql import DAYS
from daybook.schemas import TEMP_MAX, WIND_SPEED_MAX
from tests.compare import assert_same_rows, query_rows, collect_rows


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_campaign_estimates_are_within_tolerance(spark, data_dir):
    expected = query_rows(
        """
        WITH cells AS (SELECT DISTINCT date, campaign_id FROM ad_stats
                       WHERE clicks > 0 AND campaign_id IS NOT NULL)
        SELECT d.date, count(*) FILTER (c.date = d.date), count(DISTINCT campaign_id)
        FROM (SELECT DISTINCT date FROM cells) d JOIN cells c ON d.date - c.date BETWEEN 0 AND 29
        GROUP BY d.date ORDER BY d.date
        """,
        data_dir,
    )
    actual = sorted(collect_rows(approx_active_campaigns(spark, data_dir)))
    assert [row[0] for row in actual] == [row[0] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[1:] == pytest.approx(expected_row[1:], rel=0.05, abs=2)


def test_large_counts_are_within_tolerance_and_ignore_duplicates_and_row_order(spark):
    stats_df = spark.range(0, 120_000, numPartitions=1).selectExpr(
        "date_add(DATE '2024-01-01', int(id div 40000)) AS date",
        "id - 30000 * (id div 40000) AS campaign_id",
        "1L AS clicks",
    )
    actual = sorted(collect_rows(estimates.estimate_active_campaigns(stats_df)))
    assert [row[1] for row in actual] == pytest.approx([40_000] * 3, rel=0.05)
    assert [row[2] for row in actual] == pytest.approx(
        [40_000, 50_000, 60_000], rel=0.05
    )
    assert (
        sorted(
            collect_rows(
                estimates.estimate_active_campaigns(
                    stats_df.union(stats_df).repartition(5)
                )
            )
        )
        == actual
    )


def test_click_price_quantiles_match_exact_values(spark, data_dir):
    expected = query_rows(
        """
        SELECT campaign_id, sum(clicks)::BIGINT, min(price) FILTER (reached >= 0.5 * total),
               min(price) FILTER (reached >= 0.9 * total)
        FROM (SELECT *, cost::DOUBLE / clicks AS price,
                     sum(clicks) OVER (PARTITION BY campaign_id ORDER BY price) AS reached,
                     sum(clicks) OVER (PARTITION BY campaign_id) AS total
              FROM ad_stats WHERE clicks > 0 AND cost IS NOT NULL AND campaign_id IS NOT NULL)
        GROUP BY campaign_id
        """,
        data_dir,
    )
    assert_same_rows(
        collect_rows(approx_click_price_quantiles(spark, data_dir)), expected
    )


def test_weather_quantiles_are_within_rank_error(spark, data_dir):
    values_by_group = defaultdict(list)
    for measure in (TEMP_MAX, WIND_SPEED_MAX):
        sql = f"SELECT date, {measure} FROM ({DAYS}) WHERE {measure} IS NOT NULL"
        for date, value in query_rows(sql, data_dir):
            values_by_group[date.year, date.month, measure].append(value)

    actual = sorted(collect_rows(approx_weather_quantiles(spark, data_dir)))
    assert [row[:4] for row in actual] == sorted(
        (*k, p) for k in values_by_group for p in (5, 50, 95, 99)
    )
    for year, month, measure, percentile, count, estimate in actual:
        observations = np.array(values_by_group[year, month, measure])
        assert count == len(observations)
        assert (observations < estimate).mean() <= percentile / 100 + 0.005
        assert (observations <= estimate).mean() >= percentile / 100 - 0.005
