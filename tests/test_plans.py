"""Check the physical plan properties that reports need to scale on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from daybook.operators.copies import count_row_occurrences
from daybook.operators.joins import null_safe_join
from daybook.plans.advertising.weather_effects import clicks_by_weather
from daybook.queries import QUERIES


def executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def tiny_skew_thresholds(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


def test_extreme_days_overall_uses_partial_group_limit_and_single_filtered_scan(
    spark, small_data
):
    plan = executed_plan(QUERIES["extreme_days_overall"](spark, small_data))
    assert re.search(r"WindowGroupLimit \[branch.*3, Partial", plan)
    assert plan.count("FileScan") == 1
    assert "DataFilters: [((temperature_2m_max" in plan


@pytest.mark.parametrize(
    "name", ["hottest_days", "windiest_days", "top_day_candidates", "extreme_days"]
)
def test_top_days_apply_group_limit_before_first_shuffle(spark, small_data, name):
    pre_shuffle_plan = executed_plan(QUERIES[name](spark, small_data)).rpartition(
        "Exchange"
    )[2]
    assert re.search(r"WindowGroupLimit .*dense_rank.*3, Partial", pre_shuffle_plan)


def test_ad_quality_profile_has_no_aggregation_in_scan_stage(spark, odd_data):
    plan = executed_plan(QUERIES["ad_quality_profile"](spark, odd_data))
    assert "Aggregate" not in plan.rpartition("Exchange")[2]


def test_only_hot_keys_are_partially_aggregated_before_shuffle(spark):
    df = spark.range(6_000).selectExpr("if(id % 2 = 0, 0, id) AS value")
    other_keys_plan, hot_key_plan, _ = executed_plan(
        count_row_occurrences(df, 1_000)
    ).split("Range")
    assert "Filter NOT" in other_keys_plan
    assert "Aggregate" not in other_keys_plan.rpartition("Exchange")[2]
    assert "partial_count" in hot_key_plan.rpartition("Exchange")[2]


def test_null_safe_join_to_group_totals_splits_skewed_partition(
    spark, tiny_skew_thresholds
):
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, 0, id % 5000) AS g", "id")
    df = df.withColumn(
        "padding", F.when(F.col("g") == 0, F.md5(F.col("id").cast("string")))
    )
    assert "skew=true" in executed_plan(
        null_safe_join(df, df.groupBy("g").count(), ["g"])
    )


def test_weather_join_splits_skewed_location_partition(spark, tiny_skew_thresholds):
    ids_df = spark.range(20_000)
    date_expr = "date_add(DATE '2024-01-01', int(id div 20000)) AS date"
    stats_df = ids_df.selectExpr(
        date_expr, "id AS campaign_id", "id AS clicks", "decimal(id) AS cost"
    )
    campaigns_df = ids_df.selectExpr(
        "id AS campaign_id", "if(id % 10 > 0, 0, id) AS location_id"
    )
    weather_df = ids_df.selectExpr(
        "id AS location_id",
        date_expr,
        "int(id % 3) AS weather_code",
        "double(id) AS temperature_2m_max",
    )
    assert "skew=true" in executed_plan(
        clicks_by_weather(stats_df, campaigns_df, weather_df)
    )
