"""Evaluate models on holdout data and check for data leakage."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.plans.advertising.demand import demand_index
from daybook.plans.advertising.forecast import forecast_clicks
from daybook.plans.advertising.queries import campaign_click_forecast
from daybook.plans.weather import climate, queries, sunny_model, temperature_models
from daybook.plans.weather.days import deduplicate_days
from daybook.plans.weather.sql import DAYS
from daybook.sources.datasets import read_dataset
from daybook.sources.parquet_table import publish
from tests.build import NAN, ad_row, day, make_df, weather_row
from tests.compare import assert_same_rows, query_rows, collect_rows

PROFILES_SCHEMA = "location_id bigint, " + ", ".join(
    f"{name} double" for name in climate.FEATURES
)


def test_forecast_beats_recent_mean_baseline_on_holdout(spark, medium_data):
    totals_sql = (
        "SELECT campaign_id, date, sum(clicks) AS total FROM ad_stats GROUP BY ALL"
    )
    daily_clicks = {
        (campaign, date): total
        for campaign, date, total in query_rows(totals_sql, medium_data)
    }
    recent_mean = dict(
        query_rows(
            f"""SELECT campaign_id, avg(total) FROM ({totals_sql})
            WHERE date BETWEEN '2024-07-21' AND '2024-08-17' AND campaign_id IS NOT NULL
            GROUP BY ALL HAVING count(total) >= 14""",
            medium_data,
        )
    )
    forecasts = collect_rows(campaign_click_forecast(spark, medium_data))

    dates = [day("2024-08-18") + dt.timedelta(n) for n in range(14)]
    expected = [
        (c, date, daily_clicks.get((c, date))) for c in recent_mean for date in dates
    ]
    assert_same_rows([row[:3] for row in forecasts], expected)
    scored = [
        (c, clicks, forecast)
        for c, _, clicks, forecast in forecasts
        if clicks is not None
    ]
    total_abs_error = sum(abs(clicks - forecast) for _, clicks, forecast in scored)
    assert total_abs_error <= 0.95 * sum(
        abs(clicks - recent_mean[c]) for c, clicks, _ in scored
    )


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_refunds_and_future_rows(
    spark,
):
    as_of = day("2024-08-17")
    past_dates = [as_of - dt.timedelta(n) for n in range(140)]
    rows = [
        ad_row(str(date), 1, "", 50 if date.weekday() > 4 else 100, None)
        for date in past_dates
    ]
    rows += [
        ad_row("2024-08-14", 1, "", 100_000, None),
        ad_row("2024-08-19", 1, "", 100_000, None),
    ]
    rows += [ad_row(str(date), 2, "", -3, None) for date in past_dates[:14]]
    rows += [
        ad_row(str(date), 3, "", 9 if n < 13 else None, None)
        for n, date in enumerate(past_dates)
    ]
    forecasts = collect_rows(
        forecast_clicks(make_df(spark, "ad_stats", rows), as_of, horizon_days=2)
    )
    by_weekday = {
        (campaign, date.weekday()): value for campaign, date, _, value in forecasts
    }
    assert by_weekday == pytest.approx(
        {(1, 6): 50, (1, 0): 100, (2, 6): 0, (2, 0): 0}, rel=0.15
    )


def test_forecast_uses_full_history(spark):
    as_of = day("2024-08-17")
    rows = [ad_row(str(as_of - dt.timedelta(n)), 1, "", 100, None) for n in range(28)]
    old_zero_click_sunday = ad_row("2020-01-05", 1, "", 0, None)
    baseline, with_old_row = (
        collect_rows(
            forecast_clicks(make_df(spark, "ad_stats", stats), as_of, horizon_days=1)
        )[0][-1]
        for stats in (rows, [*rows, old_zero_click_sunday])
    )
    assert with_old_row < 0.95 * baseline


def test_sunny_model_beats_base_rate_on_holdout(spark, medium_data):
    examples = query_rows(
        f"""WITH known AS (FROM ({DAYS}) WHERE weather_code IS NOT NULL)
        SELECT d.location_id, d.date, d.weather_code IN (0, 1)
        FROM known d JOIN known p ON p.location_id = d.location_id AND p.date = d.date - 1""",
        medium_data,
    )
    predictions = collect_rows(queries.next_day_sunny_model(spark, medium_data))
    assert_same_rows(
        [r[:3] for r in predictions],
        [e for e in examples if e[1] >= queries.HELD_OUT_FROM],
    )

    base_rate = np.mean(
        [sunny for _, date, sunny in examples if date < queries.HELD_OUT_FROM]
    )
    sunny, probability = np.array([row[2:] for row in predictions]).T
    assert ((0 <= probability) & (probability <= 1)).all()
    assert np.mean((sunny - probability) ** 2) <= 0.8 * np.mean(
        (sunny - base_rate) ** 2
    )


def test_sunny_model_has_no_same_day_or_future_data_leakage(spark, small_data):
    cutoff_date = day("2024-06-10")
    weather_df = deduplicate_days(read_dataset(spark, small_data, "daily_weather"))
    code = F.col("weather_code")
    perturbed_code = F.when(
        (F.col("date") >= cutoff_date) & code.isNotNull(), 99
    ).otherwise(code)

    def train_and_score(history_df):
        model = sunny_model.train_sunny_model(history_df, queries.HELD_OUT_FROM)
        scored_df = sunny_model.score_days(history_df, model, queries.HELD_OUT_FROM)
        return collect_rows(
            scored_df.filter(F.col("date") <= cutoff_date).drop("sunny")
        )

    baseline = train_and_score(weather_df)
    assert baseline
    assert_same_rows(
        train_and_score(weather_df.withColumn("weather_code", perturbed_code)), baseline
    )


def test_stored_coefficients_predict_apparent_temperature_for_new_rows(spark, tmp_path):
    training_rows = [
        weather_row(
            n,
            "2024-01-01",
            high=float(n),
            wind=float(n % 3),
            felt=1 + n - 2.0 * (n % 3),
        )
        for n in range(9)
    ]
    coefficients_df = temperature_models.fit_apparent_temperature(
        make_df(spark, "daily_weather", training_rows)
    )
    model_df = publish(coefficients_df, str(tmp_path)).read()
    new_df = make_df(
        spark,
        "daily_weather",
        [weather_row(1, "2025-01-01", high=30.0, wind=4.0, felt=NAN)],
    )
    estimated_df = temperature_models.estimate_apparent_temperature(
        deduplicate_days(new_df), model_df
    )
    assert_same_rows(collect_rows(estimated_df), [(1, day("2025-01-01"), 23.0)])


def test_demand_index_recovers_day_factors_when_active_campaigns_vary(spark):
    day_factors = [1, 4, 2, 1]
    active_days_by_size = {10: [0, 1, 2], 30: [1, 2, 3], 20: [0, 1, 3]}
    rows = [
        ad_row(f"2024-01-0{n + 1}", size, "", size * day_factors[n], None)
        for size, days in active_days_by_size.items()
        for n in days
    ]
    actual = sorted(collect_rows(demand_index(make_df(spark, "ad_stats", rows))))
    assert [index for *_, index in actual] == pytest.approx([0.5, 2, 1, 0.5])


def test_demand_index_runs_exactly_twenty_iterations(spark):
    # Campaigns that overlap in a long chain make the fit converge slowly.
    clicks = np.eye(11, 12) + 2 * np.eye(11, 12, k=1)
    nonzero_cells = zip(*(indices.tolist() for indices in np.nonzero(clicks)))
    rows = [
        ad_row(f"2024-01-{n + 1:02}", c, "", int(clicks[c, n]), None)
        for c, n in nonzero_cells
    ]
    active_mask, estimates = clicks > 0, [np.ones(12)]
    for _ in range(21):
        index = clicks.sum(axis=0) / (
            clicks.sum(axis=1) / (active_mask @ estimates[-1]) @ active_mask
        )
        estimates.append(index / index.mean())

    _, counts, actual = zip(
        *sorted(collect_rows(demand_index(make_df(spark, "ad_stats", rows))))
    )
    assert counts == (1, *[2] * 10, 1)
    assert [i for i in range(22) if np.allclose(actual, estimates[i], rtol=1e-9)] == [
        20
    ]


def test_climate_clusters_are_compact_and_independent_of_partitioning(
    spark, medium_data, configure
):
    actual = sorted(collect_rows(queries.climate_clusters(spark, medium_data)))
    expected_profiles = query_rows(
        f"""SELECT location_id, avg(temperature_2m_max) AS a, avg(temperature_2m_min) AS b,
                   avg(wind_speed_10m_max) AS c, avg((weather_code IN (0, 1))::INT) AS d
        FROM ({DAYS}) GROUP BY ALL HAVING a + b + c + d IS NOT NULL""",
        medium_data,
    )
    assert_same_rows([row[:5] for row in actual], expected_profiles)

    labels, points = np.array([row[5] for row in actual]), np.array(
        [row[1:5] for row in actual]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.55 * (points**2).sum()

    configure({"spark.sql.shuffle.partitions": 11, "spark.sql.adaptive.enabled": False})
    assert_same_rows(collect_rows(queries.climate_clusters(spark, medium_data)), actual)


@pytest.mark.parametrize(
    ("highs", "clusters"),
    [([5.0], [0]), ([0.1] * 7, [0] * 7), ([9.0, 1.0, 9.0], [1, 0, 1])],
)
def test_clustering_handles_fewer_distinct_profiles_than_clusters(
    spark, highs, clusters
):
    profiles_df = make_df(
        spark,
        PROFILES_SCHEMA,
        [(n, high, 0.0, 1.0, 0.5) for n, high in enumerate(highs)],
    )
    assert [
        row[-1]
        for row in sorted(collect_rows(climate.with_climate_cluster(profiles_df)))
    ] == clusters
