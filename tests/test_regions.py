import datetime as dt
import random

import pytest

from daybook.operators.proximity import assign_grid_cells, find_cell_edges
from daybook.plans.weather import queries
from daybook.plans.weather.regions import group_nearby_locations, find_warm_episodes
from tests import brute_force
from tests.build import NAN, day, make_df, location, weather_row
from tests.compare import assert_same_rows, query_rows, collect_rows

DEGREES_PER_KM = 0.008993216


def expected_groups(locations: list[tuple], distance_km: float = 5) -> list[tuple]:
    edges = brute_force.find_neighbour_pairs(locations, distance_km)
    groups = brute_force.find_connected_components([row[0] for row in locations], edges)
    return [(member, min(group), len(group)) for group in groups for member in group]


def expected_episodes(days: list[tuple], locations: list[tuple]) -> list[tuple]:
    warm_highs = {
        (date, location_id): high
        for location_id, date, _, high, *_ in days
        if (high or 0) >= 20
    }
    edges = [
        ((date, location_id), (date + dt.timedelta(1), location_id))
        for date, location_id in warm_highs
    ]
    dates = {date for date, _ in warm_highs}
    neighbours = brute_force.find_neighbour_pairs(locations)
    edges += [((date, a), (date, b)) for a, b in neighbours for date in dates]
    episodes = brute_force.find_connected_components(
        warm_highs, [(a, b) for a, b in edges if a in warm_highs and b in warm_highs]
    )
    return [
        (
            *min(e),
            max(e)[0],
            len({location_id for _, location_id in e}),
            len(e),
            max(map(warm_highs.get, e)),
        )
        for e in episodes
    ]


@pytest.fixture(scope="module")
def places() -> list[tuple]:
    rng = random.Random(1)
    points = [(0.0, 179.99), (0.0, -179.99), (90.0, 0.0), (89.98, 180.0), (-90.0, 7.0)]
    points += [(None, 1.0), (NAN, NAN), (91.0, 0.0), (91.0, 0.0), (0.0, 181.0)]
    points += [(10 + km * DEGREES_PER_KM, 10.0) for km in (0, 4.999, 9.998, 14.999)]
    points += [(-33.0, 20.0)] * 30
    points += [(rng.uniform(50, 50.35), rng.uniform(-0.3, 0.3)) for _ in range(70)]
    location_ids = rng.sample(range(1000), len(points))
    return [
        location(location_id, *point)
        for location_id, point in zip(location_ids, points)
    ]


@pytest.mark.parametrize("distance_km", [5, 0.5])
def test_grouping_handles_poles_antimeridian_and_distance_threshold(
    spark, places, distance_km
):
    result_df = group_nearby_locations(make_df(spark, "locations", places), distance_km)
    assert result_df.columns == ["location_id", "group_id", "group_size"]
    assert_same_rows(collect_rows(result_df), expected_groups(places, distance_km))


def test_episodes_connect_only_through_warm_locations(spark, places):
    rng = random.Random(2)
    highs = [20.0, 26.5, 19.9, 10.0, 10.0, NAN, None]
    days = [
        weather_row(
            location_id, day("2023-12-25") + dt.timedelta(n), high=rng.choice(highs)
        )
        for location_id in [row[0] for row in places] + [5000, 5001]
        for n in range(14)
    ]
    warm_dates = [day("2023-09-01") + dt.timedelta(n) for n in range(110)]
    days += [weather_row(places[0][0], date, high=21.0) for date in warm_dates]
    days += [weather_row(places[1][0], date, high=22.0) for date in warm_dates[::2]]
    days += days[::5]
    result_df = find_warm_episodes(
        make_df(spark, "daily_weather", days), make_df(spark, "locations", places)
    )
    assert_same_rows(collect_rows(result_df), expected_episodes(days, places))


def test_splitting_dense_cells_finds_same_edges_as_brute_force(spark):
    rng = random.Random(3)
    cluster_centres = [(rng.uniform(40, 40.2), rng.uniform(5, 5.25)) for _ in range(15)]
    rows = [
        location(n, *(rng.gauss(coord, 0.004) for coord in rng.choice(cluster_centres)))
        for n in range(400)
    ]
    points_df = assign_grid_cells(make_df(spark, "locations", rows), 5)
    cell_by_id = dict(collect_rows(points_df.select("location_id", "cell")))
    cell_pairs = {
        tuple(sorted({cell_by_id[a], cell_by_id[b]}))
        for a, b in brute_force.find_neighbour_pairs(rows)
    }
    actual = set(collect_rows(find_cell_edges(points_df, direct_comparisons=8)))
    assert actual == {pair for pair in cell_pairs if len(pair) == 2}


def test_assign_grid_cells_rejects_distance_below_minimum(spark):
    with pytest.raises(ValueError, match="distance"):
        assign_grid_cells(make_df(spark, "locations", []), 0.001)


def test_nearby_location_groups_query_matches_brute_force(spark, medium_data):
    expected = expected_groups(query_rows("FROM locations", medium_data))
    assert_same_rows(
        collect_rows(queries.nearby_location_groups(spark, medium_data)), expected
    )


def test_regional_warm_episodes_query_matches_brute_force(spark, medium_data):
    days, locations = (
        query_rows(f"FROM {t}", medium_data) for t in ("daily_weather", "locations")
    )
    result_df = queries.regional_warm_episodes(spark, medium_data)
    assert_same_rows(collect_rows(result_df), expected_episodes(days, locations))
