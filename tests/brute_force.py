"""Brute-force reference implementations of the graph and distance computations."""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable
from itertools import combinations


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> list[set]:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    components, unvisited = [], set(nodes)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - component
        unvisited -= component
        components.append(component)
    return components


def find_neighbour_pairs(
    locations: Iterable[tuple], distance_km: float = 5
) -> list[tuple[int, int]]:
    """Return the ID pairs of all ``locations`` within ``distance_km`` by haversine distance."""
    valid_points = [
        (location_id, math.radians(latitude), math.radians(longitude))
        for location_id, _, latitude, longitude, _ in locations
        if None not in (latitude, longitude)
        and abs(latitude) <= 90
        and abs(longitude) <= 180
    ]
    pairs = []
    for (a, lat_a, lon_a), (b, lat_b, lon_b) in combinations(valid_points, 2):
        haversine = math.sin((lat_a - lat_b) / 2) ** 2
        haversine += (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
        )
        if 2 * 6371 * math.asin(min(1, math.sqrt(haversine))) <= distance_km:
            pairs.append((a, b))
    return pairs
