"""Group locations and warm spells by geographic proximity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import floor_div
from daybook.functions.measures import DEFAULT_RULES, DayRules
from daybook.operators.components import connected_components
from daybook.operators.joins import null_safe_join
from daybook.operators.proximity import (
    AXES,
    assign_grid_cells,
    find_cell_edges,
    find_temporal_edges,
)
from daybook.plans.weather.series import find_warm_spells
from daybook.workspace import stage

NEIGHBOUR_KM = 5.0

# One day per bit of a bigint bitmask.
_DAYS_PER_PERIOD = 64


def group_nearby_locations(
    locations: DataFrame, distance_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Group neighbouring locations into connected components, identified by their minimum id."""
    location_cells = _assign_grid_cells(locations, distance_km).withColumn(
        "node", F.col("cell")
    )
    geolocated = location_cells.filter(F.isnotnull("cell"))
    members = _with_component(geolocated, find_cell_edges(geolocated)).select(
        "location_id", "component"
    )
    groups = members.groupBy("component").agg(
        F.min("location_id").alias("group_id"), F.count("*").alias("group_size")
    )
    singletons = location_cells.filter(F.isnull("cell")).select(
        "location_id", "location_id", F.lit(1)
    )
    return (
        null_safe_join(members, groups, ["component"])
        .drop("component")
        .union(singletons)
    )


def find_warm_episodes(
    weather: DataFrame,
    locations: DataFrame,
    distance_km: float = NEIGHBOUR_KM,
    rules: DayRules = DEFAULT_RULES,
) -> DataFrame:
    """Group warm days into episodes, linking consecutive dates and neighbours on the same date.

    To reduce the graph before computing connected components, days are merged into spells, and
    overlapping spells in the same grid cell are merged into one node.
    """
    location_cells = _assign_grid_cells(locations, distance_km)
    spells_with_cells = stage(
        find_warm_spells(weather, rules).join(location_cells, "location_id", "left")
    )
    spells = stage(_with_node(spells_with_cells))
    return (
        _with_component(spells, find_temporal_edges(_with_presence_bitmask(spells)))
        .groupBy("component", "location_id")
        .agg(
            F.min("start_date").alias("first_date"),
            F.max("end_date").alias("end_date"),
            F.sum("day_count").alias("warm_days"),
            F.max("peak_high").alias("peak_high"),
        )
        .groupBy("component")
        .agg(
            F.min("first_date").alias("start_date"),
            F.min(F.struct("first_date", "location_id"))["location_id"].alias(
                "first_location_id"
            ),
            F.max("end_date").alias("end_date"),
            F.count("*").alias("location_count"),
            F.sum("warm_days").alias("warm_days"),
            F.max("peak_high").alias("peak_high"),
        )
        .drop("component")
    )


def _assign_grid_cells(locations: DataFrame, distance_km: float) -> DataFrame:
    return assign_grid_cells(locations, distance_km).select(
        "location_id", "cell", *AXES
    )


def _with_node(spells: DataFrame) -> DataFrame:
    """Assign one ``node`` to spells in a cell that overlap in time, directly or transitively."""
    site = F.coalesce(
        F.col("cell").cast("string"), F.format_string("alone %d", "location_id")
    )
    spells = spells.withColumn("site", site)
    site_window = Window.partitionBy("site").orderBy("start_date")
    previous_max_end = F.max("end_date").over(
        site_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_node = ~(F.col("start_date") <= previous_max_end).eqNullSafe(True)
    # Aggregate to one row per start date to bound the window partition size, even in dense cells.
    nodes = (
        spells.groupBy("site", "start_date")
        .agg(F.max("end_date").alias("end_date"))
        .withColumn("fresh_start", starts_new_node)
        .withColumn(
            "node",
            F.concat_ws("/", "site", F.count_if("fresh_start").over(site_window)),
        )
        .select("site", "start_date", "node")
    )
    return null_safe_join(spells, nodes, ["site", "start_date"]).drop("site")


def _with_presence_bitmask(spells: DataFrame) -> DataFrame:
    """Explode spells into one row per overlapping ``period``, with a day bitmask in ``present``."""
    start_day = F.unix_date("start_date")
    end_day = F.unix_date("end_date")
    periods = F.sequence(
        floor_div(start_day, _DAYS_PER_PERIOD), floor_div(end_day, _DAYS_PER_PERIOD)
    )
    period_start = F.col("period") * _DAYS_PER_PERIOD
    days_before = F.greatest(start_day - period_start, F.lit(0))
    days_after = F.greatest(period_start + _DAYS_PER_PERIOD - 1 - end_day, F.lit(0))
    presence_bitmask = F.expr(
        "shiftleft(-1L, days_before) & shiftrightunsigned(-1L, days_after)"
    )
    return (
        spells.withColumn("period", F.explode(periods))
        .withColumns({"days_before": days_before, "days_after": days_after})
        .withColumn("present", presence_bitmask)
    )


def _with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = df.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))
