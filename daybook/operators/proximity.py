"""Grid-based fixed-radius neighbour search that avoids enumerating all point pairs.

Space is partitioned into cubic cells small enough that any two points in a cell are neighbours.
The problem then reduces to finding connected cells, which share at least one pair of neighbours.
Comparing bounding boxes is usually enough. Otherwise, sparse cells are compared point by point,
and dense cells are bisected along each axis and checked again. The result is exact, and the cost
stays near-linear even under heavy spatial skew, such as most points falling in one town.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.geo import has_coordinates, unit_chord_length, unit_vector
from daybook.workspace import stage, stage_with_metrics

AXES = ("x", "y", "z")

# Two boxes are compared point by point if that takes at most this many comparisons.
MAX_DIRECT_COMPARISONS = 1024

# Search radius in cell widths. Must be greater than a cell's diagonal and less than two widths.
_RADIUS_IN_CELLS = 1.75
_MAX_CELL_OFFSET = 2
_CELLS_PER_BLOCK = 8

# Below the minimum distance, a cell's index on an axis would overflow its bits in the cell ID.
_BITS_PER_AXIS = 21
_DISTANCE_RANGE_KM = (0.02, 20_000)

# After this many subdivisions, a cube is as small as a coordinate's rounding error. Pairs that are
# still unresolved lie exactly at the search radius, which is inclusive.
_MAX_LEVELS = 40


def assign_grid_cells(points: DataFrame, distance_km: float) -> DataFrame:
    """Add ``x``, ``y``, ``z`` in cell widths and a ``cell`` ID, all null without coordinates."""
    min_km, max_km = _DISTANCE_RANGE_KM
    if not min_km <= distance_km <= max_km:
        raise ValueError(
            f"the distance must be from {min_km} to {max_km} km, not {distance_km}"
        )
    scale = _RADIUS_IN_CELLS / unit_chord_length(distance_km)
    has_coords = has_coordinates()
    position = {
        axis: F.when(has_coords, coord * scale)
        for axis, coord in zip(AXES, unit_vector())
    }
    cell_id = reduce(
        lambda acc, index: acc * (1 << _BITS_PER_AXIS) + index, map(F.floor, AXES)
    )
    return points.withColumns(position).withColumn("cell", cell_id)


def find_cell_edges(
    points: DataFrame, direct_comparisons: int = MAX_DIRECT_COMPARISONS
) -> DataFrame:
    """Return edges ``(a, b)`` between cells with neighbouring points, possibly with duplicates."""
    always_present = {"node": F.col("cell"), "period": F.lit(0), "present": F.lit(1)}
    return find_temporal_edges(points.withColumns(always_present), direct_comparisons)


def find_temporal_edges(
    points: DataFrame, direct_comparisons: int = MAX_DIRECT_COMPARISONS
) -> DataFrame:
    """Find edges as in ``find_cell_edges``, but also require neighbours to overlap in time.

    In addition to the columns from ``assign_grid_cells``, each point needs a time ``period`` and a
    ``present`` bitmask with one bit per time slot in that period. Edges connect ``node`` values
    instead of cells, so points in the same cell that overlap in time must have the same ``node``.
    """
    is_unresolved = ~F.col("all_in_reach")
    is_dense = is_unresolved & (F.col("comparisons") > direct_comparisons)
    points = points.filter(F.isnotnull("cell"))

    edges = []
    candidates = _find_candidate_box_pairs(_aggregate_boxes(points, level=0))
    for level in range(_MAX_LEVELS):
        pairs, metrics = stage_with_metrics(
            _classify_box_pairs(candidates), crowded=F.count_if(is_dense)
        )
        pointwise_edges = _compare_points(
            pairs.filter(is_unresolved & ~is_dense), points, level
        )
        level_edges = (
            pairs.filter("all_in_reach").select("a", "b").union(pointwise_edges)
        )
        if not metrics["crowded"]:
            return reduce(DataFrame.union, edges, level_edges)
        edges.append(stage(level_edges.distinct()))
        unresolved_pairs = pairs.filter(is_dense).join(
            edges[-1], ["a", "b"], "left_anti"
        )
        candidates = _subdivide_box_pairs(unresolved_pairs, points, level)
    return reduce(DataFrame.union, edges, unresolved_pairs.select("a", "b"))


def _box_key(level: int) -> Column:
    """Build a point's box key from its node, period and cube after ``level`` subdivisions."""
    cube = (F.floor(F.col(axis) * 2.0**level).alias(axis) for axis in AXES)
    return F.struct("node", "period", *cube)


def _aggregate_boxes(points: DataFrame, level: int, *extra_keys: str) -> DataFrame:
    """Compute each box's point count, combined presence bitmask and bounds."""
    return points.groupBy(_box_key(level).alias("box"), "cell", *extra_keys).agg(
        F.count("*").alias("points"),
        F.bit_or("present").alias("present"),
        *(F.min(axis).alias(f"min_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in AXES),
    )


def _prefix_columns(df: DataFrame, side: str) -> DataFrame:
    """Prefix every column name with its join side, ``a`` or ``b``."""
    return df.toDF(*(f"{side}_{name}" for name in df.columns))


def _within_radius(delta_template: str) -> Column:
    """Check whether a vector's length is within the search radius.

    ``delta_template`` is the SQL expression for each component, with ``{0}`` for the axis name.
    """
    deltas = [F.expr(delta_template.format(axis)) for axis in AXES]
    return sum(delta * delta for delta in deltas) <= _RADIUS_IN_CELLS**2


def _overlaps_in_time() -> Column:
    return F.col("a_present").bitwiseAND(F.col("b_present")) != 0


def _find_candidate_box_pairs(boxes: DataFrame) -> DataFrame:
    """Join each box to boxes in nearby blocks that have the same period and a higher cell ID."""
    left = _prefix_columns(boxes, "a")
    right = _prefix_columns(boxes, "b")
    conditions = [
        F.col("a_box.period") == F.col("b_box.period"),
        F.col("a_cell") < F.col("b_cell"),
    ]
    for axis in AXES:
        min_block, max_block = (
            F.floor((F.col(f"a_box.{axis}") + offset) / _CELLS_PER_BLOCK)
            for offset in (-_MAX_CELL_OFFSET, _MAX_CELL_OFFSET)
        )
        left = left.withColumn(
            f"block_{axis}", F.explode(F.sequence(min_block, max_block))
        )
        conditions.append(
            F.col(f"block_{axis}") == F.floor(F.col(f"b_box.{axis}") / _CELLS_PER_BLOCK)
        )
    return left.join(right, conditions)


def _classify_box_pairs(candidates: DataFrame) -> DataFrame:
    """Prune box pairs that cannot contain neighbours and flag those entirely within the radius."""
    nearest_in_range = _within_radius(
        "greatest(a_min_{0} - b_max_{0}, b_min_{0} - a_max_{0}, 0)"
    )
    farthest_in_range = _within_radius(
        "greatest(a_max_{0} - b_min_{0}, b_max_{0} - a_min_{0})"
    )
    return candidates.filter(_overlaps_in_time() & nearest_in_range).select(
        F.col("a_box.node").alias("a"),
        F.col("b_box.node").alias("b"),
        "a_box",
        "b_box",
        (F.col("a_points").cast("double") * F.col("b_points")).alias("comparisons"),
        farthest_in_range.alias("all_in_reach"),
    )


def _compare_points(pairs: DataFrame, points: DataFrame, level: int) -> DataFrame:
    box_points = points.select(_box_key(level).alias("box"), "present", *AXES)
    return (
        pairs.join(_prefix_columns(box_points, "a"), "a_box")
        .join(_prefix_columns(box_points, "b"), "b_box")
        .filter(_overlaps_in_time() & _within_radius("a_{0} - b_{0}"))
        .select("a", "b")
    )


def _subdivide_box_pairs(pairs: DataFrame, points: DataFrame, level: int) -> DataFrame:
    """Expand each box pair into up to 8 x 8 pairs of non-empty child boxes."""
    parents = pairs.select(
        F.col("a_box").alias("a_parent"), F.col("b_box").alias("b_parent")
    )
    parent_keys = parents.select(
        F.explode(F.array("a_parent", "b_parent")).alias("parent")
    )
    box_points = points.withColumn("parent", _box_key(level)).join(
        parent_keys, "parent", "left_semi"
    )
    children = _aggregate_boxes(box_points, level + 1, "parent")
    return parents.join(_prefix_columns(children, "a"), "a_parent").join(
        _prefix_columns(children, "b"), "b_parent"
    )
