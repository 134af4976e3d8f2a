"""Exact nearest-neighbour and radius searches that avoid a cross join.

Sites are indexed in a hierarchical grid, where each cell stores the bounding box of its sites. A
search joins the grid one level at a time, from coarsest to finest, and descends only into cells
that can't be resolved from their bounding box. This is cheap for both dense cities and remote
points. The grid only affects performance: results depend on the bounding boxes and sites alone.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.geo import AXES, chord_km, great_circle_km, to_cartesian
from stallbook.functions.money import total
from stallbook.operators.keyed import join_aggregated
from stallbook.session import SHUFFLE_PARTITIONS
from stallbook.sources.scratch import materialize

# Powers of two, so that each cell lies in exactly one parent cell.
CELL_DEGREES = (16.0, 4.0, 1.0, 1 / 4, 1 / 16, 1 / 64)

# Distances in km are tied if they are equal when rounded to this many decimal places.
TIE_DECIMALS = 6

# Tolerance for bounding box comparisons, covering both ties and rounding errors.
_MARGIN_KM = 1e-4

_BOX_COLUMNS = [f"{side}_{axis}" for axis in AXES for side in ("low", "high")]


def with_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    group_key: str,
    site_id: str,
    cell_degrees: Sequence[float] = CELL_DEGREES,
) -> DataFrame:
    """Add the ``site_id`` and distance (``km``) of each point's nearest site within ``group_key``.

    Both inputs must have finite ``lat`` and ``lng``, and ``points`` must have no duplicate rows.
    Ties are broken by the smallest id. Points whose group has no sites are dropped.

    Each cell stores one representative site. The nearest representative seen so far gives an upper
    bound that prunes more distant cells before the shuffle, so only a few candidates are shuffled.
    """
    sites = materialize(
        sites.groupBy(group_key, "lat", "lng").agg(F.min(site_id).alias(site_id))
    )
    point_window = Window.partitionBy(*points.columns)
    nearest_member_km = F.array_min(F.transform("children.member", _euclidean_km))
    is_candidate = F.col("at_least") <= F.col("surely_within") + _MARGIN_KM
    frontier = _start(points).withColumn("surely_within", F.lit(math.inf))
    for cells in _build_grid_levels(sites, [group_key], F.lit(1), cell_degrees):
        children = F.collect_list(F.struct("cell", "member", *_BOX_COLUMNS)).alias(
            "children"
        )
        cells_by_parent = cells.groupBy(group_key, "parent").agg(children)
        frontier = (
            join_aggregated(frontier, cells_by_parent, [group_key, "parent"])
            # Cartesian coordinates are cheaper to recompute than to shuffle.
            .withColumns(to_cartesian("lat", "lng"))
            .withColumn("surely_within", F.least("surely_within", nearest_member_km))
            .select("*", F.inline("children"))
            .select(*points.columns, "surely_within", "cell", _box_distances()[0])
            .filter(is_candidate)
            .withColumn("surely_within", F.min("surely_within").over(point_window))
            .filter(is_candidate)
            .select(*points.columns, "surely_within", F.col("cell").alias("parent"))
        )
    candidates = frontier.join(
        _sites_with_leaf_cell(sites, cell_degrees), [group_key, "parent"]
    )
    candidates = candidates.withColumn("km", _site_km())
    best_match = F.min(F.struct(F.round("km", TIE_DECIMALS), site_id, "km")).alias(
        "best"
    )
    nearest = candidates.groupBy(*points.columns).agg(best_match)
    return nearest.select(*points.columns, f"best.{site_id}", "best.km")


def sum_within_radius(
    points: DataFrame, sites: DataFrame, weight_col: str, radius_km: float
) -> DataFrame:
    """Add the sum of ``weight_col`` over all sites at most ``radius_km`` from each point.

    Both inputs must have finite ``lat`` and ``lng``, and ``points`` must have no duplicate rows.
    Cells fully inside the radius use their pre-aggregated weight; only boundary cells are expanded.
    """
    sites = materialize(
        sites.groupBy("lat", "lng").agg(F.sum(weight_col).alias("weight"))
    )
    radius_chord_km = chord_km(radius_km)
    is_inside = F.col("at_most") < radius_chord_km - _MARGIN_KM
    may_intersect = F.col("at_least") <= radius_chord_km + _MARGIN_KM
    # A row with a null parent is resolved and passes its partial sum through the remaining joins.
    # Seed each point with one such row, so that it is returned even with no sites in range.
    frontier = _start(points).withColumn(
        "parent", F.explode(F.array("parent", F.lit(None)))
    )
    frontier = frontier.withColumn("counted", F.lit(None))
    for cells in _build_grid_levels(sites, [], F.col("weight"), CELL_DEGREES):
        frontier = (
            frontier.join(cells, "parent", "left")
            .select("*", *_box_distances())
            .filter(F.col("cell").isNull() | may_intersect)
            .select(
                *points.columns,
                *AXES,
                F.when(~is_inside, F.col("cell")).alias("parent"),
                F.coalesce("counted", F.when(is_inside, F.col("weight"))).alias(
                    "counted"
                ),
            )
        )
    weight_in_radius = F.coalesce(
        "counted", F.when(_site_km() <= radius_km, F.col("weight"))
    )
    candidates = frontier.join(
        _sites_with_leaf_cell(sites, CELL_DEGREES), "parent", "left"
    )
    return candidates.groupBy(*points.columns).agg(
        total(weight_in_radius).alias(weight_col)
    )


def bounding_box() -> list[Column]:
    """Return aggregate expressions for the minimum bounding box of the x, y and z columns."""
    bounds = [agg_func(axis) for axis in AXES for agg_func in (F.min, F.max)]
    return [bound.alias(name) for bound, name in zip(bounds, _BOX_COLUMNS)]


def box_within_radius(radius_km: float) -> Column:
    """Return whether any part of a row's bounding box may be within ``radius_km`` of its point."""
    return _box_distances()[0] <= chord_km(radius_km) + _MARGIN_KM


def _box_distances() -> tuple[Column, Column]:
    """Return the Euclidean distances to the bounding box's nearest point and farthest corner."""
    below = [F.col(f"low_{axis}") - F.col(axis) for axis in AXES]
    above = [F.col(axis) - F.col(f"high_{axis}") for axis in AXES]
    nearest = [F.greatest(b, a, F.lit(0.0)) for b, a in zip(below, above)]
    farthest = [F.least(b, a) for b, a in zip(below, above)]
    return _vector_norm(*nearest).alias("at_least"), _vector_norm(*farthest).alias(
        "at_most"
    )


def _euclidean_km(point: Column) -> Column:
    return _vector_norm(*(point[axis] - F.col(axis) for axis in AXES))


def _vector_norm(x: Column, y: Column, z: Column) -> Column:
    return F.sqrt(x * x + y * y + z * z)


def _grid_cell(degrees: float | None) -> Column:
    """Return the grid cell of this size containing a row's point, or the root cell for None."""
    row, column = (
        F.floor(F.col(c) / degrees) if degrees else F.lit(0) for c in ("lat", "lng")
    )
    return F.struct(row.cast("long").alias("row"), column.cast("long").alias("column"))


def _start(points: DataFrame) -> DataFrame:
    # Each point fans out to dozens of rows, which AQE can't predict from the input size.
    n_partitions = int(points.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    repartitioned = points.repartition(n_partitions, *points.columns)
    return repartitioned.withColumns(
        {**to_cartesian("lat", "lng"), "parent": _grid_cell(None)}
    )


def _build_grid_levels(
    sites: DataFrame,
    group_keys: Sequence[str],
    weight: Column,
    cell_degrees: Sequence[float],
) -> list[DataFrame]:
    """Return each level's non-empty cells with parent, bounding box, total weight and one site."""
    level_structs = [
        F.struct(
            F.lit(size).alias("degrees"),
            _grid_cell(parent_size).alias("parent"),
            _grid_cell(size).alias("cell"),
        )
        for parent_size, size in zip((None, *cell_degrees), cell_degrees)
    ]
    representative = F.min_by(F.struct(*AXES), F.xxhash64("lat", "lng")).alias("member")
    cells = materialize(
        sites.withColumns(to_cartesian("lat", "lng"))
        .select("*", F.inline(F.array(*level_structs)))
        .groupBy(*group_keys, "degrees", "parent", "cell")
        .agg(F.sum(weight).alias("weight"), representative, *bounding_box())
    )
    return [
        cells.filter(F.col("degrees") == size).drop("degrees") for size in cell_degrees
    ]


def _sites_with_leaf_cell(sites: DataFrame, cell_degrees: Sequence[float]) -> DataFrame:
    leaves = sites.withColumn("parent", _grid_cell(cell_degrees[-1]))
    return leaves.withColumnsRenamed({"lat": "site_lat", "lng": "site_lng"})


def _site_km() -> Column:
    return great_circle_km("lat", "lng", "site_lat", "site_lng")
