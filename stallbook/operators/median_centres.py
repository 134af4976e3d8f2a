"""Compute the geometric median of each prefix's points in the latitude/longitude plane.

No task collects all of a prefix's points. Spark aggregates them into the cells of a log-polar grid
around an estimated centre, and numpy finds the median of those few weighted cells. The cells also
bound the error: replacing points with their cell mean can only reduce the total distance, and the
cell variance limits that reduction. If a prefix's lower and upper bounds are not yet within
tolerance, the grid is rebuilt around the refined centre.
"""

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.operators.geolocation import approx_median_centres, filter_valid_points
from stallbook.sources.scratch import materialize

# A centre's total distance exceeds the optimum by at most the relative tolerance,
# plus the absolute tolerance in degrees per point.
RELATIVE_TOLERANCE = 8e-4
ABSOLUTE_TOLERANCE = 5e-7

# A grid has at most 128 sectors by 455 rings, regardless of the number of points.
_SECTORS = 128
_RING_GROWTH = 1.05
_MIN_RING_RADIUS = 1e-7

_MAX_GRIDS = 25
_MAX_STEPS = 1000

# Avoids division by zero when a cell coincides with the centre.
_MIN_DISTANCE = 1e-15


def zip_median_centres(points: DataFrame) -> DataFrame:
    """Return each prefix's point count, geometric median and mean distance to that median."""
    valid_points = filter_valid_points(points)
    estimates = approx_median_centres(points).toDF(
        "zip_prefix", "centre_lat", "centre_lng"
    )
    converged = []
    for _ in range(_MAX_GRIDS):
        refined = materialize(
            _refine_centres(valid_points.join(estimates, "zip_prefix"))
        )
        converged.append(refined.where("is_proven"))
        estimates = refined.where(~F.col("is_proven")).drop("is_proven")
        if estimates.isEmpty():
            break
    else:
        raise RuntimeError(
            f"some centres are still not within tolerance after {_MAX_GRIDS} grids"
        )
    return (
        valid_points.join(reduce(DataFrame.union, converged), "zip_prefix")
        .groupBy("zip_prefix")
        .agg(
            F.count("*").alias("n_points"),
            F.max("centre_lat").alias("lat"),
            F.max("centre_lng").alias("lng"),
            F.avg(F.hypot(*_offsets())).alias("mean_distance"),
        )
    )


def _offsets() -> tuple[Column, Column]:
    return F.col("lat") - F.col("centre_lat"), F.col("lng") - F.col("centre_lng")


def _refine_centres(points: DataFrame) -> DataFrame:
    """Refine each prefix's centre and flag convergence, given points with their current centre."""
    centre_cols = ["zip_prefix", "centre_lat", "centre_lng"]
    north, east = _offsets()
    ring = F.floor(
        F.log(_RING_GROWTH, F.greatest(F.hypot(north, east), F.lit(_MIN_RING_RADIUS)))
    )
    sector = F.floor(F.atan2(north, east) * (_SECTORS / math.tau))
    cell_stats = F.array(
        F.count("*"), F.avg(north), F.avg(east), F.var_pop(north) + F.var_pop(east)
    )
    grids = (
        points.groupBy(*centre_cols, ring, sector)
        .agg(cell_stats.alias("cell"))
        .groupBy(*centre_cols)
        .agg(F.flatten(F.collect_list("cell")).alias("cells"))
    )
    return grids.withColumn("move", _median_of_cells(F.col("cells"))).select(
        "zip_prefix",
        (F.col("centre_lat") + F.col("move.north")).alias("centre_lat"),
        (F.col("centre_lng") + F.col("move.east")).alias("centre_lng"),
        "move.is_proven",
    )


def _median_of_cells(cells: Column) -> Column:
    """Return the geometric median of (weight, north, east, variance) cells and a convergence flag.

    Positions are complex numbers, and ``offset`` is the vector from the current centre to each cell.
    The helpers are nested so they are serialized with the UDF and executors don't need this package.
    """

    def compute_inverse_distance_weights(
        weight: np.ndarray, offset: np.ndarray
    ) -> tuple[int, np.ndarray]:
        """Return the nearest cell's index and each cell's weight / distance (0 for the nearest)."""
        distance = np.abs(offset)
        nearest = distance.argmin()
        scaled_weight = weight / np.maximum(distance, _MIN_DISTANCE)
        scaled_weight[nearest] = 0.0
        return nearest, scaled_weight

    def compute_lower_bound(weight: np.ndarray, offset: np.ndarray) -> float:
        """Return a dual lower bound on the mean distance to any centre.

        Any vectors with norm at most 1 and a weighted sum of zero give such a bound. Each cell uses
        its unit direction, except the nearest, which opposes their resultant. The residual is
        subtracted evenly from all cells.
        """
        nearest, scaled_weight = compute_inverse_distance_weights(weight, offset)
        resultant = scaled_weight @ offset
        cancelled = resultant * weight[nearest] / max(abs(resultant), weight[nearest])
        residual = resultant - cancelled
        correction = cancelled.conjugate() * offset[nearest] + residual.conjugate() * (
            weight @ offset
        )
        return (scaled_weight @ np.abs(offset) ** 2 - correction.real) / (
            1 + abs(residual)
        )

    def compute_weiszfeld_step(weight: np.ndarray, offset: np.ndarray) -> complex:
        """Return a Weiszfeld step, treating the nearest cell exactly so the centre can reach it."""
        nearest, scaled_weight = compute_inverse_distance_weights(weight, offset)
        resultant = scaled_weight @ (offset - offset[nearest])
        if abs(resultant) <= weight[nearest]:
            return offset[nearest]
        return (
            offset[nearest]
            + resultant * (1 - weight[nearest] / abs(resultant)) / scaled_weight.sum()
        )

    def solve(flat_cells: np.ndarray) -> tuple[float, float, bool]:
        count, north, east, variance = flat_cells.reshape(-1, 4).T
        weight = count / count.sum()
        position = north + 1j * east
        centre = 0j
        for _ in range(_MAX_STEPS):
            offset = position - centre
            lower_bound = compute_lower_bound(weight, offset)
            tolerance = lower_bound * RELATIVE_TOLERANCE + ABSOLUTE_TOLERANCE
            if weight @ np.abs(offset) <= lower_bound + tolerance / 2:
                upper_bound = weight @ np.sqrt(np.abs(offset) ** 2 + variance)
                return centre.real, centre.imag, upper_bound <= lower_bound + tolerance
            centre += compute_weiszfeld_step(weight, offset)
        return centre.real, centre.imag, False

    @F.pandas_udf("north double, east double, is_proven boolean")
    def geometric_median_udf(grids: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(solve, grids), columns=["north", "east", "is_proven"])

    return geometric_median_udf(cells)
