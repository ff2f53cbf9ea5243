"""Spatial operators for event positions: heat map binning, sampling and geofencing."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.geometry import POSITION, Polygon, is_strictly_inside
from skyfurrow.functions.telemetry import FIELD_BOUNDARY
from skyfurrow.functions.values import DEFAULT_SEED, is_finite, hash_uniform
from skyfurrow.operators.cleaning import drop_incomplete
from skyfurrow.scaling.expand import explode_range

AxisRange = tuple[float, float]


def density_grid(
    events: DataFrame,
    bins: tuple[int, int] = (60, 60),
    bounds: tuple[AxisRange, AxisRange] | None = None,
) -> DataFrame:
    """Count positions in equal-sized grid cells, indexed from 1. Empty cells are omitted.

    The grid covers all positions, or only those within ``bounds``, given as (x range, y range).
    """
    positions = events.filter(is_finite("x", "y")).select("x", "y")
    if bounds is None:
        extent = positions.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
        x_min, x_max, y_min, y_max = (bound or 0.0 for bound in extent)
        bounds = (x_min, x_max), (y_min, y_max)
    else:
        positions = positions.filter(
            F.col("x").between(*bounds[0]) & F.col("y").between(*bounds[1])
        )

    cells = positions.groupBy(
        _bin_index("x", bounds[0], bins[0]).alias("ix"),
        _bin_index("y", bounds[1], bins[1]).alias("iy"),
    )
    return cells.agg(
        _bin_lower_edge("ix", bounds[0], bins[0]).alias("x_from"),
        _bin_lower_edge("iy", bounds[1], bins[1]).alias("y_from"),
        F.count("*").alias("events"),
    )


def sample_positions(
    events: DataFrame, n: int = 30_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of exactly ``n`` positions, or all of them if there are fewer.

    Each occurrence of a position is hashed by its coordinates and occurrence index, and the lowest
    hashes are selected. The sample is therefore independent of partitioning and row order.
    """
    positions = drop_incomplete(events, ["x", "y"]).select("x", "y")
    occurrences = explode_range(
        positions.groupBy("x", "y").count(), F.lit(1), F.col("count"), "copy"
    )
    hashed = occurrences.withColumn("draw", hash_uniform("x", "y", "copy", seed=seed))
    # Pre-filter so each task does not send its own n lowest hashes to the final merge. The threshold
    # is twenty standard deviations above the expected n-th lowest, so the result is unaffected.
    threshold = (n + 20 * math.sqrt(n) + 200) / max(positions.count(), 1)
    return (
        hashed.filter(F.col("draw") < threshold)
        .orderBy("draw", "x", "y")
        .limit(n)
        .select("x", "y")
    )


def filter_within_polygon(
    events: DataFrame, polygon: Polygon = FIELD_BOUNDARY
) -> DataFrame:
    """Return events strictly inside a simple polygon, convex or concave, in either winding order."""
    if len(polygon) < 3:
        raise ValueError("A polygon needs at least three vertices")
    return events.filter(is_strictly_inside(POSITION, polygon))


def _bin_index(axis: str, axis_range: AxisRange, bins: int) -> Column:
    lower, upper = axis_range
    if lower == upper:
        return F.lit(1)
    zero_based_index = F.floor(bins * (F.col(axis) - lower) / (upper - lower))
    return F.least(zero_based_index, F.lit(bins - 1)).cast("int") + 1


def _bin_lower_edge(index_col: str, axis_range: AxisRange, bins: int) -> Column:
    lower, upper = axis_range
    return (F.col(index_col) - 1) * float(upper - lower) / bins + lower
