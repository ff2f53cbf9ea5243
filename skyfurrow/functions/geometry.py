"""Planar geometry: distances, grid cells and point-in-polygon tests."""

import json
import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyfurrow.functions.values import ColumnOrName, column, is_finite

Coordinate = ColumnOrName | float
Point = tuple[Coordinate, Coordinate]
Polygon = Sequence[tuple[float, float]]

POSITION: Point = ("x", "y")

_EDGE_FIELDS = ("x1", "y1", "x2", "y2")


def squared_distance(a: Point, b: Point) -> Column:
    """Return the squared Euclidean distance, which is sufficient for ranking by distance."""
    dx = column(a[0]) - column(b[0])
    dy = column(a[1]) - column(b[1])
    return dx * dx + dy * dy


def distance(a: Point, b: Point) -> Column:
    """Return the Euclidean distance, or null if any coordinate is null."""
    return F.sqrt(squared_distance(a, b))


def grid_cell(coordinate: ColumnOrName, cell_size: float) -> Column:
    """Return the grid cell index of a coordinate along one axis.

    The index is stored as a double because an extreme coordinate would overflow an integer.
    """
    scaled = column(coordinate) / cell_size
    return F.when(F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")).otherwise(
        scaled
    )


def cells_between(low: Column, high: Column, cell_size: float) -> Column:
    """Return the one or two cells that overlap an interval no longer than ``cell_size``."""
    return F.array_distinct(
        F.array(grid_cell(low, cell_size), grid_cell(high, cell_size))
    )


def is_polygon(vertices: ColumnOrName) -> Column:
    """Return whether there are at least three vertices and all coordinates are finite."""
    return (F.size(vertices) >= 3) & F.forall(vertices, lambda v: is_finite(v.x, v.y))


def polygon_edges(vertices: ColumnOrName) -> Column:
    """Return a polygon's edges as (x1, y1, x2, y2) structs, ending with the closing edge."""

    def build_edge(start: Column, index: Column) -> Column:
        end = F.get(vertices, (index + 1) % F.size(vertices))
        return F.struct(
            *(
                c.alias(n)
                for c, n in zip((start.x, start.y, end.x, end.y), _EDGE_FIELDS)
            )
        )

    return F.transform(vertices, build_edge)


def ray_crosses(point: Point, edge: Column) -> Column:
    """Return whether a ray cast rightward from a point crosses an edge.

    A point inside a polygon has an odd number of crossings.
    """
    x, y = map(column, point)
    straddles = (edge.y1 > y) != (edge.y2 > y)
    return straddles & ((_cross_product(x, y, edge) > 0) == (edge.y2 > edge.y1))


def distance_to_edge(point: Point, edge: Column) -> Column:
    """Return the shortest distance from a point to a line segment."""
    x, y = map(column, point)
    start = (edge.x1, edge.y1)
    end = (edge.x2, edge.y2)
    squared_length = squared_distance(start, end)
    dot_product = (x - edge.x1) * (edge.x2 - edge.x1) + (y - edge.y1) * (
        edge.y2 - edge.y1
    )
    return (
        F.when(dot_product <= 0, distance(point, start))
        .when(dot_product >= squared_length, distance(point, end))
        .otherwise(F.abs(_cross_product(x, y, edge)) / F.sqrt(squared_length))
    )


def is_strictly_inside(point: Point, polygon: Polygon) -> Column:
    """Test a point against a constant polygon with the even-odd rule, excluding the boundary.

    The bounding box check uses simple comparisons to allow predicate pushdown. Points in the box
    are tested only against edges overlapping their horizontal band, usually a small subset.
    """
    x, y = map(column, point)
    xs, ys = zip(*polygon)
    min_y, max_y = float(min(ys)), float(max(ys))
    in_bbox = (x > min(xs)) & (x < max(xs)) & (y > min_y) & (y < max_y)
    if _is_axis_aligned_rectangle(polygon):
        return in_bbox

    band_height = (max_y - min_y) / len(polygon) or 1.0
    bands = _edges_by_band(polygon, min_y, band_height)
    edge_type = f"struct<{', '.join(f'{name}: double' for name in _EDGE_FIELDS)}>"
    # Encode the lookup table as JSON so it is a single literal in the plan, regardless of size.
    band_lookup = F.from_json(F.lit(json.dumps(bands)), f"array<array<{edge_type}>>")
    edges = F.get(band_lookup, F.floor((y - min_y) / band_height).try_cast("int"))

    def update_parity(inside: Column, edge: Column) -> Column:
        # Null marks a point on the boundary and propagates through the remaining edges.
        return inside != F.when(_is_on_edge(x, y, edge), None).otherwise(
            ray_crosses(point, edge)
        )

    return in_bbox & F.coalesce(
        F.aggregate(edges, F.lit(False), update_parity), F.lit(False)
    )


def _is_axis_aligned_rectangle(polygon: Polygon) -> bool:
    edges = pairwise([*polygon, polygon[0]])
    is_axis_aligned = all(
        start[0] == end[0] or start[1] == end[1] for start, end in edges
    )
    return is_axis_aligned and len(set(map(tuple, polygon))) == 4


def _edges_by_band(
    polygon: Polygon, min_y: float, band_height: float
) -> list[list[dict[str, float]]]:
    bands: list[list[dict[str, float]]] = [[] for _ in range(len(polygon) + 1)]
    for start, end in pairwise([*polygon, polygon[0]]):
        first_band, last_band = sorted(
            math.floor((y - min_y) / band_height) for _, y in (start, end)
        )
        for band in bands[first_band : last_band + 1]:
            band.append(dict(zip(_EDGE_FIELDS, map(float, (*start, *end)))))
    return bands


def _cross_product(x: Column, y: Column, edge: Column) -> Column:
    """Return the 2D cross product: positive if the point is left of the edge, zero if collinear."""
    return (edge.x2 - edge.x1) * (y - edge.y1) - (edge.y2 - edge.y1) * (x - edge.x1)


def _is_on_edge(x: Column, y: Column, edge: Column) -> Column:
    between_endpoints = (x - edge.x1) * (x - edge.x2) + (y - edge.y1) * (
        y - edge.y2
    ) <= 0
    return (_cross_product(x, y, edge) == 0) & between_endpoints
