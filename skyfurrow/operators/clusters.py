"""Spatial clustering of neighbouring zones into patches and dense heat-map cells into regions."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.geometry import POSITION, cells_between, distance, grid_cell
from skyfurrow.functions.telemetry import has_zone
from skyfurrow.functions.values import ROUNDING_TOLERANCE, is_at_most, is_finite
from skyfurrow.operators.cleaning import filter_by_event_type
from skyfurrow.operators.missions import with_field_id
from skyfurrow.scaling.components import with_component
from skyfurrow.scaling.hot_keys import find_oversized_groups, detect_hot_groups
from skyfurrow.scaling.joins import join_lookup, match_many, with_group_aggregates
from skyfurrow.scaling.ordered import OrderedGroups, sum_preceding
from skyfurrow.scaling.routing import route_groups
from skyfurrow.schema import ZONE_DISCOVERED
from skyfurrow.sources.scratch import materialize

_CELL_KEYS = ("mission_id", "cell_x", "cell_y")
_EDGE_COLUMNS = ("mission_id", "a", "b")

# Widths of the grid blocks used as spatial join keys for zones and for cells, respectively.
_BLOCK_WIDTH_IN_GAPS = 6
_BLOCK_WIDTH_IN_CELLS = 16

# Coordinates beyond this magnitude are invalid and are excluded from the heat map.
_MAX_COORDINATE = 1_000_000


def cluster_zones(events: DataFrame, gap: float = 25) -> DataFrame:
    """Cluster discovered zones into patches: components connected by edges of length <= ``gap``.

    Sparse missions compare zones pairwise within each grid block. Missions with an oversized block
    instead link cells small enough that all zones in a cell are neighbours, so each additional
    zone in the same area adds only one edge.
    """
    discoveries = filter_by_event_type(events, ZONE_DISCOVERED).filter(
        F.isnotnull("mission_id") & has_zone() & is_finite("x", "y")
    )
    zones = materialize(
        discoveries.groupBy("mission_id", "zone_id")
        .agg(F.min(F.struct("x", "y")).alias("place"))
        .select("mission_id", "zone_id", "place.*")
    )
    block_keys = [grid_cell(axis, gap * _BLOCK_WIDTH_IN_GAPS) for axis in POSITION]
    edges = route_groups(
        [zones],
        find_oversized_groups(zones, ["mission_id"], *block_keys),
        partial(_build_edges_by_zone, gap=gap),
        partial(_build_edges_by_cell, gap=gap),
    )
    components = with_component(zones, "zone_id", edges, "mission_id")
    return with_group_aggregates(
        components.select("mission_id", "zone_id", "component"),
        ["mission_id", "component"],
        hot=detect_hot_groups(zones, ["mission_id"]),
        patch_id=F.min("zone_id"),
        patch_size=F.count("*"),
    ).drop("component")


def find_hotspot_regions(
    events: DataFrame,
    missions: DataFrame,
    cell_size: float = 20,
    min_points: int = 3,
    mean_multiplier: float = 2,
) -> DataFrame:
    """Find each field's cells with dense discoveries and group adjacent cells into regions.

    A cell is dense if its count of distinct positions is at least ``min_points`` and at least
    ``mean_multiplier`` times the mean over its field's occupied cells.
    """
    in_bounds = (F.abs("x") <= _MAX_COORDINATE) & (F.abs("y") <= _MAX_COORDINATE)
    discoveries = (
        filter_by_event_type(events, ZONE_DISCOVERED)
        .filter(in_bounds)
        .select("mission_id", "x", "y")
    )
    points = (
        with_field_id(discoveries, missions).select("field_id", "x", "y").distinct()
    )
    cell_cols = [
        grid_cell(axis, cell_size).cast("int").alias(f"cell_{axis}")
        for axis in POSITION
    ]
    cells = materialize(
        points.groupBy("field_id", *cell_cols).agg(F.count("*").alias("points"))
    )

    # Column-major cell ids reduce the adjacency check to four fixed offsets.
    grid_height = 2 * math.ceil(_MAX_COORDINATE / cell_size) + 3
    dense_cells = materialize(
        with_group_aggregates(cells, ["field_id"], field_mean=F.avg("points"))
        .filter(
            F.col("points")
            >= F.greatest(F.lit(min_points), F.col("field_mean") * mean_multiplier)
        )
        .withColumn(
            "node", F.col("cell_x").cast("bigint") * grid_height + F.col("cell_y")
        )
    )
    adjacent_ids = F.array(
        *(
            F.col("node") + offset
            for offset in (1, grid_height - 1, grid_height, grid_height + 1)
        )
    )
    edges = dense_cells.select(
        "field_id", F.col("node").alias("a"), F.explode(adjacent_ids).alias("b")
    ).join(
        dense_cells.select("field_id", F.col("node").alias("b")),
        ["field_id", "b"],
        "left_semi",
    )
    components = with_component(dense_cells, "node", edges, "field_id")

    region_keys = ["field_id", "component"]
    region_totals = components.groupBy(*region_keys).agg(
        F.min("node").alias("first_cell"),
        F.count("*").alias("region_cells"),
        F.sum("points").alias("region_points"),
    )
    ranked_regions = OrderedGroups.of(region_totals, ["field_id"], ["first_cell"]).scan(
        earlier=sum_preceding(1)
    )
    return join_lookup(
        components, materialize(ranked_regions.rows), region_keys
    ).select(
        *cells.columns,
        (F.col("earlier") + 1).cast("int").alias("region_no"),
        "region_cells",
        "region_points",
    )


def _build_edges_by_zone(zones: DataFrame, gap: float) -> DataFrame:
    """Build an edge (a, b) for every pair of zones at most ``gap`` apart."""
    radius = gap + 2 * ROUNDING_TOLERANCE
    block_size = gap * _BLOCK_WIDTH_IN_GAPS
    base_zones = zones.withColumnRenamed("zone_id", "a")
    replicated_zones = zones.toDF("mission_id", "b", "x2", "y2")
    for axis in POSITION:
        blocks = cells_between(
            F.col(f"{axis}2") - radius, F.col(f"{axis}2") + radius, block_size
        )
        base_zones = base_zones.withColumn(f"cell_{axis}", grid_cell(axis, block_size))
        replicated_zones = replicated_zones.withColumn(
            f"cell_{axis}", F.explode(blocks)
        )
    is_near = is_at_most(distance(POSITION, ("x2", "y2")), gap)
    return (
        base_zones.join(replicated_zones, list(_CELL_KEYS))
        .filter("a < b")
        .filter(is_near)
        .select(*_EDGE_COLUMNS)
    )


def _build_edges_by_cell(zones: DataFrame, gap: float) -> DataFrame:
    """Build edges (a, b) within and between cells, representing each cell by its lowest zone id."""
    # Dividing by a power of two is exact, so rounding cannot assign a zone to the wrong cell.
    cell_size = 2.0 ** math.floor(math.log2(gap / math.sqrt(2)))
    binned_zones = zones.withColumns(
        {f"cell_{axis}": grid_cell(axis, cell_size) for axis in POSITION}
    )
    cells = materialize(_summarize_cells(binned_zones))
    members = join_lookup(
        binned_zones.select(*_CELL_KEYS, "zone_id"),
        cells.select(*_CELL_KEYS, "node"),
        _CELL_KEYS,
    )
    intra_cell_edges = members.select("mission_id", "node", "zone_id").toDF(
        *_EDGE_COLUMNS
    )
    return intra_cell_edges.unionByName(
        _find_connected_cell_pairs(binned_zones, cells, cell_size, gap)
    )


def _summarize_cells(zones: DataFrame) -> DataFrame:
    """Return each occupied cell's lowest zone id, bounding box and corner-most zone positions."""
    x = F.col("x")
    y = F.col("y")
    position = F.struct("x", "y")
    corners = [
        agg_fn(position, diagonal)
        for agg_fn in (F.min_by, F.max_by)
        for diagonal in (x + y, x - y)
    ]
    return zones.groupBy(*_CELL_KEYS).agg(
        F.min("zone_id").alias("node"),
        _bounding_box(F.min(x), F.max(x), F.min(y), F.max(y)).alias("box"),
        F.array_distinct(F.array(*corners)).alias("corners"),
    )


def _find_connected_cell_pairs(
    zones: DataFrame, cells: DataFrame, cell_size: float, gap: float
) -> DataFrame:
    """Find the cell pairs (a, b) connected by two zones at most ``gap`` apart.

    Bounding boxes prune most pairs, and corner zones confirm most of the rest. Zones are compared
    pairwise only for unresolved pairs, and only if within ``gap`` of the other cell's bounding box.
    """
    nearby_pairs = _find_nearby_cell_pairs(cells, reach=math.floor(gap / cell_size) + 1)

    def is_near_any_corner(p: Column) -> Column:
        return F.exists(
            "two.corners", lambda q: is_at_most(distance((p.x, p.y), (q.x, q.y)), gap)
        )

    def build_endpoint(cell: str, other_cell: str) -> Column:
        is_first = F.lit(cell == "one").alias("is_first")
        return F.struct(
            f"{cell}.cell_x", f"{cell}.cell_y", f"{other_cell}.box", is_first
        )

    endpoints = F.array(build_endpoint("one", "two"), build_endpoint("two", "one"))
    candidate_pairs = materialize(
        nearby_pairs.filter(
            is_at_most(_min_box_distance(F.col("one.box"), F.col("two.box")), gap)
        ).select(
            "mission_id",
            F.col("one.node").alias("a"),
            F.col("two.node").alias("b"),
            F.when(~F.exists("one.corners", is_near_any_corner), endpoints).alias(
                "ends_in_doubt"
            ),
        )
    )

    x, y = F.col("x"), F.col("y")
    unresolved_endpoints = candidate_pairs.select(
        *_EDGE_COLUMNS, F.inline("ends_in_doubt")
    )
    boundary_zones = materialize(
        join_lookup(zones.drop("zone_id"), unresolved_endpoints, _CELL_KEYS, "inner")
        .filter(
            is_at_most(_min_box_distance(_bounding_box(x, x, y, y), F.col("box")), gap)
        )
        .select(*_EDGE_COLUMNS, "is_first", x, y)
        .distinct()
    )
    zone_pairs = match_many(
        boundary_zones.filter("is_first").select(*_EDGE_COLUMNS, x, y),
        boundary_zones.filter("NOT is_first").select(
            *_EDGE_COLUMNS, x.alias("x2"), y.alias("y2")
        ),
        _EDGE_COLUMNS,
    )
    confirmed_edges = zone_pairs.filter(
        is_at_most(distance(POSITION, ("x2", "y2")), gap)
    ).select(*_EDGE_COLUMNS)
    return (
        candidate_pairs.filter(F.isnull("ends_in_doubt"))
        .select(*_EDGE_COLUMNS)
        .unionByName(confirmed_edges)
    )


def _find_nearby_cell_pairs(cells: DataFrame, reach: int) -> DataFrame:
    """Find the unique cell pairs (one, two) that are at most ``reach`` cells apart on both axes.

    Joining on square grid blocks bounds the candidates per cell and keeps replication low.
    """
    cell_struct = F.struct(*cells.columns[1:])
    base_cells = cells.select("mission_id", cell_struct.alias("two"))
    replicated_cells = cells.select("mission_id", cell_struct.alias("one"))
    for axis, lookback in [("cell_x", 0), ("cell_y", reach)]:
        cell_index = F.col(f"one.{axis}")
        blocks = cells_between(
            cell_index - lookback, cell_index + reach, _BLOCK_WIDTH_IN_CELLS
        )
        base_cells = base_cells.withColumn(
            axis, grid_cell(f"two.{axis}", _BLOCK_WIDTH_IN_CELLS)
        )
        replicated_cells = replicated_cells.withColumn(
            axis, F.explode(F.array_distinct(blocks))
        )
    dx, dy = (
        F.col(f"two.{axis}") - F.col(f"one.{axis}") for axis in ("cell_x", "cell_y")
    )
    is_forward_pair = F.when(dx == 0, dy > 0).otherwise(dx.between(1, reach))
    return replicated_cells.join(base_cells, list(_CELL_KEYS)).filter(
        is_forward_pair & (F.abs(dy) <= reach)
    )


def _bounding_box(west: Column, east: Column, south: Column, north: Column) -> Column:
    return F.struct(
        west.alias("west"),
        east.alias("east"),
        south.alias("south"),
        north.alias("north"),
    )


def _min_box_distance(box_a: Column, box_b: Column) -> Column:
    """Return the minimum distance between two bounding boxes."""
    dx = F.greatest(box_a.west - box_b.east, box_b.west - box_a.east, F.lit(0.0))
    dy = F.greatest(box_a.south - box_b.north, box_b.south - box_a.north, F.lit(0.0))
    return distance((dx, dy), (0.0, 0.0))
