"""Per-field reports. Events are mapped to fields through their missions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfurrow.functions.geometry import (
    POSITION,
    distance_to_edge,
    grid_cell,
    is_polygon,
    polygon_edges,
    ray_crosses,
)
from skyfurrow.functions.telemetry import (
    FIELD_CENTER,
    has_zone,
    is_priority_work,
    is_event_type,
)
from skyfurrow.functions.values import is_finite, nan_to_null, null_to_zero
from skyfurrow.operators.cleaning import drop_incomplete, filter_by_event_type
from skyfurrow.operators.fleet import LEADERBOARD_SIZE, leaderboard_sort_order
from skyfurrow.operators.missions import with_field_id
from skyfurrow.scaling.joins import join_lookup
from skyfurrow.schema import ZONE_CLAIMED, DRONE_DISABLED, ZONE_PROCESSED
from skyfurrow.sources.tables import create_literal_table

# Positions within this distance of a field boundary are treated as lying on it.
_BOUNDARY_TOLERANCE = 1e-9
_INSIDE, _ON_EDGE, _OUTSIDE = range(3)

# Rollup level names, indexed by the grouping id of (field_id, mode).
_ROLLUP_LEVELS = ["field_mode", "field", "mode", "all"]


def build_field_leaderboards(
    events: DataFrame, missions: DataFrame, fields: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``k`` drones per field, with priority measured from that field's centre."""
    work = filter_by_event_type(events, ZONE_CLAIMED, ZONE_PROCESSED).filter(
        F.isnotnull("drone_id")
    )
    work = work.select("mission_id", "drone_id", "event_type", "x", "y", "battery")
    centers = fields.select("field_id", "center_x", "center_y").dropna()
    work_with_centers = join_lookup(
        with_field_id(work, missions), centers, ["field_id"]
    )
    work_with_centers = work_with_centers.fillna(
        dict(zip(["center_x", "center_y"], FIELD_CENTER))
    )

    is_priority = is_priority_work(("center_x", "center_y"))
    drone_stats = work_with_centers.groupBy("field_id", "drone_id").agg(
        F.count_if(is_event_type(ZONE_PROCESSED)).alias("processed_zones"),
        F.avg(F.when(is_priority, nan_to_null("battery"))).alias("avg_battery"),
        F.bool_or(is_priority).alias("has_work"),
    )
    # Spark also applies the row_number limit before the shuffle, so each task shuffles only its
    # top k drones per field, even for a skewed field.
    rank = F.row_number().over(
        Window.partitionBy("field_id").orderBy(*leaderboard_sort_order("avg_battery"))
    )
    ranked = (
        drone_stats.filter("has_work")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
    )
    return ranked.select(
        "field_id", "rank", "drone_id", "processed_zones", "avg_battery"
    )


def build_activity_rollup(events: DataFrame, missions: DataFrame) -> DataFrame:
    """Aggregate event counts, exact drone counts and mean battery over a field and mode cube."""
    battery = nan_to_null("battery")
    aggregates = {
        "events": F.count("*"),
        "processed": F.count_if(is_event_type(ZONE_PROCESSED)),
        "failures": F.count_if(is_event_type(DRONE_DISABLED)),
        "charge": F.sum(battery),
        "readings": F.count(battery),
    }
    # Pre-aggregate by flight because the cube expands each input row into four.
    flights = events.groupBy("mission_id", "mode", "drone_id").agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    flights_with_field = with_field_id(flights, missions, keep_unknown=True)
    # A zero-event placeholder row ensures a grand total even for empty input.
    placeholder = create_literal_table(
        events.sparkSession, [(0,)], {"events": "bigint"}
    )
    totals = (
        flights_with_field.unionByName(placeholder, allowMissingColumns=True)
        .cube("field_id", "mode")
        .agg(
            F.get(F.lit(_ROLLUP_LEVELS), F.grouping_id().cast("int")).alias("level"),
            *(
                null_to_zero(F.sum(name)).alias(name)
                for name in ["events", "processed", "failures"]
            ),
            F.count_distinct("drone_id").alias("drones"),
            F.try_divide(F.sum("charge"), F.sum("readings")).alias("avg_battery"),
        )
    )
    rollup = totals.filter((F.col("events") > 0) | (F.col("level") == "all"))
    return rollup.select("level", *(name for name in totals.columns if name != "level"))


def compute_daily_throughput(events: DataFrame, missions: DataFrame) -> DataFrame:
    """Count processed zones per field and mission day, including idle days and running metrics."""
    mission_days = drop_incomplete(missions, ["field_id", "started_at"]).select(
        "mission_id", "field_id", F.to_date("started_at").alias("day")
    )
    daily_keys = ["field_id", "day"]
    mission_counts = mission_days.groupBy(*daily_keys).agg(
        F.count("*").alias("missions")
    )
    completions = (
        filter_by_event_type(events, ZONE_PROCESSED)
        .filter(has_zone())
        .select("mission_id", "zone_id")
    )
    zone_counts = (
        join_lookup(completions, mission_days, ["mission_id"], "inner")
        .groupBy(*daily_keys)
        .agg(F.count_distinct("zone_id").alias("zones"))
    )
    date_ranges = mission_days.groupBy("field_id").agg(
        F.sequence(F.min("day"), F.max("day")).alias("days")
    )
    date_spine = date_ranges.select("field_id", F.explode("days").alias("day"))
    daily_counts = (
        date_spine.join(mission_counts, daily_keys, "left")
        .join(zone_counts, daily_keys, "left")
        .fillna(0)
    )

    # Window partitions hold one row per calendar day, regardless of event volume.
    field_window = Window.partitionBy("field_id").orderBy("day")
    return daily_counts.withColumns(
        {
            "zones_7d_mean": F.avg("zones").over(field_window.rowsBetween(-6, 0)),
            "zones_to_date": F.sum("zones").over(field_window),
        }
    )


def find_geofence_breaches(
    events: DataFrame, missions: DataFrame, fields: DataFrame
) -> DataFrame:
    """Find missions with treatments on or outside the field boundary and their maximum overshoot."""
    treatments = _get_treatment_positions(events, missions)
    positions = _with_boundary_side(
        treatments.groupBy(*treatments.columns).count(), fields
    )
    # Compute distances to every edge only for the few positions outside the boundary.
    edges = _explode_boundary_edges(fields).withColumn("side", F.lit(_OUTSIDE))
    overshoot = null_to_zero(F.min(distance_to_edge(POSITION, F.col("edge")))).alias(
        "overshoot"
    )
    distances = (
        join_lookup(positions, edges, ["field_id", "side"])
        .groupBy(*positions.columns)
        .agg(overshoot)
    )
    mission_stats = distances.groupBy("mission_id", "field_id").agg(
        F.sum("count").alias("treatments"),
        F.sum(F.when(F.col("side") != _INSIDE, F.col("count"))).alias("outside"),
        F.max("overshoot").alias("max_distance"),
    )
    return mission_stats.filter(F.col("outside") > 0)


def compute_treatment_coverage(
    events: DataFrame, missions: DataFrame, fields: DataFrame, cell_size: float = 20
) -> DataFrame:
    """Compute the area of each field polygon and the fraction treated at least once.

    A treatment covers its square grid cell, and a cell counts if its centre is inside the field.
    Cells can extend past the boundary, so coverage can exceed 1 for fields close to a cell in size.
    """
    cell_centers = [
        ((grid_cell(axis, cell_size) + 0.5) * cell_size).alias(axis)
        for axis in POSITION
    ]
    cells = (
        _get_treatment_positions(events, missions)
        .select("field_id", *cell_centers)
        .distinct()
    )
    interior_cells = _with_boundary_side(cells, fields).filter(F.col("side") == _INSIDE)
    treated_areas = interior_cells.groupBy("field_id").agg(
        (F.count("*") * float(cell_size**2)).alias("treated_area")
    )

    edge = F.col("edge")
    shoelace_area = F.abs(F.sum(edge.x1 * edge.y2 - edge.x2 * edge.y1)) / 2
    field_areas = (
        _explode_boundary_edges(fields)
        .groupBy("field_id")
        .agg(shoelace_area.alias("area"))
    )
    areas = field_areas.join(treated_areas, "field_id", "left").fillna(
        0, "treated_area"
    )
    return areas.withColumn("coverage", F.try_divide("treated_area", "area"))


def _get_treatment_positions(events: DataFrame, missions: DataFrame) -> DataFrame:
    treatments = filter_by_event_type(events, ZONE_PROCESSED).filter(
        is_finite("x", "y")
    )
    return with_field_id(treatments.select("mission_id", "x", "y"), missions)


def _explode_boundary_edges(fields: DataFrame) -> DataFrame:
    polygon_fields = fields.filter(is_polygon("boundary"))
    return polygon_fields.select(
        "field_id", F.explode(polygon_edges("boundary")).alias("edge")
    )


def _with_boundary_side(positions: DataFrame, fields: DataFrame) -> DataFrame:
    """Add the point-in-polygon result ``side`` to distinct positions of fields with a boundary.

    Each field is split into one horizontal band per vertex. A position is joined only to the edges
    overlapping its band, usually a few, and aggregated back to one row within the same task.
    """
    y_min = F.array_min("boundary.y")
    y_max = F.array_max("boundary.y")
    field_extents = fields.filter(is_polygon("boundary")).withColumn(
        "frame",
        F.struct(
            y_min.alias("south"), y_max.alias("north"), F.size("boundary").alias("n")
        ),
    )

    def band_index(y: Column) -> Column:
        bucket = F.width_bucket(y, "frame.south", "frame.north", "frame.n")
        return F.least(F.greatest(bucket, F.lit(1)), F.col("frame.n"))

    edge_ys = F.col("edge.y1"), F.col("edge.y2")
    edge_bands = F.sequence(
        band_index(F.least(*edge_ys) - _BOUNDARY_TOLERANCE),
        band_index(F.greatest(*edge_ys) + _BOUNDARY_TOLERANCE),
    )
    edges = field_extents.withColumn("edge", F.explode(polygon_edges("boundary")))
    edges = edges.select("field_id", "edge", F.explode(edge_bands).alias("band"))
    positions_with_extent = join_lookup(
        positions, field_extents.select("field_id", "frame"), ["field_id"], "inner"
    )
    candidate_edges = join_lookup(
        positions_with_extent.withColumn("band", band_index(F.col("y"))),
        edges,
        ["field_id", "band"],
    )

    min_distance = F.min(distance_to_edge(POSITION, F.col("edge")))
    crossings = F.count_if(ray_crosses(POSITION, F.col("edge")))
    side_by_parity = F.when(crossings % 2 == 1, _INSIDE).otherwise(_OUTSIDE)
    side = F.when(min_distance <= _BOUNDARY_TOLERANCE, _ON_EDGE).otherwise(
        side_by_parity
    )
    return candidate_edges.groupBy(*positions.columns).agg(side.alias("side"))
