"""Spatiotemporal proximity joins between drones, and between drones and zones."""

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.geometry import POSITION, cells_between, distance, grid_cell
from skyfurrow.functions.telemetry import has_zone, is_event_type, is_worker
from skyfurrow.functions.values import ROUNDING_TOLERANCE, is_at_most, is_finite
from skyfurrow.operators.cleaning import filter_by_event_type
from skyfurrow.scaling.expand import explode_range
from skyfurrow.scaling.hot_keys import (
    BucketSizes,
    compute_bucket_sizes,
    find_oversized_groups,
    has_oversized_group,
    detect_hot_groups,
)
from skyfurrow.scaling.joins import join_lookup, match_many
from skyfurrow.scaling.ordered import OrderedGroups, group_total, sum_preceding
from skyfurrow.scaling.routing import route_groups
from skyfurrow.schema import ZONE_CLAIMED, ZONE_DISCOVERED, FLIGHT_KEYS, ZONE_PROCESSED
from skyfurrow.sources.scratch import materialize

_POINT_COLUMNS = ("timestamp", "x", "y")
_DISCOVERY_COLUMNS = ("discovered_at", "zone_x", "zone_y")
_ZONE = ("mission_id", "zone_id")
_SLOT_KEYS = ("mission_id", "slot")

# Cell width as a multiple of the search distance. A point maps to under three cells on average.
_CELL_WIDTH_FACTOR = 4

# Missions with up to this many unclaimed zones join each zone to all of the mission's reports.
_SMALL_MISSION_MAX_ZONES = 256
# Larger missions are bucketed into time slots of this many zones; large crews also use a grid.
_ZONES_PER_SLOT = 64
_SMALL_CREW_MAX_DRONES = 64
# Typical field width. Tunes the grid search for large crews and does not affect the result.
_FIELD_SPAN = 1000.0


def find_near_misses(
    events: DataFrame, seconds: float = 2, radius: float = 10
) -> DataFrame:
    """Find pairs of worker drones that reported within ``radius`` and ``seconds`` of each other.

    Points are joined on time buckets. Missions with an oversized time bucket are also bucketed
    by x and y.
    """
    reports = (
        _filter_valid_positions(events)
        .filter(is_worker())
        .select(*FLIGHT_KEYS, *_POINT_COLUMNS)
    )
    encounters = route_groups(
        [materialize(reports.distinct())],
        find_oversized_groups(
            reports, ["mission_id"], grid_cell("timestamp", _cell_size(seconds))
        ),
        partial(_find_close_pairs, axes=["timestamp"], seconds=seconds, radius=radius),
        partial(_find_close_pairs, axes=_POINT_COLUMNS, seconds=seconds, radius=radius),
    )
    return encounters.groupBy("mission_id", "drone_a", "drone_b").agg(
        F.count("*").alias("encounters"),
        F.min("gap").alias("min_distance"),
        F.min("timestamp").alias("first_at"),
    )


def find_nearest_drones_to_unclaimed(events: DataFrame) -> DataFrame:
    """Find the nearest worker drone to each unclaimed zone at the time of its discovery.

    A drone's position is valid from one claim or completion until its next. Each zone is matched
    to the nearest position whose validity interval contains the discovery time.
    """
    is_report = is_event_type(ZONE_CLAIMED, ZONE_PROCESSED) & is_worker()
    # Detect hot zone, mission and flight keys in one scan, for the joins and the window below.
    zone_sizes, mission_sizes, flight_sizes = compute_bucket_sizes(
        _filter_valid_positions(events),
        (["zone_id"], is_event_type(ZONE_DISCOVERED) & has_zone()),
        (["mission_id"], is_report),
        (FLIGHT_KEYS, is_report),
    )
    zones = materialize(_find_unclaimed_zones(events, zone_sizes))
    reports = filter_by_event_type(
        _filter_valid_positions(events), ZONE_CLAIMED, ZONE_PROCESSED
    ).filter(is_worker())
    reports = reports.select(*FLIGHT_KEYS, *_POINT_COLUMNS)
    large_missions = (
        zones.groupBy("mission_id")
        .count()
        .filter(F.col("count") > _SMALL_MISSION_MAX_ZONES)
        .drop("count")
    )
    search_small = partial(
        _search_small_missions, mission_sizes=mission_sizes, flight_sizes=flight_sizes
    )
    nearest = route_groups(
        [zones, reports],
        large_missions,
        search_small,
        _search_large_missions,
        sizes=[None, mission_sizes],
    )
    return zones.select(*_ZONE, "discovered_at").join(nearest, list(_ZONE), "left")


def _filter_valid_positions(events: DataFrame) -> DataFrame:
    return events.filter(F.isnotnull("mission_id") & is_finite(*_POINT_COLUMNS))


def _cell_size(search_distance: float) -> float:
    return (search_distance + 2 * ROUNDING_TOLERANCE) * _CELL_WIDTH_FACTOR


def _find_close_pairs(
    points: DataFrame, axes: Sequence[str], seconds: float, radius: float
) -> DataFrame:
    """Find close pairs of points from different drones with a grid self-join over ``axes``.

    The later point is replicated to every cell that could contain the earlier one, so each pair
    is matched exactly once.
    """
    earlier = points
    later = points.withColumnsRenamed(
        {name: f"other_{name}" for name in ("drone_id", *_POINT_COLUMNS)}
    )
    for axis in axes:
        is_time = axis == "timestamp"
        cell_size = _cell_size(seconds if is_time else radius)
        other = F.col(f"other_{axis}")
        max_offset = cell_size / _CELL_WIDTH_FACTOR
        cells = cells_between(
            other - max_offset, other if is_time else other + max_offset, cell_size
        )
        earlier = earlier.withColumn(f"cell_{axis}", grid_cell(axis, cell_size))
        later = later.withColumn(f"cell_{axis}", F.explode(cells))
    join_keys = ["mission_id", *(f"cell_{axis}" for axis in axes)]
    may_be_skewed = len(axes) > 1 and has_oversized_group(earlier, join_keys)

    drone = F.col("drone_id")
    other_drone = F.col("other_drone_id")
    time_diff = F.col("other_timestamp") - F.col("timestamp")
    pair_distance = distance(POSITION, ("other_x", "other_y"))
    in_order = F.when(time_diff == 0, drone < other_drone).otherwise(
        (time_diff > 0) & (drone != other_drone)
    )
    candidates = match_many(earlier, later, join_keys, split=may_be_skewed)
    return candidates.filter(
        in_order & is_at_most(time_diff, seconds) & is_at_most(pair_distance, radius)
    ).select(
        "mission_id",
        F.least(drone, other_drone).alias("drone_a"),
        F.greatest(drone, other_drone).alias("drone_b"),
        "timestamp",
        pair_distance.alias("gap"),
    )


def _find_unclaimed_zones(events: DataFrame, zone_sizes: BucketSizes) -> DataFrame:
    """Return the first discovery per mission of each zone that no mission claimed."""
    discoveries = filter_by_event_type(
        _filter_valid_positions(events), ZONE_DISCOVERED
    ).filter(has_zone())
    discoveries = discoveries.select(*_ZONE, *_POINT_COLUMNS)
    claimed = filter_by_event_type(events, ZONE_CLAIMED).select("zone_id").distinct()
    # Most zones are claimed, so skip the broadcast size check for that table.
    unclaimed = join_lookup(
        discoveries, claimed, ["zone_id"], "left_anti", small=False, sizes=zone_sizes
    )
    first_discoveries = unclaimed.groupBy(*_ZONE).agg(
        F.min(F.struct(*_POINT_COLUMNS)).alias("first")
    )
    return first_discoveries.select(*_ZONE, "first.*").toDF(*_ZONE, *_DISCOVERY_COLUMNS)


def _search_small_missions(
    zones: DataFrame,
    reports: DataFrame,
    mission_sizes: BucketSizes,
    flight_sizes: BucketSizes,
) -> DataFrame:
    """Find the nearest drones by joining on mission alone; the low zone count bounds the fan-out."""
    if detect_hot_groups(reports, ["mission_id"], mission_sizes).exist:
        # Recompute the sizes: they include the large missions, which are the likely hot keys.
        groupings = ((keys, F.lit(True)) for keys in (["mission_id"], FLIGHT_KEYS))
        mission_sizes, flight_sizes = compute_bucket_sizes(reports, *groupings)
    hot_flights = detect_hot_groups(reports, FLIGHT_KEYS, flight_sizes)
    intervals = (
        OrderedGroups.merging(reports, FLIGHT_KEYS, _POINT_COLUMNS, hot=hot_flights)
        .with_next()
        .rows
    )
    intervals = intervals.select(
        *reports.columns, F.col("next.timestamp").alias("until")
    )
    return _select_nearest_drone(
        join_lookup(intervals, zones, ["mission_id"], "inner", sizes=mission_sizes)
    )


def _search_large_missions(zones: DataFrame, reports: DataFrame) -> DataFrame:
    """Find the nearest drones by joining on time slot and, for large crews, on grid cell.

    The grid starts at about one drone per cell and is coarsened for zones that remain unmatched.
    """
    reports = materialize(reports)
    crew_sizes = reports.groupBy("mission_id").agg(
        F.count_distinct("drone_id").alias("crew")
    )
    max_crew_size = crew_sizes.agg(F.max("crew")).first()[0] or 1
    # Each slot replicates one interval per drone, so use longer slots for larger crews.
    zones, intervals = _assign_time_slots(
        zones, reports, max(_ZONES_PER_SLOT, max_crew_size)
    )

    matches = []
    radius = (
        _FIELD_SPAN / math.sqrt(max_crew_size)
        if max_crew_size > _SMALL_CREW_MAX_DRONES
        else math.inf
    )
    while radius < _FIELD_SPAN / 2 and zones.count() > _SMALL_MISSION_MAX_ZONES:
        matches.append(
            materialize(_find_nearest_within_radius(zones, intervals, radius))
        )
        zones = materialize(zones.join(matches[-1], list(_ZONE), "left_anti"))
        radius *= 4
    fallback_matches = _select_nearest_drone(match_many(zones, intervals, _SLOT_KEYS))
    return reduce(lambda acc, df: acc.unionByName(df), matches, fallback_matches)


def _assign_time_slots(
    zones: DataFrame, reports: DataFrame, zones_per_slot: int
) -> tuple[DataFrame, DataFrame]:
    """Return zones with their time slot, and position intervals exploded to each slot they overlap."""
    combined = zones.toDF(*_ZONE, *_POINT_COLUMNS).unionByName(
        reports, allowMissingColumns=True
    )
    is_zone = F.isnotnull("zone_id")
    # A null zone_id sorts first, so reports precede discoveries with the same timestamp.
    timeline = OrderedGroups.merging(
        combined, ["mission_id"], ["timestamp", "zone_id", "x", "y", "drone_id"]
    ).scan(
        earlier=sum_preceding(is_zone.cast("int")),
        zones=group_total(is_zone.cast("int")),
    )
    with_slots = materialize(
        timeline.rows.selectExpr(
            *combined.columns,
            f"earlier div {zones_per_slot} AS slot",
            f"zones div {zones_per_slot} AS last_slot",
        )
    )

    reports_with_next = (
        OrderedGroups.of(with_slots.filter(~is_zone), FLIGHT_KEYS, _POINT_COLUMNS)
        .with_next("slot")
        .rows
    )
    slot_ranges = reports_with_next.selectExpr(
        *reports.columns,
        "next.timestamp AS until",
        "slot AS first_slot",
        "coalesce(next.slot, last_slot) AS last_slot",
    )
    intervals = explode_range(
        slot_ranges, F.col("first_slot"), F.col("last_slot"), "slot"
    )
    return (
        with_slots.filter(is_zone)
        .select(*_ZONE, *_POINT_COLUMNS, "slot")
        .toDF(*zones.columns, "slot"),
        materialize(intervals.drop("first_slot", "last_slot")),
    )


def _find_nearest_within_radius(
    zones: DataFrame, intervals: DataFrame, radius: float
) -> DataFrame:
    """Find each zone's nearest drone within ``radius``, if any, in its 3x3 cell neighborhood."""
    # Make cells slightly wider than the radius so that rounding cannot exclude a nearer drone.
    cell_size = radius * 1.01
    for axis in POSITION:
        zone_cell = grid_cell(f"zone_{axis}", cell_size)
        zones = zones.withColumn(
            f"cell_{axis}", F.explode(F.array(zone_cell - 1, zone_cell, zone_cell + 1))
        )
        intervals = intervals.withColumn(f"cell_{axis}", grid_cell(axis, cell_size))
    candidates = match_many(zones, intervals, [*_SLOT_KEYS, "cell_x", "cell_y"])
    return _select_nearest_drone(
        candidates.filter(distance(POSITION, ("zone_x", "zone_y")) <= radius)
    )


def _select_nearest_drone(candidates: DataFrame) -> DataFrame:
    """Select each zone's nearest drone among candidates whose interval contains its discovery time."""
    valid_at_discovery = candidates.filter(
        "timestamp <= discovered_at AND (until IS NULL OR discovered_at < until)"
    )
    sort_key = F.struct(
        distance(POSITION, ("zone_x", "zone_y")).alias("distance"),
        "drone_id",
        F.col("timestamp").alias("seen_at"),
    )
    nearest = valid_at_discovery.groupBy(*_ZONE).agg(F.min(sort_key).alias("best"))
    return nearest.select(*_ZONE, "best.drone_id", "best.distance", "best.seen_at")
