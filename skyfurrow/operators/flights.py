"""Routes, battery cycles and failures per flight (one drone in one mission)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.clock import seconds_between
from skyfurrow.functions.geometry import POSITION, distance
from skyfurrow.functions.telemetry import (
    has_valid_battery,
    has_zone,
    in_flight,
    is_event_type,
    is_worker,
)
from skyfurrow.functions.values import is_at_most, is_finite, null_to_zero
from skyfurrow.operators.cleaning import (
    filter_by_event_type,
    replace_non_finite_with_null,
)
from skyfurrow.operators.missions import with_event_time
from skyfurrow.scaling.joins import join_lookup
from skyfurrow.scaling.ordered import OrderedGroups, max_preceding, sum_preceding
from skyfurrow.schema import ZONE_CLAIMED, DRONE_DISABLED, FLIGHT_KEYS, ZONE_PROCESSED
from skyfurrow.sources.scratch import materialize


def compute_flight_distances(events: DataFrame) -> DataFrame:
    """Compute each flight's path length from straight-line distances between consecutive reports."""
    valid_events = events.filter(in_flight() & is_finite("timestamp", "x", "y"))
    points = (
        OrderedGroups.merging(valid_events, FLIGHT_KEYS, ["timestamp", "x", "y"])
        .with_previous()
        .rows
    )
    legs = points.withColumn("leg", distance(POSITION, ("previous.x", "previous.y")))
    return legs.groupBy(*FLIGHT_KEYS).agg(
        F.count("*").alias("points"),
        null_to_zero(F.sum("leg")).alias("path_length"),
        null_to_zero(F.max("leg")).alias("longest_leg"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )


def get_valid_battery_reports(events: DataFrame) -> DataFrame:
    """Return valid battery levels with their flight keys and timestamps."""
    valid_events = events.filter(
        in_flight() & is_finite("timestamp") & has_valid_battery()
    )
    return valid_events.select(*FLIGHT_KEYS, "timestamp", "battery")


def get_battery_readings(reports: DataFrame) -> OrderedGroups:
    """Return the minimum battery level per flight and timestamp, with the ``previous`` reading."""
    min_battery = F.min("battery").alias("battery")
    return OrderedGroups.merging(
        reports, FLIGHT_KEYS, ["timestamp"], min_battery
    ).with_previous("battery")


def find_discharge_cycles(events: DataFrame, swap_threshold: float = 20) -> DataFrame:
    """Split flights into discharge cycles. A rise above ``swap_threshold`` marks a battery swap."""
    readings = get_battery_readings(
        get_valid_battery_reports(events.filter(is_worker()))
    )
    is_same_battery = is_at_most(
        F.col("battery") - F.col("previous.battery"), swap_threshold
    )
    new_cycle_flag = F.when(is_same_battery, 0).otherwise(1)
    cycle_readings = readings.scan(
        earlier_cycles=sum_preceding(new_cycle_flag)
    ).rows.withColumn(
        "cycle_no", (F.col("earlier_cycles") + new_cycle_flag).cast("int")
    )
    return cycle_readings.groupBy(*FLIGHT_KEYS, "cycle_no").agg(
        F.count("*").alias("readings"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        F.min_by("battery", "timestamp").alias("start_battery"),
        F.max_by("battery", "timestamp").alias("end_battery"),
    )


def failure_context(events: DataFrame) -> DataFrame:
    """Return each flight's first failure, prior battery level, open claims and later event count."""
    flight_events = replace_non_finite_with_null(events, "battery").filter(
        in_flight() & is_finite("timestamp")
    )
    flight_events = flight_events.select(
        *FLIGHT_KEYS, "timestamp", "event_type", "zone_id", "battery"
    )
    failures = filter_by_event_type(flight_events, DRONE_DISABLED).groupBy(*FLIGHT_KEYS)
    first_failures = materialize(failures.agg(F.min("timestamp").alias("failed_at")))

    timestamp = F.col("timestamp")
    failed_at = F.col("failed_at")
    battery = F.col("battery")
    at_or_before_failure = timestamp <= failed_at
    prior_reading = F.when(
        (timestamp < failed_at) & battery.isNotNull(),
        F.struct(timestamp, -battery, battery),
    )
    events_by_zone = join_lookup(
        flight_events, first_failures, FLIGHT_KEYS, "inner"
    ).groupBy(*FLIGHT_KEYS, failed_at, "zone_id")
    zone_stats = events_by_zone.agg(
        F.max(prior_reading).alias("reading"),
        F.count_if(at_or_before_failure & is_event_type(ZONE_CLAIMED)).alias("claims"),
        F.count_if(at_or_before_failure & is_event_type(ZONE_PROCESSED)).alias(
            "completions"
        ),
        F.count_if(~at_or_before_failure).alias("later_events"),
    )
    has_open_claim = has_zone() & (F.col("claims") > 0) & (F.col("completions") == 0)
    return zone_stats.groupBy(*FLIGHT_KEYS, "failed_at").agg(
        F.max("reading")["timestamp"].alias("last_reading_at"),
        F.max("reading")["battery"].alias("last_battery"),
        F.count_if(has_open_claim).alias("open_claims"),
        F.sum("later_events").alias("later_events"),
    )


def find_overlapping_flights(events: DataFrame, missions: DataFrame) -> DataFrame:
    """Find flights that start, in wall-clock time, while the drone is still on another mission.

    An overlap indicates a reused id or an incorrect start time. ``other_mission_id`` identifies the
    earlier flight that ends last, found with a running maximum to avoid a self-join.
    """
    reports = events.filter(in_flight() & is_worker()).select(
        *FLIGHT_KEYS, "timestamp", "received_at"
    )
    timed_reports = with_event_time(reports, missions).filter(F.isnotnull("event_time"))
    intervals = timed_reports.groupBy(*FLIGHT_KEYS).agg(
        F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at")
    )
    ordered = OrderedGroups.of(
        materialize(intervals), ["drone_id"], ["first_at", "mission_id"]
    )
    flights = ordered.scan(other=max_preceding(F.struct("last_at", "mission_id"))).rows
    return flights.filter(F.col("first_at") < F.col("other.last_at")).select(
        *intervals.columns,
        F.col("other.mission_id").alias("other_mission_id"),
        seconds_between("first_at", F.least("last_at", "other.last_at")).alias(
            "overlap_sec"
        ),
    )
