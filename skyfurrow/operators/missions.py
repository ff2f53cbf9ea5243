"""Mission summaries, backlog metrics and lookups that add field ids and event times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.clock import event_time, seconds_between
from skyfurrow.functions.telemetry import has_zone, is_event_type, is_worker
from skyfurrow.functions.values import is_finite, nan_to_null, null_to_zero
from skyfurrow.operators.cleaning import filter_by_event_type
from skyfurrow.operators.zones import min_for_event_type
from skyfurrow.scaling.hot_keys import detect_hot_groups
from skyfurrow.scaling.joins import join_lookup
from skyfurrow.scaling.ordered import OrderedGroups, sum_preceding
from skyfurrow.schema import (
    DRONE_DISABLED,
    ZONE_DISCOVERED,
    FLIGHT_KEYS,
    ZONE_PROCESSED,
)


def with_field_id(
    df: DataFrame, missions: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Add the mission's ``field_id``, dropping rows without one unless ``keep_unknown`` is set."""
    mission_fields = missions.select("mission_id", "field_id").filter(
        F.isnotnull("field_id")
    )
    return join_lookup(
        df, mission_fields, ["mission_id"], "left" if keep_unknown else "inner"
    )


def with_event_time(
    events: DataFrame, missions: DataFrame, *mission_columns: str
) -> DataFrame:
    """Add ``event_time``, the delivery latency ``delay_sec`` and any requested mission columns.

    Both derived columns are null if the mission start is unknown or the timestamp is implausible.
    """
    mission_starts = missions.select("mission_id", "started_at", *mission_columns)
    timed_events = join_lookup(events, mission_starts, ["mission_id"]).withColumn(
        "event_time", event_time()
    )
    delay = seconds_between("event_time", "received_at")
    return timed_events.withColumn("delay_sec", delay).drop("started_at")


def build_mission_summary(events: DataFrame, missions: DataFrame) -> DataFrame:
    """Return one summary row per registered mission, with zero counts if it has no events."""
    flights = events.groupBy(*FLIGHT_KEYS).agg(
        F.count("*").alias("events"),
        F.bool_or(is_event_type(DRONE_DISABLED)).alias("disabled"),
        F.min(nan_to_null("battery")).alias("min_battery"),
    )
    mission_stats = flights.groupBy("mission_id").agg(
        F.sum("events").alias("events"),
        F.count_if(is_worker()).alias("drones"),
        F.count_if(is_worker() & F.col("disabled")).alias("disabled_drones"),
        F.min("min_battery").alias("min_battery"),
    )
    zones = (
        filter_by_event_type(events, ZONE_DISCOVERED, ZONE_PROCESSED)
        .filter(has_zone())
        .groupBy("mission_id", "zone_id")
        .agg(
            F.bool_or(is_event_type(ZONE_DISCOVERED)).alias("discovered"),
            F.bool_or(is_event_type(ZONE_PROCESSED)).alias("finished"),
        )
    )
    progress = (
        zones.filter("discovered")
        .groupBy("mission_id")
        .agg(
            F.count("*").alias("zones_discovered"),
            F.count_if("finished").alias("zones_finished"),
        )
    )
    count_cols = [
        "events",
        "drones",
        "disabled_drones",
        "zones_discovered",
        "zones_finished",
    ]
    return (
        missions.join(mission_stats, "mission_id", "left")
        .join(progress, "mission_id", "left")
        .select(
            "mission_id",
            "field_id",
            "started_at",
            *(null_to_zero(name).alias(name) for name in count_cols),
            F.try_divide("zones_finished", "zones_discovered").alias("completion_rate"),
            "min_battery",
        )
    )


def find_backlog_peaks(events: DataFrame) -> DataFrame:
    """Find each mission's peak number of concurrently open zones and when it occurred.

    The backlog is a running sum of +1 for each discovery and -1 for each completion.
    """
    zone_events = filter_by_event_type(events, ZONE_DISCOVERED, ZONE_PROCESSED).filter(
        F.isnotnull("mission_id") & has_zone() & is_finite("timestamp")
    )
    opened_at = F.col("opened")
    closed_at = F.col("closed")
    zone_intervals = zone_events.groupBy("mission_id", "zone_id").agg(
        min_for_event_type(ZONE_DISCOVERED).alias("opened"),
        min_for_event_type(ZONE_PROCESSED).alias("closed"),
    )
    endpoints = zone_intervals.filter(opened_at.isNotNull()).select(
        "*",
        F.posexplode(
            F.array(
                opened_at,
                F.when(closed_at.isNotNull(), F.greatest(opened_at, closed_at)),
            )
        ),
    )
    is_opening = F.col("pos") == 0
    backlog_deltas = OrderedGroups.merging(
        endpoints.withColumnRenamed("col", "moment").filter(F.isnotnull("moment")),
        ["mission_id"],
        ["moment"],
        F.sum(F.when(is_opening, 1).otherwise(-1)).alias("change"),
        F.count_if(is_opening).alias("zones"),
        F.count_if(closed_at.isNull()).alias("left_open"),
        hot=detect_hot_groups(zone_events, ["mission_id"]),
    )
    backlog = backlog_deltas.scan(waiting=sum_preceding("change")).rows
    backlog_size = (F.col("waiting") + F.col("change")).alias("level")
    peak = F.max(F.struct(backlog_size, -F.col("moment"), "moment"))
    return backlog.groupBy("mission_id").agg(
        F.sum("zones").alias("zones"),
        peak["level"].alias("peak_open"),
        F.when(peak["level"] > 0, peak["moment"]).alias("peak_at"),
        F.sum("left_open").alias("left_open"),
    )
