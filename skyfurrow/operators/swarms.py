"""Metrics for the registered fleet: workload balance per swarm and battery use per model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.telemetry import has_valid_battery, has_zone
from skyfurrow.functions.values import is_finite, null_to_zero
from skyfurrow.operators.cleaning import filter_by_event_type
from skyfurrow.operators.zones import min_for_event_type
from skyfurrow.scaling.hot_keys import detect_hot_groups
from skyfurrow.scaling.ordered import OrderedGroups, group_total, sum_preceding
from skyfurrow.schema import ZONE_CLAIMED, IRRIGATION, ZONE_PROCESSED, WEEDING


def compute_workload_balance(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Summarize each swarm's loads (distinct zones processed per drone) and their Gini coefficient.

    The sum of pairwise differences is derived from the number of drones below and above each load,
    which avoids a self-join.
    """
    completions = filter_by_event_type(events, ZONE_PROCESSED).filter(has_zone())
    loads = completions.groupBy("drone_id").agg(
        F.count_distinct("zone_id").alias("load")
    )
    members = roster.filter(F.isnotnull("swarm_id")).select("swarm_id", "drone_id")
    load_histogram = OrderedGroups.merging(
        members.join(loads, "drone_id", "left").withColumn(
            "load", null_to_zero("load")
        ),
        ["swarm_id"],
        ["load"],
        F.count("*").alias("peers"),
        F.min("drone_id").alias("first_drone"),
        hot=detect_hot_groups(members, ["swarm_id"]),
    ).scan(below=sum_preceding("peers"), drones=group_total("peers"))

    load, num_tied, num_below, num_drones = map(
        F.col, ["load", "peers", "below", "drones"]
    )
    num_above = num_drones - num_below - num_tied
    total_load = F.sum(load * num_tied)
    pairwise_diff_sum = F.sum(
        (load * num_tied).cast("double") * (num_below - num_above)
    )
    return load_histogram.rows.groupBy("swarm_id", "drones").agg(
        null_to_zero(F.sum(F.when(load == 0, num_tied))).alias("idle_drones"),
        total_load.alias("total_load"),
        F.when(total_load > 0, F.max_by("first_drone", load)).alias("busiest_drone"),
        F.try_divide(pairwise_diff_sum / num_drones, total_load).alias("gini"),
    )


def battery_use_by_model(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute battery drain and duration from zone claim to completion, per model and mode."""
    valid_events = filter_by_event_type(events, ZONE_CLAIMED, ZONE_PROCESSED).filter(
        F.isnotnull("drone_id")
        & has_zone()
        & is_finite("timestamp")
        & has_valid_battery()
        & F.col("mode").isin(WEEDING, IRRIGATION)
    )
    reading = F.struct("timestamp", -F.col("battery"), "battery")
    claim = min_for_event_type(ZONE_CLAIMED, reading)
    completion = min_for_event_type(ZONE_PROCESSED, reading)
    tasks = valid_events.groupBy("zone_id", "drone_id", "mode").agg(
        (claim["battery"] - completion["battery"]).alias("drain"),
        (completion["timestamp"] - claim["timestamp"]).alias("seconds"),
    )
    # Pre-aggregate so the join sees at most two rows per drone.
    per_drone = (
        tasks.filter(F.col("seconds") > 0)
        .groupBy("drone_id", "mode")
        .agg(
            F.count("*").alias("tasks"),
            F.sum("drain").alias("drain"),
            F.sum("seconds").alias("seconds"),
        )
    )
    return (
        per_drone.join(roster, "drone_id", "left")
        .groupBy("model", "mode")
        .agg(
            F.sum("tasks").alias("tasks"),
            (F.sum("drain") / F.sum("tasks")).alias("mean_drain"),
            (F.sum("seconds") / F.sum("tasks")).alias("mean_seconds"),
            (F.sum("drain") / F.sum("seconds")).alias("drain_per_second"),
        )
    )
