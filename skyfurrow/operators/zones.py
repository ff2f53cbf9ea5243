"""Zone lifecycle metrics: discovery, claim, processing and the duration of each stage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.geometry import Point
from skyfurrow.functions.telemetry import (
    FIELD_CENTER,
    distance_to,
    has_zone,
    is_event_type,
    zone_priority,
)
from skyfurrow.functions.values import ColumnOrName, column, null_to_zero
from skyfurrow.operators.cleaning import (
    drop_incomplete,
    filter_by_event_type,
    replace_non_finite_with_null,
)
from skyfurrow.operators.distributions import compute_exact_quantiles
from skyfurrow.scaling.hot_keys import has_oversized_group, detect_hot_groups
from skyfurrow.scaling.joins import match_many
from skyfurrow.scaling.ordered import OrderedGroups, min_preceding, sum_preceding
from skyfurrow.schema import ZONE_CLAIMED, ZONE_DISCOVERED, ZONE_PROCESSED


def min_for_event_type(event_type: str, value: ColumnOrName = "timestamp") -> Column:
    """Return an aggregate expression for the minimum ``value`` among events of the given type."""
    return F.min(F.when(is_event_type(event_type), column(value)))


def compute_zone_durations(events: DataFrame) -> DataFrame:
    """Join each claim to every later completion of its zone by any drone, skipping incomplete rows."""
    valid_events = drop_incomplete(events)
    claims = filter_by_event_type(valid_events, ZONE_CLAIMED).select(
        "zone_id", F.col("timestamp").alias("claimed_at"), "drone_id"
    )
    completions = filter_by_event_type(valid_events, ZONE_PROCESSED).select(
        "zone_id", F.col("timestamp").alias("processed_at")
    )
    is_skewed = has_oversized_group(
        filter_by_event_type(events, ZONE_CLAIMED, ZONE_PROCESSED), ["zone_id"]
    )
    return with_duration(match_many(claims, completions, ["zone_id"], is_skewed))


def with_duration(pairs: DataFrame) -> DataFrame:
    """Keep pairs where ``processed_at`` is after ``claimed_at`` and add the processing duration."""
    return pairs.filter(F.col("processed_at") > F.col("claimed_at")).withColumn(
        "processing_duration_sec", F.col("processed_at") - F.col("claimed_at")
    )


def compute_mean_processing_time(events: DataFrame) -> DataFrame:
    """Compute the pair count and mean duration of `compute_zone_durations` without the join.

    A completion at time t that follows c claims, whose times sum to s, adds c pairs and c*t - s
    seconds. Running sums give both, so a zone with n events costs O(n log n) instead of O(n^2).
    """
    timestamp = F.col("timestamp")
    claims = F.col("claims")
    completions = F.col("completions")
    work_events = filter_by_event_type(events, ZONE_CLAIMED, ZONE_PROCESSED)
    counts_by_timestamp = OrderedGroups.merging(
        drop_incomplete(work_events),
        ["zone_id"],
        ["timestamp"],
        F.count_if(is_event_type(ZONE_CLAIMED)).alias("claims"),
        F.count_if(is_event_type(ZONE_PROCESSED)).alias("completions"),
        hot=detect_hot_groups(work_events, ["zone_id"]),
    )
    running_totals = counts_by_timestamp.scan(
        earlier_claims=sum_preceding(claims),
        their_times=sum_preceding(F.when(claims > 0, claims * timestamp)),
    ).rows
    earlier_claims = F.col("earlier_claims")
    num_pairs = F.sum(completions * earlier_claims)
    total_seconds = F.sum(
        completions * (earlier_claims * timestamp - F.col("their_times"))
    )
    return running_totals.filter((completions > 0) & (earlier_claims > 0)).agg(
        null_to_zero(num_pairs).alias("pairs"),
        (total_seconds / num_pairs).alias("mean_seconds"),
    )


def build_zone_funnel(events: DataFrame) -> DataFrame:
    """Return zone counts and conversion rates for the discovered -> claimed -> processed funnel."""
    stages = {
        "discovered": ZONE_DISCOVERED,
        "claimed": ZONE_CLAIMED,
        "processed": ZONE_PROCESSED,
    }
    zones = (
        filter_by_event_type(events, *stages.values())
        .filter(has_zone())
        .groupBy("zone_id")
    )
    stage_flags = zones.agg(
        *(
            F.bool_or(is_event_type(event_type)).alias(name)
            for name, event_type in stages.items()
        )
    )
    counts = stage_flags.filter("discovered").agg(
        F.count("*").alias("discovered"),
        F.count_if("claimed").alias("claimed"),
        F.count_if(F.col("claimed") & F.col("processed")).alias("processed"),
    )
    return counts.withColumns(
        {
            "claim_rate": F.try_divide("claimed", "discovered"),
            "completion_rate": F.try_divide("processed", "claimed"),
        }
    )


def claim_outcomes(events: DataFrame) -> DataFrame:
    """Classify each distinct claim as completed by its drone, taken over by another, or abandoned.

    Each zone is scanned in reverse time order, so a running minimum gives the next completion for
    each claim without joining claims to completions.
    """
    work_events = _filter_valid_work_events(events).select(
        "zone_id",
        "drone_id",
        "timestamp",
        is_event_type(ZONE_CLAIMED).alias("is_claim"),
    )
    # Completions sort first on ties, so a claim can match a completion with the same timestamp.
    sort_keys = ["countdown", "is_claim", "drone_id", "timestamp"]
    completion = F.when(~F.col("is_claim"), F.struct("timestamp", "drone_id"))
    hot_groups = detect_hot_groups(work_events, ["zone_id"])
    by_zone = OrderedGroups.merging(
        work_events.withColumn("countdown", -F.col("timestamp")),
        ["zone_id"],
        sort_keys,
        hot=hot_groups,
    ).scan(by_anyone=min_preceding(completion))
    by_drone = OrderedGroups.of(
        by_zone.rows, ["zone_id", "drone_id"], sort_keys[:2], hot_groups
    ).scan(by_itself=min_preceding(completion))

    matched_completion = F.coalesce("by_itself", "by_anyone")
    outcome = (
        F.when(F.isnotnull("by_itself"), "completed")
        .when(F.isnotnull("by_anyone"), "taken_over")
        .otherwise("abandoned")
    )
    return by_drone.rows.filter("is_claim").select(
        "zone_id",
        "drone_id",
        F.col("timestamp").alias("claimed_at"),
        outcome.alias("outcome"),
        matched_completion["timestamp"].alias("finished_at"),
        matched_completion["drone_id"].alias("finished_by"),
    )


def contested_zones(events: DataFrame) -> DataFrame:
    """Return zones claimed by multiple drones, with claim order, first-claim lead and outcome."""
    per_drone = (
        _filter_valid_work_events(events)
        .groupBy("zone_id", "drone_id")
        .agg(
            min_for_event_type(ZONE_CLAIMED).alias("claimed_at"),
            F.bool_or(is_event_type(ZONE_PROCESSED)).alias("finished"),
        )
    )
    # Claims are already deduplicated, so the collected list is no longer than the `claimers` output.
    claim = F.when(
        F.isnotnull("claimed_at"), F.struct("claimed_at", "drone_id", "finished")
    )
    zones = per_drone.groupBy("zone_id").agg(
        F.sort_array(F.collect_list(claim)).alias("claims"),
        F.count_if("finished").alias("finishers"),
    )
    first_claim = F.get("claims", 0)
    second_claim = F.get("claims", 1)
    return zones.filter(F.size("claims") >= 2).select(
        "zone_id",
        F.col("claims.drone_id").alias("claimers"),
        (second_claim["claimed_at"] - first_claim["claimed_at"]).alias("lead_sec"),
        "finishers",
        first_claim["finished"].alias("first_claimer_finished"),
    )


def compute_latency_percentiles(
    events: DataFrame, center: Point = FIELD_CENTER
) -> DataFrame:
    """Compute exact percentiles of time to claim and processing time per zone priority."""
    zones = (
        replace_non_finite_with_null(events, "timestamp")
        .filter(has_zone())
        .groupBy("zone_id")
        .agg(
            zone_priority(F.min(distance_to(center))).alias("zone_priority"),
            (
                min_for_event_type(ZONE_CLAIMED) - min_for_event_type(ZONE_DISCOVERED)
            ).alias("wait"),
            (
                min_for_event_type(ZONE_PROCESSED) - min_for_event_type(ZONE_CLAIMED)
            ).alias("work"),
        )
    )
    stages = zones.unpivot("zone_priority", ["wait", "work"], "stage", "seconds")
    percentiles = compute_exact_quantiles(
        stages.filter(F.col("seconds") > 0),
        ["zone_priority", "stage"],
        "seconds",
        {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99},
    )
    return percentiles.withColumnsRenamed({"n": "zones", "mean": "mean_sec"})


def _filter_valid_work_events(events: DataFrame) -> DataFrame:
    work_events = filter_by_event_type(events, ZONE_CLAIMED, ZONE_PROCESSED).filter(
        has_zone()
    )
    return drop_incomplete(work_events, ["drone_id", "timestamp"])
