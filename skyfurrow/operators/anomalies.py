"""Anomaly detection for flights that deviate from their peers, regardless of rule violations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.geometry import POSITION, distance
from skyfurrow.functions.telemetry import (
    has_valid_battery,
    has_zone,
    in_flight,
    is_event_type,
    is_worker,
)
from skyfurrow.functions.values import is_finite, null_to_zero
from skyfurrow.operators.cleaning import replace_non_finite_with_null
from skyfurrow.operators.distributions import compute_exact_quantiles
from skyfurrow.operators.zones import min_for_event_type
from skyfurrow.scaling.joins import join_lookup
from skyfurrow.scaling.ordered import OrderedGroups, max_preceding
from skyfurrow.schema import ZONE_CLAIMED, FLIGHT_KEYS, ZONE_PROCESSED
from skyfurrow.sources.scratch import materialize

# Per-flight signals, grouped by category. Higher values are always more anomalous.
ANOMALY_SIGNALS = {
    "movement": ("longest_leg", "top_speed", "longest_silence", "zone_drift"),
    "battery": ("largest_drop", "largest_rise", "frozen_readings"),
    "order": ("finished_unclaimed", "left_unfinished", "most_repeats"),
}

# Some signals are zero for most flights, leaving no spread to normalize by. With this log-scale
# floor, a single such fault scores slightly higher than the 95th percentile.
_MIN_SPREAD = 0.5

# Drift is divided by this distance so that normal receiver jitter does not count as a fault.
_DRIFT_UNIT = 10


def compute_anomaly_scores(events: DataFrame) -> DataFrame:
    """Score each flight by how far its signals exceed those of comparable flights.

    Peers have the same role (scout or worker) and a similar event count. On a log scale, a signal
    scores 0 up to the peer median and 1 at the 95th percentile, so outliers do not distort the
    baseline. Each category takes its highest signal score, and ``score`` is the Euclidean norm of
    the three category scores. ``top_signal`` names the highest-scoring signal.
    """
    # Invalid battery readings already violate a rule, and would mask subtler anomalies here.
    flight_events = replace_non_finite_with_null(
        events.filter(in_flight()), "timestamp", "x", "y"
    ).withColumn("battery", F.when(has_valid_battery(), F.col("battery")))
    flights = (
        _compute_zone_signals(flight_events)
        .join(_compute_step_signals(flight_events), list(FLIGHT_KEYS), "left")
        .withColumns(
            {"is_worker": is_worker(), "size_class": F.floor(F.log2("events") / 2)}
        )
    )
    peer_keys = ["is_worker", "size_class"]
    signal_names = [name for names in ANOMALY_SIGNALS.values() for name in names]
    signals = flights.unpivot(
        [*FLIGHT_KEYS, "events", *peer_keys], signal_names, "signal", "value"
    )
    # Round the log values down to two decimals to keep their cardinality low.
    log_value = F.log1p(F.greatest("value", F.lit(0.0)))
    log_signals = materialize(
        signals.withColumn("level", F.floor(log_value * 100) / 100).drop("value")
    )

    baselines = compute_exact_quantiles(
        log_signals, [*peer_keys, "signal"], "level", {"usual": 0.5, "high": 0.95}
    )
    spread = F.greatest(F.col("high") - F.col("usual"), F.lit(_MIN_SPREAD))
    excess = F.greatest((F.col("level") - F.col("usual")) / spread, F.lit(0.0))
    scored = join_lookup(
        log_signals, materialize(baselines), [*peer_keys, "signal"]
    ).withColumn("excess", excess)

    signal_aggs = {
        name: F.max(F.when(F.col("signal") == name, F.col("excess")))
        for name in signal_names
    }
    pivoted = scored.groupBy(*FLIGHT_KEYS, "events").agg(
        *(c.alias(n) for n, c in signal_aggs.items())
    )
    category_scores = [
        F.greatest(*names).alias(f"{category}_score")
        for category, names in ANOMALY_SIGNALS.items()
    ]
    max_score = F.greatest(*signal_names)
    top_signal = F.coalesce(
        *(F.when(F.col(name) >= max_score - 1e-9, name) for name in signal_names)
    )
    return pivoted.select(
        *FLIGHT_KEYS,
        "events",
        *category_scores,
        reduce(F.hypot, category_scores).alias("score"),
        F.when(max_score > 1e-9, top_signal).alias("top_signal"),
    )


def _compute_step_signals(events: DataFrame) -> DataFrame:
    """Compute the signals that compare each reading in a flight with the previous valid one."""
    readings = OrderedGroups.merging(
        events.filter(F.isnotnull("timestamp")),
        FLIGHT_KEYS,
        ["timestamp"],
        *(F.min(name).alias(name) for name in ("x", "y", "battery")),
    )
    steps = readings.scan(
        last_heard=max_preceding("timestamp"),
        last_fix=max_preceding(
            F.when(is_finite("x", "y"), F.struct("timestamp", "x", "y"))
        ),
        last_reading=max_preceding(
            F.when(is_finite("battery"), F.struct("timestamp", "battery"))
        ),
    ).rows
    leg_distance = distance(POSITION, ("last_fix.x", "last_fix.y"))
    # Events can be milliseconds apart, and speed over such a short interval is just noise.
    elapsed_time = F.greatest(
        F.col("timestamp") - F.col("last_fix.timestamp"), F.lit(1.0)
    )
    battery_delta = F.col("battery") - F.col("last_reading.battery")
    return steps.groupBy(*FLIGHT_KEYS).agg(
        F.max(leg_distance).alias("longest_leg"),
        F.max(leg_distance / elapsed_time).alias("top_speed"),
        F.max(F.col("timestamp") - F.col("last_heard")).alias("longest_silence"),
        F.max(-battery_delta).alias("largest_drop"),
        F.max(battery_delta).alias("largest_rise"),
        F.count_if(battery_delta == 0).alias("frozen_readings"),
    )


def _compute_zone_signals(events: DataFrame) -> DataFrame:
    """Compute the signals that compare a flight's events for the same zone."""
    zone_stats = events.groupBy(*FLIGHT_KEYS, "zone_id").agg(
        F.count("*").alias("events"),
        F.count_if(is_event_type(ZONE_CLAIMED)).alias("claims"),
        F.count_if(is_event_type(ZONE_PROCESSED)).alias("completions"),
        (min_for_event_type(ZONE_PROCESSED) < min_for_event_type(ZONE_CLAIMED)).alias(
            "reversed"
        ),
        distance((F.min("x"), F.min("y")), (F.max("x"), F.max("y"))).alias("drift"),
    )
    claimed = F.col("claims") > 0
    finished = F.col("completions") > 0
    claimed_first = claimed & ~F.col("reversed")
    duplicate_count = F.when(has_zone(), F.greatest("claims", "completions") - 1)
    return zone_stats.groupBy(*FLIGHT_KEYS).agg(
        F.sum("events").alias("events"),
        F.count_if(has_zone() & finished & ~claimed_first).alias("finished_unclaimed"),
        F.count_if(has_zone() & claimed & ~finished).alias("left_unfinished"),
        null_to_zero(F.max(duplicate_count)).alias("most_repeats"),
        F.max(F.when(has_zone(), F.col("drift") / _DRIFT_UNIT)).alias("zone_drift"),
    )
