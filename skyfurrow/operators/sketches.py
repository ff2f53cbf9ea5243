"""Approximate aggregations using fixed-size sketches, for when exact results are too expensive."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.clock import LATE_THRESHOLD_SECONDS
from skyfurrow.functions.telemetry import has_zone
from skyfurrow.functions.values import is_finite, null_to_zero
from skyfurrow.operators.missions import with_field_id, with_event_time

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
_HLL_LG_CONFIG_K = 14


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and mergeable HLL sketches of drones and zones per arrival date."""
    return events.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("drone_id", _HLL_LG_CONFIG_K).alias("drones"),
        F.hll_sketch_agg(F.when(has_zone(), F.col("zone_id")), _HLL_LG_CONFIG_K).alias(
            "zones"
        ),
    )


def estimate_distinct_activity(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct drones and zones from `build_daily_sketches`."""
    agg_exprs = [
        null_to_zero(F.sum("events")).alias("events"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ["drones", "zones"]
        ),
    ]
    with_week = sketches.withColumn("week", F.trunc("day", "week"))
    periods = with_week.unpivot(
        ["events", "drones", "zones"], ["day", "week"], "level", "period_start"
    )
    overall = sketches.agg(F.lit("all").alias("level"), *agg_exprs)
    per_period = periods.groupBy("level", "period_start").agg(*agg_exprs)
    return per_period.unionByName(overall, allowMissingColumns=True)


def estimate_battery_quantiles(
    events: DataFrame, missions: DataFrame, rank_error: float = 1e-3
) -> DataFrame:
    """Estimate battery quantiles per field and event type. The count, min and max are exact."""
    readings = events.filter(is_finite("battery") & F.isnotnull("event_type"))
    readings = readings.select("mission_id", "event_type", "battery")
    quantiles = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    return (
        with_field_id(readings, missions, keep_unknown=True)
        .groupBy("field_id", "event_type")
        .agg(
            F.count("*").alias("readings"),
            F.min("battery").alias("min_battery"),
            F.max("battery").alias("max_battery"),
            *_approx_quantile_columns("battery", quantiles, rank_error),
        )
    )


def estimate_delivery_delay(
    events: DataFrame, missions: DataFrame, rank_error: float = 1e-4
) -> DataFrame:
    """Estimate telemetry delivery delay quantiles per event date. The counts are exact."""
    delays = with_event_time(
        events.select("mission_id", "timestamp", "received_at"), missions
    )
    quantiles = {"p50_sec": 0.5, "p95_sec": 0.95, "p99_sec": 0.99}
    return (
        delays.filter(F.isnotnull("event_time"))
        .groupBy(F.to_date("event_time").alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("delay_sec") > LATE_THRESHOLD_SECONDS).alias(
                "late_events"
            ),
            *_approx_quantile_columns("delay_sec", quantiles, rank_error),
        )
    )


def find_busiest_drones(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the drones that send at least ``min_share`` of all events.

    A frequent-items pass finds at most ``2 / min_share`` candidates with no false negatives. A second
    pass counts them and puts all other drones in one group, so neither shuffles a row per drone.
    """
    drone_ids = events.filter(F.isnotnull("drone_id")).select("drone_id")
    (candidates,) = drone_ids.freqItems(["drone_id"], support=min_share / 2).first()
    candidate_id = F.when(F.col("drone_id").isin(candidates), F.col("drone_id")).alias(
        "drone_id"
    )
    counts = drone_ids.groupBy(candidate_id).agg(F.count("*").alias("estimated_events"))
    total = counts.agg(F.sum("estimated_events")).scalar()
    return counts.withColumn("total_events", total).filter(
        F.isnotnull("drone_id")
        & (F.col("estimated_events") / F.col("total_events") >= min_share)
    )


def _approx_quantile_columns(
    value_col: str, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Return one column per quantile, all computed from the same sketch."""
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), round(1 / rank_error)
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
