"""Event enrichment and drone performance reports for high-priority zones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.geometry import Point
from skyfurrow.functions.labels import report_mean, to_report_decimal
from skyfurrow.functions.telemetry import (
    FIELD_CENTER,
    battery_status,
    distance_to,
    drone_efficiency,
    is_priority_work,
    is_event_type,
    zone_priority,
)
from skyfurrow.functions.values import round_for_comparison, nan_to_null, null_to_zero
from skyfurrow.operators.cleaning import (
    select_event_columns,
    filter_by_event_type,
    replace_non_finite_with_null,
    replace_nan_with_null,
)
from skyfurrow.scaling.joins import join_lookup
from skyfurrow.scaling.ordered import rank_top_k
from skyfurrow.schema import ZONE_CLAIMED, EVENT_COLUMNS, ZONE_PROCESSED
from skyfurrow.sources.scratch import materialize

LEADERBOARD_SIZE = 10
MAX_REPORT_ROWS = 1000

MEAN_BATTERY_COLUMN = "avg_battery_during_mission"
SUMMARY_COLUMNS = (
    "drone_id",
    "drone_efficiency",
    "processed_zones",
    MEAN_BATTERY_COLUMN,
    "unique_zones_handled",
)


def with_processed_zones(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``processed_zones``, the completion count in ``events`` for each row's drone.

    A window over ``drone_id`` would send all of the scout's rows to one task. Aggregating first and
    joining back avoids that skew, and needs no shuffle of ``df`` when the totals can be broadcast.
    """
    completions = filter_by_event_type(events, ZONE_PROCESSED)
    totals = materialize(
        completions.groupBy("drone_id").agg(F.count("*").alias("processed_zones"))
    )
    joined = join_lookup(df, totals, ["drone_id"], null_safe=True)
    return joined.withColumn("processed_zones", null_to_zero("processed_zones"))


def enrich_events(events: DataFrame, center: Point = FIELD_CENTER) -> DataFrame:
    """Add distance to the centre, drone completion count, zone priority and battery status."""
    return with_processed_zones(
        replace_nan_with_null(select_event_columns(events)), events
    ).select(
        *EVENT_COLUMNS,
        distance_to(center).alias("dist_to_center"),
        "processed_zones",
        zone_priority(distance_to(center)).alias("zone_priority_class"),
        battery_status("battery").alias("battery_status"),
    )


def filter_priority_work(
    enriched_events: DataFrame, priority: str = "High"
) -> DataFrame:
    """Filter enriched events to claims and completions in zones of the given priority."""
    return enriched_events.filter(
        (F.col("zone_priority_class") == priority)
        & is_event_type(ZONE_CLAIMED, ZONE_PROCESSED)
    )


def get_priority_work_from_raw(
    events: DataFrame, center: Point = FIELD_CENTER
) -> DataFrame:
    """Return high-priority work with drone totals, filtering and projecting before the join."""
    work = events.filter(is_priority_work(center))
    return with_processed_zones(
        work.select("drone_id", "zone_id", "event_type", "battery"), events
    )


def select_work_detail(work: DataFrame) -> DataFrame:
    """Project the output of `filter_priority_work` to the export schema."""
    return work.select(
        "drone_id",
        "zone_id",
        "event_type",
        drone_efficiency("processed_zones").alias("drone_efficiency"),
        "processed_zones",
        to_report_decimal("battery").alias("battery"),
    )


def work_report(work: DataFrame, limit: int = MAX_REPORT_ROWS) -> DataFrame:
    """Sort `select_work_detail` rows by drone, battery and zone, limited to fit a spreadsheet."""
    detail = select_work_detail(work).select(
        "drone_id", "drone_efficiency", "processed_zones", "battery", "zone_id"
    )
    return detail.orderBy(
        *map(F.asc_nulls_last, ["drone_id", "battery", "zone_id"])
    ).limit(limit)


def build_drone_summary(events: DataFrame, center: Point = FIELD_CENTER) -> DataFrame:
    """Return one summary row per drone that worked in a high-priority zone.

    Completions are counted over the whole field, whereas mean battery and distinct zones cover
    high-priority work only. All are computed in a single pass using conditional aggregates.
    """
    return _aggregate_by_drone(events, center).select(*SUMMARY_COLUMNS)


def build_leaderboard(
    events: DataFrame, k: int = LEADERBOARD_SIZE, center: Point = FIELD_CENTER
) -> DataFrame:
    """Return the top ``k`` drones from `build_drone_summary` with their ranks."""
    return rank_top_k(build_drone_summary(events, center), leaderboard_sort_order(), k)


def drone_report(
    events: DataFrame, limit: int = MAX_REPORT_ROWS, center: Point = FIELD_CENTER
) -> DataFrame:
    """Build an extended leaderboard with mean battery as an exactly rounded decimal."""
    ranked = rank_top_k(
        _aggregate_by_drone(events, center), leaderboard_sort_order(), limit
    )
    return ranked.withColumn(MEAN_BATTERY_COLUMN, F.col("report_battery")).select(
        "rank", *SUMMARY_COLUMNS
    )


def leaderboard_sort_order(mean_battery_col: str = MEAN_BATTERY_COLUMN) -> list[Column]:
    """Return the leaderboard sort keys: completions and battery descending, then id ascending."""
    return [
        F.desc("processed_zones"),
        round_for_comparison(mean_battery_col).desc_nulls_last(),
        F.asc_nulls_last("drone_id"),
    ]


def fit_zones_vs_battery_trend(
    events: DataFrame, center: Point = FIELD_CENTER
) -> DataFrame:
    """Compute the correlation and least-squares fit of drone completions against mean battery."""
    points = build_drone_summary(
        replace_non_finite_with_null(events, "battery"), center
    ).dropna(subset=[MEAN_BATTERY_COLUMN])
    battery = F.col(MEAN_BATTERY_COLUMN)
    zones = F.col("processed_zones")
    # Use a tolerance so floating-point error between equal means cannot produce a spurious slope.
    has_variance = F.max(battery) - F.min(battery) > 1e-9
    covariance = F.when(has_variance, F.covar_pop(battery, zones))
    slope = F.try_divide(covariance, F.var_pop(battery))
    return points.agg(
        F.count("*").alias("drones"),
        F.try_divide(covariance, F.stddev_pop(battery) * F.stddev_pop(zones)).alias(
            "correlation"
        ),
        slope.alias("slope"),
        (F.avg(zones) - slope * F.avg(battery)).alias("intercept"),
    )


def _aggregate_by_drone(events: DataFrame, center: Point) -> DataFrame:
    is_priority = F.col("is_work")
    battery = F.when(is_priority, nan_to_null("battery"))
    totals = (
        filter_by_event_type(events, ZONE_CLAIMED, ZONE_PROCESSED)
        .withColumn("is_work", is_priority_work(center))
        .groupBy("drone_id")
        .agg(
            F.count_if(is_event_type(ZONE_PROCESSED)).alias("processed_zones"),
            F.avg(battery).alias(MEAN_BATTERY_COLUMN),
            report_mean(battery).alias("report_battery"),
            F.count_distinct(F.when(is_priority, F.col("zone_id"))).alias(
                "unique_zones_handled"
            ),
            F.bool_or(is_priority).alias("has_work"),
        )
    )
    efficiency = drone_efficiency("processed_zones")
    return totals.filter("has_work").withColumn("drone_efficiency", efficiency)
