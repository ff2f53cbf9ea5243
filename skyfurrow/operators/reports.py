"""Aggregations for the dashboard's KPIs and charts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfurrow.functions.geometry import Point
from skyfurrow.functions.labels import count_label, mean_label, percent_label
from skyfurrow.functions.telemetry import (
    FIELD_CENTER,
    PRIORITIES,
    battery_tier,
    distance_to,
    drone_efficiency,
    is_worker,
    zone_priority,
)
from skyfurrow.functions.text import parse_value
from skyfurrow.functions.values import round_for_comparison, nan_to_null, null_to_zero
from skyfurrow.operators.cleaning import drop_incomplete, replace_non_finite_with_null
from skyfurrow.operators.distributions import compute_box_plot_stats, rank_by_frequency
from skyfurrow.operators.fleet import MEAN_BATTERY_COLUMN, get_priority_work_from_raw
from skyfurrow.operators.positions import density_grid
from skyfurrow.scaling.ordered import rank_top_k
from skyfurrow.sources.headed_files import parse_file_records, get_field_by_header
from skyfurrow.sources.scratch import materialize
from skyfurrow.sources.tables import create_literal_table


def count_rows(df: DataFrame, label: str) -> DataFrame:
    """Return a single row with ``label`` and the DataFrame's row count."""
    return df.agg(F.lit(label).alias("label"), F.count("*").alias("row_count"))


def fleet_kpis(events: DataFrame) -> DataFrame:
    """Count events and drones. Drone counts are 0 if the ``drone_id`` column is missing."""
    if "drone_id" not in events.columns:
        events = events.withColumn("drone_id", F.lit(None).cast("bigint"))
    totals = (
        events.groupBy("drone_id")
        .count()
        .agg(
            null_to_zero(F.sum("count")).alias("total_events"),
            F.count("drone_id").alias("unique_drones"),
            F.count_if(is_worker()).alias("working_drones"),
        )
    )
    return totals.withColumn("total_events_label", count_label("total_events"))


def event_type_distribution(events: DataFrame) -> DataFrame:
    """Compute the count, share and frequency rank of each raw ``event_type`` value."""
    return rank_by_frequency(events, ["event_type"]).select(
        F.col("value").alias("event_type"),
        F.col("occurrences").alias("events"),
        (F.col("occurrences") / F.col("total")).alias("share"),
        (F.col("position") + 1).alias("rank"),
    )


def compute_drone_battery_stats(events: DataFrame) -> DataFrame:
    """Compute the count and mean of battery readings per drone."""
    readings = drop_incomplete(events, ["drone_id", "battery"])
    return readings.groupBy("drone_id").agg(
        F.count("*").alias("readings"), F.avg("battery").alias("avg_battery")
    )


def most_active_drones(events: DataFrame, k: int = 10) -> DataFrame:
    """Select the top ``k`` drones by reading count, then rank them by mean battery level."""
    top_drones = (
        compute_drone_battery_stats(events)
        .orderBy(F.desc("readings"), "drone_id")
        .limit(k)
    )
    ranked = rank_top_k(
        top_drones, [round_for_comparison("avg_battery").desc(), F.asc("drone_id")], k
    )
    label = percent_label("avg_battery").alias("battery_label")
    return ranked.select("drone_id", "rank", "readings", "avg_battery", label)


def battery_tiers(events: DataFrame) -> DataFrame:
    """Add each drone's battery tier to the output of `compute_drone_battery_stats`."""
    return compute_drone_battery_stats(events).withColumn(
        "battery_tier", battery_tier("avg_battery")
    )


def battery_tier_box(events: DataFrame) -> DataFrame:
    """Compute box plot statistics of per-drone mean battery levels for each tier."""
    # Materialize the means: they become shuffle keys, and their last bits could differ on a retry.
    tiers = materialize(battery_tiers(replace_non_finite_with_null(events, "battery")))
    return compute_box_plot_stats(tiers, "battery_tier", "avg_battery")


def build_efficiency_battery_box_plot(
    events: DataFrame, center: Point = FIELD_CENTER
) -> DataFrame:
    """Compute box plot statistics of battery levels during high-priority work by efficiency class."""
    priority_work = get_priority_work_from_raw(events, center)
    classified = priority_work.withColumn(
        "drone_efficiency", drone_efficiency("processed_zones")
    )
    return compute_box_plot_stats(classified, "drone_efficiency", "battery")


def battery_by_priority(events: DataFrame, center: Point = FIELD_CENTER) -> DataFrame:
    """Compute the mean battery level per zone priority, from High to Low, including empty groups."""
    readings = events.select(
        zone_priority(distance_to(center)).alias("zone_priority"),
        nan_to_null("battery").alias("battery"),
    )
    placeholders = create_literal_table(
        events.sparkSession,
        [(name, None) for name in PRIORITIES],
        dict(readings.dtypes),
    )
    sort_order = F.array_position(F.lit(list(PRIORITIES)), F.col("zone_priority")).cast(
        "int"
    )
    means = (
        readings.unionByName(placeholders)
        .groupBy("zone_priority")
        .agg(
            sort_order.alias("position"),
            F.count("battery").alias("readings"),
            F.avg("battery").alias("avg_battery"),
        )
    )
    return means.withColumn("battery_label", percent_label("avg_battery")).orderBy(
        "position"
    )


def report_kpis(summary: DataFrame) -> DataFrame:
    """Compute a summary's drone count and mean processed zones, with a display label for the mean."""
    mean_zones = (
        F.avg("processed_zones") if "processed_zones" in summary.columns else F.lit(0.0)
    )
    totals = summary.agg(F.count("*").alias("drones"), mean_zones.alias("mean_zones"))
    return totals.withColumn("mean_zones_label", mean_label("mean_zones"))


def efficiency_distribution(summary: DataFrame) -> DataFrame:
    """Compute the drone count, share and mean processed zones per efficiency class."""
    class_stats = (
        drop_incomplete(summary, ["drone_efficiency"])
        .groupBy("drone_efficiency")
        .agg(
            F.count("*").alias("drones"),
            F.avg("processed_zones").alias("mean_processed_zones"),
        )
    )
    # An unpartitioned window is safe here because there are only three classes.
    share = (F.col("drones") / F.sum("drones").over(Window.partitionBy())).alias(
        "share"
    )
    return class_stats.select(
        "drone_efficiency", "drones", share, "mean_processed_zones"
    )


def zones_vs_battery(summary: DataFrame) -> DataFrame:
    """Select each drone's mean battery level and processed zone count for a scatter plot."""
    return summary.select("drone_id", MEAN_BATTERY_COLUMN, "processed_zones")


@dataclass(frozen=True)
class Chart:
    """A chart's data builder and its required input columns."""

    build: Callable[[DataFrame], DataFrame]
    needs: tuple[str, ...]


EVENT_CHARTS = {
    "event_types": Chart(event_type_distribution, ("event_type",)),
    "active_drones": Chart(most_active_drones, ("drone_id", "battery")),
    "battery_tiers": Chart(battery_tier_box, ("drone_id", "battery")),
    "density": Chart(density_grid, ("x", "y")),
    "priority_battery": Chart(battery_by_priority, ("x", "y", "battery")),
}
SUMMARY_CHARTS = {
    "efficiency": Chart(
        efficiency_distribution, ("drone_efficiency", "processed_zones")
    ),
    "scatter": Chart(
        zones_vs_battery, ("drone_id", MEAN_BATTERY_COLUMN, "processed_zones")
    ),
}


def build_available_reports(
    events: DataFrame | None = None, summary: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the KPIs for each input and the charts that its schema supports, keyed by name."""
    reports = {}
    if events is not None:
        reports["kpis"] = fleet_kpis(events)
        reports |= _build_available_charts(events, EVENT_CHARTS)
    if summary is not None:
        reports["report_kpis"] = report_kpis(summary)
        reports |= _build_available_charts(summary, SUMMARY_CHARTS)
    return reports


def build_reports_per_file(files: DataFrame) -> DataFrame:
    """Return each CSV file's event and drone counts and the event charts that its header supports."""
    is_header = F.col("record_no") == 0
    availability_flags = [
        F.when(
            is_header, F.size(F.array_except(F.lit(list(chart.needs)), "header")) == 0
        )
        for chart in EVENT_CHARTS.values()
    ]
    drone_id = F.when(
        ~is_header, parse_value(get_field_by_header("drone_id"), "bigint")
    )
    file_stats = (
        parse_file_records(files)
        .groupBy("file_id")
        .agg(
            F.max("record_no").alias("total_events"),
            F.count_distinct(drone_id).alias("unique_drones"),
            *(
                F.bool_or(flag).alias(name)
                for name, flag in zip(EVENT_CHARTS, availability_flags)
            ),
        )
    )
    chart_names = F.array_compact(
        F.array(*(F.when(F.col(name), name) for name in EVENT_CHARTS))
    )
    return (
        files.select("file_id")
        .join(file_stats, "file_id", "left")
        .select(
            "file_id",
            F.isnotnull("total_events").alias("readable"),
            null_to_zero("total_events").alias("total_events"),
            null_to_zero("unique_drones").alias("unique_drones"),
            chart_names.alias("reports"),
        )
    )


def get_panel_statuses(files: DataFrame) -> DataFrame:
    """Return a status (``shown`` or why it is hidden) and warning flag per CSV file and event chart.

    Most charts are omitted silently. ``warned`` is set if the file is unreadable, or if
    ``active_drones`` or ``battery_tiers`` is hidden, since those are the dashboard's key charts.
    """
    is_header = F.col("record_no") == 0
    has_battery = (
        ~is_header & parse_value(get_field_by_header("battery"), "double").isNotNull()
    )
    has_drone = parse_value(get_field_by_header("drone_id"), "bigint").isNotNull()
    critical_panels = {
        "active_drones": has_battery,
        "battery_tiers": has_battery & has_drone,
    }
    required_columns = sorted(
        {name for chart in EVENT_CHARTS.values() for name in chart.needs}
    )
    file_flags = (
        parse_file_records(files)
        .groupBy("file_id")
        .agg(
            F.bool_or(is_header).alias("readable"),
            *(
                F.bool_or(is_header & F.array_contains("header", name)).alias(name)
                for name in required_columns
            ),
            *(
                F.bool_or(has_data).alias(panel)
                for panel, has_data in critical_panels.items()
            ),
        )
    )

    def build_panel_status(panel: str, chart: Chart) -> Column:
        missing = F.array_compact(
            F.array(*(F.when(~F.col(name), name) for name in chart.needs))
        )
        status = (
            F.when(~F.col("readable"), "unreadable")
            .when(F.size(missing) > 0, "missing_columns")
            .when(F.col(panel) if panel in critical_panels else F.lit(True), "shown")
            .otherwise("no_data")
        )
        should_warn = (
            status != "shown" if panel in critical_panels else ~F.col("readable")
        )
        fields = dict(
            panel=F.lit(panel),
            status=status,
            missing_columns=missing,
            warned=should_warn,
        )
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    panel_statuses = F.array(
        *(build_panel_status(*item) for item in EVENT_CHARTS.items())
    )
    all_files = (
        files.select("file_id").join(file_flags, "file_id", "left").fillna(False)
    )
    return all_files.select("file_id", F.inline(panel_statuses))


def list_available_charts(df: DataFrame, charts: dict[str, Chart]) -> list[str]:
    """Return the names of the charts whose required columns are all present in ``df``."""
    return [
        name
        for name, chart in charts.items()
        if set(df.columns).issuperset(chart.needs)
    ]


def _build_available_charts(
    df: DataFrame, charts: dict[str, Chart]
) -> dict[str, DataFrame]:
    return {name: charts[name].build(df) for name in list_available_charts(df, charts)}
