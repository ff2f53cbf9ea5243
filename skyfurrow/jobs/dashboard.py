"""Jobs that refresh the dashboard tables. Visualization is left to an external BI tool."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfurrow.functions.labels import to_report_decimal
from skyfurrow.functions.values import ColumnOrName, column
from skyfurrow.jobs.progress import log_rows
from skyfurrow.operators import reports
from skyfurrow.operators.cleaning import preview
from skyfurrow.operators.fleet import MEAN_BATTERY_COLUMN
from skyfurrow.scaling.concurrent import run_concurrently
from skyfurrow.sources.csv_files import try_read_csv
from skyfurrow.sources.headed_files import parse_events_by_header, log_unreadable_files
from skyfurrow.sources.scratch import materialize, scratch_scope
from skyfurrow.sources.tables import create_empty_table
from skyfurrow.sources.workspace import Workspace

logger = logging.getLogger(__name__)

_RECORD_KEY = ["file_id", "record_no"]
_CHART_COLUMNS = sorted(
    {name for chart in reports.EVENT_CHARTS.values() for name in chart.needs}
)

_EMPTY_REPORT_SCHEMA = f"drone_id bigint, drone_efficiency string, processed_zones bigint, {MEAN_BATTERY_COLUMN} double"


def refresh_event_panels(
    files: DataFrame, workspace: Workspace, large_file_events: DataFrame | None = None
) -> DataFrame:
    """Parse raw CSV files once and overwrite each event panel's ``dashboard_<panel>`` table.

    ``large_file_events`` comes from `read_large_csv` and covers files too large to load as a single
    row. Charts with no data are written as empty tables, with a warning. Returns the main metric
    for each item in the stored panels.
    """
    log_unreadable_files(files)

    def parse_events(file_filter: Column = F.lit(True)) -> DataFrame:
        events = parse_events_by_header(files.filter(file_filter))
        return (
            events
            if large_file_events is None
            else events.unionByName(large_file_events.filter(file_filter))
        )

    def build_preview(events: DataFrame) -> DataFrame:
        # Only the preview shows long notes, so re-parse just the few files it needs to get them.
        file_ids = [
            row.file_id for row in preview(events, order_by=_RECORD_KEY).collect()
        ]
        return preview(
            parse_events(F.col("file_id").isin(file_ids)), order_by=_RECORD_KEY
        )

    builders = {name: chart.build for name, chart in reports.EVENT_CHARTS.items()}
    builders |= {"kpis": reports.fleet_kpis, "preview": build_preview}
    with scratch_scope():
        events = materialize(parse_events().select(*_RECORD_KEY, *_CHART_COLUMNS))
        _warn_of_empty_charts(events)

        def write_panel(name: str) -> DataFrame:
            return workspace.replace_table(f"dashboard_{name}", builders[name](events))

        panels = dict(
            zip(builders, run_concurrently(workspace.spark, write_panel, builders))
        )

    return _union_panels(
        _to_panel(panels["kpis"], "kpi", F.lit("events"), "total_events"),
        _to_panel(panels["kpis"], "kpi", F.lit("drones"), "unique_drones"),
        _to_panel(panels["event_types"], "event_types", "event_type", "events"),
        _to_panel(panels["active_drones"], "active_drones", "drone_id", "avg_battery"),
        _to_panel(panels["battery_tiers"], "tiers", "battery_tier", "median"),
        _to_panel(
            panels["priority_battery"], "priority", "zone_priority", "avg_battery"
        ),
    )


def publish_panel_warnings(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Validate each file's charts, write ``dashboard_warnings`` and log the first few warnings."""
    statuses = materialize(reports.get_panel_statuses(files))
    flagged_panels = statuses.filter("warned").drop("warned")
    warnings = workspace.replace_table("dashboard_warnings", flagged_panels)
    if count := warnings.count():
        logger.warning(
            "%d panels cannot be shown; see the table dashboard_warnings", count
        )
        log_rows("Skipped panels", warnings)
    return statuses


def build_report_panels(spark: SparkSession, report_path: str) -> DataFrame:
    """Build the KPI, efficiency and scatter panels from an exported drone report.

    A missing or empty report yields the KPIs of an empty fleet.
    """
    report = try_read_csv(spark, report_path)
    if report is None or report.isEmpty():
        report = create_empty_table(spark, _EMPTY_REPORT_SCHEMA)
    kpis = reports.report_kpis(report)
    logger.info("Mean zones per reported drone: %s", kpis.first().mean_zones_label)

    drone_label = F.coalesce(F.col("drone_id").cast("string"), F.lit("null"))
    battery = to_report_decimal(MEAN_BATTERY_COLUMN).alias("battery")
    return _union_panels(
        _to_panel(kpis, "kpi", F.lit("drones"), "drones"),
        _to_panel(kpis, "kpi", F.lit("mean_zones"), "mean_zones"),
        _to_panel(
            reports.efficiency_distribution(report),
            "efficiency",
            "drone_efficiency",
            "drones",
        ),
        _to_panel(
            reports.zones_vs_battery(report),
            "scatter",
            drone_label,
            "processed_zones",
            battery,
        ),
    )


def _warn_of_empty_charts(events: DataFrame) -> None:
    non_null_counts = events.agg(
        *(F.count(name).alias(name) for name in _CHART_COLUMNS)
    ).first()
    populated = events.select(
        *(name for name in _CHART_COLUMNS if non_null_counts[name])
    )
    for name in reports.EVENT_CHARTS.keys() - reports.list_available_charts(
        populated, reports.EVENT_CHARTS
    ):
        required_columns = ", ".join(reports.EVENT_CHARTS[name].needs)
        logger.warning(
            "The panel %s has no data: it needs values of %s", name, required_columns
        )


def _to_panel(
    df: DataFrame, name: str, item: ColumnOrName, value: str, *extra_columns: Column
) -> DataFrame:
    return df.select(
        F.lit(name).alias("panel"),
        column(item).cast("string").alias("item"),
        F.col(value).cast("double").alias("value"),
        *extra_columns,
    )


def _union_panels(*panels: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), panels
    )
