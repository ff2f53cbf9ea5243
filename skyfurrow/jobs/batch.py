"""Nightly batch job: ingest uploaded logs, build the event tables and export reports.

Every step overwrites its previous output, so an interrupted run can safely be rerun.
"""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from skyfurrow.jobs.progress import format_metric, log_count, log_rows
from skyfurrow.operators import fleet, repair, sketches, zones
from skyfurrow.schema import TABLE_SCHEMAS
from skyfurrow.sources import catalog, csv_files, folders
from skyfurrow.sources.landing import LandingZone
from skyfurrow.sources.raw_logs import validate_log_lines
from skyfurrow.sources.scratch import materialize
from skyfurrow.sources.tables import create_literal_table
from skyfurrow.sources.workspace import Workspace

logger = logging.getLogger(__name__)

EVENTS_TABLE = "events"
ANALYTICS_TABLE = "drone_analytics"
EVENTS_CSV = "events_csv"
DRONE_REPORT = "drone_report"
WORK_REPORT = "work_report"


def ingest_uploads(uploads: DataFrame, workspace: Workspace) -> DataFrame:
    """Load new and re-uploaded logs and register the landing zone as the external event table."""
    landing = LandingZone(workspace.spark, workspace.folder("landing"))
    landing.load(uploads)
    return landing.register(workspace.table(EVENTS_TABLE))


def land_as_csv(events: DataFrame, workspace: Workspace) -> DataFrame:
    """Write events to a folder of CSV files and register it as the external event table."""
    folder = workspace.folder(EVENTS_CSV)
    csv_files.write_event_csv(events, folder)
    landed = csv_files.register_event_csv(
        workspace.spark, workspace.table(EVENTS_TABLE), folder
    )
    log_count(landed, EVENTS_TABLE)
    return landed


def register_parquet_events(path: str, workspace: Workspace) -> str:
    """Register existing Parquet events as an external table and return its name."""
    table = workspace.table("received_events")
    catalog.register_external(
        workspace.spark, table, path, TABLE_SCHEMAS["drone_events"]
    )
    return table


def rebuild_analytics(events: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite the enriched table and verify that its row count matches the input."""
    expected_count = log_count(events, EVENTS_TABLE)
    analytics = workspace.replace_table(ANALYTICS_TABLE, fleet.enrich_events(events))
    if log_count(analytics, ANALYTICS_TABLE) != expected_count:
        raise RuntimeError(
            f"{ANALYTICS_TABLE} does not have the {expected_count} rows of its input"
        )
    return analytics


def export_drone_report(events: DataFrame, workspace: Workspace) -> DataFrame:
    """Export the top drones to a single CSV file and return them with their ranks."""
    report = materialize(fleet.drone_report(events)).orderBy("rank")
    log_rows("Top drones", report, fleet.LEADERBOARD_SIZE)
    csv_files.export_report(report.drop("rank"), workspace.folder(DRONE_REPORT))
    return report


def export_work_report(analytics: DataFrame, workspace: Workspace) -> DataFrame:
    """Export the first high-priority events of the enriched table to a single CSV file."""
    log_rows("Top drones", fleet.build_leaderboard(analytics), fleet.LEADERBOARD_SIZE)
    report = fleet.work_report(fleet.filter_priority_work(analytics))
    return csv_files.export_report(report, workspace.folder(WORK_REPORT))


def run_drone_report_pipeline(uploads: DataFrame, workspace: Workspace) -> DataFrame:
    """Run the full batch and export the report with one row per drone."""
    analytics = rebuild_analytics(ingest_uploads(uploads, workspace), workspace)
    return export_drone_report(analytics, workspace)


def run_work_report_pipeline(uploads: DataFrame, workspace: Workspace) -> DataFrame:
    """Run the full batch and export the report with one row per high-priority event."""
    analytics = rebuild_analytics(ingest_uploads(uploads, workspace), workspace)
    return export_work_report(analytics, workspace)


def export_priority_work(events: DataFrame, workspace: Workspace) -> DataFrame:
    """Export all high-priority work to a folder of CSV files and return the exported rows."""
    detail = fleet.select_work_detail(fleet.get_priority_work_from_raw(events))
    return csv_files.export_csv(detail, workspace.folder("priority_work"))


def quarantine_bad_lines(uploads: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite the quarantine folder with the invalid lines from all uploads and return them."""
    folder = folders.prepare_output_path(
        workspace.spark, workspace.folder("quarantine")
    )
    lines = validate_log_lines(uploads)
    is_invalid = F.isnotnull("reason")
    # Group all valid lines into one null row so the same pass over the logs also counts them.
    masked_columns = [
        F.when(is_invalid, F.col(name)).alias(name) for name in lines.columns
    ]
    line_counts = materialize(
        lines.select(*masked_columns).groupBy(*lines.columns).count()
    )
    line_counts.filter(is_invalid).drop("count").write.mode("overwrite").parquet(folder)

    status = F.coalesce("reason", F.lit("good")).alias("verdict")
    log_rows(
        "Log lines", line_counts.groupBy(status).agg(F.sum("count").alias("lines"))
    )
    return workspace.spark.read.schema(lines.schema).parquet(folder)


def store_repaired_events(events: DataFrame, workspace: Workspace) -> DataFrame:
    """Impute missing values, overwrite ``repaired_events`` and log the imputation metrics."""
    observation = Observation()
    observed = repair.impute_missing_values(events).observe(
        observation,
        *(
            F.count_if(F.array_contains("filled", name)).alias(name)
            for name in repair.IMPUTATION_SOURCES
        ),
        F.count_if(F.col("complete") & (F.size("filled") == 0)).alias(
            "complete_before"
        ),
        F.count_if("complete").alias("complete_after"),
    )
    repaired = workspace.replace_table("repaired_events", observed)
    metrics = observation.get
    metrics_df = create_literal_table(
        workspace.spark, [list(metrics.values())], dict.fromkeys(metrics, "bigint")
    )
    log_rows("Values filled and complete rows", metrics_df)
    return repaired


def report_processing_time(workspace: Workspace, table: str) -> DataFrame:
    """Log and return the mean time from claim to completion for a catalog table of events."""
    summary = zones.compute_mean_processing_time(
        catalog.load_table(workspace.spark, table)
    )
    summary_row = summary.first()
    logger.info(
        "Mean seconds from claim to completion: %s",
        format_metric(summary_row.mean_seconds, 2),
    )
    return create_literal_table(workspace.spark, [summary_row], dict(summary.dtypes))


def summarize_days(events: DataFrame, workspace: Workspace) -> DataFrame:
    """Store one sketch per day and estimate distinct counts from the stored sketches alone."""
    daily_sketches = workspace.replace_table(
        "daily_sketches", sketches.build_daily_sketches(events)
    )
    return sketches.estimate_distinct_activity(daily_sketches)
