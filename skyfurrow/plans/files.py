"""Queries that ingest, validate and export files."""

from pyspark.sql import DataFrame, SparkSession

from skyfurrow.jobs import batch
from skyfurrow.plans import shared_sql as sql
from skyfurrow.schema import EVENT_COLUMNS
from skyfurrow.sources import csv_files, headed_files
from skyfurrow.sources.tables import read_events, read_table
from skyfurrow.sources.workspace import Workspace


def ingest_event_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode and ingest the latest upload of each log file, and return the event table."""
    uploads = read_table(spark, data_dir, "event_files")
    return batch.ingest_uploads(uploads, Workspace.at(spark, output_dir))


INGEST_EVENT_FILES_SQL = f"WITH {sql.LOG_EVENTS_CTE} SELECT * FROM telemetry"


def land_event_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the received events to a CSV-backed external table, and return that table.

    The table is re-registered before it is read, so it depends only on the files.
    """
    workspace = Workspace.at(spark, output_dir)
    batch.land_as_csv(read_events(spark, data_dir), workspace)
    table = workspace.table(batch.EVENTS_TABLE)
    csv_dir = workspace.folder(batch.EVENTS_CSV)
    return csv_files.register_event_csv(spark, table, csv_dir)


LAND_EVENT_TABLE_SQL = f"""
WITH {sql.NAN_TO_NULL_CTE}
SELECT * EXCLUDE (mission_id, received_at)
    REPLACE (nullif(event_type, '') AS event_type, nullif(state, '') AS state)
FROM telemetry
"""


def files_to_drone_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build both event tables from uploaded logs and export the top 1,000 drones as CSV."""
    uploads = read_table(spark, data_dir, "event_files")
    return batch.run_drone_report_pipeline(uploads, Workspace.at(spark, output_dir))


FILES_TO_DRONE_REPORT_SQL = f"""
WITH {sql.LOG_EVENTS_CTE}, {sql.RANKED_DRONES_CTE}
SELECT * EXCLUDE (report_battery) REPLACE (report_battery AS avg_battery_during_mission)
FROM ranked WHERE rank <= 1000
"""


def files_to_work_detail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build both event tables from uploaded logs and export 1,000 high-priority events as CSV."""
    uploads = read_table(spark, data_dir, "event_files")
    return batch.run_work_report_pipeline(uploads, Workspace.at(spark, output_dir))


FILES_TO_WORK_DETAIL_SQL = f"""
WITH {sql.LOG_EVENTS_CTE}, {sql.PRIORITY_WORK_CTE}
SELECT drone_id, drone_efficiency, processed_zones, {sql.report_decimal_sql("battery")} AS battery,
    zone_id
FROM work ORDER BY 1, 4, 5 LIMIT 1000
"""


def export_priority_work(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all high-priority work as CSV files for spreadsheets, and return the exported rows."""
    return batch.export_priority_work(
        read_events(spark, data_dir), Workspace.at(spark, output_dir)
    )


EXPORT_PRIORITY_WORK_SQL = f"""
WITH {sql.NAN_TO_NULL_CTE}, {sql.PRIORITY_WORK_CTE}
SELECT drone_id, zone_id, event_type, drone_efficiency, processed_zones,
    {sql.report_decimal_sql("battery")} AS battery
FROM work
"""


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed log lines that ingestion must repair, so producers can be fixed."""
    uploads = read_table(spark, data_dir, "event_files")
    return batch.quarantine_bad_lines(uploads, Workspace.at(spark, output_dir))


_FIRST_BAD_NUMBER = " ".join(
    rf"WHEN fields[{n}] NOT IN ('', '\N') AND {sql.parse_value_sql(f'fields[{n}]', dtype)} IS NULL THEN {n}"
    for n, dtype in enumerate(EVENT_COLUMNS.values(), start=1)
    if dtype != "string"
)
QUARANTINE_BAD_LINES_SQL = f"""
WITH {sql.LOG_LINES_CTE},
checked AS (SELECT *, CASE {_FIRST_BAD_NUMBER} END AS bad_number FROM log_lines)
SELECT upload_id, line_no,
    CASE WHEN line = header THEN 'repeated_header'
        WHEN len(fields) < 10 THEN 'too_few_fields'
        WHEN len(fields) > 10 THEN 'too_many_fields'
        WHEN bad_number IS NOT NULL THEN 'bad_number' END AS reason,
    CASE WHEN reason = 'bad_number' THEN bad_number END AS bad_field,
    line
FROM checked WHERE reason IS NOT NULL
"""


def read_files_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each dashboard CSV file using its header and union the rows into one event table."""
    files = read_table(spark, data_dir, "dashboard_files")
    headed_files.log_unreadable_files(files)
    return headed_files.parse_events_by_header(files)


READ_FILES_BY_HEADER_SQL = f"WITH {sql.EVENTS_BY_HEADER_CTE} SELECT * FROM telemetry"


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types and count missing values per dashboard file to detect schema drift."""
    return headed_files.infer_schemas(read_table(spark, data_dir, "dashboard_files"))


INFER_FILE_SCHEMAS_SQL = f"""
WITH {sql.FILE_RECORDS_CTE},
cells AS (
    SELECT file_id, record_no, position::INT AS position, header[position] AS column_name,
        CASE WHEN record_no > 0 THEN nullif(nullif(fields[position], ''), 'NaN') END AS value
    FROM (SELECT *, generate_subscripts(header, 1) AS position FROM file_records)
)
SELECT file_id, position, column_name,
    CASE WHEN count(value) = 0 THEN 'empty'
        WHEN count({sql.parse_value_sql("value", "bigint")}) = count(value) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '{sql.NUMBER_PATTERN}')) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(*) - 1 AS records,
    count(*) - 1 - count(value) AS missing
FROM cells GROUP BY file_id, position, column_name
"""
