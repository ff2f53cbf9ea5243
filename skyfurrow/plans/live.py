"""Incremental queries. Each call processes new data, updates a stored table and returns it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyfurrow.plans import shared_sql as sql
from skyfurrow.plans.fleet import DRONE_LEADERBOARD_SQL
from skyfurrow.sources.tables import read_events, read_table, stream_table
from skyfurrow.sources.workspace import Workspace
from skyfurrow.streaming import activity, archive, drones, ingest, scoring, zones
from skyfurrow.streaming.live import CurrentTable


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream log uploads into per-drone totals; a re-upload replaces the previous version."""
    totals = ingest.UploadTotals(spark, _folder(spark, output_dir, "upload_totals"))
    return totals.catch_up(stream_table(spark, data_dir, "event_files"))


STREAM_FILE_INGEST_SQL = f"""
WITH {sql.LOG_EVENTS_CTE}
SELECT drone_id, count(*) AS events,
    count(*) FILTER (event_type = 'zone_processed') AS processed_zones,
    count(DISTINCT file_name) AS files
FROM telemetry GROUP BY drone_id
"""


def stream_deduplicate_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream telemetry, deduplicate retransmitted events and store the result."""
    events = ingest.DeduplicatedEvents(
        spark, _folder(spark, output_dir, "distinct_events")
    )
    return events.catch_up(_read_event_stream(spark, data_dir))


STREAM_DEDUPLICATE_EVENTS_SQL = f"""
WITH {sql.NAN_TO_NULL_CTE}
SELECT {sql.EVENT_COLUMNS_SQL}, mission_id, min(received_at) AS received_at FROM telemetry GROUP BY ALL
"""


def stream_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream telemetry and publish the top ten drones after each micro-batch."""
    leaderboard = drones.Leaderboard(spark, _folder(spark, output_dir, "leaderboard"))
    return leaderboard.catch_up(_read_event_stream(spark, data_dir))


STREAM_LEADERBOARD_SQL = DRONE_LEADERBOARD_SQL


def stream_window_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream telemetry and aggregate it per field in ten-minute tumbling event-time windows."""
    table_dir = _folder(spark, output_dir, "field_activity")
    field_activity = activity.FieldActivity(
        spark, table_dir, _missions(spark, data_dir)
    )
    return field_activity.catch_up(_read_event_stream(spark, data_dir))


STREAM_WINDOW_ACTIVITY_SQL = f"""
WITH {sql.EVENT_TIME_CTE}
SELECT time_bucket(INTERVAL 10 MINUTES, event_time) AS period_start, field_id, count(*) AS events,
    count(*) FILTER (event_type = 'zone_processed') AS processed,
    count(*) FILTER (delay_sec > 600) AS late_events, avg(battery) AS avg_battery
FROM timed WHERE event_time IS NOT NULL GROUP BY 1, 2
"""


def stream_zone_durations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream telemetry and compute each zone's duration once its claim and completion arrive."""
    durations = zones.ZoneDurations(spark, _folder(spark, output_dir, "zone_durations"))
    return durations.catch_up(_read_event_stream(spark, data_dir))


STREAM_ZONE_DURATIONS_SQL = f"""
WITH {sql.COMPLETE_EVENTS_CTE}
SELECT zone_id, c.timestamp AS claimed_at, c.drone_id, p.timestamp AS processed_at,
    p.timestamp - c.timestamp AS processing_duration_sec,
    greatest(c.received_at, p.received_at) AS known_at
FROM complete c JOIN complete p USING (zone_id)
WHERE c.event_type = 'zone_claimed' AND p.event_type = 'zone_processed'
    AND p.timestamp > c.timestamp
    AND abs(epoch_us(p.received_at) - epoch_us(c.received_at)) <= 3600e6
"""


def stream_stalled_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream telemetry and flag claims with no completion received within one minute."""
    alerts = zones.StalledClaims(spark, _folder(spark, output_dir, "stalled_claims"))
    return alerts.catch_up(_read_event_stream(spark, data_dir))


STREAM_STALLED_CLAIMS_SQL = """
WITH claims AS (
    SELECT zone_id, drone_id, received_at AS claim_received_at,
        received_at + INTERVAL 60 SECONDS AS deadline
    FROM drone_events WHERE event_type = 'zone_claimed' AND zone_id <> -1
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY received_at, drone_id) = 1
)
SELECT * FROM claims
WHERE deadline < (SELECT max(received_at) FROM drone_events) AND NOT EXISTS (
    SELECT 1 FROM drone_events e
    WHERE e.zone_id = claims.zone_id AND event_type = 'zone_processed' AND received_at <= deadline
)
"""


def stream_drone_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream telemetry and maintain each drone's latest position and battery level."""
    table_dir = _folder(spark, output_dir, "drone_status")
    status = drones.DroneStatus(spark, table_dir, _missions(spark, data_dir))
    return status.catch_up(_read_event_stream(spark, data_dir))


STREAM_DRONE_STATUS_SQL = f"""
WITH {sql.EVENT_TIME_CTE}
SELECT drone_id, event_time, event_type, x, y, battery,
    CASE WHEN battery > 70 THEN 'High' WHEN battery >= 30 THEN 'Medium' ELSE 'Critical' END
        AS battery_status
FROM timed WHERE drone_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY drone_id ORDER BY event_time DESC, battery, event_type, x, y
)
"""


def stream_battery_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream telemetry and emit an alert each time a battery drops below 30 percent."""
    alerts = drones.BatteryAlerts(spark, _folder(spark, output_dir, "battery_alerts"))
    return alerts.catch_up(_read_event_stream(spark, data_dir))


STREAM_BATTERY_ALERTS_SQL = f"""
WITH {sql.BATTERY_READINGS_CTE}
SELECT * FROM readings WHERE battery < 30 AND coalesce(previous_battery >= 30, true)
"""


def stream_drone_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream telemetry and group each drone's events into sessions of continuous radio contact."""
    sessions = drones.DroneSessions(spark, _folder(spark, output_dir, "drone_sessions"))
    return sessions.catch_up(_read_event_stream(spark, data_dir))


STREAM_DRONE_SESSIONS_SQL = """
WITH pauses AS (
    SELECT *, epoch_us(received_at)
        - lag(epoch_us(received_at)) OVER (PARTITION BY drone_id ORDER BY received_at) AS pause
    FROM drone_events WHERE drone_id IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (pause > 300e6) OVER (PARTITION BY drone_id ORDER BY received_at) AS spell
    FROM pauses
)
SELECT drone_id, min(received_at) AS session_start, max(received_at) AS session_end,
    count(*) AS events, count(*) FILTER (event_type = 'zone_processed') AS processed
FROM numbered GROUP BY drone_id, spell
"""


def stream_event_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream telemetry and predict the event type for events without a valid one."""
    predictions = scoring.EventTypePredictions(
        spark, _folder(spark, output_dir, "type_suggestions")
    )
    model = predictions.ensure_model(read_events(spark, data_dir))
    predictions.follow(_read_event_stream(spark, data_dir), model).awaitTermination()
    return predictions.read()


def merge_zone_lifecycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge events received since the last run into the zone lifecycle table."""
    lifecycle = zones.ZoneLifecycle(spark, _folder(spark, output_dir, "zone_lifecycle"))
    return lifecycle.catch_up(_read_event_stream(spark, data_dir))


MERGE_ZONE_LIFECYCLE_SQL = f"""
WITH {sql.NAN_TO_NULL_CTE}
SELECT zone_id,
    CASE WHEN bool_or(event_type = 'zone_processed') THEN 'processed'
        WHEN bool_or(event_type = 'zone_claimed') THEN 'claimed'
        WHEN bool_or(event_type = 'zone_discovered') THEN 'discovered' ELSE 'unknown' END AS status,
    min(timestamp) FILTER (event_type = 'zone_discovered') AS discovered_at,
    min(timestamp) FILTER (event_type = 'zone_claimed') AS claimed_at,
    min(timestamp) FILTER (event_type = 'zone_processed') AS processed_at,
    count(*) AS events, max(received_at) AS last_received_at
FROM telemetry WHERE zone_id <> -1 GROUP BY zone_id
"""


def incremental_efficiency_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each drone's efficiency class history (SCD Type 2) with newly received daily data."""
    history = drones.EfficiencyHistory(
        spark, _folder(spark, output_dir, "efficiency_history")
    )
    return history.catch_up(_read_event_stream(spark, data_dir))


INCREMENTAL_EFFICIENCY_HISTORY_SQL = f"""
WITH days AS (
    SELECT drone_id, received_at::DATE AS day,
        count(*) FILTER (event_type = 'zone_processed')
            OVER (PARTITION BY drone_id ORDER BY received_at::DATE) AS processed_zones
    FROM drone_events WHERE drone_id IS NOT NULL
)
SELECT drone_id, drone_efficiency, min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY drone_id ORDER BY min(day)) AS valid_to,
    min(processed_zones) AS processed_zones
FROM (SELECT *, {sql.EFFICIENCY_CLASS_SQL} AS drone_efficiency FROM days) GROUP BY 1, 2
"""


def archive_events_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive newly received events partitioned by event date, then compact those partitions."""
    table_dir = _folder(spark, output_dir, "archive")
    event_archive = archive.EventArchive(spark, table_dir, _missions(spark, data_dir))
    event_archive.follow(_read_event_stream(spark, data_dir)).awaitTermination()
    event_archive.compact()
    return event_archive.read()


ARCHIVE_EVENTS_BY_DAY_SQL = f"""
WITH {sql.EVENT_TIME_CTE}
SELECT event_time::DATE AS event_date, {sql.EVENT_COLUMNS_SQL}, mission_id, received_at FROM timed
"""


def _missions(spark: SparkSession, data_dir: str) -> CurrentTable:
    return partial(read_table, spark, data_dir, "missions")


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "drone_events")


def _folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return Workspace.at(spark, output_dir).folder(name)
