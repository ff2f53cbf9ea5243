"""Data quality queries that validate and filter ingested events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyfurrow.functions.geometry import Polygon
from skyfurrow.functions.telemetry import FIELD_BOUNDARY
from skyfurrow.jobs import batch
from skyfurrow.operators import anomalies, positions, quality
from skyfurrow.operators.cleaning import (
    drop_incomplete,
    select_event_columns,
    preview,
    replace_nan_with_null,
)
from skyfurrow.operators.missions import with_event_time
from skyfurrow.plans import shared_sql as sql
from skyfurrow.schema import EVENT_COLUMNS
from skyfurrow.sources.tables import read_events, read_table, read_tables
from skyfurrow.sources.workspace import Workspace


def event_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 events received as a preview of the table."""
    events = replace_nan_with_null(read_events(spark, data_dir))
    return preview(events, order_by=["received_at", *EVENT_COLUMNS, "mission_id"])


EVENT_PREVIEW_SQL = f"""
WITH {sql.NAN_TO_NULL_CTE}
SELECT * FROM telemetry ORDER BY received_at, COLUMNS(* EXCLUDE (received_at)) NULLS FIRST LIMIT 20
"""


def complete_events(
    spark: SparkSession, data_dir: str, required: Sequence[str] = tuple(EVENT_COLUMNS)
) -> DataFrame:
    """Drop events with a missing value in any required column (all event columns by default)."""
    return select_event_columns(drop_incomplete(read_events(spark, data_dir), required))


COMPLETE_EVENTS_SQL = (
    f"WITH {sql.COMPLETE_EVENTS_CTE} SELECT {sql.EVENT_COLUMNS_SQL} FROM complete"
)


def repair_incomplete_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the events with missing values imputed from zone, mission and flight data."""
    events = read_events(spark, data_dir)
    return batch.store_repaired_events(events, Workspace.at(spark, output_dir))


_REPAIRS = {
    "timestamp": "t.mission_time",
    "x": "z.x",
    "y": "z.y",
    "battery": """CASE WHEN a.timestamp = t.timestamp THEN a.battery ELSE a.battery
        + (b.battery - a.battery) * (t.timestamp - a.timestamp) / (b.timestamp - a.timestamp)
        END""",
    "mode": "m.mode",
    "mission_time": "t.timestamp",
}
_REPAIRED = ", ".join(
    f"coalesce(t.{name}, {fill_expr}) AS {name}" for name, fill_expr in _REPAIRS.items()
)
_FILLED = ", ".join(
    f"CASE WHEN t.{name} IS NULL AND {fill_expr} IS NOT NULL THEN '{name}' END"
    for name, fill_expr in _REPAIRS.items()
)

REPAIR_INCOMPLETE_EVENTS_SQL = f"""
WITH {sql.BATTERY_READINGS_CTE},
zones AS (
    SELECT zone_id, list(x ORDER BY x)[(count(x) + 1) // 2] AS x,
        list(y ORDER BY y)[(count(y) + 1) // 2] AS y
    FROM telemetry WHERE zone_id <> -1 GROUP BY zone_id
),
modes AS (
    SELECT mission_id, mode FROM telemetry WHERE mode IS NOT NULL GROUP BY mission_id, mode
    QUALIFY row_number() OVER (PARTITION BY mission_id ORDER BY count(*) DESC, mode) = 1
),
repaired AS (
    SELECT t.* REPLACE ({_REPAIRED}),
        list_filter([{_FILLED}], lambda name: name IS NOT NULL) AS filled
    FROM telemetry t
        LEFT JOIN zones z ON z.zone_id = t.zone_id
        LEFT JOIN modes m ON m.mission_id = t.mission_id
        ASOF LEFT JOIN readings a ON a.mission_id = t.mission_id AND a.drone_id = t.drone_id
            AND t.timestamp >= a.timestamp
        ASOF LEFT JOIN readings b ON b.mission_id = t.mission_id AND b.drone_id = t.drone_id
            AND t.timestamp < b.timestamp
)
SELECT *, {" AND ".join(f"{name} IS NOT NULL" for name in EVENT_COLUMNS)} AS complete FROM repaired
"""


def geofence_events(
    spark: SparkSession, data_dir: str, polygon: Polygon = FIELD_BOUNDARY
) -> DataFrame:
    """Return events strictly inside ``polygon`` (the standard field boundary by default)."""
    return replace_nan_with_null(
        select_event_columns(
            positions.filter_within_polygon(read_events(spark, data_dir), polygon)
        )
    )


GEOFENCE_EVENTS_SQL = f"""
WITH {sql.NAN_TO_NULL_CTE}
SELECT {sql.EVENT_COLUMNS_SQL} FROM telemetry WHERE x > 200 AND x < 1200 AND y > 200 AND y < 500
"""


def event_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count and rate for each telemetry validation rule."""
    return quality.count_rule_violations(read_events(spark, data_dir))


EVENT_RULE_VIOLATIONS_SQL = f"""
WITH {sql.COMPLETE_EVENTS_CTE},
counts AS (
    SELECT count(*) AS total,
        count(*) - (SELECT count(*) FROM complete) AS complete,
        count(*) FILTER (event_type NOT IN (
            'zone_discovered', 'zone_claimed', 'zone_processed', 'drone_disabled'
        )) AS known_type,
        count(*) FILTER (CASE event_type
            WHEN 'zone_discovered' THEN state <> 'SCOUT'
            WHEN 'zone_claimed' THEN state <> 'CLAIMING'
            WHEN 'zone_processed' THEN state NOT IN ('WORKED', 'PAINTED')
            WHEN 'drone_disabled' THEN state <> 'DISABLED'
        END) AS state_fits_type,
        count(*) FILTER (mode <> CASE state WHEN 'WORKED' THEN 0 WHEN 'PAINTED' THEN 1 END)
            AS state_fits_mode,
        count(*) FILTER (drone_id = -1 AND event_type <> 'zone_discovered') AS scout_only_discovers,
        count(*) FILTER ((zone_id = -1) <> (event_type = 'drone_disabled')) AS zone_sentinel,
        count(*) FILTER (mode NOT IN (0, 1)) AS known_mode,
        count(*) FILTER (battery NOT BETWEEN 0 AND 100) AS battery_range,
        count(*) FILTER (mission_time <> timestamp) AS clocks_agree
    FROM telemetry
)
SELECT rule, violations, violations / nullif(total, 0) AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total)) INTO NAME rule VALUE violations)
"""


def event_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event column to help detect bad loads."""
    return quality.profile_columns(read_events(spark, data_dir))


def _column_profile_sql(name: str, kind: str) -> str:
    numeric_expr, text_expr = (
        ("NULL::DOUBLE", name)
        if kind == "string"
        else (f"{name}::DOUBLE", "NULL::TEXT")
    )
    return f"""
SELECT '{name}' AS column_name, count(*) - count({name}) AS nulls,
    count(*) FILTER (isnan({numeric_expr})) AS nans,
    count(DISTINCT {name}) FILTER (isnan({numeric_expr}) IS NOT TRUE) AS distinct_values,
    min({numeric_expr}) FILTER (isfinite({numeric_expr})) AS min_value,
    max({numeric_expr}) FILTER (isfinite({numeric_expr})) AS max_value,
    max(length({text_expr}))::INT AS max_length
FROM drone_events"""


EVENT_COLUMN_PROFILE_SQL = " UNION ALL".join(
    _column_profile_sql(*column_spec) for column_spec in EVENT_COLUMNS.items()
)


def event_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each event's wall-clock time from its mission start and compute ingestion delay."""
    events, missions = read_tables(spark, data_dir, "drone_events", "missions")
    output_columns = ["mission_id", "drone_id", "zone_id", "event_type", "received_at"]
    return with_event_time(events.select(*output_columns, "timestamp"), missions).drop(
        "timestamp"
    )


EVENT_WALL_CLOCK_SQL = f"""
WITH {sql.EVENT_TIME_CTE}
SELECT mission_id, drone_id, zone_id, event_type, received_at, event_time, delay_sec FROM timed
"""


def roster_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the roster with telemetry to find non-reporting and unregistered drones."""
    events, roster = read_tables(spark, data_dir, "drone_events", "drone_roster")
    return quality.reconcile_roster(events, roster)


ROSTER_RECONCILIATION_SQL = """
SELECT coalesce(r.drone_id, e.drone_id) AS drone_id,
    CASE WHEN r.drone_id IS NULL THEN 'unregistered'
        WHEN e.drone_id IS NULL THEN 'silent' ELSE 'active' END AS status,
    swarm_id, count(e.drone_id) AS events, count(DISTINCT mission_id) AS missions,
    max(received_at) AS last_received_at
FROM drone_roster r FULL JOIN drone_events e ON r.drone_id = e.drone_id
WHERE coalesce(r.drone_id, e.drone_id) IS NOT NULL GROUP BY 1, 2, 3
"""


def reupload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each re-uploaded log against its previous version to catch overwrites that lost data."""
    return quality.reupload_changes(read_table(spark, data_dir, "event_files"))


REUPLOAD_CHANGES_SQL = """
WITH versions AS (
    SELECT file_name, upload_id, lag(upload_id) OVER history AS replaced_upload_id,
        lead(upload_id) OVER history IS NULL AS is_current,
        coalesce(hex(content), '') AS newer, coalesce(lag(hex(content)) OVER history, '') AS older
    FROM event_files WINDOW history AS (PARTITION BY file_name ORDER BY uploaded_at, upload_id)
)
SELECT file_name, upload_id, replaced_upload_id, is_current,
    CASE WHEN newer = older THEN 'unchanged' WHEN newer = '' THEN 'emptied'
        WHEN starts_with(older, newer) THEN 'cut_off'
        WHEN starts_with(newer, older) THEN 'extended' ELSE 'corrected' END AS change,
    (length(newer) - length(older)) // 2 AS bytes_added
FROM versions WHERE replaced_upload_id IS NOT NULL
"""


def telemetry_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flight for anomalies in movement, battery usage and event order."""
    return anomalies.compute_anomaly_scores(read_events(spark, data_dir))
