"""Mission-level and flight-level queries."""

from pyspark.sql import DataFrame, SparkSession

from skyfurrow.operators import flights, missions, proximity
from skyfurrow.plans import shared_sql as sql
from skyfurrow.sources.tables import read_events, read_tables


def mission_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate drone, zone completion and failure metrics for each registered mission."""
    return missions.build_mission_summary(
        *read_tables(spark, data_dir, "drone_events", "missions")
    )


MISSION_SUMMARY_SQL = f"""
WITH {sql.NAN_TO_NULL_CTE},
marked AS (
    SELECT *, zone_id <> -1 AND bool_or(event_type = 'zone_discovered')
        OVER (PARTITION BY mission_id, zone_id) AS found
    FROM telemetry
)
SELECT mission_id, field_id, started_at, count(received_at) AS events,
    count(DISTINCT nullif(drone_id, -1)) AS drones,
    count(DISTINCT nullif(drone_id, -1)) FILTER (event_type = 'drone_disabled') AS disabled_drones,
    count(DISTINCT zone_id) FILTER (found) AS zones_discovered,
    count(DISTINCT zone_id) FILTER (found AND event_type = 'zone_processed') AS zones_finished,
    zones_finished / nullif(zones_discovered, 0) AS completion_rate,
    min(battery) AS min_battery
FROM missions LEFT JOIN marked USING (mission_id) GROUP BY 1, 2, 3
"""


def mission_backlog_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each mission's peak backlog of discovered but unprocessed zones."""
    return missions.find_backlog_peaks(read_events(spark, data_dir))


MISSION_BACKLOG_PEAK_SQL = """
WITH zones AS (
    SELECT mission_id, zone_id,
        min(timestamp) FILTER (event_type = 'zone_discovered') AS opened,
        min(timestamp) FILTER (event_type = 'zone_processed') AS closed
    FROM drone_events WHERE mission_id IS NOT NULL AND isfinite(timestamp) AND zone_id <> -1
    GROUP BY mission_id, zone_id HAVING opened IS NOT NULL
),
levels AS (
    SELECT mission_id, z.zone_id, z.opened, z.closed,
        count(*) FILTER (o.opened <= z.opened AND (o.closed IS NULL OR o.closed > z.opened))
            AS waiting
    FROM zones z JOIN zones o USING (mission_id) GROUP BY ALL
)
SELECT mission_id, count(*) AS zones, max(waiting) AS peak_open,
    first(opened ORDER BY waiting DESC, opened) FILTER (waiting > 0) AS peak_at,
    count(*) - count(closed) AS left_open
FROM levels GROUP BY mission_id
"""


def drone_flight_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's path length from its reported positions."""
    return flights.compute_flight_distances(read_events(spark, data_dir))


_POINTS = """
points AS (
    SELECT DISTINCT mission_id, drone_id, timestamp, x, y FROM drone_events
    WHERE mission_id IS NOT NULL AND drone_id IS NOT NULL
        AND isfinite(timestamp) AND isfinite(x) AND isfinite(y)
)"""
DRONE_FLIGHT_PATHS_SQL = f"""
WITH {_POINTS},
legs AS (
    SELECT *, coalesce(sqrt((x - lag(x) OVER route) ^ 2 + (y - lag(y) OVER route) ^ 2), 0) AS leg
    FROM points WINDOW route AS (PARTITION BY mission_id, drone_id ORDER BY timestamp, x, y)
)
SELECT mission_id, drone_id, count(*) AS points, sum(leg) AS path_length, max(leg) AS longest_leg,
    min(timestamp) AS first_at, max(timestamp) AS last_at
FROM legs GROUP BY mission_id, drone_id
"""


def drone_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of drones that came within 10 units and 2 seconds of each other."""
    return proximity.find_near_misses(read_events(spark, data_dir))


DRONE_NEAR_MISSES_SQL = f"""
WITH {_POINTS}
SELECT mission_id, a.drone_id AS drone_a, b.drone_id AS drone_b, count(*) AS encounters,
    min({sql.distance_sql("a", "b")}) AS min_distance, min(least(a.timestamp, b.timestamp)) AS first_at
FROM points a JOIN points b USING (mission_id)
WHERE a.drone_id < b.drone_id AND a.drone_id <> -1 AND b.drone_id <> -1
    AND round(abs(a.timestamp - b.timestamp), 6) <= 2 AND round({sql.distance_sql("a", "b")}, 6) <= 10
GROUP BY 1, 2, 3
"""


def battery_discharge_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each flight at its battery swaps and summarise each discharge cycle."""
    return flights.find_discharge_cycles(read_events(spark, data_dir))


BATTERY_DISCHARGE_CYCLES_SQL = f"""
WITH {sql.BATTERY_READINGS_CTE},
numbered AS (
    SELECT *, (1 + count(*) FILTER (round(battery - previous_battery, 6) > 20)
        OVER (PARTITION BY mission_id, drone_id ORDER BY timestamp))::INT AS cycle_no
    FROM readings WHERE drone_id <> -1
)
SELECT mission_id, drone_id, cycle_no, count(*) AS readings,
    min(timestamp) AS first_at, max(timestamp) AS last_at,
    arg_min(battery, timestamp) AS start_battery, arg_max(battery, timestamp) AS end_battery
FROM numbered GROUP BY 1, 2, 3
"""


def failure_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the telemetry context of each drone failure for root cause analysis."""
    return flights.failure_context(read_events(spark, data_dir))


FAILURE_CONTEXT_SQL = f"""
WITH {sql.NON_FINITE_TO_NULL_CTE},
marked AS (
    SELECT *,
        min(timestamp) FILTER (event_type = 'drone_disabled')
            OVER (PARTITION BY mission_id, drone_id) AS failed_at,
        min(timestamp) FILTER (event_type = 'zone_processed')
            OVER (PARTITION BY mission_id, drone_id, zone_id) AS done_at
    FROM telemetry WHERE mission_id IS NOT NULL AND drone_id IS NOT NULL
)
SELECT mission_id, drone_id, failed_at,
    max(timestamp) FILTER (timestamp < failed_at AND battery IS NOT NULL) AS last_reading_at,
    first(battery ORDER BY timestamp DESC, battery)
        FILTER (timestamp < failed_at AND battery IS NOT NULL) AS last_battery,
    count(DISTINCT nullif(zone_id, -1)) FILTER (
        event_type = 'zone_claimed' AND timestamp <= failed_at
        AND (done_at IS NULL OR done_at > failed_at)
    ) AS open_claims,
    count(*) FILTER (timestamp > failed_at) AS later_events
FROM marked WHERE failed_at IS NOT NULL GROUP BY 1, 2, 3
"""


def double_booked_drones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights that overlap in time with the same drone's flight on another mission."""
    return flights.find_overlapping_flights(
        *read_tables(spark, data_dir, "drone_events", "missions")
    )


DOUBLE_BOOKED_DRONES_SQL = f"""
WITH {sql.EVENT_TIME_CTE},
spans AS (
    SELECT mission_id, drone_id, min(event_time) AS first_at, max(event_time) AS last_at
    FROM timed WHERE drone_id <> -1 AND event_time IS NOT NULL GROUP BY 1, 2
)
SELECT a.*, b.mission_id AS other_mission_id,
    (epoch_us(least(a.last_at, b.last_at)) - epoch_us(a.first_at)) / 1e6 AS overlap_sec
FROM spans a JOIN spans b ON a.drone_id = b.drone_id
WHERE (b.first_at, b.mission_id) < (a.first_at, a.mission_id) AND a.first_at < b.last_at
QUALIFY 1 = row_number() OVER (
    PARTITION BY a.mission_id, a.drone_id ORDER BY b.last_at DESC, b.mission_id DESC
)
"""
