"""Zone-level queries: completion rates, latency and coordination failures."""

from pyspark.sql import DataFrame, SparkSession

from skyfurrow.jobs import batch
from skyfurrow.operators import clusters, proximity, zones
from skyfurrow.plans import shared_sql as sql
from skyfurrow.sources.tables import read_events, resolve_table_path
from skyfurrow.sources.workspace import Workspace


def zone_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration from each claim to every later completion of the same zone."""
    return zones.compute_zone_durations(read_events(spark, data_dir))


ZONE_DURATIONS_SQL = f"""
WITH {sql.COMPLETE_EVENTS_CTE}
SELECT zone_id, c.timestamp AS claimed_at, c.drone_id, p.timestamp AS processed_at,
    p.timestamp - c.timestamp AS processing_duration_sec
FROM complete c JOIN complete p USING (zone_id)
WHERE c.event_type = 'zone_claimed' AND p.event_type = 'zone_processed'
    AND p.timestamp > c.timestamp
"""


def mean_processing_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the mean zone processing time, reading the events through the catalog."""
    workspace = Workspace.at(spark, output_dir)
    table = batch.register_parquet_events(
        resolve_table_path(spark, data_dir, "drone_events"), workspace
    )
    return batch.report_processing_time(workspace, table)


MEAN_PROCESSING_TIME_SQL = f"""
SELECT count(*) AS pairs, avg(processing_duration_sec) AS mean_seconds FROM ({ZONE_DURATIONS_SQL})
"""


def zone_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zone counts and conversion rates for the funnel from discovery to completion."""
    return zones.build_zone_funnel(read_events(spark, data_dir))


ZONE_FUNNEL_SQL = """
WITH zones AS (
    SELECT list(event_type) AS types FROM drone_events WHERE zone_id <> -1 GROUP BY zone_id
)
SELECT count(*) AS discovered,
    count(*) FILTER (list_contains(types, 'zone_claimed')) AS claimed,
    count(*) FILTER (list_has_all(types, ['zone_claimed', 'zone_processed'])) AS processed,
    claimed / nullif(discovered, 0) AS claim_rate,
    processed / nullif(claimed, 0) AS completion_rate
FROM zones WHERE list_contains(types, 'zone_discovered')
"""


def claim_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each claim as completed, taken over or abandoned."""
    return zones.claim_outcomes(read_events(spark, data_dir))


_CLAIMS_AND_COMPLETIONS = f"""{sql.NAN_TO_NULL_CTE},
marks AS (
    SELECT DISTINCT event_type, zone_id, drone_id, timestamp FROM telemetry
    WHERE zone_id <> -1 AND drone_id IS NOT NULL AND timestamp IS NOT NULL
),
claims AS (SELECT * FROM marks WHERE event_type = 'zone_claimed'),
completions AS (SELECT * FROM marks WHERE event_type = 'zone_processed')"""
CLAIM_OUTCOMES_SQL = f"""
WITH {_CLAIMS_AND_COMPLETIONS}
SELECT c.zone_id, c.drone_id, c.timestamp AS claimed_at,
    CASE WHEN p.drone_id = c.drone_id THEN 'completed'
        WHEN p.drone_id IS NOT NULL THEN 'taken_over' ELSE 'abandoned' END AS outcome,
    p.timestamp AS finished_at, p.drone_id AS finished_by
FROM claims c LEFT JOIN completions p ON p.zone_id = c.zone_id AND p.timestamp >= c.timestamp
QUALIFY 1 = row_number() OVER (
    PARTITION BY c.zone_id, c.drone_id, c.timestamp
    ORDER BY p.drone_id <> c.drone_id, p.timestamp, p.drone_id
)
"""


def contested_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones claimed by multiple drones and report whether work was duplicated."""
    return zones.contested_zones(read_events(spark, data_dir))


CONTESTED_ZONES_SQL = f"""
WITH {_CLAIMS_AND_COMPLETIONS},
contests AS (
    SELECT zone_id, list(drone_id ORDER BY first_at, drone_id) AS claimers,
        list(first_at ORDER BY first_at) AS times
    FROM (SELECT zone_id, drone_id, min(timestamp) AS first_at FROM claims GROUP BY ALL)
    GROUP BY zone_id HAVING count(*) > 1
)
SELECT zone_id, claimers, times[2] - times[1] AS lead_sec, count(DISTINCT drone_id) AS finishers,
    count(*) FILTER (drone_id = claimers[1]) > 0 AS first_claimer_finished
FROM contests LEFT JOIN completions USING (zone_id) GROUP BY 1, 2, 3
"""


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wait time and processing time percentiles by zone priority."""
    return zones.compute_latency_percentiles(read_events(spark, data_dir))


LATENCY_PERCENTILES_SQL = f"""
WITH {sql.NON_FINITE_TO_NULL_CTE},
zones AS (
    SELECT {sql.zone_priority_sql(f"min({sql.DISTANCE_FROM_CENTER_SQL})")} AS zone_priority,
        min(timestamp) FILTER (event_type = 'zone_discovered') AS discovered,
        min(timestamp) FILTER (event_type = 'zone_claimed') AS claimed,
        min(timestamp) FILTER (event_type = 'zone_processed') AS processed
    FROM telemetry WHERE zone_id <> -1 GROUP BY zone_id
),
stages AS (
    SELECT zone_priority, 'wait' AS stage, claimed - discovered AS duration FROM zones
    UNION ALL SELECT zone_priority, 'work', processed - claimed FROM zones
)
SELECT zone_priority, stage, count(*) AS zones, avg(duration) AS mean_sec,
    quantile_cont(duration, 0.5) AS p50_sec, quantile_cont(duration, 0.9) AS p90_sec,
    quantile_cont(duration, 0.99) AS p99_sec
FROM stages WHERE duration > 0 GROUP BY zone_priority, stage
"""


def nearest_drone_to_unclaimed_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest drone to each unclaimed zone as of the zone's discovery."""
    return proximity.find_nearest_drones_to_unclaimed(read_events(spark, data_dir))


NEAREST_DRONE_TO_UNCLAIMED_ZONES_SQL = f"""
WITH located AS (
    SELECT * FROM drone_events
    WHERE mission_id IS NOT NULL AND isfinite(timestamp) AND isfinite(x) AND isfinite(y)
),
claimed AS (SELECT zone_id FROM drone_events WHERE event_type = 'zone_claimed'),
zones AS (
    SELECT * FROM located ANTI JOIN claimed USING (zone_id)
    WHERE event_type = 'zone_discovered' AND zone_id <> -1
    QUALIFY row_number() OVER (PARTITION BY mission_id, zone_id ORDER BY timestamp, x, y) = 1
),
positions AS (
    SELECT z.mission_id, z.zone_id, z.timestamp AS discovered_at, d.drone_id,
        {sql.distance_sql("d", "z")} AS distance, d.timestamp AS seen_at
    FROM zones z LEFT JOIN (
        SELECT * FROM located
        WHERE event_type IN ('zone_claimed', 'zone_processed') AND drone_id <> -1
    ) d ON d.mission_id = z.mission_id AND d.timestamp <= z.timestamp
    QUALIFY 1 = row_number() OVER (
        PARTITION BY z.mission_id, z.zone_id, d.drone_id
        ORDER BY d.timestamp DESC, d.x DESC, d.y DESC
    )
)
SELECT * FROM positions
QUALIFY row_number() OVER (PARTITION BY mission_id, zone_id ORDER BY distance, drone_id) = 1
"""


def zone_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each mission's neighbouring zones into patches suitable for a single flight."""
    return clusters.cluster_zones(read_events(spark, data_dir))


ZONE_PATCHES_SQL = f"""
WITH RECURSIVE zones AS (
    SELECT mission_id, zone_id, x, y FROM drone_events
    WHERE event_type = 'zone_discovered' AND mission_id IS NOT NULL AND zone_id <> -1
        AND isfinite(x) AND isfinite(y)
    QUALIFY row_number() OVER (PARTITION BY mission_id, zone_id ORDER BY x, y) = 1
),
neighbours AS (
    SELECT mission_id, a.zone_id, b.zone_id AS other
    FROM zones a JOIN zones b USING (mission_id) WHERE round({sql.distance_sql("a", "b")}, 6) <= 25
),
reached AS (
    SELECT mission_id, zone_id, zone_id AS origin FROM zones
    UNION
    SELECT mission_id, other, origin FROM reached JOIN neighbours USING (mission_id, zone_id)
    WHERE origin < other
)
SELECT mission_id, zone_id, min(origin) AS patch_id,
    count(*) OVER (PARTITION BY mission_id, min(origin)) AS patch_size
FROM reached GROUP BY mission_id, zone_id
"""
