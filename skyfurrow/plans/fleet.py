"""Drone and swarm queries: productivity, efficiency and cooperation."""

from pyspark.sql import DataFrame, SparkSession

from skyfurrow.jobs import batch
from skyfurrow.operators import cooperation, fleet, reports, survival, swarms
from skyfurrow.plans import shared_sql as sql
from skyfurrow.sources.tables import read_events, read_tables
from skyfurrow.sources.workspace import Workspace


def build_drone_analytics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the table of events enriched with distance, classes and drone totals."""
    return batch.rebuild_analytics(
        read_events(spark, data_dir), Workspace.at(spark, output_dir)
    )


BUILD_DRONE_ANALYTICS_SQL = f"""
WITH {sql.NAN_TO_NULL_CTE}, {sql.PRIORITY_WORK_CTE}
SELECT {sql.EVENT_COLUMNS_SQL}, {sql.DISTANCE_FROM_CENTER_SQL} AS dist_to_center, processed_zones,
    {sql.zone_priority_sql("dist_to_center")} AS zone_priority_class,
    CASE WHEN battery > 70 THEN 'High' WHEN battery >= 30 THEN 'Medium' ELSE 'Critical' END
        AS battery_status
FROM counted
"""


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events before and after enrichment, which must preserve the row count."""
    events = read_events(spark, data_dir)
    enriched_count = reports.count_rows(
        fleet.enrich_events(events), batch.ANALYTICS_TABLE
    )
    return reports.count_rows(events, batch.EVENTS_TABLE).unionByName(enriched_count)


ROW_COUNTS_SQL = f"""
SELECT 'events' AS label, count(*) AS row_count FROM drone_events
UNION ALL SELECT 'drone_analytics', count(*) FROM ({BUILD_DRONE_ANALYTICS_SQL})
"""


def drone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise efficiency class, battery and zone counts per drone with high-priority work."""
    return fleet.build_drone_summary(read_events(spark, data_dir))


DRONE_SUMMARY_SQL = f"""
WITH {sql.NAN_TO_NULL_CTE}, {sql.RANKED_DRONES_CTE}
SELECT * EXCLUDE (rank, report_battery) FROM ranked
"""


def drone_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most productive drones among those that did high-priority work."""
    return fleet.build_leaderboard(read_events(spark, data_dir))


DRONE_LEADERBOARD_SQL = f"""
WITH {sql.NAN_TO_NULL_CTE}, {sql.RANKED_DRONES_CTE}
SELECT * EXCLUDE (report_battery) FROM ranked WHERE rank <= 10
"""


def efficiency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drone count, fleet share and mean processed zones per efficiency class."""
    return reports.efficiency_distribution(drone_summary(spark, data_dir))


EFFICIENCY_DISTRIBUTION_SQL = f"""
SELECT drone_efficiency, count(*) AS drones, count(*) / sum(count(*)) OVER () AS share,
    avg(processed_zones) AS mean_processed_zones
FROM ({DRONE_SUMMARY_SQL}) GROUP BY drone_efficiency
"""


def summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drone report's two KPIs over the whole fleet, without the top-1,000 limit."""
    return reports.report_kpis(drone_summary(spark, data_dir))


SUMMARY_KPIS_SQL = f"""
SELECT count(*) AS drones, avg(processed_zones) AS mean_zones,
    CASE WHEN mean_zones > 0 THEN printf('%.1f', round_even(mean_zones, 1)) ELSE 'N/A' END
        AS mean_zones_label
FROM ({DRONE_SUMMARY_SQL})
"""


def zones_vs_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processed zones and mean battery level per drone for a fleet-wide scatter plot."""
    return reports.zones_vs_battery(drone_summary(spark, data_dir))


ZONES_VS_BATTERY_SQL = f"""
SELECT drone_id, avg_battery_during_mission, processed_zones FROM ({DRONE_SUMMARY_SQL})
"""


def zones_vs_battery_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of processed zones on mean battery level across drones."""
    return fleet.fit_zones_vs_battery_trend(read_events(spark, data_dir))


ZONES_VS_BATTERY_TREND_SQL = f"""
WITH {sql.NON_FINITE_TO_NULL_CTE}, {sql.RANKED_DRONES_CTE},
points AS (SELECT processed_zones AS zones, avg_battery_during_mission AS battery FROM ranked)
SELECT count(battery) AS drones,
    nullif(corr(zones, battery), 'NaN') AS correlation,
    nullif(regr_slope(zones, battery), 'NaN') AS slope,
    nullif(regr_intercept(zones, battery), 'NaN') AS intercept
FROM points
"""


def swarm_workload_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly the workload is distributed across the drones in each swarm."""
    return swarms.compute_workload_balance(
        *read_tables(spark, data_dir, "drone_events", "drone_roster")
    )


SWARM_WORKLOAD_BALANCE_SQL = """
WITH loads AS (
    SELECT swarm_id, drone_id,
        count(DISTINCT zone_id) FILTER (event_type = 'zone_processed' AND zone_id <> -1) AS zones
    FROM drone_roster LEFT JOIN drone_events USING (drone_id)
    WHERE swarm_id IS NOT NULL GROUP BY swarm_id, drone_id
),
spread AS (
    SELECT swarm_id, sum(abs(a.zones - b.zones)) AS differences
    FROM loads a JOIN loads b USING (swarm_id) GROUP BY swarm_id
)
SELECT swarm_id, count(*) AS drones, count(*) FILTER (zones = 0) AS idle_drones,
    sum(zones)::BIGINT AS total_load,
    first(drone_id ORDER BY zones DESC, drone_id) FILTER (zones > 0) AS busiest_drone,
    any_value(differences) / nullif(2 * drones * total_load, 0) AS gini
FROM loads JOIN spread USING (swarm_id) GROUP BY swarm_id
"""


def battery_use_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean battery drain and processing time per zone, by drone model and mode."""
    events, roster = read_tables(spark, data_dir, "drone_events", "drone_roster")
    return swarms.battery_use_by_model(events, roster)


BATTERY_USE_BY_MODEL_SQL = f"""
WITH {sql.NON_FINITE_TO_NULL_CTE},
firsts AS (
    SELECT * FROM telemetry
    WHERE zone_id <> -1 AND timestamp IS NOT NULL AND battery BETWEEN 0 AND 100 AND mode IN (0, 1)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY zone_id, drone_id, mode, event_type ORDER BY timestamp, battery DESC
    )
),
tasks AS (
    SELECT drone_id, mode, c.battery - p.battery AS drain, p.timestamp - c.timestamp AS duration
    FROM firsts c JOIN firsts p USING (zone_id, drone_id, mode)
    WHERE c.event_type = 'zone_claimed' AND p.event_type = 'zone_processed' AND duration > 0
)
SELECT model, mode, count(*) AS tasks, avg(drain) AS mean_drain, avg(duration) AS mean_seconds,
    sum(drain) / sum(duration) AS drain_per_second
FROM tasks LEFT JOIN drone_roster USING (drone_id) GROUP BY model, mode
"""


def drone_survival_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve over flight count for each drone model."""
    tables = read_tables(spark, data_dir, "drone_events", "missions", "drone_roster")
    return survival.estimate_survival_by_model(*tables)


DRONE_SURVIVAL_BY_MODEL_SQL = """
WITH flights AS (
    SELECT drone_id, count(*) FILTER (event_type = 'drone_disabled') > 0 AS failed,
        row_number() OVER (PARTITION BY drone_id ORDER BY started_at, mission_id) AS n
    FROM drone_events JOIN missions USING (mission_id)
    WHERE drone_id <> -1 AND started_at IS NOT NULL GROUP BY drone_id, mission_id, started_at
),
fates AS (
    SELECT drone_id, coalesce(min(n) FILTER (failed), max(n)) AS flight_no, bool_or(failed) AS lost
    FROM flights GROUP BY drone_id
),
steps AS (
    SELECT model, flight_no,
        (sum(count(*)) OVER (PARTITION BY model ORDER BY flight_no DESC))::BIGINT AS at_risk,
        count(*) FILTER (lost) AS failures, count(*) FILTER (NOT lost) AS censored
    FROM fates LEFT JOIN drone_roster USING (drone_id) GROUP BY model, flight_no
)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY model ORDER BY flight_no) AS survival
FROM steps
"""


def drone_cooperation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of drones linked by work on the same zone."""
    return cooperation.find_cooperation_groups(read_events(spark, data_dir))


_ROLES = """
roles AS (
    SELECT zone_id, drone_id, bool_or(event_type = 'zone_processed') AS finished
    FROM drone_events
    WHERE event_type IN ('zone_claimed', 'zone_processed') AND drone_id <> -1 AND zone_id <> -1
    GROUP BY zone_id, drone_id
)"""
DRONE_COOPERATION_GROUPS_SQL = f"""
WITH RECURSIVE {_ROLES},
met AS (SELECT DISTINCT a.drone_id, b.drone_id AS other FROM roles a JOIN roles b USING (zone_id)),
reached AS (
    SELECT drone_id, other FROM met
    UNION
    SELECT reached.drone_id, met.other FROM reached JOIN met ON met.drone_id = reached.other
)
SELECT drone_id, (SELECT count(*) - 1 FROM met WHERE met.drone_id = reached.drone_id) AS partners,
    min(other) AS group_id, count(*) AS group_size
FROM reached GROUP BY drone_id
"""


def handover_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each drone with PageRank over handovers, where it completes a zone another claimed."""
    return cooperation.handover_rank(read_events(spark, data_dir))


HANDOVER_RANK_SQL = f"""
WITH RECURSIVE {_ROLES},
links AS (
    SELECT a.drone_id AS source, b.drone_id AS target
    FROM roles a JOIN roles b USING (zone_id) WHERE NOT a.finished AND b.finished
),
drones AS (
    SELECT drone_id,
        (SELECT count(*) FROM links WHERE source = drone_id) AS handed_over,
        (SELECT count(*) FROM links WHERE target = drone_id) AS taken_over,
        count(*) OVER () AS fleet
    FROM (SELECT DISTINCT drone_id FROM roles)
),
scores AS (
    SELECT 0 AS step, *, 1 / fleet AS score FROM drones
    UNION ALL
    SELECT step + 1, drone_id, handed_over, taken_over, fleet,
        0.15 / fleet + 0.85 * (
            coalesce(linked, 0) + sum(score * (handed_over = 0)::INT) OVER () / fleet
        )
    FROM scores LEFT JOIN (
        SELECT target, sum(score / handed_over) AS linked
        FROM links JOIN scores ON source = drone_id GROUP BY target
    ) ON target = drone_id
    WHERE step < 20
)
SELECT drone_id, handed_over, taken_over, score FROM scores WHERE step = 20
"""
