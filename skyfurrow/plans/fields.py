"""Field-level queries: throughput, geofencing, coverage and hotspots."""

from pyspark.sql import DataFrame, SparkSession

from skyfurrow.operators import clusters, fields, recurrence, siting
from skyfurrow.plans import shared_sql as sql
from skyfurrow.sources.tables import read_tables

_WITH_MISSIONS = ("drone_events", "missions")
_WITH_FIELDS = ("drone_events", "missions", "farm_fields")


def field_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drones per field, basing priority on distance from that field's centre."""
    return fields.build_field_leaderboards(*read_tables(spark, data_dir, *_WITH_FIELDS))


FIELD_LEADERBOARDS_SQL = f"""
WITH {sql.NAN_TO_NULL_CTE},
centres AS (SELECT * FROM farm_fields WHERE NOT isnan(center_x) AND NOT isnan(center_y)),
placed AS (
    SELECT *, x - coalesce(center_x, 800) AS dx, y - coalesce(center_y, 350) AS dy,
        event_type IN ('zone_claimed', 'zone_processed')
            AND sqrt(dx * dx + dy * dy) < 200 AS is_work
    FROM telemetry JOIN missions USING (mission_id) LEFT JOIN centres USING (field_id)
    WHERE field_id IS NOT NULL AND drone_id IS NOT NULL
),
drones AS (
    SELECT field_id, drone_id, count(*) FILTER (event_type = 'zone_processed') AS processed_zones,
        avg(battery) FILTER (is_work) AS avg_battery
    FROM placed GROUP BY field_id, drone_id HAVING bool_or(is_work)
)
SELECT field_id,
    row_number() OVER (
        PARTITION BY field_id ORDER BY processed_zones DESC, round(avg_battery, 6) DESC, drone_id
    )::INT AS rank,
    drone_id, processed_zones, avg_battery
FROM drones QUALIFY rank <= 10
"""


def field_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet activity by field, by mode, by both and overall."""
    return fields.build_activity_rollup(*read_tables(spark, data_dir, *_WITH_MISSIONS))


FIELD_ACTIVITY_ROLLUP_SQL = f"""
WITH {sql.NAN_TO_NULL_CTE}
SELECT ['field_mode', 'field', 'mode', 'all'][grouping(field_id, mode) + 1] AS level,
    field_id, mode, count(*) AS events,
    count(*) FILTER (event_type = 'zone_processed') AS processed,
    count(*) FILTER (event_type = 'drone_disabled') AS failures,
    count(DISTINCT drone_id) AS drones, avg(battery) AS avg_battery
FROM telemetry LEFT JOIN missions USING (mission_id) GROUP BY CUBE (field_id, mode)
"""


def field_daily_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed zones per field and day, with a 7-day moving average and a running total."""
    return fields.compute_daily_throughput(
        *read_tables(spark, data_dir, *_WITH_MISSIONS)
    )


FIELD_DAILY_THROUGHPUT_SQL = """
WITH dated AS (
    SELECT mission_id, field_id, started_at::DATE AS day FROM missions
    WHERE field_id IS NOT NULL AND started_at IS NOT NULL
),
calendar AS (
    SELECT field_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM dated GROUP BY field_id
),
days AS (
    SELECT field_id, day, count(DISTINCT mission_id) AS missions,
        count(DISTINCT zone_id) FILTER (event_type = 'zone_processed' AND zone_id <> -1) AS zones
    FROM calendar LEFT JOIN dated USING (field_id, day) LEFT JOIN drone_events USING (mission_id)
    GROUP BY field_id, day
)
SELECT *, avg(zones) OVER (PARTITION BY field_id ORDER BY day ROWS 6 PRECEDING) AS zones_7d_mean,
    sum(zones) OVER (PARTITION BY field_id ORDER BY day)::BIGINT AS zones_to_date
FROM days
"""


def field_geofence_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missions with treatments outside the field boundary, and the maximum breach distance."""
    return fields.find_geofence_breaches(*read_tables(spark, data_dir, *_WITH_FIELDS))


# Point-in-polygon test of each row in ``places`` (place, field_id, x, y) against its field boundary.
_OVERSHOOTS = """
edges AS (
    SELECT field_id, a.x AS ax, a.y AS ay, b.y AS end_y, b.x - a.x AS dx, b.y - a.y AS dy
    FROM (
        SELECT field_id, unnest(boundary) AS a, unnest(boundary[2:] || boundary[:1]) AS b
        FROM farm_fields
        WHERE len(boundary) >= 3
            AND list_filter(boundary, lambda v: isfinite(v.x) AND isfinite(v.y)) = boundary
    )
),
against_edges AS (
    SELECT *, (ay > y) <> (end_y > y) AND x < ax + dx * (y - ay) / dy AS crosses,
        least(greatest(((x - ax) * dx + (y - ay) * dy) / nullif(dx * dx + dy * dy, 0), 0), 1) AS t,
        sqrt((x - ax - t * dx) ^ 2 + (y - ay - t * dy) ^ 2) AS gap
    FROM places JOIN edges USING (field_id)
),
overshoots AS (
    SELECT place,
        CASE WHEN min(gap) <= 1e-9 THEN 0 WHEN count(*) FILTER (crosses) % 2 = 0 THEN min(gap) END
            AS overshoot
    FROM against_edges GROUP BY place
)"""
FIELD_GEOFENCE_BREACHES_SQL = f"""
WITH places AS MATERIALIZED (
    SELECT row_number() OVER () AS place, mission_id, field_id, x, y
    FROM drone_events JOIN missions USING (mission_id)
    WHERE event_type = 'zone_processed' AND isfinite(x) AND isfinite(y)
), {_OVERSHOOTS}
SELECT mission_id, field_id, count(*) AS treatments, count(overshoot) AS outside,
    max(overshoot) AS max_distance
FROM places JOIN overshoots USING (place) GROUP BY 1, 2 HAVING outside > 0
"""


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each field ever treated, to identify fields with low coverage."""
    return fields.compute_treatment_coverage(
        *read_tables(spark, data_dir, *_WITH_FIELDS)
    )


FIELD_COVERAGE_SQL = f"""
WITH places AS (
    SELECT (field_id, x, y) AS place, * FROM (
        SELECT DISTINCT field_id, floor(x / 20) * 20 + 10 AS x, floor(y / 20) * 20 + 10 AS y
        FROM drone_events JOIN missions USING (mission_id)
        WHERE event_type = 'zone_processed' AND isfinite(x) AND isfinite(y)
    )
), {_OVERSHOOTS},
inside AS (SELECT * FROM places JOIN overshoots USING (place) WHERE overshoot IS NULL),
areas AS (SELECT field_id, abs(sum(dx * (ay + end_y) / 2)) AS area FROM edges GROUP BY field_id)
SELECT field_id, area, 400 * count(x)::DOUBLE AS treated_area,
    treated_area / nullif(area, 0) AS coverage
FROM areas LEFT JOIN inside USING (field_id) GROUP BY field_id, area
"""


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions in each field that repeatedly need treatment."""
    return clusters.find_hotspot_regions(*read_tables(spark, data_dir, *_WITH_MISSIONS))


HOTSPOT_REGIONS_SQL = """
WITH RECURSIVE places AS (
    SELECT DISTINCT field_id, x, y FROM drone_events JOIN missions USING (mission_id)
    WHERE event_type = 'zone_discovered' AND field_id IS NOT NULL
        AND isfinite(x) AND isfinite(y) AND abs(x) <= 1e6 AND abs(y) <= 1e6
),
dense AS (
    SELECT field_id, floor(x / 20)::INT AS cell_x, floor(y / 20)::INT AS cell_y, count(*) AS points
    FROM places GROUP BY 1, 2, 3
    QUALIFY points >= 3 AND points >= 2 * avg(points) OVER (PARTITION BY field_id)
),
cells AS (SELECT *, row_number() OVER (ORDER BY field_id, cell_x, cell_y) AS cell FROM dense),
touching AS (
    SELECT a.cell, b.cell AS other FROM cells a JOIN cells b USING (field_id)
    WHERE abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
),
reached AS (
    SELECT cell, cell AS origin FROM cells
    UNION
    SELECT other, origin FROM reached JOIN touching USING (cell) WHERE origin < other
)
SELECT field_id, cell_x, cell_y, points,
    dense_rank() OVER (PARTITION BY field_id ORDER BY region)::INT AS region_no,
    count(*) OVER (PARTITION BY region) AS region_cells,
    sum(points) OVER (PARTITION BY region)::BIGINT AS region_points
FROM cells JOIN (SELECT cell, min(origin) AS region FROM reached GROUP BY cell) USING (cell)
"""


def treatment_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each treatment until another mission rediscovers the same location."""
    return recurrence.treatment_recurrence(
        *read_tables(spark, data_dir, *_WITH_MISSIONS)
    )


TREATMENT_RECURRENCE_SQL = f"""
WITH {sql.EVENT_TIME_CTE},
marks AS (
    SELECT * FROM timed
    WHERE field_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(x) AND isfinite(y)
        AND zone_id <> -1
    QUALIFY 1 = row_number() OVER (
        PARTITION BY mission_id, zone_id, event_type ORDER BY event_time, x, y
    )
),
treatments AS (SELECT * FROM marks WHERE event_type = 'zone_processed'),
recurrences AS (
    SELECT t.mission_id, t.zone_id, min(d.event_time) AS recurred_at,
        first(d.zone_id ORDER BY d.event_time, d.zone_id) AS next_zone_id
    FROM treatments t JOIN marks d USING (field_id)
    WHERE d.event_type = 'zone_discovered' AND d.mission_id <> t.mission_id
        AND d.event_time > t.event_time AND round({sql.distance_sql("t", "d")}, 6) <= 5
    GROUP BY t.mission_id, t.zone_id
)
SELECT mission_id, zone_id, field_id, event_time AS treated_at, recurred_at, next_zone_id,
    (epoch_us(recurred_at) - epoch_us(event_time)) / 1e6 AS lasted_sec
FROM treatments LEFT JOIN recurrences USING (mission_id, zone_id)
"""


def charging_site_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest four charging sites per field, using k-means to reduce travel from treated zones."""
    return siting.find_charging_sites(*read_tables(spark, data_dir, *_WITH_MISSIONS))


CHARGING_SITE_PLACEMENT_SQL = f"""
WITH RECURSIVE places AS (
    SELECT DISTINCT field_id, x, y FROM drone_events JOIN missions USING (mission_id)
    WHERE event_type = 'zone_processed' AND field_id IS NOT NULL AND isfinite(x) AND isfinite(y)
),
sites AS (
    SELECT 0 AS step, field_id, site, min(x) + (2 * site - 1) / 8 * (max(x) - min(x)) AS x,
        (min(y) + max(y)) / 2 AS y, 0::BIGINT AS drawn_from
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS site FROM places) GROUP BY field_id, site
    UNION ALL
    SELECT step + 1, field_id, site, coalesce(avg(nearest.x), sites.x),
        coalesce(avg(nearest.y), sites.y), count(nearest.x)
    FROM sites LEFT JOIN (
        SELECT field_id, p.x, p.y, first(site ORDER BY {sql.distance_sql("p", "s")}, site) AS site
        FROM places p JOIN sites s USING (field_id) GROUP BY 1, 2, 3
    ) nearest USING (field_id, site)
    WHERE step <= 10 GROUP BY step, field_id, site, sites.x, sites.y
)
SELECT field_id, site, tenth.x, tenth.y, eleventh.drawn_from AS points
FROM sites tenth JOIN sites eleventh USING (field_id, site)
WHERE tenth.step = 10 AND eleventh.step = 11
"""


def field_work_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each field's configured centre with the centre computed from its zones."""
    return siting.compute_work_centres(*read_tables(spark, data_dir, *_WITH_FIELDS))
