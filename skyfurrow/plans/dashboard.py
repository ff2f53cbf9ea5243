"""Dashboard queries: KPIs, chart data and the two refresh jobs that persist them."""

from pyspark.sql import DataFrame, SparkSession

from skyfurrow.jobs import batch, dashboard
from skyfurrow.operators import positions, reports
from skyfurrow.plans import shared_sql as sql
from skyfurrow.sources.csv_files import get_report_path
from skyfurrow.sources.tables import read_events, read_table
from skyfurrow.sources.workspace import Workspace

_DRONE_MEANS = """
means AS (
    SELECT drone_id, count(*) AS readings, avg(battery) AS avg_battery
    FROM telemetry WHERE drone_id IS NOT NULL AND battery IS NOT NULL GROUP BY drone_id
),
busiest AS (SELECT * FROM means ORDER BY readings DESC, drone_id LIMIT 10)"""

_PRIORITY_MEANS = f"""
priorities AS (
    SELECT zone_priority, position, count(battery) AS readings, avg(battery) AS avg_battery
    FROM (VALUES ('High', 1), ('Medium', 2), ('Low', 3)) AS classes (zone_priority, position)
        LEFT JOIN telemetry ON zone_priority = {sql.zone_priority_sql(sql.DISTANCE_FROM_CENTER_SQL)}
    GROUP BY zone_priority, position
)"""

_BATTERY_LABEL = "printf('%.1f%%', round_even(round(avg_battery * 1e6) / 1e5, 0) / 10)"


def _box_plot_sql(name: str) -> str:
    """Build SQL for box plot statistics of ``points.value``, grouped by the column ``name``."""
    return f"""
sorted AS (SELECT {name}, count(*) AS n, list(value ORDER BY value) AS v FROM points GROUP BY 1),
boxes AS (
    SELECT *, list_transform(
        list_transform([0.25, 0.5, 0.75], lambda p: least(greatest(n * p + 0.5, 1), n)),
        lambda r: v[floor(r)::INT] + (v[ceil(r)::INT] - v[floor(r)::INT]) * (r - floor(r))
    ) AS q
    FROM sorted
),
fenced AS (
    SELECT *, list_filter(v, lambda one: round(one, 6) >= round(q[1] - 1.5 * (q[3] - q[1]), 6)
        AND round(one, 6) <= round(q[3] + 1.5 * (q[3] - q[1]), 6)) AS inside
    FROM boxes
)
SELECT {name}, n, q[1] AS q1, q[2] AS median, q[3] AS q3, list_min(inside) AS low_whisker,
    list_max(inside) AS high_whisker, n - len(inside) AS outliers
FROM fenced"""


def fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total events and distinct drones for the dashboard's headline KPIs."""
    return reports.fleet_kpis(read_events(spark, data_dir))


FLEET_KPIS_SQL = """
SELECT count(*) AS total_events, count(DISTINCT drone_id) AS unique_drones,
    count(DISTINCT nullif(drone_id, -1)) AS working_drones,
    format('{:,}', count(*)) AS total_events_label
FROM drone_events
"""


def event_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type, including misspelled types."""
    return reports.event_type_distribution(read_events(spark, data_dir))


EVENT_TYPE_DISTRIBUTION_SQL = """
SELECT event_type, count(*) AS events, count(*) / sum(count(*)) OVER () AS share,
    row_number() OVER (ORDER BY count(*) DESC, event_type)::INT AS rank
FROM drone_events WHERE event_type IS NOT NULL GROUP BY event_type
"""


def most_active_drones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten drones with the most battery readings, ranked by mean battery level."""
    return reports.most_active_drones(read_events(spark, data_dir))


MOST_ACTIVE_DRONES_SQL = f"""
WITH {sql.NAN_TO_NULL_CTE}, {_DRONE_MEANS}
SELECT drone_id, row_number() OVER (ORDER BY round(avg_battery, 6) DESC, drone_id)::INT AS rank,
    readings, avg_battery, {_BATTERY_LABEL} AS battery_label
FROM busiest
"""


def drone_battery_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each drone to one of three tiers by mean battery level."""
    return reports.battery_tiers(read_events(spark, data_dir))


DRONE_BATTERY_TIERS_SQL = f"""
WITH {sql.NAN_TO_NULL_CTE}, {_DRONE_MEANS}
SELECT *, {sql.battery_tier_sql("avg_battery")} AS battery_tier FROM means
"""


def battery_tier_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of per-drone mean battery level for each battery tier."""
    return reports.battery_tier_box(read_events(spark, data_dir))


BATTERY_TIER_BOX_SQL = f"""
WITH {sql.NON_FINITE_TO_NULL_CTE}, {_DRONE_MEANS},
points AS (SELECT {sql.battery_tier_sql("avg_battery")} AS battery_tier, avg_battery AS value FROM means),
{_box_plot_sql("battery_tier")}
"""


def efficiency_battery_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of battery level in high-priority work, by efficiency class."""
    return reports.build_efficiency_battery_box_plot(read_events(spark, data_dir))


EFFICIENCY_BATTERY_BOX_SQL = f"""
WITH {sql.NON_FINITE_TO_NULL_CTE}, {sql.PRIORITY_WORK_CTE},
points AS (SELECT drone_efficiency, battery AS value FROM work WHERE battery IS NOT NULL),
{_box_plot_sql("drone_efficiency")}
"""


def battery_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean battery level by zone priority, to compare outer and central zones."""
    return reports.battery_by_priority(read_events(spark, data_dir))


BATTERY_BY_PRIORITY_SQL = f"""
WITH {sql.NAN_TO_NULL_CTE}, {_PRIORITY_MEANS}
SELECT *, {_BATTERY_LABEL} AS battery_label FROM priorities
"""


def position_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin event positions into a 60 by 60 grid for the density heat map."""
    return positions.density_grid(read_events(spark, data_dir))


POSITION_DENSITY_GRID_SQL = """
WITH spans AS (
    SELECT x, y, min(x) OVER () AS x0, max(x) OVER () - x0 AS width,
        min(y) OVER () AS y0, max(y) OVER () - y0 AS height
    FROM drone_events WHERE isfinite(x) AND isfinite(y)
),
cells AS (
    SELECT *,
        CASE WHEN width = 0 THEN 1 ELSE least(1 + floor(60 * (x - x0) / width), 60) END::INT AS ix,
        CASE WHEN height = 0 THEN 1 ELSE least(1 + floor(60 * (y - y0) / height), 60) END::INT AS iy
    FROM spans
)
SELECT ix, iy, x0 + (ix - 1) * width / 60 AS x_from, y0 + (iy - 1) * height / 60 AS y_from,
    count(*) AS events
FROM cells GROUP BY ALL
"""


def position_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 30,000 positions for a scatter plot."""
    return positions.sample_positions(read_events(spark, data_dir))


def available_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the charts that each dashboard file has the required columns for."""
    return reports.build_reports_per_file(
        read_table(spark, data_dir, "dashboard_files")
    )


AVAILABLE_REPORTS_SQL = f"""
WITH {sql.FILE_RECORDS_CTE},
contents AS (
    SELECT file_id, any_value(header) AS names, count(*) FILTER (record_no > 0) AS total_events,
        count(DISTINCT {sql.parse_value_sql("fields[list_position(header, 'drone_id')]", "bigint")})
            AS unique_drones
    FROM dashboard_files LEFT JOIN file_records USING (file_id) GROUP BY file_id
)
SELECT file_id, names IS NOT NULL AS readable, total_events, unique_drones,
    list_filter([
        CASE WHEN list_has_all(names, ['event_type']) THEN 'event_types' END,
        CASE WHEN list_has_all(names, ['drone_id', 'battery']) THEN 'active_drones' END,
        CASE WHEN list_has_all(names, ['drone_id', 'battery']) THEN 'battery_tiers' END,
        CASE WHEN list_has_all(names, ['x', 'y']) THEN 'density' END,
        CASE WHEN list_has_all(names, ['x', 'y', 'battery']) THEN 'priority_battery' END
    ], lambda report: report IS NOT NULL) AS reports
FROM contents
"""


def dashboard_panel_warnings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which panels are skipped for each dashboard file and why, and write the warnings."""
    files = read_table(spark, data_dir, "dashboard_files")
    return dashboard.publish_panel_warnings(files, Workspace.at(spark, output_dir))


DASHBOARD_PANEL_WARNINGS_SQL = f"""
WITH {sql.EVENTS_BY_HEADER_CTE},
readings AS (
    SELECT file_id, count(battery) AS batteries, count(battery + drone_id) AS owned_batteries
    FROM telemetry GROUP BY file_id
),
judged AS (
    SELECT *, list_filter(needs, lambda name: NOT coalesce(list_contains(header, name), false))
        AS missing_columns
    FROM (
        SELECT file_id,
            unnest(['event_types', 'active_drones', 'battery_tiers', 'density', 'priority_battery'])
                AS panel,
            unnest([['event_type'], ['drone_id', 'battery'], ['drone_id', 'battery'], ['x', 'y'],
                ['x', 'y', 'battery']]) AS needs
        FROM dashboard_files
    )
        LEFT JOIN (SELECT file_id, header FROM file_records WHERE record_no = 0) USING (file_id)
        LEFT JOIN readings USING (file_id)
)
SELECT file_id, panel,
    CASE WHEN header IS NULL THEN 'unreadable'
        WHEN len(missing_columns) > 0 THEN 'missing_columns'
        WHEN panel = 'active_drones' AND coalesce(batteries, 0) = 0 THEN 'no_data'
        WHEN panel = 'battery_tiers' AND coalesce(owned_batteries, 0) = 0 THEN 'no_data'
        ELSE 'shown' END AS status,
    missing_columns,
    header IS NULL OR (panel IN ('active_drones', 'battery_tiers') AND status <> 'shown') AS warned
FROM judged
"""


def raw_dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all event panels from the dashboard's CSV files and return their summary metrics."""
    files = read_table(spark, data_dir, "dashboard_files")
    return dashboard.refresh_event_panels(files, Workspace.at(spark, output_dir))


RAW_DASHBOARD_REFRESH_SQL = f"""
WITH {sql.EVENTS_BY_HEADER_CTE}, {_DRONE_MEANS}, {_PRIORITY_MEANS}
SELECT 'kpi' AS panel, 'events' AS item, count(*)::DOUBLE AS value FROM telemetry
UNION ALL SELECT 'kpi', 'drones', count(DISTINCT drone_id) FROM telemetry
UNION ALL
    SELECT 'event_types', event_type, count(*) FROM telemetry
    WHERE event_type IS NOT NULL GROUP BY event_type
UNION ALL SELECT 'active_drones', drone_id::VARCHAR, avg_battery FROM busiest
UNION ALL SELECT 'tiers', {sql.battery_tier_sql("avg_battery")}, median(avg_battery) FROM means GROUP BY 2
UNION ALL SELECT 'priority', zone_priority, avg_battery FROM priorities
"""


def report_dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the drone report and return the dashboard panels built from the exported file."""
    workspace = Workspace.at(spark, output_dir)
    batch.export_drone_report(read_events(spark, data_dir), workspace)
    return dashboard.build_report_panels(
        spark, get_report_path(workspace.folder(batch.DRONE_REPORT))
    )


REPORT_DASHBOARD_REFRESH_SQL = f"""
WITH {sql.NAN_TO_NULL_CTE}, {sql.RANKED_DRONES_CTE},
report AS (SELECT * FROM ranked WHERE rank <= 1000)
SELECT 'scatter' AS panel, coalesce(drone_id::VARCHAR, 'null') AS item,
    processed_zones::DOUBLE AS value, report_battery AS battery
FROM report
UNION ALL SELECT 'kpi', 'drones', count(*), NULL FROM report
UNION ALL SELECT 'kpi', 'mean_zones', avg(processed_zones), NULL FROM report
UNION ALL SELECT 'efficiency', drone_efficiency, count(*), NULL FROM report GROUP BY 2
"""
