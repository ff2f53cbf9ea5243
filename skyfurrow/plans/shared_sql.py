"""CTEs and SQL fragments shared by the DuckDB queries."""

from skyfurrow.schema import EVENT_COLUMNS

EVENT_COLUMNS_SQL = ", ".join(EVENT_COLUMNS)
_DOUBLE_COLUMNS = [name for name, dtype in EVENT_COLUMNS.items() if dtype == "double"]

DISTANCE_FROM_CENTER_SQL = "sqrt((x - 800) * (x - 800) + (y - 350) * (y - 350))"
IS_PRIORITY_WORK_SQL = f"event_type IN ('zone_claimed', 'zone_processed') AND {DISTANCE_FROM_CENTER_SQL} < 200"
EFFICIENCY_CLASS_SQL = """CASE WHEN processed_zones >= 5 THEN 'Highly Effective'
    WHEN processed_zones >= 2 THEN 'Effective' ELSE 'Needs Optimization' END"""
NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def zone_priority_sql(distance: str) -> str:
    """Return SQL that maps a distance from the centre to a zone priority."""
    return f"""CASE WHEN {distance} < 200 THEN 'High'
        WHEN {distance} <= 400 THEN 'Medium' ELSE 'Low' END"""


def battery_tier_sql(mean_battery: str) -> str:
    """Return SQL that maps a mean battery level to a tier."""
    return f"""CASE WHEN round({mean_battery}, 6) >= 80 THEN 'High'
        WHEN round({mean_battery}, 6) >= 50 THEN 'Medium' ELSE 'Low' END"""


def distance_sql(left_alias: str, right_alias: str) -> str:
    """Return SQL for the Euclidean distance between the positions in two aliased tables."""
    dx = f"({left_alias}.x - {right_alias}.x)"
    dy = f"({left_alias}.y - {right_alias}.y)"
    return f"sqrt({dx} * {dx} + {dy} * {dy})"


def report_decimal_sql(value: str) -> str:
    """Return SQL that rounds a double's string form half up to two decimal places for reports."""
    return f"TRY_CAST(round(TRY_CAST({value}::VARCHAR AS DECIMAL(38, 18)), 2) AS DECIMAL(5, 2))"


def parse_value_sql(text: str, dtype: str) -> str:
    """Return SQL that strictly parses a text field as ``dtype``, yielding null if empty or invalid."""
    if dtype == "string":
        return f"nullif({text}, '')"
    pattern = NUMBER_PATTERN if dtype == "double" else "[+-]?[0-9]+"
    value = f"TRY_CAST({text} AS {dtype})"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value})
        THEN {value} END"""


def _build_telemetry_cte(predicate: str) -> str:
    replacements = ", ".join(
        f"CASE WHEN {predicate}({name}) THEN {name} END AS {name}"
        for name in _DOUBLE_COLUMNS
    )
    return f"telemetry AS (SELECT * REPLACE ({replacements}) FROM drone_events)"


# Both expose the raw events as ``telemetry``. The first nulls NaN; the second also nulls infinities.
NAN_TO_NULL_CTE = _build_telemetry_cte("NOT isnan")
NON_FINITE_TO_NULL_CTE = _build_telemetry_cte("isfinite")

COMPLETE_EVENTS_CTE = f"""{NAN_TO_NULL_CTE},
complete AS (
    SELECT * FROM telemetry WHERE {" AND ".join(f"{name} IS NOT NULL" for name in EVENT_COLUMNS)}
)"""

EVENT_TIME_CTE = f"""{NAN_TO_NULL_CTE},
timed AS (
    SELECT telemetry.*, field_id,
        CASE WHEN timestamp BETWEEN 0 AND 86400
            THEN started_at + to_milliseconds(round(timestamp * 1000)::BIGINT) END AS event_time,
        (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay_sec
    FROM telemetry LEFT JOIN missions USING (mission_id)
)"""

BATTERY_READINGS_CTE = f"""{NON_FINITE_TO_NULL_CTE},
readings AS (
    SELECT mission_id, drone_id, timestamp, min(battery) AS battery,
        lag(min(battery)) OVER (PARTITION BY mission_id, drone_id ORDER BY timestamp)
            AS previous_battery
    FROM telemetry
    WHERE mission_id IS NOT NULL AND drone_id IS NOT NULL AND timestamp IS NOT NULL
        AND battery BETWEEN 0 AND 100
    GROUP BY mission_id, drone_id, timestamp
)"""

# The next two fragments require a ``telemetry`` CTE defined earlier in the query.
PRIORITY_WORK_CTE = f"""
counted AS (
    SELECT *,
        count(*) FILTER (event_type = 'zone_processed') OVER (PARTITION BY drone_id)
            AS processed_zones
    FROM telemetry
),
work AS (SELECT *, {EFFICIENCY_CLASS_SQL} AS drone_efficiency FROM counted WHERE {IS_PRIORITY_WORK_SQL})"""

RANKED_DRONES_CTE = f"""{PRIORITY_WORK_CTE},
summary AS (
    SELECT drone_id, drone_efficiency, processed_zones,
        avg(battery) AS avg_battery_during_mission,
        count(DISTINCT zone_id) AS unique_zones_handled,
        sum(TRY_CAST(round(battery * 1e9) AS HUGEINT)) AS billionths,
        CASE WHEN abs(avg(battery)) < 1000 THEN
            sign(billionths) * ((abs(billionths) + count(battery) * 5000000)
                // (count(battery) * 10000000)) / 100 END AS rounded_mean
    FROM work GROUP BY drone_id, drone_efficiency, processed_zones
),
ranked AS (
    SELECT row_number() OVER (
            ORDER BY processed_zones DESC, round(avg_battery_during_mission, 6) DESC, drone_id
        )::INT AS rank,
        * EXCLUDE (billionths, rounded_mean), {report_decimal_sql("rounded_mean")} AS report_battery
    FROM summary
)"""

# DuckDB has no Windows-1251 decoder, so look up the \xNN escapes from its blob-to-text cast here.
_CP1251_CODE_POINTS = [
    ord(character) for character in bytes(range(256)).decode("cp1251", "replace")
]

LOG_LINES_CTE = rf"""
decoded AS (
    SELECT upload_id, file_name,
        regexp_split_to_array(array_to_string(list_transform(
            string_split(content::VARCHAR, '\x'),
            lambda part, i: CASE WHEN i = 1 THEN part
                ELSE chr({_CP1251_CODE_POINTS}[('0x' || part[:2])::INT + 1]) || part[3:] END
        ), ''), '\r?\n') AS lines
    FROM event_files
),
log_lines AS (
    SELECT *, string_split(line, ',') AS fields
    FROM (
        SELECT upload_id, file_name, lines[1] AS header,
            unnest(lines) AS line, generate_subscripts(lines, 1)::BIGINT AS line_no
        FROM decoded
    )
    WHERE line_no > 1 AND line <> ''
)"""

_LOG_VALUES_SQL = ", ".join(
    parse_value_sql(rf"nullif(fields[{index}], '\N')", dtype) + f" AS {name}"
    for index, (name, dtype) in enumerate(EVENT_COLUMNS.items(), start=1)
)

# Exposes the events from the latest upload of each file name as ``telemetry``.
LOG_EVENTS_CTE = f"""{LOG_LINES_CTE},
telemetry AS (
    SELECT file_name, line_no, {_LOG_VALUES_SQL}
    FROM log_lines
    WHERE upload_id IN (
        SELECT last(upload_id ORDER BY uploaded_at, upload_id) FROM event_files GROUP BY file_name
    )
)"""

FILE_RECORDS_CTE = r"""
written AS (
    SELECT file_id, list_transform(
        regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+'),
        lambda record: list_transform(
            regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
            lambda field: CASE WHEN field[1] = '"'
                THEN replace(field[2:-2], '""', '"') ELSE field END
        )
    ) AS records
    FROM dashboard_files
),
file_records AS (
    SELECT file_id, records[1] AS header,
        unnest(records) AS fields, generate_subscripts(records, 1)::BIGINT - 1 AS record_no
    FROM written
)"""

_VALUES_BY_HEADER_SQL = ", ".join(
    parse_value_sql(f"fields[list_position(header, '{name}')]", dtype) + f" AS {name}"
    for name, dtype in {**EVENT_COLUMNS, "note": "string"}.items()
)

# Exposes the records parsed from the dashboard files as ``telemetry``.
EVENTS_BY_HEADER_CTE = f"""{FILE_RECORDS_CTE},
telemetry AS (SELECT file_id, record_no, {_VALUES_BY_HEADER_SQL} FROM file_records WHERE record_no > 0)"""
