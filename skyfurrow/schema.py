"""Table schemas and domain constants for the telemetry data."""

from collections.abc import Mapping

# Event columns and their types, in the order they appear in the logs.
EVENT_COLUMNS = {
    "timestamp": "double",
    "event_type": "string",
    "drone_id": "bigint",
    "zone_id": "bigint",
    "x": "double",
    "y": "double",
    "battery": "double",
    "state": "string",
    "mode": "int",
    "mission_time": "double",
}

# Event types.
ZONE_DISCOVERED = "zone_discovered"
ZONE_CLAIMED = "zone_claimed"
ZONE_PROCESSED = "zone_processed"
DRONE_DISABLED = "drone_disabled"
KNOWN_EVENT_TYPES = (ZONE_DISCOVERED, ZONE_CLAIMED, ZONE_PROCESSED, DRONE_DISABLED)

# Valid drone states for each event type.
STATES_BY_TYPE = {
    ZONE_DISCOVERED: ("SCOUT",),
    ZONE_CLAIMED: ("CLAIMING",),
    ZONE_PROCESSED: ("WORKED", "PAINTED"),
    DRONE_DISABLED: ("DISABLED",),
}

# Mission modes and the final state of a processed zone in each mode.
WEEDING = 0
IRRIGATION = 1
FINISHED_STATE_BY_MODE = {WEEDING: "WORKED", IRRIGATION: "PAINTED"}

# Sentinel ids.
SCOUT_ID = -1
NO_ZONE_ID = -1

# Composite key of a flight: one drone in one mission.
FLIGHT_KEYS = ("mission_id", "drone_id")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


EVENT_SCHEMA = to_ddl(EVENT_COLUMNS)

TABLE_SCHEMAS = {
    "drone_events": f"{EVENT_SCHEMA}, mission_id bigint, received_at timestamp_ntz",
    "event_files": "upload_id bigint, file_name string, uploaded_at timestamp_ntz, content binary",
    "dashboard_files": "file_id bigint, file_name string, content string",
    "missions": "mission_id bigint, field_id bigint, swarm_id bigint, started_at timestamp_ntz",
    "drone_roster": "drone_id bigint, swarm_id bigint, model string, commissioned_on date",
    "farm_fields": (
        "field_id bigint, field_name string, boundary array<struct<x: double, y: double>>, "
        "center_x double, center_y double, base_x double, base_y double"
    ),
}
