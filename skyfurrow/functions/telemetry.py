"""Event predicates and classification rules for zone priority, batteries and drones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyfurrow.functions.geometry import POSITION, Point, distance
from skyfurrow.functions.values import (
    ColumnOrName,
    column,
    round_for_comparison,
    nan_to_null,
)
from skyfurrow.schema import ZONE_CLAIMED, NO_ZONE_ID, ZONE_PROCESSED, SCOUT_ID

# Boundary of the standard field and the reference point for zone priority.
FIELD_BOUNDARY = ((200, 200), (1200, 200), (1200, 500), (200, 500))
FIELD_CENTER = (800.0, 350.0)

# Zone priorities, ordered from the center outwards, and their distance thresholds.
PRIORITIES = ("High", "Medium", "Low")
HIGH_PRIORITY_RADIUS = 200
MEDIUM_PRIORITY_RADIUS = 400

# Battery levels below this percentage are critical.
CRITICAL_BATTERY = 30

# Minimum number of processed zones for the highest efficiency class.
HIGHLY_EFFECTIVE_ZONES = 5


def is_event_type(*event_types: str) -> Column:
    """Return whether the event type exactly matches one of the given types."""
    return F.col("event_type").isin(*event_types)


def has_zone() -> Column:
    """Return whether the event has a zone id other than the `NO_ZONE_ID` sentinel."""
    return F.col("zone_id") != NO_ZONE_ID


def is_worker() -> Column:
    """Return whether the event has a non-null drone id other than the scout's."""
    return F.col("drone_id") != SCOUT_ID


def in_flight() -> Column:
    """Return whether both ``mission_id`` and ``drone_id`` are non-null."""
    return F.isnotnull("mission_id") & F.isnotnull("drone_id")


def has_valid_battery() -> Column:
    """Return whether the battery level is between 0 and 100 percent, inclusive."""
    return F.col("battery").between(0, 100)


def distance_to(center: Point = FIELD_CENTER) -> Column:
    """Return the distance from an event to a point, by default the standard field's center."""
    return distance(POSITION, center)


def is_priority_work(center: Point = FIELD_CENTER) -> Column:
    """Return whether the event is a claim or completion in a high-priority zone."""
    return is_event_type(ZONE_CLAIMED, ZONE_PROCESSED) & (
        distance_to(center) < HIGH_PRIORITY_RADIUS
    )


def zone_priority(
    from_center: ColumnOrName,
    near: float = HIGH_PRIORITY_RADIUS,
    far: float = MEDIUM_PRIORITY_RADIUS,
) -> Column:
    """Classify a distance: High if < ``near``, Medium if <= ``far``, else Low (also if missing)."""
    value = column(from_center)
    return F.when(value < near, "High").when(value <= far, "Medium").otherwise("Low")


def battery_status(
    battery: ColumnOrName, low: float = CRITICAL_BATTERY, high: float = 70
) -> Column:
    """Classify charge: High if > ``high``, Medium if >= ``low``, else Critical (also if missing)."""
    value = nan_to_null(battery)
    return (
        F.when(value > high, "High").when(value >= low, "Medium").otherwise("Critical")
    )


def drone_efficiency(
    processed_zones: ColumnOrName, high: int = HIGHLY_EFFECTIVE_ZONES, mid: int = 2
) -> Column:
    """Classify a drone's efficiency by its number of processed zones."""
    value = column(processed_zones)
    return (
        F.when(value >= high, "Highly Effective")
        .when(value >= mid, "Effective")
        .otherwise("Needs Optimization")
    )


def battery_tier(
    mean_battery: ColumnOrName, high: float = 80, mid: float = 50
) -> Column:
    """Classify a drone by its mean battery level."""
    value = round_for_comparison(nan_to_null(mean_battery))
    return F.when(value >= high, "High").when(value >= mid, "Medium").otherwise("Low")
