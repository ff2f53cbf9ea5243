"""Timestamp helpers. All use TIMESTAMP_NTZ, so the session time zone never affects results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyfurrow.functions.values import ColumnOrName, column

MAX_MISSION_SECONDS = 86_400
LATE_THRESHOLD_SECONDS = 600
MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def event_time(
    origin: ColumnOrName = "started_at", seconds: ColumnOrName = "timestamp"
) -> Column:
    """Add ``seconds``, rounded to milliseconds, to ``origin``; null for an out-of-range offset."""
    offset = column(seconds).try_cast("double")
    timestamp = F.timestamp_add("MILLISECOND", F.floor(offset * 1000 + 0.5), origin)
    return F.when(offset.between(0, MAX_MISSION_SECONDS), timestamp)


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return F.timestamp_add("SECOND", F.lit(seconds), timestamp)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional seconds."""
    return _micros_between(start, end) / float(MICROS_PER_SECOND)


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return _micros_between(F.expr(_EPOCH), timestamp)


def from_micros(micros: Column | int) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.timestamp_add("MICROSECOND", F.lit(micros), F.expr(_EPOCH))


def period_start(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the start of a timestamp's tumbling window, aligned to the epoch (midnight)."""
    micros = to_micros(timestamp)
    return from_micros(micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND)))


def _micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.call_function("div", column(end) - column(start), F.expr(_MICROSECOND))
