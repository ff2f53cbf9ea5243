"""Common filters, projections and null handling used by most analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.telemetry import is_event_type
from skyfurrow.functions.values import finite_or_null, nan_to_null
from skyfurrow.schema import EVENT_COLUMNS, SCOUT_ID


def select_event_columns(events: DataFrame) -> DataFrame:
    """Select only the ten columns that a drone logs."""
    return events.select(*EVENT_COLUMNS)


def filter_by_event_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Return the events of the given types."""
    return events.filter(is_event_type(*event_types))


def exclude_scout(events: DataFrame) -> DataFrame:
    """Filter out the scout's events, which would otherwise dominate every activity ranking."""
    return events.filter(~F.col("drone_id").eqNullSafe(SCOUT_ID))


def drop_incomplete(
    events: DataFrame, required_cols: Sequence[str] = tuple(EVENT_COLUMNS)
) -> DataFrame:
    """Drop rows with a null or NaN in any required column."""
    return events.dropna(subset=list(required_cols))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: nan_to_null(f"`{name}`") for name in double_cols})


def replace_non_finite_with_null(df: DataFrame, *columns: str) -> DataFrame:
    """Replace NaN and infinite values with null in the given columns."""
    return df.withColumns({name: finite_or_null(name) for name in columns})


def preview(
    df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or ``n`` arbitrary rows if it is omitted."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
