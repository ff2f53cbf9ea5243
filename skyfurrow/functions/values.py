"""Helpers for nulls, non-finite values, floating-point comparison and deterministic sampling."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Means and distances are compared at this precision so that floating-point summation order
# cannot change a ranking or classification.
COMPARISON_DECIMALS = 6
ROUNDING_TOLERANCE = 0.5 * 10**-COMPARISON_DECIMALS

DEFAULT_SEED = 42


def column(value: ColumnOrName | float) -> Column:
    """Convert a value to a Column, treating strings as column names and numbers as literals."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, as Spark sorts NaN above all numbers and propagates it in sums."""
    return F.nanvl(value, F.lit(None))


def is_finite(first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Return true if no value is null, NaN or infinite.

    Uses simple comparisons to allow predicate pushdown.
    """
    value = column(first)
    finite = (value > -math.inf) & (value < math.inf)
    return finite & is_finite(*others) if others else finite


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    # Infinity times zero is NaN. Avoiding a branch lets Spark evaluate an expensive input once.
    return nan_to_null(column(value) + column(value) * 0.0)


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round a computed value so that floating-point error does not affect comparisons."""
    return F.round(value, COMPARISON_DECIMALS)


def is_at_most(value: ColumnOrName, limit: float) -> Column:
    """Test ``round_for_comparison(value) <= limit`` without the per-row cost of rounding."""
    return column(value) < limit + ROUNDING_TOLERANCE


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with zero, e.g. for counts from an outer join or an empty sum."""
    return F.coalesce(value, F.lit(0))


def hash_uniform(*keys: ColumnOrName, seed: int = DEFAULT_SEED) -> Column:
    """Hash the keys and seed to a pseudorandom number in [0, 1).

    Unlike ``rand``, the result is deterministic across repartitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)
