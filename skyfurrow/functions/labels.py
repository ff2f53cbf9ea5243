"""Number formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyfurrow.functions.values import ColumnOrName, column, round_for_comparison

REPORT_DECIMAL = "decimal(5,2)"


def to_report_decimal(value: ColumnOrName) -> Column:
    """Round half up to two decimals, returning null on overflow (magnitude of 1000 or more)."""
    return column(value).try_cast(REPORT_DECIMAL)


def report_mean(value: Column) -> Column:
    """Compute the aggregate mean as a `REPORT_DECIMAL`.

    Decimal arithmetic keeps rounding deterministic: a mean of exactly 72.125 must always round to
    72.13, whereas a floating-point sum could fall on either side of the tie.
    """
    decimal_value = value.try_cast("decimal(38,18)")
    all_castable = F.count(decimal_value) == F.count(value)
    return F.when(
        all_castable,
        to_report_decimal(
            F.try_divide(F.try_sum(decimal_value), F.count(decimal_value))
        ),
    )


def percent_label(value: ColumnOrName) -> Column:
    """Format a percentage to one decimal with half-even rounding, e.g. ``72.2%``."""
    text = F.format_string("%.1f%%", F.bround(round_for_comparison(value), 1))
    return F.when(F.isnotnull(value), F.replace(text, F.lit("Infinity"), F.lit("inf")))


def count_label(value: ColumnOrName) -> Column:
    """Format a count with thousands separators, e.g. ``1,234,567``."""
    return F.format_number(value, 0)


def mean_label(value: ColumnOrName, decimals: int = 1) -> Column:
    """Format a positive mean with fixed precision, or return ``N/A`` for any other value."""
    mean = column(value).cast("double")
    text = F.format_string(f"%.{decimals}f", F.bround(mean, decimals))
    return F.when((mean > 0) & ~F.isnan(mean), text).otherwise("N/A")
