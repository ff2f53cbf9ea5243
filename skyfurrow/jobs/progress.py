"""Progress logging for jobs. All output goes to the ``skyfurrow`` loggers."""

import logging

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


def log_count(df: DataFrame, label: str) -> int:
    """Log a DataFrame's row count with a label and return the count."""
    count = df.count()
    logger.info("Rows in %s: %d", label, count)
    return count


def log_rows(title: str, df: DataFrame, limit: int = 10) -> None:
    """Log a DataFrame's column names and first ``limit`` rows."""
    lines = [df.columns, *df.take(limit)]
    logger.info(
        "%s:\n%s", title, "\n".join(" | ".join(map(str, line)) for line in lines)
    )


def format_metric(value: float | None, decimals: int) -> str:
    """Format a metric with fixed precision, or return ``N/A`` if it is None."""
    return "N/A" if value is None else f"{value:.{decimals}f}"
