"""Approximate queries that use fixed-size sketches at the cost of a small, bounded error."""

from pyspark.sql import DataFrame, SparkSession

from skyfurrow.jobs import batch
from skyfurrow.operators import sketches
from skyfurrow.sources.tables import read_events, read_tables
from skyfurrow.sources.workspace import Workspace


def approx_distinct_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active drones and zones per day, per week and overall."""
    return batch.summarize_days(
        read_events(spark, data_dir), Workspace.at(spark, output_dir)
    )


def approx_battery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate battery quantiles per field and event type."""
    return sketches.estimate_battery_quantiles(
        *read_tables(spark, data_dir, "drone_events", "missions")
    )


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency of telemetry delivery per day."""
    return sketches.estimate_delivery_delay(
        *read_tables(spark, data_dir, "drone_events", "missions")
    )


def approx_busiest_drones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drones that send at least 0.5% of events, counting only frequent-item candidates."""
    return sketches.find_busiest_drones(read_events(spark, data_dir))


APPROX_BUSIEST_DRONES_SQL = """
SELECT drone_id, count(*) AS estimated_events, sum(count(*)) OVER ()::BIGINT AS total_events
FROM drone_events WHERE drone_id IS NOT NULL GROUP BY drone_id
QUALIFY estimated_events * 200 >= total_events
"""
