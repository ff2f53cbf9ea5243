"""Streaming activity metrics per field, aggregated in tumbling event-time windows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfurrow.functions.clock import LATE_THRESHOLD_SECONDS, period_start
from skyfurrow.functions.telemetry import is_event_type
from skyfurrow.functions.values import nan_to_null, null_to_zero
from skyfurrow.operators.missions import with_event_time
from skyfurrow.schema import ZONE_PROCESSED, to_ddl
from skyfurrow.sources.batch_tables import KeyedTable, filter_to_batch_range
from skyfurrow.streaming.live import CurrentTable, LiveTable

logger = logging.getLogger(__name__)


class FieldActivity(LiveTable):
    """Event counts and mean battery per field and window. Late events update their own window."""

    _KEYS = {"period_start": "timestamp_ntz", "field_id": "bigint"}
    _SUMS = {
        "events": "bigint",
        "processed": "bigint",
        "late_events": "bigint",
        "charge": "double",
        "readings": "bigint",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        missions: CurrentTable,
        period_seconds: int = 600,
    ) -> None:
        super().__init__(folder)
        self._missions = missions
        self._period_seconds = period_seconds
        self._periods = KeyedTable(
            spark,
            f"{folder}/periods",
            to_ddl(self._KEYS | self._SUMS),
            list(self._KEYS),
        )

    def read(self) -> DataFrame:
        periods = self._periods.read().filter(F.isnotnull("period_start"))
        avg_battery = F.try_divide("charge", "readings")
        return periods.withColumn("avg_battery", avg_battery).drop("charge", "readings")

    def untimed_events(self) -> int:
        """Count the events seen so far with no event time. They are stored under a null period."""
        null_periods = self._periods.read().filter(F.isnull("period_start"))
        return null_periods.agg(null_to_zero(F.sum("events"))).first()[0]

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        events = batch.select(
            "mission_id", "timestamp", "received_at", "event_type", "battery"
        )
        missions = filter_to_batch_range(self._missions(), batch, "mission_id")
        battery = nan_to_null("battery")
        increments = with_event_time(events, missions, "field_id").select(
            period_start("event_time", self._period_seconds).alias("period_start"),
            "field_id",
            F.lit(1).alias("events"),
            is_event_type(ZONE_PROCESSED).cast("int").alias("processed"),
            (F.col("delay_sec") > LATE_THRESHOLD_SECONDS)
            .cast("int")
            .alias("late_events"),
            battery.alias("charge"),
            battery.isNotNull().cast("int").alias("readings"),
        )
        sums = [null_to_zero(F.sum(name)).alias(name) for name in self._SUMS]
        self._periods.merge(batch_id, increments, *sums)
        logger.info("Events without an event time so far: %d", self.untimed_events())
