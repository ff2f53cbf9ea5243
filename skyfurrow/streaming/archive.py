"""Archive of all events, partitioned by event date."""

import logging
import math
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from skyfurrow.operators.cleaning import replace_nan_with_null
from skyfurrow.operators.missions import with_event_time
from skyfurrow.schema import TABLE_SCHEMAS
from skyfurrow.sources.batch_tables import BatchLog, Partition, filter_to_batch_range
from skyfurrow.sources.tables import create_empty_table
from skyfurrow.streaming.live import CurrentTable, LiveTable

logger = logging.getLogger(__name__)

UNDATED = "undated"

_SCHEMA = f"event_date date, {TABLE_SCHEMAS['drone_events']}"


class EventArchive(LiveTable):
    """Events partitioned by ``event_date`` regardless of arrival time. Null dates go to `UNDATED`.

    Each load writes one partition per day in its batch. Compaction rewrites selected partitions
    under the latest load's batch ID and, once committed, supersedes their data up to that ID.
    Files are never modified in place, so a failure at any point cannot lose or duplicate rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, missions: CurrentTable
    ) -> None:
        super().__init__(folder)
        self._spark = spark
        self._missions = missions
        self._loads = BatchLog(
            spark, f"{folder}/loads", f"{_SCHEMA}, day string", "day"
        )
        self._compactions = BatchLog(
            spark, f"{folder}/compacted", f"{_SCHEMA}, day string", "day"
        )

    def read(self, day: date | str = "*") -> DataFrame:
        """Read all events, or a single day's events without scanning other partitions."""
        return self._scan(self._current(str(day)))

    def days(self) -> list[Row]:
        """Return the ``rows``, ``files`` and ``bytes`` totals for each ``day``."""
        if not (partitions := self._current()):
            return []
        by_file = self._scan(partitions).groupBy(
            _day_partition_column(), "_metadata.file_path", "_metadata.file_size"
        )
        totals = F.sum("count"), F.count("*"), F.sum("file_size")
        daily_stats = by_file.count().groupBy("day").agg(*totals)
        return sorted(daily_stats.toDF("day", "rows", "files", "bytes").collect())

    def compact(self, target_file_bytes: int = 32 << 20) -> None:
        """Compact only the days with at least twice the files needed at the target file size."""
        before = after = self.days()
        fragmented_days = {
            d.day
            for d in before
            if d.files >= 2 * math.ceil(d.bytes / target_file_bytes)
        }
        if fragmented_days and not self._compactions.has(
            last_batch_id := self._loads.batches()[-1]
        ):
            partitions = [p for p in self._current() if p.value in fragmented_days]
            self._compactions.write(
                last_batch_id, _rebalance_by_day(self._scan(partitions))
            )
            for batch_id, day, _ in partitions:
                self._loads.release_partition(batch_id, day)
                if batch_id < last_batch_id:
                    self._compactions.release_partition(batch_id, day)
            after = self.days()
        for old, new in zip(before, after):
            counts = old.rows, old.files, new.rows, new.files
            logger.info(
                "%s: %d rows in %d files, after compaction %d in %d", old.day, *counts
            )

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        missions = filter_to_batch_range(self._missions(), batch, "mission_id")
        events = with_event_time(replace_nan_with_null(batch), missions)
        with_date = events.withColumn("event_date", F.to_date("event_time"))
        self._loads.write(batch_id, _rebalance_by_day(with_date))

    def _current(self, day: str = "*") -> list[Partition]:
        """Return each day's latest compacted partition, if any, and the partitions loaded since."""
        latest = {p.value: p for p in sorted(self._compactions.partitions(day))}
        loads = self._loads.partitions(day)
        uncompacted = [
            p
            for p in loads
            if p.value not in latest or p.batch_id > latest[p.value].batch_id
        ]
        return [*latest.values(), *uncompacted]

    def _scan(self, partitions: list[Partition]) -> DataFrame:
        if not partitions:
            return create_empty_table(self._spark, _SCHEMA)
        return self._spark.read.schema(_SCHEMA).parquet(*(p.folder for p in partitions))


def _day_partition_column() -> Column:
    return F.coalesce(F.col("event_date").cast("string"), F.lit(UNDATED)).alias("day")


def _rebalance_by_day(events: DataFrame) -> DataFrame:
    """Repartition by day, letting Spark split skewed partitions across several tasks."""
    return events.select("*", _day_partition_column()).hint("rebalance", "day")
