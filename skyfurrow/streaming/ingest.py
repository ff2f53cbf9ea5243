"""Streaming ingestion of telemetry: log uploads and events that may contain duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfurrow.functions.telemetry import is_event_type
from skyfurrow.operators.cleaning import replace_nan_with_null
from skyfurrow.scaling.joins import equi_join
from skyfurrow.schema import EVENT_COLUMNS, ZONE_PROCESSED, TABLE_SCHEMAS
from skyfurrow.sources.batch_tables import KeyedTable, TieredLog, restrict
from skyfurrow.sources.raw_logs import (
    LOGGED_EVENT_SCHEMA,
    VERSION_SCHEMA,
    parse_log_events,
    get_latest_versions,
)
from skyfurrow.streaming.live import LiveTable


class UploadTotals(LiveTable):
    """Totals per drone over the latest upload of each log file, regardless of arrival order.

    A newer upload replaces its file's stored events, whose counts are subtracted from the totals.
    """

    _COUNTS = ("events", "processed_zones", "files")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        totals_schema = ", ".join(
            f"{name} bigint" for name in ("drone_id", *self._COUNTS)
        )
        self._versions = KeyedTable(
            spark, f"{folder}/versions", VERSION_SCHEMA, ["file_name"]
        )
        self._totals = KeyedTable(
            spark, f"{folder}/totals", totals_schema, ["drone_id"]
        )
        self._events = KeyedTable(
            spark, f"{folder}/events", LOGGED_EVENT_SCHEMA, ["upload_id", "line_no"]
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    def events(self) -> DataFrame:
        """Return the stored events that the totals are computed from."""
        return self._events.read()

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        old_versions = self._versions.read(batch_id, among=batch.select("file_name"))
        self._versions.upsert(batch_id, get_latest_versions(batch, old_versions))
        new_versions = self._versions.written_by(batch_id)
        replaced_ids = old_versions.join(new_versions, "file_name", "left_semi").select(
            "upload_id"
        )

        old_events = self._events.read(batch_id, among=replaced_ids)
        # Lines from different uploads never share a key, so old and new rows need no comparison.
        changes = parse_log_events(batch, new_versions).unionByName(
            old_events.withColumn("withdrawn", F.lit(True)), allowMissingColumns=True
        )
        self._events.upsert(batch_id, changes, deleted=F.isnotnull("withdrawn"))
        new_events = self._events.written_by(batch_id)
        self._totals.merge(
            batch_id,
            self._contributions(new_events, 1).unionByName(
                self._contributions(old_events, -1)
            ),
            *(F.sum(name).alias(name) for name in self._COUNTS),
            deleted=F.col("events") == 0,
        )

    @staticmethod
    def _contributions(events: DataFrame, sign: int) -> DataFrame:
        return events.groupBy("drone_id", "file_name").agg(
            (F.count("*") * sign).alias("events"),
            (F.count_if(is_event_type(ZONE_PROCESSED)) * sign).alias("processed_zones"),
            F.lit(sign).alias("files"),
        )


class DeduplicatedEvents(LiveTable):
    """Events deduplicated across all batches, no matter how late a duplicate arrives."""

    _IDENTITY = (*EVENT_COLUMNS, "mission_id")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        schema = TABLE_SCHEMAS["drone_events"]
        self._events = TieredLog(
            spark, f"{folder}/events", schema, sorted_by="mission_id"
        )

    def read(self) -> DataFrame:
        return self._events.read()

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        # Grouping also normalizes -0.0 to 0.0 and combines duplicates before the shuffle.
        grouped = replace_nan_with_null(batch).groupBy(*self._IDENTITY)
        unseen = grouped.agg(F.min("received_at").alias("received_at"))
        if not self._events.is_empty(before=batch_id):
            stored = restrict(
                self._events.read(batch_id), batch.select("mission_id", "zone_id")
            )
            unseen = equi_join(
                unseen, stored.select(*self._IDENTITY), self._IDENTITY, "left_anti"
            )
        self._events.write(batch_id, unseen)
