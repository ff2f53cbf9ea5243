"""Landing zone for typed events parsed from uploaded logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfurrow.scaling.joins import join_lookup
from skyfurrow.sources import catalog, folders
from skyfurrow.sources.batch_tables import BatchLog, KeyedTable
from skyfurrow.sources.raw_logs import (
    LOGGED_EVENT_SCHEMA,
    VERSION_SCHEMA,
    parse_log_events,
    get_latest_versions,
)
from skyfurrow.sources.scratch import materialize, scratch_scope
from skyfurrow.sources.tables import create_empty_table

_DAY = "uploaded_on"
_LANDED_SCHEMA = f"{LOGGED_EVENT_SCHEMA}, {_DAY} date"


class LandingZone:
    """Events from the latest upload of each file name, as Parquet partitioned by upload date.

    A ledger tracks the loaded version of each file, so an incremental load parses only newer
    uploads and overwrites only the affected partitions. Those partitions are fully staged before
    the target is modified, and an interrupted publish is completed by the next load.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.events_path = f"{folder}/events"
        self._spark = spark
        self._ledger = KeyedTable(
            spark, f"{folder}/ledger", VERSION_SCHEMA, ["file_name"]
        )
        self._staged_events = BatchLog(spark, f"{folder}/staged_events", _LANDED_SCHEMA)
        self._staged_versions = BatchLog(
            spark, f"{folder}/staged_versions", VERSION_SCHEMA
        )

    def load(self, uploads: DataFrame) -> None:
        """Load new files and newer versions of loaded files, leaving all others unchanged."""
        with scratch_scope():
            if self._ledger.last_batch() is None:
                self._load_first(uploads)
                return
            for batch_id in self._staged_versions.batches():
                if not self._ledger.has(batch_id):
                    self._publish(batch_id)
            self._load_changes(uploads)

    def register(self, table: str) -> DataFrame:
        """Register the loaded events as an external table and return it as a DataFrame."""
        events = catalog.register_external(
            self._spark, table, self.events_path, _LANDED_SCHEMA, partitioned_by=_DAY
        )
        return events.drop("upload_id", _DAY)

    def _load_first(self, uploads: DataFrame) -> None:
        """Run the initial load without staging, since there is no existing data to lose."""
        versions = materialize(get_latest_versions(uploads))
        self._write_days(parse_log_events(uploads, versions), overwrite_mode="static")
        self._ledger.upsert(0, versions)

    def _load_changes(self, uploads: DataFrame) -> None:
        loaded_versions = self._ledger.read(among=uploads.select("file_name"))
        versions = materialize(get_latest_versions(uploads, loaded_versions))
        if versions.isEmpty():
            return
        existing = self._spark.read.schema(_LANDED_SCHEMA).parquet(self.events_path)
        affected = existing.filter(F.col(_DAY).isin(self._touched_days(versions)))
        unchanged = join_lookup(
            affected, versions.select("file_name"), ["file_name"], "left_anti"
        )

        # Skip orphaned event batches from loads that failed before staging their versions.
        batch_id = max([self._ledger.last_batch(), *self._staged_events.batches()]) + 1
        self._staged_events.write(
            batch_id, unchanged.unionByName(parse_log_events(uploads, versions))
        )
        self._staged_versions.write(batch_id, versions)
        self._publish(batch_id)

    def _publish(self, batch_id: int) -> None:
        events = self._staged_events.read([batch_id])
        versions = self._staged_versions.read([batch_id])
        self._write_days(events, overwrite_mode="dynamic")
        # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
        for day in self._touched_days(versions) - _collect_distinct_dates(events, _DAY):
            empty_df = create_empty_table(self._spark, LOGGED_EVENT_SCHEMA)
            empty_df.write.mode("overwrite").parquet(f"{self.events_path}/{_DAY}={day}")
        self._ledger.upsert(batch_id, versions)
        self._staged_versions.release(before=batch_id + 1)
        self._staged_events.release(before=batch_id + 1)

    def _touched_days(self, versions: DataFrame) -> set[date]:
        """Return the upload dates of the new versions and of the loaded versions they replace."""
        replaced = self._ledger.read(among=versions.select("file_name"))
        return _collect_distinct_dates(versions.unionByName(replaced), "uploaded_at")

    def _write_days(self, events: DataFrame, overwrite_mode: str) -> None:
        writer = events.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(_DAY).parquet(
            folders.prepare_output_path(self._spark, self.events_path)
        )


def _collect_distinct_dates(df: DataFrame, time_column: str) -> set[date]:
    return {day for (day,) in df.select(F.to_date(time_column)).distinct().collect()}
