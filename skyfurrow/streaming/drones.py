"""Live drone tables: leaderboard, status, battery alerts, sessions and efficiency history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfurrow.functions.clock import MICROS_PER_SECOND, from_micros, to_micros
from skyfurrow.functions.telemetry import (
    CRITICAL_BATTERY,
    HIGHLY_EFFECTIVE_ZONES,
    battery_status,
    drone_efficiency,
    is_priority_work,
    is_event_type,
)
from skyfurrow.functions.values import nan_to_null, null_to_zero
from skyfurrow.operators.cleaning import filter_by_event_type, replace_nan_with_null
from skyfurrow.operators.fleet import (
    LEADERBOARD_SIZE,
    MEAN_BATTERY_COLUMN,
    leaderboard_sort_order,
)
from skyfurrow.operators.flights import get_battery_readings, get_valid_battery_reports
from skyfurrow.operators.missions import with_event_time
from skyfurrow.scaling.joins import equi_join
from skyfurrow.scaling.ordered import (
    OrderedGroups,
    max_preceding,
    sum_preceding,
    rank_top_k,
)
from skyfurrow.schema import ZONE_CLAIMED, FLIGHT_KEYS, ZONE_PROCESSED
from skyfurrow.sources.batch_tables import (
    BatchLog,
    KeyedTable,
    TieredLog,
    filter_to_batch_range,
    restrict,
)
from skyfurrow.sources.scratch import materialize
from skyfurrow.streaming.live import CurrentTable, LiveTable


class Leaderboard(LiveTable):
    """The top-k drones, ranked from running totals per drone.

    The (zone, drone) pairs already counted are also stored to keep distinct counts exact.
    """

    _PAIR = ("zone_id", "drone_id")
    _SUMS = {
        "processed_zones": "bigint",
        "work_rows": "bigint",
        "charge": "double",
        "readings": "bigint",
        "unique_zones_handled": "bigint",
    }
    _BOARD = (
        "rank int, drone_id bigint, drone_efficiency string, processed_zones bigint, "
        f"{MEAN_BATTERY_COLUMN} double, unique_zones_handled bigint"
    )

    def __init__(
        self, spark: SparkSession, folder: str, k: int = LEADERBOARD_SIZE
    ) -> None:
        super().__init__(folder)
        totals_schema = ", ".join(
            ["drone_id bigint", *map(" ".join, self._SUMS.items())]
        )
        self._k = k
        self._handled = TieredLog(
            spark,
            f"{folder}/handled",
            "zone_id bigint, drone_id bigint",
            sorted_by="zone_id",
        )
        self._totals = KeyedTable(
            spark, f"{folder}/totals", totals_schema, ["drone_id"]
        )
        self._boards = BatchLog(spark, f"{folder}/board", self._BOARD)

    def read(self) -> DataFrame:
        return self._boards.latest()

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        is_work = is_priority_work()
        new_pairs = (
            batch.filter(is_work & F.isnotnull("zone_id"))
            .select(*self._PAIR)
            .distinct()
        )
        if not self._handled.is_empty(before=batch_id):
            existing_pairs = restrict(self._handled.read(batch_id), new_pairs)
            new_pairs = equi_join(new_pairs, existing_pairs, self._PAIR, "left_anti")
        self._handled.write(batch_id, new_pairs)

        battery = F.when(is_work, nan_to_null("battery"))
        increments = filter_by_event_type(batch, ZONE_CLAIMED, ZONE_PROCESSED).select(
            "drone_id",
            is_event_type(ZONE_PROCESSED).cast("int").alias("processed_zones"),
            is_work.cast("int").alias("work_rows"),
            battery.alias("charge"),
            battery.isNotNull().cast("int").alias("readings"),
        )
        new_zones = self._handled.written_by(batch_id).withColumn(
            "unique_zones_handled", F.lit(1)
        )
        self._totals.merge(
            batch_id,
            increments.unionByName(new_zones, allowMissingColumns=True),
            *(null_to_zero(F.sum(name)).alias(name) for name in self._SUMS),
        )

        candidates = self._totals.read(batch_id + 1).filter(F.col("work_rows") > 0)
        summary = candidates.withColumns(
            {
                "drone_efficiency": drone_efficiency("processed_zones"),
                MEAN_BATTERY_COLUMN: F.try_divide("charge", "readings"),
            }
        )
        self._boards.write(
            batch_id, rank_top_k(summary, leaderboard_sort_order(), self._k)
        )
        self._boards.release_old()


class DroneStatus(LiveTable):
    """Each drone's latest event by event time, regardless of arrival order."""

    _REPORT = ("event_time", "event_type", "x", "y", "battery")
    _TIE_BREAKERS = ("battery", "event_type", "x", "y")
    _SCHEMA = (
        "drone_id bigint, event_time timestamp_ntz, event_type string, x double, y double, "
        "battery double, battery_status string"
    )

    def __init__(
        self, spark: SparkSession, folder: str, missions: CurrentTable
    ) -> None:
        super().__init__(folder)
        self._missions = missions
        self._status = KeyedTable(spark, f"{folder}/status", self._SCHEMA, ["drone_id"])

    def read(self) -> DataFrame:
        return self._status.read()

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        events = replace_nan_with_null(batch.filter(F.isnotnull("drone_id"))).select(
            *FLIGHT_KEYS, "timestamp", "received_at", *self._TIE_BREAKERS
        )
        missions = filter_to_batch_range(self._missions(), batch, "mission_id")
        timestamped_events = with_event_time(events, missions).filter(
            F.isnotnull("event_time")
        )

        nulls_last = [
            key for name in self._TIE_BREAKERS for key in (F.isnull(name), F.col(name))
        ]
        latest = F.min(F.struct(-to_micros("event_time"), *nulls_last, "event_time"))
        self._status.merge(
            batch_id,
            timestamped_events,
            *(latest[name].alias(name) for name in self._REPORT),
            battery_status(latest["battery"]).alias("battery_status"),
        )


class BatteryAlerts(LiveTable):
    """Alerts for readings where a flight's battery drops below the critical threshold.

    A late reading can create, correct or retract an alert, so alerts are recomputed from the
    stored readings of each flight in the batch, and only the changes are written.
    """

    _READING = "mission_id bigint, drone_id bigint, timestamp double, battery double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        critical_threshold: float = CRITICAL_BATTERY,
    ) -> None:
        super().__init__(folder)
        keys = [*FLIGHT_KEYS, "timestamp"]
        self._critical = critical_threshold
        self._readings = KeyedTable(spark, f"{folder}/readings", self._READING, keys)
        self._alerts = KeyedTable(
            spark, f"{folder}/alerts", f"{self._READING}, previous_battery double", keys
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        self._readings.merge(
            batch_id,
            get_valid_battery_reports(batch),
            F.min("battery").alias("battery"),
        )
        new_readings = self._readings.written_by(batch_id)
        flight_keys = new_readings.select(*FLIGHT_KEYS)
        history = self._readings.read(batch_id, among=flight_keys).unionByName(
            new_readings
        )

        previous_battery = F.col("previous.battery")
        becomes_critical = (F.col("battery") < self._critical) & (
            previous_battery.isNull() | (previous_battery >= self._critical)
        )
        alerts = get_battery_readings(history).rows.filter(becomes_critical)
        self._alerts.replace(
            batch_id,
            old=self._alerts.read(batch_id, among=flight_keys),
            new=alerts.select(
                *new_readings.columns, previous_battery.alias("previous_battery")
            ),
        )


class DroneSessions(LiveTable):
    """Activity sessions per drone, split by inactivity gaps longer than ``gap_seconds``."""

    # Store times as microseconds: Spark's data skipping works on numbers but not on timestamp_ntz.
    _SCHEMA = "drone_id bigint, first_at bigint, last_at bigint, events bigint, processed bigint"

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = 300
    ) -> None:
        super().__init__(folder)
        self._gap = gap_seconds * MICROS_PER_SECOND
        self._sessions = KeyedTable(
            spark, f"{folder}/sessions", self._SCHEMA, ["last_at", "drone_id"]
        )

    def read(self) -> DataFrame:
        return self._sessions.read().select(
            "drone_id",
            from_micros(F.col("first_at")).alias("session_start"),
            from_micros(F.col("last_at")).alias("session_end"),
            "events",
            "processed",
        )

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        events = batch.filter(F.isnotnull("drone_id")).withColumn(
            "at", to_micros("received_at")
        )
        # Rows in the same gap-sized time bucket always share a session, so pre-aggregation reduces
        # even a hot key (the scout drone) to one row per bucket before sorting.
        buckets = events.groupBy(
            "drone_id", F.floor(F.col("at") / self._gap).alias("period")
        )
        intervals = materialize(
            buckets.agg(
                F.min("at").alias("first_at"),
                F.max("at").alias("last_at"),
                F.count("*").alias("events"),
                F.count_if(is_event_type(ZONE_PROCESSED)).alias("processed"),
            ).drop("period")
        )
        (cutoff,) = intervals.agg(F.min("first_at") - self._gap).first()
        # The table is keyed by session end time, so this filter is pushed down to the scan.
        existing = self._sessions.read(batch_id).filter(
            F.col("last_at") >= F.lit(cutoff)
        )
        self._sessions.replace(
            batch_id, existing, self._united(existing.unionByName(intervals))
        )

    def _united(self, intervals: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("events", "processed")]
        ordered = OrderedGroups.merging(
            intervals, ["drone_id"], ["first_at", "last_at"], *sums
        )
        is_start = F.when(
            F.col("first_at") - F.col("heard_until") <= self._gap, 0
        ).otherwise(1)
        numbered = ordered.scan(heard_until=max_preceding("last_at")).scan(
            begun=sum_preceding(is_start)
        )
        sessions = numbered.rows.groupBy(
            "drone_id", (F.col("begun") + is_start).alias("number")
        )
        bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
        return sessions.agg(*bounds, *sums).drop("number")


class EfficiencyHistory(LiveTable):
    """SCD Type 2 history of each drone's efficiency class, regardless of arrival order.

    Late data can only move a promotion earlier. The only state needed is therefore each drone's
    first day and the few days on which it processed zones until it reached the top class.
    """

    _DAY = "drone_id bigint, day date, gain bigint, total bigint"
    _PERIOD = (
        "drone_id bigint, drone_efficiency string, valid_from date, valid_to date, "
        "processed_zones bigint"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self._days = KeyedTable(spark, f"{folder}/days", self._DAY, ["drone_id", "day"])
        self._periods = KeyedTable(
            spark, f"{folder}/history", self._PERIOD, ["drone_id", "drone_efficiency"]
        )

    def read(self) -> DataFrame:
        return self._periods.read()

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        events = batch.filter(F.isnotnull("drone_id")).withColumn(
            "day", F.to_date("received_at")
        )
        processed_count = F.count_if(is_event_type(ZONE_PROCESSED)).alias("gain")
        batch_counts = materialize(
            events.groupBy("drone_id", "day").agg(processed_count)
        )
        drone_ids = batch_counts.select("drone_id")
        existing_counts = self._days.read(batch_id, among=drone_ids)
        daily_counts = batch_counts.union(existing_counts.drop("total")).groupBy(
            "drone_id", "day"
        )

        # Window partitions stay small: at most one row per day here, and three in the next window.
        day_window = Window.partitionBy("drone_id").orderBy("day")
        daily_counts = daily_counts.agg(F.sum("gain").alias("gain")).withColumns(
            {
                "total": F.sum("gain").over(day_window),
                "day_no": F.row_number().over(day_window),
            }
        )
        can_promote = (F.col("gain") > 0) & (
            F.col("total") - F.col("gain") < HIGHLY_EFFECTIVE_ZONES
        )
        relevant_days = daily_counts.filter((F.col("day_no") == 1) | can_promote).drop(
            "day_no"
        )
        self._days.replace(batch_id, existing_counts, relevant_days)

        classified_days = relevant_days.withColumn(
            "drone_efficiency", drone_efficiency("total")
        )
        periods = classified_days.groupBy("drone_id", "drone_efficiency").agg(
            F.min("day").alias("valid_from"), F.min("total").alias("processed_zones")
        )
        next_start = F.lead("valid_from").over(
            Window.partitionBy("drone_id").orderBy("valid_from")
        )
        self._periods.replace(
            batch_id,
            old=self._periods.read(batch_id, among=drone_ids),
            new=periods.withColumn("valid_to", next_start),
        )
