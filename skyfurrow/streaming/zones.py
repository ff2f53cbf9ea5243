"""Live zone tables: lifecycle status, processing durations and stalled claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfurrow.functions.clock import (
    MICROS_PER_SECOND,
    add_seconds,
    from_micros,
    to_micros,
)
from skyfurrow.functions.telemetry import has_zone, is_event_type
from skyfurrow.functions.values import nan_to_null
from skyfurrow.operators.cleaning import drop_incomplete, filter_by_event_type
from skyfurrow.operators.zones import with_duration
from skyfurrow.scaling.joins import match_many
from skyfurrow.schema import ZONE_CLAIMED, ZONE_DISCOVERED, ZONE_PROCESSED
from skyfurrow.sources.batch_tables import BatchLog, KeyedTable, TieredLog
from skyfurrow.streaming.live import LiveTable


class ZoneLifecycle(LiveTable):
    """Each zone's most advanced lifecycle stage and the time it first reached each stage."""

    _STAGES = {
        "discovered": ZONE_DISCOVERED,
        "claimed": ZONE_CLAIMED,
        "processed": ZONE_PROCESSED,
    }
    _SCHEMA = (
        "zone_id bigint, status string, discovered_at double, claimed_at double, "
        "processed_at double, events bigint, last_received_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self._table = KeyedTable(spark, f"{folder}/zones", self._SCHEMA, ["zone_id"])

    def read(self) -> DataFrame:
        return self._table.read()

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        stages = self._STAGES.items()
        timestamp = nan_to_null("timestamp")
        status = F.coalesce(
            *(F.when(is_event_type(event_type), stage) for stage, event_type in stages),
            F.lit("unknown"),
        )
        zone_events = batch.filter(has_zone()).select(
            "zone_id",
            status.alias("status"),
            *(
                F.when(is_event_type(event_type), timestamp).alias(f"{stage}_at")
                for stage, event_type in stages
            ),
            F.lit(1).alias("events"),
            F.col("received_at").alias("last_received_at"),
        )
        stage_order = F.lit(["unknown", *self._STAGES])
        max_stage_index = F.max(F.array_position(stage_order, F.col("status"))).cast(
            "int"
        )
        self._table.merge(
            batch_id,
            zone_events,
            F.element_at(stage_order, max_stage_index).alias("status"),
            *(F.min(f"{stage}_at").alias(f"{stage}_at") for stage in self._STAGES),
            F.sum("events").alias("events"),
            F.max("last_received_at").alias("last_received_at"),
        )


class ZoneDurations(LiveTable):
    """Claim-to-completion durations, each appended once both of its events have arrived.

    Events match if they were received within ``within_seconds`` of each other, so a batch reads
    only the stored events in its arrival time range, extended by that tolerance on both sides.
    """

    # Store times as microseconds: Spark's data skipping works on numbers but not on timestamp_ntz.
    _MARK = "zone_id bigint, event_type string, timestamp double, drone_id bigint, arrival bigint"
    _PAIR = (
        "zone_id bigint, claimed_at double, drone_id bigint, processed_at double, "
        "processing_duration_sec double, known_at timestamp_ntz"
    )

    def __init__(
        self, spark: SparkSession, folder: str, within_seconds: int = 3600
    ) -> None:
        super().__init__(folder)
        self._within = within_seconds * MICROS_PER_SECOND
        self._marks = TieredLog(
            spark, f"{folder}/marks", self._MARK, sorted_by="arrival"
        )
        self._pairs = TieredLog(
            spark, f"{folder}/pairs", self._PAIR, sorted_by="zone_id"
        )

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        zone_events = filter_by_event_type(
            drop_incomplete(batch), ZONE_CLAIMED, ZONE_PROCESSED
        )
        self._marks.write(
            batch_id, zone_events.withColumn("arrival", to_micros("received_at"))
        )
        new = self._marks.written_by(batch_id)
        pairs = self._paired(new, new)
        if not (self._marks.is_empty(before=batch_id) or new.isEmpty()):
            earliest, latest = new.agg(F.min("arrival"), F.max("arrival")).first()
            in_range = F.col("arrival").between(
                earliest - self._within, latest + self._within
            )
            existing = self._marks.read(batch_id).filter(in_range)
            pairs = pairs.union(self._paired(new, existing)).union(
                self._paired(existing, new)
            )
        self._pairs.write(batch_id, pairs)

    def _paired(
        self, claim_source: DataFrame, completion_source: DataFrame
    ) -> DataFrame:
        claims = filter_by_event_type(claim_source, ZONE_CLAIMED).selectExpr(
            "zone_id", "timestamp AS claimed_at", "drone_id", "arrival"
        )
        completions = filter_by_event_type(
            completion_source, ZONE_PROCESSED
        ).selectExpr("zone_id", "timestamp AS processed_at", "arrival AS other_arrival")
        # Add an arrival time bucket to the join key to limit fan-out when a zone recurs for weeks.
        arrival = F.col("arrival")
        other_arrival = F.col("other_arrival")
        bucket_size = 8 * self._within
        buckets = F.sequence(
            *(
                F.floor((other_arrival + sign * self._within) / bucket_size)
                for sign in (-1, 1)
            )
        )
        candidates = match_many(
            claims.withColumn("stretch", F.floor(arrival / bucket_size)),
            completions.withColumn("stretch", F.explode(buckets)),
            ["zone_id", "stretch"],
        )
        pairs = with_duration(candidates).filter(
            F.abs(arrival - other_arrival) <= self._within
        )
        return pairs.withColumn(
            "known_at", from_micros(F.greatest(arrival, other_arrival))
        )


class StalledClaims(LiveTable):
    """Alerts for zones not reported processed within ``timeout_seconds`` of their first claim.

    A state table holds each zone's first claim and completion. The current time is the latest
    arrival time seen, and a claim stays in a pending table until that time passes its deadline.
    If files are read out of order, alerts invalidated by late data are corrected or retracted.
    """

    _ZONE = "zone_id bigint, drone_id bigint, claimed_at timestamp_ntz, done_at timestamp_ntz"
    _ALERT = "zone_id bigint, drone_id bigint, claim_received_at timestamp_ntz, deadline timestamp_ntz"

    def __init__(
        self, spark: SparkSession, folder: str, timeout_seconds: int = 60
    ) -> None:
        super().__init__(folder)
        self._patience = timeout_seconds
        self._zones = KeyedTable(spark, f"{folder}/zones", self._ZONE, ["zone_id"])
        self._clock = BatchLog(spark, f"{folder}/clock", "now timestamp_ntz")
        self._pending = BatchLog(spark, f"{folder}/pending", self._ALERT)
        self._alerts = KeyedTable(spark, f"{folder}/alerts", self._ALERT, ["zone_id"])

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        arrival_times = self._clock.latest(before=batch_id).union(
            batch.select("received_at")
        )
        self._clock.write(batch_id, arrival_times.agg(F.max("now").alias("now")))
        (now,) = self._clock.read([batch_id]).select(to_micros("now")).first()

        zone_events = (
            filter_by_event_type(batch, ZONE_CLAIMED, ZONE_PROCESSED)
            .filter(has_zone())
            .select(
                "zone_id",
                "drone_id",
                F.when(is_event_type(ZONE_CLAIMED), F.col("received_at")).alias(
                    "claimed_at"
                ),
                F.when(is_event_type(ZONE_PROCESSED), F.col("received_at")).alias(
                    "done_at"
                ),
            )
        )
        is_claimed = F.isnotnull("claimed_at")
        claim = F.min(
            F.when(is_claimed, F.struct("claimed_at", F.isnull("drone_id"), "drone_id"))
        )
        min_times = (F.min(name).alias(name) for name in ("claimed_at", "done_at"))
        self._zones.merge(
            batch_id, zone_events, claim["drone_id"].alias("drone_id"), *min_times
        )

        changed = self._zones.written_by(batch_id)
        deadline = add_seconds("claimed_at", self._patience)
        is_candidate = is_claimed & (
            F.isnull("done_at") | (F.col("done_at") > deadline)
        )
        unchanged = self._pending.latest(before=batch_id).join(
            changed, "zone_id", "left_anti"
        )
        alert_candidates = unchanged.union(
            changed.filter(is_candidate).select(
                "zone_id", "drone_id", "claimed_at", deadline
            )
        )
        is_overdue = F.col("deadline") < from_micros(now)
        self._pending.write(batch_id, alert_candidates.filter(~is_overdue))
        self._alerts.replace(
            batch_id,
            old=self._alerts.read(batch_id, among=changed.select("zone_id")),
            new=alert_candidates.filter(is_overdue),
        )
        self._pending.release_old()
        self._clock.release_old()
