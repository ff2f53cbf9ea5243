"""Tests that live tables produce correct results regardless of batching or interrupted runs."""

import logging
import os
import shutil
import time
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skyfurrow.plans import live
from skyfurrow.plans.index import get_equivalent_sql
from skyfurrow.schema import ZONE_CLAIMED, ZONE_DISCOVERED, ZONE_PROCESSED
from skyfurrow.sources.batch_tables import (
    SUPERSEDED_MARKER,
    BatchLog,
    KeyedTable,
    TieredLog,
)
from skyfurrow.sources.tables import read_events, read_table, stream_table
from skyfurrow.streaming.activity import FieldActivity
from skyfurrow.streaming.archive import UNDATED, EventArchive
from skyfurrow.streaming.drones import (
    BatteryAlerts,
    DroneSessions,
    DroneStatus,
    Leaderboard,
)
from skyfurrow.streaming.ingest import UploadTotals
from skyfurrow.streaming.zones import ZoneLifecycle
from tests import made_up_tables
from tests.support import (
    START_TIME,
    Stopped,
    time_after_start,
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    make_event,
    create_events_df,
    get_query_plan,
    stop_after_writes,
    table,
)

STREAMING_JOBS = [
    live.stream_file_ingest,
    live.stream_deduplicate_events,
    live.stream_leaderboard,
    live.stream_window_activity,
    live.stream_zone_durations,
    live.stream_stalled_claims,
    live.stream_drone_status,
    live.stream_battery_alerts,
    live.stream_drone_sessions,
    live.archive_events_by_day,
]
SCHEDULED_JOBS = [live.merge_zone_lifecycle, live.incremental_efficiency_history]


class IncrementalSource:
    """A source directory whose tables are appended to one Parquet file at a time."""

    def __init__(self, data_dir: Path) -> None:
        self.path = str(data_dir)

    def add(self, table_name: str, rows: list[dict], days_old: int = 0) -> Path:
        table_dir = Path(self.path, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(table_name, rows), table_dir / "_unfinished")
        os.utime(table_dir / "_unfinished", (time.time() - days_old * 86_400,) * 2)
        return (table_dir / "_unfinished").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )


@pytest.fixture(scope="module")
def tables():
    return made_up_tables.generate_edge_case_tables()


@pytest.fixture
def inbox(tmp_path, tables):
    source = IncrementalSource(tmp_path / "data")
    for name, rows in tables.items():
        source.add(name, [] if name in ("drone_events", "event_files") else rows)
    return source


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.mark.parametrize("query", STREAMING_JOBS + SCHEDULED_JOBS)
def test_streams_handle_out_of_order_data_and_restarts(
    spark, tables, inbox, output, query
):
    for part in range(3):
        inbox.add("drone_events", tables["drone_events"][part::3])
        inbox.add("event_files", tables["event_files"][part::3])
        if part == 1:
            with stop_after_writes(1), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                query(spark, inbox.path, output)
        else:
            query(spark, inbox.path, output)

    result = query(spark, inbox.path, output)
    expected_sql = get_equivalent_sql(query)
    if query is live.stream_deduplicate_events:
        # Deduplication keeps the first row read, which may not have the earliest received_at.
        result = result.drop("received_at")
        expected_sql = f"SELECT * EXCLUDE received_at FROM ({expected_sql})"
    assert_matches_sql(result, inbox.path, expected_sql)


@pytest.mark.parametrize("query", SCHEDULED_JOBS)
def test_scheduled_jobs_resume_and_process_only_new_data(
    spark, tables, inbox, output, query
):
    # The first batch ends partway through a day.
    cutoff = time_after_start(86_400 + 600)
    inbox.add(
        "drone_events",
        [e for e in tables["drone_events"] if e["received_at"] <= cutoff],
    )
    query(spark, inbox.path, output)
    inbox.add(
        "drone_events", [e for e in tables["drone_events"] if e["received_at"] > cutoff]
    )
    with stop_after_writes(1), pytest.raises(StreamingQueryException, match="Stopped"):
        query(spark, inbox.path, output)
    query(spark, inbox.path, output)
    assert_matches_sql(
        query(spark, inbox.path, output), inbox.path, get_equivalent_sql(query)
    )


def test_batch_replay_is_idempotent(spark, output):
    lifecycle = ZoneLifecycle(spark, output)
    batches = [
        [make_event(ZONE_PROCESSED, timestamp=9.0)],
        [make_event(ZONE_CLAIMED), make_event(ZONE_PROCESSED, timestamp=5.0)],
    ]
    for batch_id in (0, 0, 1, 0, 1):
        lifecycle.apply(create_events_df(spark, batches[batch_id]), batch_id)
    assert_rows(lifecycle.read(), [(1, "processed", None, 0.0, 5.0, 3, START_TIME)])


def test_files_with_tied_or_backdated_timestamps_are_read_exactly_once(
    spark, inbox, output
):
    first_file = inbox.add("drone_events", [make_event(ZONE_CLAIMED)])
    live.merge_zone_lifecycle(spark, inbox.path, output)
    # Deliberately corrupt the processed file so that reading it again would fail.
    first_file.write_bytes(b"no longer Parquet")
    inbox.add("drone_events", [make_event(ZONE_PROCESSED, timestamp=5.0)])
    inbox.add(
        "drone_events",
        [make_event(ZONE_DISCOVERED, received_at=time_after_start(-9))],
        days_old=30,
    )
    zones = live.merge_zone_lifecycle(spark, inbox.path, output)
    assert_rows(zones, [(1, "processed", 0.0, 0.0, 5.0, 3, START_TIME)])


def test_stream_rejects_existing_table_without_checkpoint(spark, inbox, output):
    inbox.add("drone_events", [make_event()])
    lifecycle = ZoneLifecycle(spark, output)
    lifecycle.apply(read_events(spark, inbox.path), 0)
    with pytest.raises(RuntimeError, match="no stream checkpoint"):
        lifecycle.follow(stream_table(spark, inbox.path, "drone_events"))


@pytest.mark.parametrize("kind", [DroneStatus, FieldActivity])
def test_running_stream_picks_up_new_missions(spark, inbox, output, kind):
    live_table = kind(spark, output, partial(read_table, spark, inbox.path, "missions"))
    query = live_table.follow(
        stream_table(spark, inbox.path, "drone_events"), every="1 second"
    )
    try:
        query.processAllAvailable()
        inbox.add(
            "missions", [{"mission_id": 9999, "field_id": 1, "started_at": START_TIME}]
        )
        inbox.add("drone_events", [make_event(mission_id=9999)])
        query.processAllAvailable()
        assert live_table.read().count() == 1
    finally:
        query.stop()


def test_running_stream_processes_new_files(spark, inbox, output):
    leaderboard = Leaderboard(spark, output)
    query = leaderboard.follow(
        stream_table(spark, inbox.path, "drone_events"), every="1 second"
    )
    try:
        for expected_count in (1, 2):
            inbox.add("drone_events", [make_event(ZONE_PROCESSED)])
            query.processAllAvailable()
            assert leaderboard.read().first().processed_zones == expected_count
    finally:
        query.stop()


def test_pending_claim_deadline_persists_across_runs(spark, inbox, output):
    def ingest_and_collect_alerts(*events):
        inbox.add("drone_events", list(events))
        return live.stream_stalled_claims(spark, inbox.path, output).collect()

    alert = (1, 1, START_TIME, time_after_start(60))
    assert (
        ingest_and_collect_alerts(
            make_event(ZONE_CLAIMED),
            make_event(ZONE_DISCOVERED, received_at=time_after_start(60)),
        )
        == []
    )
    assert ingest_and_collect_alerts(
        make_event(ZONE_DISCOVERED, zone_id=None, received_at=time_after_start(61))
    ) == [alert]
    assert ingest_and_collect_alerts(
        make_event(ZONE_PROCESSED, received_at=time_after_start(62))
    ) == [alert]
    assert spark.read.parquet(f"{output}/stalled_claims/alerts/changes").count() == 1


def test_late_readings_update_then_retract_alert(spark, output):
    alerts = BatteryAlerts(spark, output)
    steps = [
        ((30.0, 20.0), (30.0, 20.0, None)),
        ((10.0, 50.0), (30.0, 20.0, 50.0)),
        ((20.0, 25.0), (20.0, 25.0, 50.0)),
    ]
    for batch_id, ((timestamp, battery), expected_alert) in enumerate(steps):
        alerts.apply(
            create_events_df(spark, [make_event(timestamp=timestamp, battery=battery)]),
            batch_id,
        )
        assert_rows(alerts.read(), [(1, 1, *expected_alert)])


def test_late_event_merges_two_sessions(spark, output):
    sessions = DroneSessions(spark, output)
    sessions.apply(
        create_events_df(
            spark, [make_event(), make_event(received_at=time_after_start(600))]
        ),
        0,
    )
    assert sessions.read().count() == 2
    sessions.apply(
        create_events_df(
            spark, [make_event(ZONE_PROCESSED, received_at=time_after_start(300))]
        ),
        1,
    )
    assert_rows(sessions.read(), [(1, START_TIME, time_after_start(600), 3, 1)])


def test_empty_reupload_removes_drone_totals_and_stale_upload_is_ignored(spark, output):
    totals = UploadTotals(spark, output)
    csv_content = b"header\n1,zone_processed,7\n"
    file_metadata = {"file_name": "a", "uploaded_at": START_TIME}
    steps = [(1, csv_content, [(7, 1, 1, 1)]), (3, None, []), (2, csv_content, [])]
    for batch_id, (upload_id, content, expected) in enumerate(steps):
        upload = file_metadata | {"upload_id": upload_id, "content": content}
        totals.apply(table(spark, "event_files", [upload]), batch_id)
        assert_rows(totals.read(), expected)
        assert totals.events().count() == len(expected)


def test_events_without_event_time_are_counted(spark, output):
    missions = table(
        spark, "missions", [{"mission_id": 1, "field_id": 4, "started_at": START_TIME}]
    )
    activity = FieldActivity(spark, output, lambda: missions)
    activity.apply(
        create_events_df(
            spark, [make_event(), make_event(mission_id=2), make_event(timestamp=-1.0)]
        ),
        0,
    )
    assert activity.untimed_events() == 2
    assert_rows(activity.read(), [(START_TIME, 4, 1, 0, 0, 80.0)])


def test_keyed_table_preserves_rows_across_snapshots(spark, output):
    counters = KeyedTable(
        spark, output, "key bigint, n bigint", ["key"], snapshot_every=2
    )
    expected = {}
    for batch_id in range(7):
        deltas = [(None, 1), (batch_id % 3, 1), (9, (-1) ** batch_id)]
        deltas_df = spark.createDataFrame(deltas, "key bigint, n bigint")
        counters.merge(
            batch_id, deltas_df, F.sum("n").alias("n"), deleted=F.col("n") == 0
        )
        expected |= {key: expected.get(key, 0) + delta for key, delta in deltas}
        assert_rows(counters.read(), [item for item in expected.items() if item[1]])
    assert not Path(output, "changes", "batch=0").exists()


def test_all_but_two_snapshots_are_marked_superseded_across_runs(spark, output):
    for batch_id in range(6):
        keyed_table = KeyedTable(spark, output, "id bigint", ["id"], snapshot_every=1)
        keyed_table.upsert(
            batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1)
        )
    superseded_dirs = {
        marker.parent for marker in Path(output).rglob(SUPERSEDED_MARKER)
    }
    assert len(set(Path(output).glob("snapshots/batch=*")) - superseded_dirs) == 2
    for directory in superseded_dirs:
        shutil.rmtree(directory)
    assert_rows(keyed_table.read(), [(n,) for n in range(6)])


def test_keyed_table_read_pushes_down_key_range(spark, output, capsys):
    keyed_table = KeyedTable(spark, output, "id bigint", ["id"])
    keyed_table.upsert(0, spark.range(100))
    matched_df = keyed_table.read(among=spark.range(40, 50, 3))
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,49)" in get_query_plan(
        matched_df, capsys
    )
    assert matched_df.count() == 4


def test_uncommitted_batch_is_ignored_and_overwritten(spark, output):
    BatchLog(spark, output, "id bigint").write(0, spark.range(5))
    Path(output, "batch=0", "_SUCCESS").unlink()

    reopened_log = BatchLog(spark, output, "id bigint")
    assert reopened_log.read().count() == 0
    reopened_log.write(0, spark.range(2))
    reopened_log.release(before=1)
    assert reopened_log.read().count() == 2


def test_tiered_log_compacts_batches_across_runs(spark, output):
    for batch_id in range(14):
        log = TieredLog(spark, f"{output}/log", "id bigint", sorted_by="id", fan_in=3)
        log.write(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert_rows(log.read(), [(n,) for n in range(14)])
    assert_rows(log.read(before=13), [(n,) for n in range(13)])
    assert len({Path(file).parent for file in log.read().inputFiles()}) == 4


def test_archive_compacts_only_multi_file_days_and_recovers_from_interruption(
    spark, output, caplog
):
    caplog.set_level(logging.INFO, "skyfurrow")
    missions = [
        {"mission_id": n, "started_at": time_after_start(n * 86_400)} for n in (0, 1)
    ]
    archive = EventArchive(spark, output, lambda: table(spark, "missions", missions))
    for batch_id, mission_ids in [(0, [0, 1, 7]), (1, [0]), (1, [0])]:
        archive.apply(
            create_events_df(spark, [make_event(mission_id=n) for n in mission_ids]),
            batch_id,
        )
    (unchanged_file,) = archive.read(date(2025, 3, 10)).inputFiles()

    with stop_after_writes(1), pytest.raises(Stopped):
        archive.compact()
    assert archive.read().count() == 4
    archive.apply(create_events_df(spark, [make_event(mission_id=0)]), 2)
    archive.compact()
    counts = [day[:3] for day in archive.days()]
    assert counts == [("2025-03-09", 3, 1), ("2025-03-10", 1, 1), (UNDATED, 1, 1)]
    assert unchanged_file in archive.read().inputFiles()
    assert "2025-03-09: 3 rows in 2 files, after compaction 3 in 1" in caplog.messages
