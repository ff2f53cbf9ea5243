"""Multi-step operators scan large tables a bounded number of times and handle edge-case rows."""

import logging
import math
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfurrow.jobs import batch
from skyfurrow.operators import proximity, recurrence, repair
from skyfurrow.scaling.joins import match_many
from skyfurrow.schema import ZONE_CLAIMED, ZONE_DISCOVERED, ZONE_PROCESSED
from skyfurrow.settings import HOT_GROUP_ROWS_KEY
from skyfurrow.sources.scratch import materialize
from tests.support import (
    START_TIME,
    time_after_start,
    assert_rows,
    make_event,
    create_events_df,
    session_settings,
    table,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def track_reads(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented DataFrame and a function reporting how many times it was scanned."""
    row_count = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row():
        rows_read.add(1)
        return True

    return df.filter(count_row.asNondeterministic()()), lambda: rows_read.value / max(
        row_count, 1
    )


def find_recurrences(spark, events: list[dict]) -> DataFrame:
    mission_fields = [(1, 1), (2, 1), (2, 1), (3, None)]
    missions = [
        {"mission_id": m, "field_id": field_id, "started_at": START_TIME}
        for m, field_id in mission_fields
    ]
    result = recurrence.treatment_recurrence(
        create_events_df(spark, events), table(spark, "missions", missions)
    )
    return result.select("zone_id", "recurred_at", "next_zone_id")


def make_discovery_event(
    zone_id: int | None, timestamp: float | None, **overrides
) -> dict:
    return make_event(
        ZONE_DISCOVERED,
        zone_id=zone_id,
        timestamp=timestamp,
        **{"mission_id": 2} | overrides,
    )


def test_recurrence_scans_each_intermediate_table_at_most_four_times(
    spark, monkeypatch
):
    scan_counters = []

    def materialize_with_tracking(df):
        tracked_df, get_scan_count = track_reads(materialize(df))
        scan_counters.append(get_scan_count)
        return tracked_df

    monkeypatch.setattr(recurrence, "materialize", materialize_with_tracking)
    assert_rows(
        find_recurrences(
            spark, [make_event(ZONE_PROCESSED), make_discovery_event(2, 5.0)]
        ),
        [(1, time_after_start(5), 2)],
    )
    assert max(get_scan_count() for get_scan_count in scan_counters) <= 4


def test_recurrence_prunes_join_inputs(spark, monkeypatch):
    join_input_sizes = []

    def match_many_spy(left, right, keys, **options):
        join_input_sizes.append(
            (left.count(), right.select("next.zone_id").distinct().count())
        )
        return match_many(left, right, keys, **options)

    monkeypatch.setattr(recurrence, "match_many", match_many_spy)
    events = [
        make_event(ZONE_PROCESSED, timestamp=10.0),
        make_discovery_event(2, 5.0),
        make_discovery_event(3, 20.0, x=100.0),
    ]
    events += [make_discovery_event(100 + n, 20.0 + n, x=794.0) for n in range(63)] + [
        make_discovery_event(4, 99.0)
    ]
    assert_rows(find_recurrences(spark, events), [(1, time_after_start(99), 4)])
    assert join_input_sizes == [(2, 64), (1, 1)]


@pytest.mark.parametrize("treatments, tiled", [(20, False), (250, True)])
def test_recurrence_splits_join_when_many_treatments_share_a_page(
    spark, monkeypatch, treatments, tiled
):
    split_flags = []

    def match_many_spy(left, right, keys, split=True):
        split_flags.append(split)
        return match_many(left, right, keys, split)

    monkeypatch.setattr(recurrence, "match_many", match_many_spy)
    events = [make_event(ZONE_PROCESSED, zone_id=n) for n in range(treatments)] + [
        make_discovery_event(7, 5.0)
    ]
    with session_settings(spark, {HOT_GROUP_ROWS_KEY: "5000"}):
        assert_rows(
            find_recurrences(spark, events),
            [(n, time_after_start(5), 7) for n in range(treatments)],
        )
    assert split_flags == [tiled]


def test_recurrence_handles_null_keys_and_duplicates(spark, at_any_scale):
    events = [
        make_event(ZONE_PROCESSED, timestamp=10.0),
        make_event(ZONE_PROCESSED, zone_id=2, timestamp=30.0),
    ]
    events += [
        make_event(ZONE_PROCESSED, zone_id=None),
        make_event(ZONE_PROCESSED, zone_id=3, mission_id=None),
    ]
    events += [
        make_discovery_event(None, 11.0),
        make_discovery_event(4, None),
        make_discovery_event(5, 12.0, x=math.nan),
    ]
    events += [
        make_discovery_event(6, 13.0, mission_id=3),
        make_discovery_event(7, 10.0),
        make_discovery_event(8, 30.0),
    ]
    assert_rows(
        find_recurrences(spark, events * 2),
        [(1, time_after_start(30), 8), (2, None, None)],
    )
    assert_rows(find_recurrences(spark, []), [])


def test_repair_scans_events_at_most_six_times(spark):
    events = [make_event(), make_event(x=None, battery=None, mode=None)]
    events_df, get_scan_count = track_reads(create_events_df(spark, events))
    with session_settings(spark, NO_BROADCAST_CONF):
        assert [
            row.complete for row in repair.impute_missing_values(events_df).collect()
        ] == [True, True]
    assert get_scan_count() <= 6


def test_repair_interpolates_consecutive_missing_battery_levels(spark, at_any_scale):
    battery_by_time = {0: 100.0, 1: 95.0, 81: 55.0, 121: 50.0}
    events = [
        make_event(timestamp=float(t), battery=battery_by_time.get(t))
        for t in range(-2, 124)
    ]
    events += [
        make_event(timestamp=81.0, battery=battery) for battery in (None, None, 60.0)
    ]
    events += [
        make_event(timestamp=40.0, battery=101.0),
        make_event(timestamp=-0.0, battery=math.nan),
    ]
    expected = [(float(t), 95 - (t - 1) / 2) for t in [*range(2, 82), 81]]
    expected += [(float(t), 55 - (t - 81) / 8) for t in range(82, 121)] + [(0.0, 100.0)]
    repaired_df = repair.impute_missing_values(create_events_df(spark, events))
    assert_rows(
        repaired_df.filter("size(filled) > 0").select("timestamp", "battery"), expected
    )


def test_repair_does_not_impute_on_null_keys_and_keeps_duplicates(spark, at_any_scale):
    null_keys = {"mission_id": None, "zone_id": None}
    null_values = dict.fromkeys(["y", "battery", "mode"])
    events = [
        make_event(),
        make_event(**null_values),
        make_event(**null_keys),
        make_event(**null_keys, **null_values),
    ]
    events += [
        make_event(drone_id=None, zone_id=-1, **null_values),
        make_event(timestamp=None, zone_id=2, **null_values),
    ]
    assert_rows(
        repair.impute_missing_values(create_events_df(spark, events * 2)).select(
            *null_values
        ),
        [(350.0, 80.0, 0)] * 6 + [(None, None, None)] * 2 + [(None, None, 0)] * 4,
    )


@pytest.mark.parametrize(
    "events, report",
    [
        (
            [make_event(), make_event(x=None), make_event(mode=None, state=None)],
            "0 | 1 | 0 | 0 | 1 | 0 | 1 | 2",
        ),
        ([], "0 | 0 | 0 | 0 | 0 | 0 | 0 | 0"),
    ],
)
def test_repair_logs_imputation_counts(spark, workspace, caplog, events, report):
    with caplog.at_level(logging.INFO, "skyfurrow"):
        stored_df = batch.store_repaired_events(
            create_events_df(spark, events), workspace
        )
    header = " | ".join(
        [*repair.IMPUTATION_SOURCES, "complete_before", "complete_after"]
    )
    assert f"{header}\n{report}" in caplog.text and stored_df.count() == len(events)


@pytest.mark.parametrize("zones, most_passes", [(2, 4), (300, 5)])
def test_nearest_drones_limits_event_scans(spark, zones, most_passes):
    events = [make_event(ZONE_CLAIMED, zone_id=-1, drone_id=7, mission_id=2)]
    events += [make_discovery_event(zone_id, 5.0) for zone_id in range(zones)]
    events_df, get_scan_count = track_reads(create_events_df(spark, events))
    with session_settings(spark, NO_BROADCAST_CONF):
        nearest = proximity.find_nearest_drones_to_unclaimed(events_df).collect()
    assert [row.drone_id for row in nearest] == [7] * zones
    assert get_scan_count() <= most_passes


def test_nearest_drones_handles_null_keys_and_duplicates(spark, at_any_scale):
    def make_position_event(drone_id, timestamp, x, mission_id=2):
        overrides = {
            "drone_id": drone_id,
            "timestamp": timestamp,
            "x": x,
            "mission_id": mission_id,
        }
        return make_event(ZONE_CLAIMED, zone_id=None, **overrides)

    def find_nearest(events):
        return proximity.find_nearest_drones_to_unclaimed(
            create_events_df(spark, events)
        )

    events = [make_position_event(1, float(t), 800.0 + t) for t in range(1, 60)]
    events += [
        make_position_event(None, 1.0, 800.0),
        make_position_event(-1, 1.0, 800.0),
        make_position_event(2, 1.0, 800.0, mission_id=None),
    ]
    events += [
        make_position_event(3, None, 800.0),
        make_position_event(4, 1.0, math.nan),
    ]
    events += [make_discovery_event(1, 30.0)] * 50 + [
        make_discovery_event(2, 0.5),
        make_discovery_event(None, 9.0),
    ]
    events += [
        make_discovery_event(3, 9.0),
        make_event(ZONE_CLAIMED, zone_id=3, mission_id=None, x=None),
    ]
    assert_rows(
        find_nearest(events * 2),
        [(2, 1, 30.0, 1, 30.0, 30.0), (2, 2, 0.5, None, None, None)],
    )
    assert_rows(find_nearest([]), [])
