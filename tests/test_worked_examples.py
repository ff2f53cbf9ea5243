"""Check named queries against small hand-computed examples covering ties, nulls and boundaries."""

import math
from datetime import date

import pytest

from skyfurrow.operators import cooperation, siting
from skyfurrow.plans.index import get_queries_by_name
from skyfurrow.schema import (
    ZONE_CLAIMED,
    DRONE_DISABLED,
    ZONE_DISCOVERED,
    ZONE_PROCESSED,
)
from tests import made_up_tables
from tests.support import START_TIME, time_after_start, assert_rows, make_event

SECONDS_PER_DAY = 86_400


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name: str, events: list[dict] = (), **tables: list[dict]):
        data_dir = made_up_tables.write(tmp_path, {"drone_events": events, **tables})
        return get_queries_by_name()[name](spark, data_dir)

    return run_query


def report(
    kind: str,
    zone_id: int | None,
    drone_id: int | None,
    timestamp: float | None = 0.0,
    **overrides,
) -> dict:
    return make_event(
        kind, zone_id=zone_id, drone_id=drone_id, timestamp=timestamp, **overrides
    )


def make_mission(
    mission_id: int, field_id: int | None = 1, start: float | None = 0
) -> dict:
    started_at = None if start is None else time_after_start(start)
    return {"mission_id": mission_id, "field_id": field_id, "started_at": started_at}


def make_field(field_id: int, *vertices: tuple[int, int]) -> dict:
    return {"field_id": field_id, "boundary": [{"x": x, "y": y} for x, y in vertices]}


# A 100 x 100 square with the upper-right 60 x 60 corner removed.
L_SHAPED_FIELD = make_field(
    1, (0, 0), (100, 0), (100, 40), (40, 40), (40, 100), (0, 100), (0, 0)
)


def test_claim_outcomes(answer):
    claims = [(1, 1, 10.0), (1, 1, 10.0), (1, 2, 20.0), (1, 3, 31.0)]
    claims += [(-1, 1, 0.0), (1, 9, math.nan)]
    completions = [
        (1, 5, 20.0),
        (1, 4, 20.0),
        (1, 1, 30.0),
        (1, 2, 19.0),
        (1, None, 40.0),
    ]
    events = [report(ZONE_CLAIMED, *c) for c in claims] + [
        report(ZONE_PROCESSED, *c) for c in completions
    ]
    assert_rows(
        answer("claim_outcomes", events),
        [
            (1, 1, 10.0, "completed", 30.0, 1),
            (1, 2, 20.0, "taken_over", 20.0, 4),
            (1, 3, 31.0, "abandoned", None, None),
        ],
    )


def test_contested_zones(answer):
    claims = [
        (1, 7, 5.0),
        (1, -1, 5.0),
        (1, 2, 6.0),
        (2, 4, 1.0),
        (2, 3, 9.0),
        (2, 3, 3.5),
    ]
    claims += [
        (3, 1, 0.0),
        (3, 1, 1.0),
        (3, None, 1.0),
        (3, 2, None),
        (-1, 1, 0.0),
        (-1, 2, 0.0),
    ]
    completions = [(1, 7), (1, 7), (1, 8), (2, 4)]
    events = [report(ZONE_CLAIMED, *c) for c in claims] + [
        report(ZONE_PROCESSED, *c) for c in completions
    ]
    assert_rows(
        answer("contested_zones", events),
        [(1, [-1, 7, 2], 0.0, 2, False), (2, [4, 3], 2.5, 1, True)],
    )


def test_failure_context(answer):
    events = [
        report(ZONE_CLAIMED, 1, 1, 5.0, battery=40.0),
        report(ZONE_CLAIMED, 2, 1, 5.0, battery=35.0),
        report(ZONE_CLAIMED, -1, 1, 6.0, battery=math.inf),
        report(ZONE_PROCESSED, 1, 1, 10.0),
        report(ZONE_CLAIMED, 3, 1, 10.0),
        report(DRONE_DISABLED, -1, 1, 10.0),
        *[report(ZONE_PROCESSED, 2, 1, 11.0)] * 2,
        report(DRONE_DISABLED, -1, 1, 12.0),
        report(DRONE_DISABLED, -1, 2, 0.0),
        report(DRONE_DISABLED, -1, 3, None),
    ]
    assert_rows(
        answer("failure_context", events),
        [(1, 1, 10.0, 5.0, 35.0, 2, 3), (1, 2, 0.0, None, None, 0, 0)],
    )


def test_mission_backlog_peak(answer):
    discoveries = [
        report(ZONE_DISCOVERED, zone_id, 1, t)
        for zone_id, t in enumerate([0.0, 1.0, 5.0, math.inf])
    ]
    completions = [
        report(ZONE_PROCESSED, 0, 1, 5.0),
        report(ZONE_PROCESSED, 1, 1, 9.0),
        report(ZONE_PROCESSED, 8, 1),
    ]
    simultaneous_events = [
        report(kind, 1, 1, 3.0, mission_id=2)
        for kind in (ZONE_DISCOVERED, ZONE_PROCESSED)
    ]
    peaks_df = answer(
        "mission_backlog_peak", discoveries * 2 + completions + simultaneous_events
    )
    assert_rows(peaks_df, [(1, 3, 2, 1.0, 1), (2, 1, 0, None, 0)])


def test_handover_rank(answer):
    events = [
        report(ZONE_CLAIMED, zone_id, drone_id)
        for zone_id in (1, 2)
        for drone_id in (1, 2, -1, None)
    ]
    events += [report(ZONE_PROCESSED, zone_id, 2) for zone_id in (1, 1, 2, -1)]
    # Each iteration sets drone 1's score to 0.075 + 0.425 * drone 2's score, converging to 20/57.
    drone_1_score = 20 / 57 + (0.5 - 20 / 57) * 0.425**20
    assert_rows(
        answer("handover_rank", events),
        [(1, 2, 0, drone_1_score), (2, 0, 2, 1 - drone_1_score)],
    )


def test_drone_cooperation_groups(answer):
    claims = [
        (1, 5),
        (1, 6),
        (2, 5),
        (2, 6),
        (3, 6),
        (3, 4),
        (4, 9),
        (4, -1),
        (-1, 9),
        (-1, 5),
    ]
    events = [report(ZONE_CLAIMED, *claim) for claim in claims] + [
        report(ZONE_DISCOVERED, 1, 8)
    ]
    assert_rows(
        answer("drone_cooperation_groups", events),
        [(4, 1, 4, 3), (5, 1, 4, 3), (6, 2, 4, 3), (9, 0, 9, 1)],
    )


def test_cooperation_groups_avoid_pairwise_explosion_in_dense_zones(spark, monkeypatch):
    join_row_counts = []
    match_many = cooperation.match_many

    def match_many_spy(*args):
        join_row_counts.append((joined_df := match_many(*args)).count())
        return joined_df

    monkeypatch.setattr(cooperation, "match_many", match_many_spy)
    # Drones 0 to 29 share the even zones, and 20 to 49 the odd ones.
    events_df = spark.range(60_000).selectExpr(
        "id DIV 30 AS zone_id",
        "id % 30 + id DIV 30 % 2 * 20 AS drone_id",
        f"'{ZONE_CLAIMED}' AS event_type",
    )
    expected = [
        (drone_id, 49 if 20 <= drone_id < 30 else 29, 0, 50) for drone_id in range(50)
    ]
    assert_rows(cooperation.find_cooperation_groups(events_df), expected)
    assert join_row_counts == [4 * 2000]


def test_swarm_workload_balance(answer):
    swarm_by_drone = {1: 1, 2: 1, 3: 1, 4: 2, 5: None}
    roster = [
        {"drone_id": drone_id, "swarm_id": swarm_id}
        for drone_id, swarm_id in swarm_by_drone.items()
    ]
    completions = [
        (1, 3),
        (2, 3),
        (2, 3),
        (1, 2),
        (3, 2),
        (-1, 1),
        (None, 4),
        (1, 5),
        (1, 99),
    ]
    balance_df = answer(
        "swarm_workload_balance",
        [report(ZONE_PROCESSED, *c) for c in completions],
        drone_roster=roster,
    )
    assert_rows(balance_df, [(1, 3, 1, 4, 2, 1 / 3), (2, 1, 1, 0, None, None)])


def test_battery_use_by_model(answer):
    def make_task_events(zone_id, drone_id, seconds, battery_used, **overrides):
        completion = report(
            ZONE_PROCESSED,
            zone_id,
            drone_id,
            seconds,
            battery=80.0 - battery_used,
            **overrides,
        )
        return [report(ZONE_CLAIMED, zone_id, drone_id, **overrides), completion]

    events = (
        make_task_events(1, 1, 4.0, 6)
        + make_task_events(2, 1, 6.0, -2)
        + [report(ZONE_CLAIMED, 1, 1, battery=50.0)]
    )
    events += (
        make_task_events(3, 1, 0.0, 5)
        + make_task_events(4, 1, 1.0, -21)
        + make_task_events(5, 1, 1.0, 1, mode=2)
    )
    events += make_task_events(1, 2, 2.0, 1, mode=1) + make_task_events(
        1, 3, 2.0, 2, mode=1
    )
    roster = [{"drone_id": 1, "model": "QX"}, {"drone_id": 2}]
    assert_rows(
        answer("battery_use_by_model", events, drone_roster=roster),
        [("QX", 0, 2, 2.0, 5.0, 0.4), (None, 1, 2, 1.5, 2.0, 0.75)],
    )


def test_field_daily_throughput(answer):
    missions = [
        make_mission(1),
        make_mission(2),
        make_mission(3, start=7 * SECONDS_PER_DAY),
        make_mission(4, None),
        make_mission(5, 2, None),
    ]
    completions = [(1, zone_id) for zone_id in range(-1, 7)] + [
        (2, 0),
        (3, 0),
        (4, 50),
        (5, 51),
    ]
    events = [
        report(ZONE_PROCESSED, zone_id, 1, mission_id=mission_id)
        for mission_id, zone_id in completions
    ]
    idle_days = [(1, date(2025, 3, 9 + n), 0, 0, 7 / (n + 1), 7) for n in range(1, 7)]
    assert_rows(
        answer("field_daily_throughput", events, missions=missions),
        [
            (1, date(2025, 3, 9), 2, 7, 7.0, 7),
            *idle_days,
            (1, date(2025, 3, 16), 1, 1, 1 / 7, 8),
        ],
    )


def test_field_geofence_breaches(answer):
    points_by_mission = {
        1: [(10, 40), (50, 45), (50, 45), (-6, -8), (math.nan, 0)],
        2: [(70, 40 - 1e-10), (20, 99)],
        3: [(39, 39)],
        4: [(500, 500)],
    }
    events = [
        make_event(ZONE_PROCESSED, mission_id=n, x=x, y=y)
        for n in points_by_mission
        for x, y in points_by_mission[n]
    ]
    missions = [make_mission(1), make_mission(2), make_mission(3), make_mission(4, 2)]
    fields = [L_SHAPED_FIELD, make_field(2, (0, 0), (1, 1))]
    breaches_df = answer(
        "field_geofence_breaches", events, missions=missions, farm_fields=fields
    )
    assert_rows(breaches_df, [(1, 1, 4, 3, 10.0), (2, 1, 2, 1, 0.0)])


def test_field_coverage(answer):
    mission_points = [(1, 1, 1), (1, 19, 19), (1, 20, 0), (1, 41, 41), (2, 9, 9)]
    events = [
        make_event(ZONE_PROCESSED, mission_id=n, x=x, y=y) for n, x, y in mission_points
    ]
    small_fields = [
        make_field(field_id, (5, 5), (15, 5), (15, 15), (5, 15)) for field_id in (2, 3)
    ]
    tables = {
        "missions": [make_mission(1), make_mission(2, 2)],
        "farm_fields": [L_SHAPED_FIELD, *small_fields],
    }
    assert_rows(
        answer("field_coverage", events, **tables),
        [(1, 6400.0, 800.0, 0.125), (2, 100.0, 400.0, 4.0), (3, 100.0, 0.0, 0.0)],
    )


def test_charging_site_placement(answer):
    # The sites start at 10, 30, 50 and 70, so the point at 20 is equidistant from the first two.
    events = [
        make_event(ZONE_PROCESSED, x=x, y=0.0)
        for x in (0.0, 16.0, 20.0, 20.0, 80.0, math.inf)
    ]
    assert_rows(
        answer("charging_site_placement", events, missions=[make_mission(1)]),
        [
            (1, 1, 12.0, 0.0, 3),
            (1, 2, 30.0, 0.0, 0),
            (1, 3, 50.0, 0.0, 0),
            (1, 4, 80.0, 0.0, 1),
        ],
    )


def test_geometric_median_raises_when_not_converged(spark):
    points_df = spark.range(5).selectExpr(
        "0 AS key", "pow(id, 4) AS x", "double(id) AS y"
    )
    with pytest.raises(ArithmeticError, match="tolerance"):
        siting.compute_geometric_medians(points_df, "key", max_iterations=1)


def test_reupload_changes(answer):
    versions = [b"abc", b"abc", b"ab", b"abcd", b"xbcd", None]
    uploads = [
        {
            "upload_id": n,
            "file_name": "a",
            "uploaded_at": START_TIME,
            "content": content,
        }
        for n, content in enumerate(versions)
    ]
    uploads.append(
        {"upload_id": 9, "file_name": "b", "uploaded_at": START_TIME, "content": b"x"}
    )
    assert_rows(
        answer("reupload_changes", event_files=uploads),
        [
            ("a", 1, 0, False, "unchanged", 0),
            ("a", 2, 1, False, "cut_off", -1),
            ("a", 3, 2, False, "extended", 2),
            ("a", 4, 3, False, "corrected", 0),
            ("a", 5, 4, True, "emptied", -4),
        ],
    )


def test_double_booked_drones(answer):
    missions = [make_mission(1), make_mission(2, start=70), make_mission(3, start=170)]
    events = [
        report(ZONE_CLAIMED, 1, drone_id, timestamp, mission_id=mission_id)
        for mission_id in (1, 2, 3)
        for drone_id in (1, -1)
        for timestamp in (0.0, 100.0)
    ]
    overlaps_df = answer("double_booked_drones", events, missions=missions)
    assert_rows(
        overlaps_df, [(2, 1, time_after_start(70), time_after_start(170), 1, 30.0)]
    )


def test_drone_survival_by_model(answer):
    flights = {
        1: [DRONE_DISABLED, ZONE_CLAIMED],
        2: [ZONE_CLAIMED],
        3: [ZONE_CLAIMED, DRONE_DISABLED],
        4: [None, ZONE_CLAIMED],
    }
    flights |= {5: [DRONE_DISABLED], -1: [DRONE_DISABLED]}
    events = [
        make_event(k, drone_id=d, mission_id=n)
        for d in flights
        for n, k in enumerate(flights[d])
    ]
    roster = [{"drone_id": drone_id, "model": "QX"} for drone_id in (1, 2, 3, 4)]
    missions = [make_mission(0), make_mission(1)]
    assert_rows(
        answer(
            "drone_survival_by_model", events, missions=missions, drone_roster=roster
        ),
        [("QX", 1, 4, 1, 1, 0.75), ("QX", 2, 2, 1, 1, 0.375), (None, 1, 1, 1, 0, 0.0)],
    )


def test_treatment_recurrence_skips_many_discoveries_just_outside_radius(answer):
    def make_discovery_event(zone_id, timestamp, x=800.0, mission_id=2):
        return report(
            ZONE_DISCOVERED, zone_id, 1, timestamp, x=x, mission_id=mission_id
        )

    events = [report(ZONE_PROCESSED, 1, 1, 10.0), report(ZONE_PROCESSED, 1, 1, 50.0)]
    events += [
        report(ZONE_PROCESSED, 2, 1, 900.0),
        make_discovery_event(3, 10.0),
        make_discovery_event(4, 20.0, mission_id=1),
    ]
    events += [make_discovery_event(100 + n, 20.0 + n, x=805.00001) for n in range(300)]
    events += [make_discovery_event(6, 500.0), make_discovery_event(5, 500.0, x=795.0)]
    assert_rows(
        answer(
            "treatment_recurrence", events, missions=[make_mission(1), make_mission(2)]
        ),
        [
            (1, 1, 1, time_after_start(10), time_after_start(500), 5, 490.0),
            (1, 2, 1, time_after_start(900), None, None, None),
        ],
    )


def test_repair_incomplete_events(answer):
    events = [
        make_event(timestamp=0.0, x=1.0, battery=90.0, mode=1),
        make_event(timestamp=4.0, x=2.0, battery=70.0, mode=0),
        make_event(timestamp=1.0, x=math.inf, battery=None, mode=None),
        make_event(
            timestamp=None,
            x=None,
            battery=math.nan,
            mode=None,
            mission_time=2.0,
            zone_id=-1,
        ),
    ]
    repaired_df = answer("repair_incomplete_events", events)
    assert_rows(
        repaired_df.select("timestamp", "x", "battery", "mode", "filled", "complete"),
        [
            (0.0, 1.0, 90.0, 1, [], True),
            (4.0, 2.0, 70.0, 0, [], True),
            (1.0, 1.0, 85.0, 0, ["x", "battery", "mode"], True),
            (2.0, None, None, 0, ["timestamp", "mode"], False),
        ],
    )


def test_classifier_input_drift(answer):
    baseline = [make_event(battery=float(n)) for n in range(1, 11)]
    recent = [
        make_event(
            battery=1.0, mode=mode, received_at=time_after_start(7 * SECONDS_PER_DAY)
        )
        for mode in (0, 1)
    ]
    drift_df = answer("classifier_input_drift", baseline + recent).filter("psi > 0")
    battery_psi = 0.9 * math.log(10) + 9 * 0.0999 * math.log(1000)
    mode_psi = 0.5 * math.log(2) + 0.4999 * math.log(5000)
    assert_rows(
        drift_df, [("battery", 10, 2, 0, battery_psi), ("mode", 10, 2, 1, mode_psi)]
    )


def test_dashboard_panel_warnings(answer):
    files = [
        {"file_id": 1, "content": "battery,drone_id,x\n5,,1\nNaN,2,1"},
        {"file_id": 2},
    ]
    panels_df = answer("dashboard_panel_warnings", dashboard_files=files)
    assert_rows(
        panels_df.filter("file_id = 1 OR panel = 'density'"),
        [
            (1, "event_types", "missing_columns", ["event_type"], False),
            (1, "active_drones", "shown", [], False),
            (1, "battery_tiers", "no_data", [], True),
            (1, "density", "missing_columns", ["y"], False),
            (1, "priority_battery", "missing_columns", ["y"], False),
            (2, "density", "unreadable", ["x", "y"], True),
        ],
    )
