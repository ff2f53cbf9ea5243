"""Tests that anomalies injected into a normal fleet score highest, with the correct top signal."""

import math
import random

from skyfurrow.operators.anomalies import compute_anomaly_scores
from skyfurrow.plans import quality
from skyfurrow.schema import ZONE_CLAIMED, ZONE_PROCESSED
from tests.support import assert_rows, make_event, create_events_df, run_sql


def generate_normal_flight(rng: random.Random, drone_id: int) -> list[dict]:
    events = []
    timestamp = 0.0
    x = 500.0
    battery = 100.0
    for zone_id in range(10):
        x += rng.uniform(20, 60)
        for event_type in (ZONE_CLAIMED, ZONE_PROCESSED):
            timestamp = timestamp + rng.uniform(3, 9)
            battery = battery - rng.uniform(1, 3)
            overrides = {"timestamp": timestamp, "x": x, "battery": battery}
            events.append(
                make_event(event_type, drone_id=drone_id, zone_id=zone_id, **overrides)
            )
    return events


def test_injected_anomalies_score_highest(spark):
    rng = random.Random(9)
    flights = [generate_normal_flight(rng, drone_id) for drone_id in range(200)]
    # None of these anomalies violates a validation rule: each event is plausible on its own.
    flights[0][8]["x"] = flights[0][9]["x"] = 1190.0
    for row in flights[1]:
        row["battery"] = 64.0
    for claim, completion in zip(flights[2][::2], flights[2][1::2]):
        claim["event_type"], completion["event_type"] = ZONE_PROCESSED, ZONE_CLAIMED
    for row in flights[3][10:]:
        row["battery"] -= 40
    flights[4][5]["y"] += 50

    scores_df = compute_anomaly_scores(
        create_events_df(spark, [row for flight in flights for row in flight])
    )
    top_rows = scores_df.orderBy(scores_df.score.desc()).take(6)
    assert {row.drone_id: row.top_signal for row in top_rows[:5]} == {
        0: "longest_leg",
        1: "frozen_readings",
        2: "finished_unclaimed",
        3: "largest_drop",
        4: "zone_drift",
    }
    assert top_rows[4].score > 3 * top_rows[5].score


def test_every_flight_gets_a_finite_score(spark, awkward_dir):
    scores = quality.telemetry_anomaly_scores(spark, awkward_dir).collect()
    _, expected_flights = run_sql(
        awkward_dir,
        """
        SELECT mission_id, drone_id, count(*) FROM drone_events
        WHERE mission_id IS NOT NULL AND drone_id IS NOT NULL GROUP BY 1, 2
        """,
    )
    assert_rows([row[:3] for row in scores], expected_flights)
    assert all(0 <= row.score < math.inf for row in scores)
