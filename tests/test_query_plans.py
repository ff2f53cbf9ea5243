"""Tests that the main queries have physical plans that scale to large tables."""

import re

import pytest

from skyfurrow.plans import dashboard, fields, files, fleet, missions, quality, zones
from tests.support import get_query_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def get_scanned_columns(plan: str) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return set(re.findall(r"(\w+):", ",".join(schemas)))


def test_leaderboard_uses_single_pruned_scan_without_join(spark, sample_dir, capsys):
    plan = get_query_plan(fleet.drone_leaderboard(spark, sample_dir), capsys)
    assert plan.count("ReadSchema") == 1 and "Join" not in plan
    assert get_scanned_columns(plan) == {
        "event_type",
        "drone_id",
        "zone_id",
        "x",
        "y",
        "battery",
    }
    assert "In(event_type" in plan and "TakeOrderedAndProject" in plan


def test_geofence_filter_is_pushed_down_to_scan(spark, sample_dir, capsys):
    plan = get_query_plan(quality.geofence_events(spark, sample_dir), capsys)
    assert (
        "GreaterThan(x,200.0), LessThan(x,1200.0)" in plan and count_shuffles(plan) == 0
    )


@pytest.mark.parametrize(
    "query",
    [
        missions.drone_flight_paths,
        missions.battery_discharge_cycles,
        zones.claim_outcomes,
        quality.event_rule_violations,
        dashboard.drone_battery_tiers,
        files.read_files_by_header,
    ],
)
def test_query_uses_one_shuffle_and_no_python_udfs(spark, sample_dir, capsys, query):
    plan = get_query_plan(query(spark, sample_dir), capsys)
    assert count_shuffles(plan) == 1 and "Python" not in plan


def test_field_leaderboards_apply_partial_top_n_before_shuffle(
    spark, sample_dir, capsys
):
    plan = get_query_plan(fields.field_leaderboards(spark, sample_dir), capsys)
    assert "row_number(), 10, Partial" in plan


def test_missions_table_is_broadcast_only_when_small(
    spark, sample_dir, capsys, request
):
    assert (
        count_shuffles(
            get_query_plan(quality.event_wall_clock(spark, sample_dir), capsys)
        )
        == 0
    )
    request.getfixturevalue("as_if_huge")
    assert "SortMergeJoin" in get_query_plan(
        quality.event_wall_clock(spark, sample_dir), capsys
    )
