"""Known-answer tests on fifteen events covering every threshold, with hand-computed results."""

from decimal import Decimal

import pytest

from skyfurrow.operators import cleaning, fleet, positions, reports, zones
from skyfurrow.sources.csv_files import read_event_csv
from tests.support import assert_rows

LOG = """\
timestamp,event_type,drone_id,zone_id,x,y,battery,state,mode,mission_time
0,zone_discovered,-1,1,800,350,100,SCOUT,0,0
10,zone_claimed,1,1,800,350,90,CLAIMING,0,10
14,zone_processed,1,1,800,350,70,WORKED,0,14
20,zone_claimed,1,2,1000,350,70.1,CLAIMING,0,20
26,zone_processed,1,2,1000,350,30,WORKED,0,26
30,zone_processed,1,3,400,350,29.9,WORKED,0,30
40,zone_processed,1,4,399,350,30,WORKED,0,40
40,zone_claimed,3,4,399,350,40,CLAIMING,0,40
50,zone_processed,1,5,,350,30,WORKED,0,50
60,zone_claimed,2,6,999,350,90,CLAIMING,1,60
62,zone_claimed,3,6,999,350,60,CLAIMING,1,62
65,zone_processed,2,6,999,350,70,PAINTED,1,65
70,zone_claimed,2,7,830,390,80,CLAIMING,1,70
79,zone_processed,2,7,830,390,,PAINTED,1,79
90,drone_disabled,3,-1,800,650,5,DISABLED,1,90
"""


@pytest.fixture(scope="module")
def events(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("known") / "log.csv"
    path.write_text(LOG)
    return read_event_csv(spark, str(path))


def test_enrichment_classifies_every_row(events):
    enriched_df = fleet.enrich_events(events)
    assert_rows(reports.count_rows(enriched_df, "enriched"), [("enriched", 15)])
    priority_counts_df = enriched_df.groupBy("zone_priority_class").count()
    assert_rows(priority_counts_df, [("High", 8), ("Medium", 4), ("Low", 3)])
    status_counts_df = enriched_df.groupBy("battery_status").count()
    assert_rows(status_counts_df, [("High", 5), ("Medium", 7), ("Critical", 3)])


def test_leaderboard_includes_completions_outside_priority_area(events):
    assert fleet.build_leaderboard(events).collect() == [
        (1, 1, "Highly Effective", 5, 80.0, 1),
        (2, 2, "Effective", 2, 80.0, 2),
        (3, 3, "Needs Optimization", 0, 60.0, 1),
    ]


def test_leaderboard_uses_custom_center(events):
    leaderboard_df = fleet.build_leaderboard(events, k=1, center=(399, 350))
    assert_rows(leaderboard_df, [(1, 1, "Highly Effective", 5, 29.95, 2)])


def test_priority_work_matches_for_raw_and_enriched_events(events):
    enriched_rows = fleet.select_work_detail(
        fleet.filter_priority_work(fleet.enrich_events(events))
    ).collect()
    assert len(enriched_rows) == 7
    assert_rows(
        fleet.select_work_detail(fleet.get_priority_work_from_raw(events)),
        enriched_rows,
    )


def test_work_report_is_ordered_and_limited(events):
    report_df = fleet.work_report(
        fleet.filter_priority_work(fleet.enrich_events(events), "Medium"), limit=2
    )
    assert [row.battery for row in report_df.collect()] == [
        Decimal("29.90"),
        Decimal("30.00"),
    ]


def test_event_reports(events):
    assert_rows(reports.fleet_kpis(events), [(15, 4, 3, "15")])
    assert_rows(
        reports.event_type_distribution(events).drop("share"),
        [
            ("zone_processed", 7, 1),
            ("zone_claimed", 6, 2),
            ("drone_disabled", 1, 3),
            ("zone_discovered", 1, 4),
        ],
    )
    assert_rows(
        reports.battery_tiers(events).drop("readings"),
        [(-1, 100.0, "High"), (1, 50.0, "Medium"), (2, 80.0, "High"), (3, 35.0, "Low")],
    )
    labels_df = reports.battery_by_priority(events).select(
        "zone_priority", "battery_label"
    )
    assert labels_df.collect() == [
        ("High", "80.0%"),
        ("Medium", "33.8%"),
        ("Low", "33.3%"),
    ]


def test_most_active_drones_are_selected_by_reading_count_and_ranked_by_battery(events):
    assert reports.most_active_drones(events, k=2).select(
        "drone_id", "rank"
    ).collect() == [
        (2, 1),
        (1, 2),
    ]


def test_exclude_scout_removes_scout_events(events):
    assert_rows(reports.fleet_kpis(cleaning.exclude_scout(events)), [(14, 3, 3, "14")])


def test_summary_reports(events):
    summary_df = fleet.build_drone_summary(events)
    assert_rows(reports.report_kpis(summary_df), [(3, 7 / 3, "2.3")])
    assert_rows(
        reports.zones_vs_battery(summary_df), [(1, 80.0, 5), (2, 80.0, 2), (3, 60.0, 0)]
    )


def test_skips_reports_with_missing_required_columns(events):
    summary_df = fleet.build_drone_summary(events)
    assert len(reports.build_available_reports(events, summary_df)) == 9

    available_reports = reports.build_available_reports(
        events.drop("drone_id", "x"), summary_df.drop("processed_zones")
    )
    assert list(available_reports) == ["kpis", "event_types", "report_kpis"]
    assert_rows(available_reports["kpis"], [(15, 0, 0, "15")])
    assert_rows(available_reports["report_kpis"], [(3, 0.0, "N/A")])


def test_zone_durations_skip_incomplete_rows_and_zero_durations(events):
    durations_df = zones.compute_zone_durations(events).select(
        "processing_duration_sec"
    )
    assert_rows(durations_df, [(3.0,), (4.0,), (5.0,), (6.0,)])
    assert_rows(zones.compute_mean_processing_time(events), [(4, 4.5)])


def test_funnel_and_geofence(events):
    assert_rows(zones.build_zone_funnel(events), [(1, 1, 1, 1.0, 1.0)])
    assert positions.filter_within_polygon(events).count() == 13


def test_drop_incomplete_accepts_custom_required_columns(events):
    assert cleaning.drop_incomplete(events).count() == 13
    assert cleaning.drop_incomplete(events, ["battery"]).count() == 14


def test_preview(events):
    assert cleaning.preview(events, 4).count() == 4
    assert [
        row.zone_id for row in cleaning.preview(events, 2, ["zone_id"]).collect()
    ] == [-1, 1]
