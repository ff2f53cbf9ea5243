"""Compare spatial operators with brute force on inputs designed to break their optimizations."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from skyfurrow.operators import positions, siting
from skyfurrow.plans import fields, missions, zones
from skyfurrow.plans.index import get_equivalent_sql
from skyfurrow.schema import ZONE_CLAIMED, ZONE_DISCOVERED
from tests import made_up_tables
from tests.support import assert_matches_sql, assert_rows, make_event, run_sql


def create_points_df(spark, points):
    return spark.createDataFrame(points, "x double, y double")


def assert_query_matches_sql(spark, folder, query, events):
    data_dir = made_up_tables.write(
        folder, {"drone_events": events, "missions": [{"mission_id": 1, "field_id": 1}]}
    )
    assert_matches_sql(query(spark, data_dir), data_dir, get_equivalent_sql(query))


def find_min_mean_distance(points: np.ndarray) -> float:
    """Minimize mean distance by nested ternary search; convexity guarantees the global minimum."""

    def ternary_search(objective, low, high):
        for _ in range(45):
            third = (high - low) / 3
            if objective(low + third) < objective(high - third):
                high -= third
            else:
                low += third
        return objective(low)

    xs, ys = points.T

    def minimize_over_y(x):
        return ternary_search(
            lambda y: np.hypot(xs - x, ys - y).mean(), ys.min(), ys.max()
        )

    return ternary_search(minimize_over_y, xs.min(), xs.max())


@pytest.mark.parametrize(
    "turn", [lambda v: v, lambda v: v[::-1], lambda v: v[2:] + v[:3]]
)
def test_geofence_handles_concave_polygon(spark, turn):
    concave_polygon = [(0, 0), (4, 0), (4, 4), (2, 2), (0, 4)]
    grid = [(x / 2, y / 2) for x in range(-1, 10) for y in range(-1, 10)]
    invalid_points = [(None, 1.0), (math.nan, 1.0), (1.0, math.inf)]
    expected = [(x, y) for x, y in grid if 0 < x < 4 and 0 < y < 2 + abs(x - 2)]
    assert_rows(
        positions.filter_within_polygon(
            create_points_df(spark, grid + invalid_points), turn(concave_polygon)
        ),
        expected,
    )


def test_geofence_requires_at_least_three_vertices(spark):
    with pytest.raises(ValueError, match="three vertices"):
        positions.filter_within_polygon(create_points_df(spark, []), [(0, 0), (1, 1)])


def test_density_grid_handles_constant_axis_and_explicit_bounds(spark):
    points_df = create_points_df(spark, [(0.0, 5.0), (9.9, 5.0), (10.0, 5.0)])
    assert_rows(
        positions.density_grid(points_df, (2, 2)),
        [(1, 1, 0.0, 5.0, 1), (2, 1, 5.0, 5.0, 2)],
    )
    bounded_grid_df = positions.density_grid(
        points_df, (1, 2), bounds=((8, 12), (0, 8))
    )
    assert_rows(bounded_grid_df, [(1, 2, 8.0, 4.0, 2)])


def test_sample_is_exact_size_unbiased_and_independent_of_partitioning(
    spark, at_any_scale
):
    rng = random.Random(5)
    valid_points = [(rng.random(), rng.random()) for _ in range(8000)] + [
        (2.0, 2.0)
    ] * 4000
    points_df = create_points_df(spark, [*valid_points, (None, 1.0), (1.0, math.nan)])

    sample = Counter(map(tuple, positions.sample_positions(points_df, 3000).collect()))
    assert sample.total() == 3000 and sample <= Counter(valid_points)
    assert sample[2.0, 2.0] / 3000 == pytest.approx(1 / 3, abs=0.03)
    assert sum(x < 0.5 for x, _ in sample.elements()) / 3000 == pytest.approx(
        1 / 3, abs=0.03
    )
    assert_rows(
        positions.sample_positions(points_df.repartition(3), 3000), sample.elements()
    )
    assert_rows(positions.sample_positions(points_df, 20_000), valid_points)


def test_geometric_medians_of_degenerate_point_sets(spark, caplog):
    rng = np.random.default_rng(2)
    point_sets = [
        [(3, 4)],
        [(0, 0), (10, 0)],
        [(0, 0), (1, 0), (1000, 0)],
        [(0, 0), (10, 0), (5, 2.8867)],
        [(0, 0), (10, 0), (5, 2.9)],
        [(0, 0), (-3, 0), (1, 0), (1, 0.1), (1, -0.1)],
        [(2.0**n, 2.0**n) for n in range(15)],
        np.r_[rng.normal(0, 1, (50, 2)), rng.normal(900, 1, (49, 2))],
        rng.normal(0, (300, 0.01), (41, 2)),
        *(rng.uniform(0, (1000, 300), (size, 2)) for size in (3, 4, 4, 5, 6, 7, 200)),
    ]
    rows = [
        (key, float(x), float(y))
        for key, points in enumerate(point_sets)
        for x, y in points
    ]
    points_df = spark.createDataFrame(rows, "key int, x double, y double")

    medians = siting.compute_geometric_medians(points_df, "key").collect()
    assert len(medians) == len(point_sets) and not caplog.messages
    for key, count, x, y, mean_distance in medians:
        points = np.array(point_sets[key], dtype=float)
        assert count == len(points)
        assert mean_distance == pytest.approx(np.hypot(*(points - (x, y)).T).mean())
        assert mean_distance <= find_min_mean_distance(points) * 1.0001


def test_work_centres_on_edge_case_tables(spark, awkward_dir):
    _, rows = run_sql(
        awkward_dir,
        """
        SELECT field_id, list(DISTINCT [x + 0, y + 0]), any_value([center_x, center_y])
        FROM drone_events JOIN missions USING (mission_id) LEFT JOIN farm_fields USING (field_id)
        WHERE event_type = 'zone_discovered' AND isfinite(x + y) AND field_id IS NOT NULL GROUP BY 1
        """,
    )
    centres = {
        row.field_id: row
        for row in fields.field_work_centres(spark, awkward_dir).collect()
    }
    assert len(centres) == len(rows)
    for field_id, coordinates, configured_centre in rows:
        points = np.array(coordinates)
        centre = centres[field_id]
        configured_distance = np.hypot(
            *(points - np.array(configured_centre, dtype=float)).T
        ).mean()
        expected = (
            pytest.approx(configured_distance)
            if np.isfinite(configured_distance)
            else None
        )
        assert (centre.points, centre.configured_mean_distance) == (
            len(points),
            expected,
        )
        assert centre.mean_distance <= find_min_mean_distance(points) * 1.0001


def test_zone_patches_with_barely_connected_clusters(spark, tmp_path, at_any_scale):
    rng = random.Random(11)
    points = []
    for _ in range(70):
        x, y = rng.uniform(-200, 200), rng.uniform(-200, 200)
        angles = [rng.uniform(0, math.tau) for _ in range(12)]
        points += [
            (x + 6 * math.cos(angle), y + 6 * math.sin(angle)) for angle in angles
        ]
    points += [(1000.0 + 25 * step, 0.0) for step in range(60)]
    points += [(1e300, 0.0), (1e300, 20.0), (2e300, 0.0)]
    rng.shuffle(points)
    events = [
        make_event(ZONE_DISCOVERED, zone_id=n, x=x, y=y)
        for n, (x, y) in enumerate(points)
    ]
    assert_query_matches_sql(spark, tmp_path, zones.zone_patches, events)


def test_hotspots_merge_diagonal_cells_in_all_quadrants(spark, tmp_path):
    rng = random.Random(4)
    events = [
        make_event(ZONE_DISCOVERED, x=20.0 * cell_x + n, y=20.0 * cell_y)
        for cell_x in range(-12, 12)
        for cell_y in range(-12, 12)
        for n in range(12 if rng.random() < 0.35 else 1)
    ]
    assert_query_matches_sql(spark, tmp_path, fields.hotspot_regions, events)


def test_near_misses_across_cell_boundaries(spark, tmp_path, at_any_scale):
    rng = random.Random(8)
    events = [
        make_event(
            drone_id=rng.randrange(8),
            timestamp=rng.randrange(-100, 100) / 10,
            x=rng.randrange(-25, 25) * 2.0,
            y=rng.randrange(-25, 25) * 2.0,
        )
        for _ in range(2000)
    ]
    assert_query_matches_sql(spark, tmp_path, missions.drone_near_misses, events)


@pytest.mark.parametrize("crew", [5, 400])
def test_nearest_drones_in_high_volume_mission(spark, tmp_path, crew):
    rng = random.Random(6)

    def make_random_event(event_type, x_limit, **overrides):
        x, y, timestamp = (float(rng.randrange(limit)) for limit in (x_limit, 300, 300))
        mission_id = rng.choice([2, *[1] * 19])
        return make_event(
            event_type,
            x=x,
            y=y,
            timestamp=timestamp,
            mission_id=mission_id,
            **overrides,
        )

    drone_ids = rng.choices(range(crew), k=1500)
    events = [
        make_random_event(ZONE_CLAIMED, 1000, drone_id=drone_id, zone_id=0)
        for drone_id in drone_ids
    ]
    events += [
        make_random_event(ZONE_DISCOVERED, 2000, zone_id=zone_id)
        for zone_id in range(1000)
    ]
    assert_query_matches_sql(
        spark, tmp_path, zones.nearest_drone_to_unclaimed_zones, events
    )
