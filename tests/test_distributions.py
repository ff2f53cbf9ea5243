"""Tests comparing exact quantiles with NumPy, and approximate aggregates with exact results."""

import numpy as np
import pytest

from skyfurrow.operators import sketches
from skyfurrow.operators.distributions import (
    compute_box_plot_stats,
    compute_exact_quantiles,
)
from skyfurrow.plans import estimates, shared_sql
from tests.support import assert_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank_within(estimate, values, probability, tolerance):
    values = np.array(values)
    assert estimate in values
    assert (values < estimate).mean() <= probability + tolerance
    assert (values <= estimate).mean() >= probability - tolerance


@pytest.mark.parametrize("method", ["linear", "hazen"])
def test_exact_quantiles(spark, at_any_scale, method):
    rng = np.random.default_rng(1)
    groups = {size: rng.integers(0, 200, size) / 4 for size in (1, 2, 3, 4, 500)}
    rows = [(size, float(value)) for size, values in groups.items() for value in values]
    df = spark.createDataFrame([*rows, (1, None), (2, float("nan"))], "g int, v double")
    probabilities = {"least": 0.0, "low": 0.1, "middle": 0.5, "high": 0.99, "most": 1.0}
    expected = [
        (
            g,
            g,
            float(v.mean()),
            *np.quantile(v, list(probabilities.values()), method=method).tolist(),
        )
        for g, v in groups.items()
    ]
    assert_rows(
        compute_exact_quantiles(df, ["g"], "v", probabilities, method), expected
    )


def test_box_plot_whiskers_exclude_outliers(spark):
    values = [-3.1, -3.0, 3.0, 4.0, 5.0, 5.0, 6.0, 7.0, 12.0, 99.0]
    df = spark.createDataFrame(
        [("a", v) for v in values] + [(None, 1.0)], "g string, v double"
    )
    assert_rows(
        compute_box_plot_stats(df, "g", "v"), [("a", 10, 3.0, 5.0, 7.0, -3.0, 12.0, 2)]
    )


def test_approx_distinct_activity(spark, data_dir):
    _, expected = run_sql(
        data_dir,
        """
        SELECT ['day', 'week', 'all'][grouping(day, week)], coalesce(day, week), count(*),
            count(DISTINCT drone_id), count(DISTINCT nullif(zone_id, -1))
        FROM (
            SELECT *, received_at::DATE AS day, date_trunc('week', received_at)::DATE AS week
            FROM drone_events
        )
        GROUP BY GROUPING SETS ((day), (week), ())
        """,
    )
    rows = estimates.approx_distinct_activity(spark, data_dir).collect()
    actual = {row[:2]: row[2:] for row in rows}
    assert len(rows) == len(expected)
    for level, start, event_count, *distinct_counts in expected:
        assert actual[level, start] == (
            event_count,
            *(pytest.approx(n, 0.03, 2) for n in distinct_counts),
        )


def test_approx_battery_quantiles(spark, data_dir):
    _, expected = run_sql(
        data_dir,
        """
        SELECT field_id, event_type, list(battery)
        FROM drone_events LEFT JOIN missions USING (mission_id)
        WHERE isfinite(battery) AND event_type IS NOT NULL GROUP BY 1, 2
        """,
    )
    rows = estimates.approx_battery_quantiles(spark, data_dir).collect()
    actual = {row[:2]: row[2:] for row in rows}
    assert len(rows) == len(expected)
    for field_id, event_type, values in expected:
        reading_count, min_battery, max_battery, *quantiles = actual[
            field_id, event_type
        ]
        assert (reading_count, min_battery, max_battery) == (
            len(values),
            min(values),
            max(values),
        )
        for estimate, probability in zip(
            quantiles, [0.05, 0.25, 0.5, 0.75, 0.95], strict=True
        ):
            assert_rank_within(estimate, values, probability, 0.01)


def test_approx_delivery_delay(spark, data_dir):
    _, expected = run_sql(
        data_dir,
        f"""
        WITH {shared_sql.EVENT_TIME_CTE}
        SELECT event_time::DATE, list(delay_sec) FROM timed WHERE event_time IS NOT NULL GROUP BY 1
        """,
    )
    actual = {
        row.day: row[1:]
        for row in estimates.approx_delivery_delay(spark, data_dir).collect()
    }
    assert len(actual) == len(expected)
    for day, delays in expected:
        event_count, late_count, *quantiles = actual[day]
        assert (event_count, late_count) == (
            len(delays),
            sum(delay > 600 for delay in delays),
        )
        for estimate, probability in zip(quantiles, [0.5, 0.95, 0.99], strict=True):
            assert_rank_within(estimate, delays, probability, 0.001)


def test_finds_heavy_hitter_at_threshold_in_high_cardinality_data(spark):
    drone_id_expr = "CASE WHEN id % 200 = 0 THEN -7 WHEN id % 500 = 1 THEN -8 ELSE id END AS drone_id"
    events_df = spark.range(40_000, numPartitions=7).selectExpr(drone_id_expr)
    assert_rows(sketches.find_busiest_drones(events_df), [(-7, 200, 40_000)])
