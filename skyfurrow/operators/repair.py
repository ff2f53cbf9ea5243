"""Impute missing event values from zone, mission and flight data so that fewer rows are dropped."""

import operator
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.geometry import POSITION
from skyfurrow.functions.telemetry import has_zone, in_flight
from skyfurrow.operators.cleaning import replace_non_finite_with_null
from skyfurrow.operators.flights import get_valid_battery_reports
from skyfurrow.scaling.concurrent import run_concurrently
from skyfurrow.scaling.hot_keys import (
    BucketSizes,
    compute_bucket_sizes,
    detect_hot_groups,
)
from skyfurrow.scaling.joins import (
    fits_broadcast,
    join_lookup,
    row_count_fits_broadcast,
)
from skyfurrow.scaling.ordered import (
    OrderedGroups,
    group_total,
    max_preceding,
    min_preceding,
    sum_preceding,
)
from skyfurrow.schema import EVENT_COLUMNS, FLIGHT_KEYS
from skyfurrow.sources.scratch import materialize

# Maps each imputable column, in schema order, to the column it is filled from.
IMPUTATION_SOURCES = {
    "timestamp": "mission_time",
    "x": "zone_x",
    "y": "zone_y",
    "battery": "flight_battery",
    "mode": "mission_mode",
    "mission_time": "timestamp",
}


def impute_missing_values(events: DataFrame) -> DataFrame:
    """Impute missing values, adding a ``filled`` list of imputed columns and a ``complete`` flag.

    ``timestamp`` and ``mission_time`` fall back to each other. Position uses the zone's lower
    median, ``mode`` the mission's most frequent value, and battery the flight's readings, linearly
    interpolated if needed. Non-finite numbers count as missing, and imputed values are never used
    to impute others. Only the few rows with missing values are joined; the rest avoid a shuffle.
    """
    rows = replace_non_finite_with_null(
        events, *(name for name, dtype in EVENT_COLUMNS.items() if dtype == "double")
    )
    needs_imputation = reduce(operator.or_, map(F.isnull, IMPUTATION_SOURCES))
    gapped = materialize(rows.filter(needs_imputation))
    zone_sizes, flight_sizes = compute_bucket_sizes(
        rows, (["zone_id"], has_zone()), (FLIGHT_KEYS, in_flight())
    )
    lookup_specs = [
        (
            partial(_compute_median_zone_positions, rows, gapped, zone_sizes),
            ["zone_id"],
        ),
        (partial(_get_most_frequent_modes, rows), ["mission_id"]),
        (
            partial(_impute_flight_batteries, rows, gapped, flight_sizes),
            [*FLIGHT_KEYS, "timestamp"],
        ),
    ]
    lookups = run_concurrently(
        rows.sparkSession, lambda spec: materialize(spec[0]()), lookup_specs
    )
    join_key_sizes = compute_bucket_sizes(
        gapped, *((join_keys, F.lit(True)) for _, join_keys in lookup_specs)
    )
    for lookup, (_, join_keys), sizes in zip(lookups, lookup_specs, join_key_sizes):
        # A lookup has at most one row per incomplete event, so try that bound before measuring it.
        can_broadcast = row_count_fits_broadcast(
            lookup, sum(sizes.values())
        ) or fits_broadcast(lookup)
        gapped = join_lookup(
            gapped, lookup, join_keys, small=can_broadcast, sizes=sizes
        )

    imputed_names = (
        F.when(F.isnull(name) & F.isnotnull(source), name)
        for name, source in IMPUTATION_SOURCES.items()
    )
    imputed_values = {
        name: F.coalesce(name, source) for name, source in IMPUTATION_SOURCES.items()
    }
    imputed = gapped.withColumns(
        imputed_values | {"filled": F.array_compact(F.array(*imputed_names))}
    )
    passthrough = rows.filter(~needs_imputation).withColumn(
        "filled", F.array().cast("array<string>")
    )
    is_complete = reduce(operator.and_, map(F.isnotnull, EVENT_COLUMNS))
    return passthrough.union(imputed.select(*passthrough.columns)).withColumn(
        "complete", is_complete
    )


def _compute_median_zone_positions(
    rows: DataFrame, gapped: DataFrame, sizes: BucketSizes
) -> DataFrame:
    """Compute the lower median of each zone coordinate that is missing from at least one report."""
    zones_to_impute = gapped.filter(F.isnull("x") | F.isnull("y")).select("zone_id")
    reports = rows.filter(has_zone()).select("zone_id", *POSITION)
    can_broadcast = fits_broadcast(zones_to_impute)
    positions = join_lookup(
        reports,
        zones_to_impute.distinct(),
        ["zone_id"],
        "left_semi",
        small=can_broadcast,
        sizes=sizes,
    )
    value_counts = OrderedGroups.merging(
        positions.unpivot("zone_id", list(POSITION), "axis", "value"),
        ["zone_id", "axis"],
        ["value"],
        F.count("value").alias("n"),
        hot=detect_hot_groups(reports, ["zone_id"], sizes),
    ).scan(
        below=sum_preceding("n"),
        total=group_total("n"),
        gaps=group_total(F.isnull("value").cast("int")),
    )
    medians = value_counts.rows.filter(
        "gaps > 0 AND 2 * below < total AND total <= 2 * (below + n)"
    )
    return medians.groupBy("zone_id").agg(
        *(
            F.max(F.when(F.col("axis") == axis, F.col("value"))).alias(f"zone_{axis}")
            for axis in POSITION
        )
    )


def _get_most_frequent_modes(rows: DataFrame) -> DataFrame:
    """Return the most frequent ``mode`` for each mission with a null one; ties use the lowest value."""
    counts = (
        rows.filter(F.isnotnull("mission_id")).groupBy("mission_id", "mode").count()
    )
    most_frequent = F.min(F.struct(F.isnull("mode"), -F.col("count"), "mode"))["mode"]
    mission_modes = counts.groupBy("mission_id").agg(
        most_frequent.alias("mission_mode"),
        F.bool_or(F.isnull("mode")).alias("has_gap"),
    )
    return mission_modes.filter("has_gap").drop("has_gap")


def _impute_flight_batteries(
    rows: DataFrame, gapped: DataFrame, sizes: BucketSizes
) -> DataFrame:
    """Interpolate the battery level at each flight timestamp that has a missing reading.

    A forward pass over all timestamps finds each gap's previous reading and next row. That row may
    also be a gap, so a backward pass over only the gaps backfills the next valid reading.
    """
    hot_flights = detect_hot_groups(rows.filter(in_flight()), FLIGHT_KEYS, sizes)
    missing = (
        gapped.filter(F.isnull("battery")).select(*FLIGHT_KEYS, "timestamp").dropna()
    )
    ordered_readings = OrderedGroups.merging(
        get_valid_battery_reports(rows).unionByName(missing, allowMissingColumns=True),
        FLIGHT_KEYS,
        ["timestamp"],
        F.min(F.when(F.isnotnull("battery"), F.struct("timestamp", "battery"))).alias(
            "reading"
        ),
        F.bool_or(F.isnull("battery")).alias("is_gap"),
        hot=hot_flights,
    )
    timeline = (
        ordered_readings.with_next("reading")
        .scan(earlier=max_preceding("reading"))
        .rows
    )
    gaps = timeline.filter("is_gap").select(
        *FLIGHT_KEYS,
        "timestamp",
        (-F.col("timestamp")).alias("countdown"),
        F.coalesce("reading", "earlier").alias("last"),
        F.col("next.reading").alias("next"),
    )
    reversed_gaps = OrderedGroups.of(
        materialize(gaps), FLIGHT_KEYS, ["countdown"], hot_flights
    )
    backfilled = reversed_gaps.scan(later=min_preceding("next")).rows

    prev_reading = F.col("last")
    next_reading = F.coalesce("next", "later")
    elapsed = F.col("timestamp") - prev_reading["timestamp"]
    fraction = elapsed / (next_reading["timestamp"] - prev_reading["timestamp"])
    interpolated = (
        prev_reading["battery"]
        + (next_reading["battery"] - prev_reading["battery"]) * fraction
    )
    battery = (
        F.when(elapsed == 0, prev_reading["battery"])
        .otherwise(interpolated)
        .alias("flight_battery")
    )
    return backfilled.select(*FLIGHT_KEYS, "timestamp", battery)
