"""Facility location (k-means and geometric median), computed for all fields at once.

Each iteration is a single aggregation over the points that returns a few values per field. The
points are materialized once and then only rescanned, so the work for a skewed field stays spread
across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.geometry import POSITION, distance, squared_distance
from skyfurrow.functions.values import is_finite, null_to_zero
from skyfurrow.operators.cleaning import filter_by_event_type
from skyfurrow.operators.missions import with_field_id
from skyfurrow.scaling.joins import (
    fits_broadcast,
    join_lookup,
    row_count_fits_broadcast,
)
from skyfurrow.schema import ZONE_DISCOVERED, ZONE_PROCESSED
from skyfurrow.sources.scratch import checkpoint, materialize

# Step size multipliers evaluated together in each iteration of the geometric median search.
_WEISZFELD_STEP_SIZES = (1, 2, 16)
_NEWTON_STEP_SIZES = (1, 0.5, 0.125)
_MAX_TRIAL_POINTS = len(_WEISZFELD_STEP_SIZES) + len(_NEWTON_STEP_SIZES) + 1


def find_charging_sites(
    events: DataFrame, missions: DataFrame, num_sites: int = 4, num_iterations: int = 10
) -> DataFrame:
    """Run k-means on each field's processed positions and return the sites with their point counts.

    Initialization is deterministic: centroids are evenly spaced on the field's horizontal midline.
    """
    points = _get_field_points(events, missions, ZONE_PROCESSED)
    site_columns = {site: (f"x{site}", f"y{site}") for site in range(1, num_sites + 1)}
    x_range = F.max("x") - F.min("x")
    midline = (F.min("y") + F.max("y")) / 2
    init_exprs = []
    for site, (x, y) in site_columns.items():
        init_exprs += [
            (F.min("x") + x_range * ((site - 0.5) / num_sites)).alias(x),
            midline.alias(y),
        ]

    distances = F.array(
        *(squared_distance(POSITION, coords) for coords in site_columns.values())
    )
    nearest_site = F.array_position(distances, F.array_min(distances))
    update_exprs = [
        F.coalesce(
            F.avg(F.when(F.col("site") == site, F.col(axis))), F.first(name)
        ).alias(name)
        for site, coords in site_columns.items()
        for axis, name in zip(POSITION, coords)
    ]

    centroids = checkpoint(points.groupBy("field_id").agg(*init_exprs))
    can_broadcast = fits_broadcast(centroids)

    def assign_points(site_centroids: DataFrame) -> DataFrame:
        return join_lookup(
            points, site_centroids, ["field_id"], small=can_broadcast
        ).withColumn("site", nearest_site)

    for _ in range(num_iterations):
        centroids = checkpoint(
            assign_points(centroids).groupBy("field_id").agg(*update_exprs)
        )

    site_structs = [
        F.struct(
            F.lit(site).alias("site"),
            F.first(x).alias("x"),
            F.first(y).alias("y"),
            F.count_if(F.col("site") == site).alias("points"),
        )
        for site, (x, y) in site_columns.items()
    ]
    field_sites = (
        assign_points(centroids)
        .groupBy("field_id")
        .agg(F.array(*site_structs).alias("sites"))
    )
    return field_sites.select("field_id", F.inline("sites"))


def compute_work_centres(
    events: DataFrame, missions: DataFrame, fields: DataFrame
) -> DataFrame:
    """Compare the geometric median of each field's discoveries with its configured centre."""
    points = _get_field_points(events, missions, ZONE_DISCOVERED)
    centers = fields.filter(is_finite("center_x", "center_y"))
    with_centers = join_lookup(
        points, centers.select("field_id", "center_x", "center_y"), ["field_id"]
    )
    configured_distances = with_centers.groupBy("field_id").agg(
        F.avg(distance(POSITION, ("center_x", "center_y"))).alias(
            "configured_mean_distance"
        )
    )
    return compute_geometric_medians(points, "field_id").join(
        configured_distances, "field_id"
    )


def compute_geometric_medians(
    points: DataFrame, key: str, tolerance: float = 1e-4, max_iterations: int = 200
) -> DataFrame:
    """Compute each key's geometric median, to a relative ``tolerance`` on the mean distance.

    Each iteration keeps the best of several trial points: Newton steps (fast convergence),
    Weiszfeld steps (guaranteed progress) and the nearest input point (where neither converges).
    Convergence is tested on ``pull``, the norm of the mean unit vector to the key's points:
    by convexity, the ratio of mean distance to its minimum is at most (1 + pull) / (1 - pull).
    Raises `ArithmeticError` if any key has not converged after ``max_iterations``.
    """
    # Very large coordinates overflow the distance and give NaN, which more iterations cannot fix.
    is_unconverged = (F.col("pull") > tolerance / (2 + tolerance)) & ~F.isnan("pull")
    centroid = F.avg("x").alias("trial_x"), F.avg("y").alias("trial_y")
    trials = checkpoint(points.groupBy(key).agg(*centroid))
    can_broadcast = row_count_fits_broadcast(trials, trials.count() * _MAX_TRIAL_POINTS)
    offsets, metric_exprs, next_trials = _build_median_search_columns()

    medians = None
    for _ in range(max_iterations):
        with_trials = join_lookup(points, trials, [key], "inner", small=can_broadcast)
        trial_metrics = (
            with_trials.withColumns(offsets)
            .groupBy(key, "trial_x", "trial_y")
            .agg(*metric_exprs)
        )
        best_trial_expr = F.min_by(
            F.struct(*trial_metrics.columns), "mean_distance"
        ).alias("winner")
        best_trials = checkpoint(
            trial_metrics.groupBy(key).agg(best_trial_expr).select("winner.*")
        )

        converged = best_trials.filter(~is_unconverged)
        medians = converged if medians is None else medians.unionByName(converged)
        if best_trials.filter(is_unconverged).isEmpty():
            return medians.selectExpr(
                key, "points", "trial_x x", "trial_y y", "mean_distance"
            )
        trials = best_trials.filter(is_unconverged).select(key, F.inline(next_trials))
    raise ArithmeticError(
        f"Some medians are not within tolerance after {max_iterations} steps"
    )


def _get_field_points(
    events: DataFrame, missions: DataFrame, event_type: str
) -> DataFrame:
    valid_events = filter_by_event_type(events, event_type).filter(is_finite("x", "y"))
    field_points = with_field_id(valid_events.select("mission_id", "x", "y"), missions)
    return materialize(field_points.select("field_id", "x", "y").distinct())


def _trial_point(x: Column, y: Column) -> Column:
    return F.struct(x.alias("trial_x"), y.alias("trial_y"))


def _build_median_search_columns() -> tuple[dict[str, Column], list[Column], Column]:
    """Build expressions for point-to-trial offsets, trial metrics and the next trial points."""
    trial_x = F.col("trial_x")
    trial_y = F.col("trial_y")
    trial_distance = distance(POSITION, (trial_x, trial_y))
    offsets = {
        "length": trial_distance,
        "unit_x": F.try_divide(F.col("x") - trial_x, trial_distance),
        "unit_y": F.try_divide(F.col("y") - trial_y, trial_distance),
    }

    unit_x, unit_y = F.col("unit_x"), F.col("unit_y")
    gradient_norm = null_to_zero(F.hypot(F.sum(unit_x), F.sum(unit_y)))
    # Each point that coincides with the trial point can reduce the subgradient norm by up to 1.
    subgradient_norm = F.greatest(
        gradient_norm - F.count_if(F.col("length") == 0), F.lit(0.0)
    )
    metric_exprs = [
        F.count("*").alias("points"),
        F.avg("length").alias("mean_distance"),
        (subgradient_norm / F.count("*")).alias("pull"),
        F.try_divide(F.sum(unit_x) * subgradient_norm, gradient_norm).alias("force_x"),
        F.try_divide(F.sum(unit_y) * subgradient_norm, gradient_norm).alias("force_y"),
        F.sum(F.try_divide(unit_y * unit_y, "length")).alias("hessian_xx"),
        F.sum(F.try_divide(-unit_x * unit_y, "length")).alias("hessian_xy"),
        F.sum(F.try_divide(unit_x * unit_x, "length")).alias("hessian_yy"),
        F.min_by("x", "length").alias("nearest_x"),
        F.min_by("y", "length").alias("nearest_y"),
    ]

    descent_x = F.col("force_x")
    descent_y = F.col("force_y")
    xx = F.col("hessian_xx")
    xy = F.col("hessian_xy")
    yy = F.col("hessian_yy")
    determinant = xx * yy - xy * xy
    weiszfeld_step = F.try_divide(descent_x, xx + yy), F.try_divide(descent_y, xx + yy)
    newton_step = (
        F.try_divide(yy * descent_x - xy * descent_y, determinant),
        F.try_divide(xx * descent_y - xy * descent_x, determinant),
    )
    steps = [
        (*weiszfeld_step, _WEISZFELD_STEP_SIZES),
        (*newton_step, _NEWTON_STEP_SIZES),
    ]
    trials = [
        _trial_point(trial_x + step_x * step_size, trial_y + step_y * step_size)
        for step_x, step_y, step_sizes in steps
        for step_size in step_sizes
    ]
    trials.append(_trial_point(F.col("nearest_x"), F.col("nearest_y")))
    finite_trials = F.filter(
        F.array(*trials), lambda point: is_finite(point.trial_x, point.trial_y)
    )
    return offsets, metric_exprs, F.array_distinct(finite_trials)
