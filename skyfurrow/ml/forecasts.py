"""Forecasts for dispatchers: zone processing time, task abandonment and drone failure.

Each model uses only data available at prediction time, is fitted on the training set of a
deterministic split, and scores both the training and test sets.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.telemetry import in_flight, is_event_type, is_worker
from skyfurrow.functions.values import DEFAULT_SEED, finite_or_null, is_finite
from skyfurrow.ml.features import is_held_out, with_split
from skyfurrow.ml.training import (
    MAX_CATEGORY_VALUES,
    finite_double_sql,
    validate_cardinality,
    settled,
)
from skyfurrow.operators.cleaning import drop_incomplete, filter_by_event_type
from skyfurrow.scaling.joins import join_lookup
from skyfurrow.scaling.ordered import OrderedGroups, sum_preceding
from skyfurrow.schema import ZONE_CLAIMED, DRONE_DISABLED, FLIGHT_KEYS, ZONE_PROCESSED
from skyfurrow.sources.scratch import materialize

_TASK_KEY = ["zone_id", "drone_id"]
# Features of a claim event. Also the sort key for picking the first of duplicate claims.
_CLAIM_FEATURES = ("timestamp", "battery", "x", "y", "mode")

# Defaults and priors for drones with no available data.
_TYPICAL_AGE_YEARS = 2
_TYPICAL_FAILURE_RATE = 0.04
_PRIOR_FLIGHT_COUNT = 10


def processing_time_forecast(events: DataFrame) -> DataFrame:
    """Return each completed task's actual duration and the duration predicted at claim time."""
    claims = materialize(_first_claims(events))
    completions = filter_by_event_type(drop_incomplete(events), ZONE_PROCESSED).select(
        *_TASK_KEY, F.col("timestamp").alias("processed_at")
    )
    valid_completions = join_lookup(completions, claims, _TASK_KEY, "inner").filter(
        "processed_at > timestamp"
    )
    durations = valid_completions.groupBy(*claims.columns).agg(
        F.min(F.col("processed_at") - F.col("timestamp")).alias("actual_sec")
    )
    tasks = materialize(with_split(durations, ["zone_id"]))

    # Faulty clocks produce durations of years. Train on atan(log(duration / median)) to limit
    # the effect of these outliers on a leaf's mean.
    train_df = tasks.filter(~is_held_out() & is_finite("actual_sec"))
    (median,) = train_df.approxQuantile("actual_sec", [0.5], 1e-4) or [1.0]
    target = F.atan(F.log("actual_sec") - F.log(F.lit(median)))
    predictions = _with_forecast(tasks, _CLAIM_FEATURES, target, depth=8, leaf_rows=20)
    predicted_sec = F.coalesce(
        finite_or_null(median * F.exp(F.tan("forecast"))), F.lit(median)
    )
    return predictions.select(
        *_TASK_KEY, "actual_sec", "split", predicted_sec.alias("predicted_sec")
    )


def abandonment_forecast(events: DataFrame) -> DataFrame:
    """Return each task's abandonment flag and the abandonment risk predicted at claim time."""
    completed = (
        filter_by_event_type(events, ZONE_PROCESSED).select(*_TASK_KEY).distinct()
    )
    outcomes = _first_claims(events).join(
        completed.withColumn("done", F.lit(True)), _TASK_KEY, "left"
    )
    tasks = materialize(
        with_split(outcomes.withColumn("abandoned", F.isnull("done")), ["zone_id"])
    )
    predictions = _with_forecast(
        tasks, _CLAIM_FEATURES, F.col("abandoned"), depth=5, leaf_rows=100
    )
    return predictions.select(
        *_TASK_KEY, "abandoned", "split", F.col("forecast").alias("risk")
    )


def failure_forecast(
    events: DataFrame, missions: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return each flight's failure flag and the failure risk predicted before takeoff.

    Failures are too rare for a forest to learn much from a small fleet, so this model is linear.
    """
    flights = materialize(
        with_split(preflight_features(events, missions, roster), ["mission_id"])
    )
    # Short flight histories are noisy, so smooth toward the typical failure rate.
    relative_failure_rate = (
        F.col("past_failures") / _TYPICAL_FAILURE_RATE + _PRIOR_FLIGHT_COUNT
    ) / (F.col("past_flights") + _PRIOR_FLIGHT_COUNT)
    train_df = flights.filter(~is_held_out())
    features = [
        F.coalesce(F.col("age_days") / 365, F.lit(_TYPICAL_AGE_YEARS)),
        F.log(relative_failure_rate),
        F.coalesce("borrowed", F.lit(False)),
        *airframe_indicators(train_df),
    ]
    risk = _fit_logistic_risk(
        train_df, [feature.cast("double") for feature in features]
    )
    return flights.select(*FLIGHT_KEYS, "failed", "split", risk.alias("risk"))


def airframe_indicators(train_df: DataFrame) -> list[Column]:
    """Return an indicator per ``model`` in the training set, then one for unseen or null values."""
    model_rows = (
        train_df.select("model").dropna().distinct().take(MAX_CATEGORY_VALUES + 1)
    )
    validate_cardinality("model", len(model_rows))
    model_names = sorted(name for (name,) in model_rows)
    is_other = ~F.coalesce(F.col("model").isin(model_names), F.lit(False))
    return [*(F.col("model").eqNullSafe(name) for name in model_names), is_other]


def preflight_features(
    events: DataFrame, missions: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return each flight's outcome and point-in-time features from data received before takeoff."""
    flight_reports = (
        events.filter(in_flight() & is_worker())
        .groupBy(*FLIGHT_KEYS)
        .agg(
            F.min("received_at").alias("flight_known_at"),
            F.min(F.when(is_event_type(DRONE_DISABLED), F.col("received_at"))).alias(
                "failure_known_at"
            ),
        )
    )
    mission_starts = missions.select(
        "mission_id", "started_at", F.col("swarm_id").alias("flown_with")
    )
    mission_flights = join_lookup(
        materialize(flight_reports), mission_starts, ["mission_id"]
    )
    flights = materialize(join_lookup(mission_flights, roster, ["drone_id"]))

    # Merge takeoffs and report arrivals into one timeline per drone. Takeoffs sort first on ties.
    timestamp_cols = ["started_at", "flight_known_at", "failure_known_at"]
    entries = flights.select(
        "*", F.posexplode(F.array(*timestamp_cols)).alias("kind", "moment")
    )
    timeline = OrderedGroups.of(
        entries.filter(F.isnotnull("moment")),
        ["drone_id"],
        ["moment", "kind", "mission_id"],
    ).scan(
        flights=sum_preceding((F.col("kind") == 1).cast("int")),
        failures=sum_preceding((F.col("kind") == 2).cast("int")),
    )

    def exclude_current_mission(count_col: str, known_at_col: str) -> Column:
        # Clock skew can make a mission's own events arrive before its recorded start time.
        return F.col(count_col) - F.when(
            F.col(known_at_col) < F.col("started_at"), 1
        ).otherwise(0)

    takeoffs = timeline.rows.filter(F.col("kind") == 0)
    return takeoffs.select(
        *FLIGHT_KEYS,
        F.isnotnull("failure_known_at").alias("failed"),
        F.date_diff(F.to_date("started_at"), "commissioned_on").alias("age_days"),
        "model",
        (F.col("flown_with") != F.col("swarm_id")).alias("borrowed"),
        exclude_current_mission("flights", "flight_known_at").alias("past_flights"),
        exclude_current_mission("failures", "failure_known_at").alias("past_failures"),
    )


def duration_errors(predictions: DataFrame) -> tuple[float | None, float | None]:
    """Return the test-set mean absolute error of the forecast and of a training-median baseline."""
    actual = F.col("actual_sec")
    median = (
        predictions.filter(~is_held_out())
        .agg(F.percentile_approx(actual, 0.5))
        .scalar()
    )
    test_df = predictions.filter(is_held_out()).withColumn("median", median)
    mae_exprs = [
        F.avg(F.abs(actual - F.col(name))) for name in ("predicted_sec", "median")
    ]
    return tuple(test_df.agg(*mae_exprs).first())


def area_under_roc(predictions: DataFrame, label_col: str) -> float | None:
    """Return the test-set ROC AUC of ``risk``, or None unless the test set has both classes."""
    label = F.col(label_col).cast("double").alias("label")
    test_df = predictions.filter(is_held_out()).select("risk", label)
    if test_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(test_df)


def _first_claims(events: DataFrame) -> DataFrame:
    claims = filter_by_event_type(drop_incomplete(events), ZONE_CLAIMED).groupBy(
        *_TASK_KEY
    )
    return claims.agg(F.min(F.struct(*_CLAIM_FEATURES)).alias("claim")).select(
        *_TASK_KEY, "claim.*"
    )


def _fit_logistic_risk(train_df: DataFrame, features: Sequence[Column]) -> Column:
    """Fit a logistic regression for ``failed`` and return it as a column expression."""
    if train_df.isEmpty():
        return F.lit(_TYPICAL_FAILURE_RATE)
    examples = train_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("failed").cast("double"),
    )
    estimator = LogisticRegression(
        labelCol="failed", regParam=0.005, elasticNetParam=0.8
    )
    model = estimator.setMaxIter(20).fit(examples)
    terms = [
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients)
        if weight
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _with_forecast(
    df: DataFrame, features: Sequence[str], target: Column, depth: int, leaf_rows: int
) -> DataFrame:
    """Add ``forecast``, a random forest estimate of the target mean (a probability if boolean)."""
    finite_features_sql = ", ".join(
        f"{finite_double_sql(name)} AS _{name}" for name in features
    )
    feature_pipeline = PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {finite_features_sql} FROM __THIS__"),
            VectorAssembler(
                inputCols=[f"_{name}" for name in features], outputCol="features"
            ),
        ]
    )
    examples = df.filter(~is_held_out()).select(
        *features, target.cast("double").alias("label")
    )
    with settled(examples) as train_df:
        if train_df.isEmpty():
            return df.withColumn("forecast", F.lit(0.0))
        model = RandomForestRegressor(
            predictionCol="forecast",
            numTrees=20,
            maxDepth=depth,
            minInstancesPerNode=leaf_rows,
            featureSubsetStrategy="0.8",
            seed=DEFAULT_SEED,
        ).fit(feature_pipeline.transform(train_df))
    return model.transform(feature_pipeline.transform(df))
