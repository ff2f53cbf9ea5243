"""Tests for train/test splits, the event classifier and the forecasts, using held-out data."""

import logging
import math
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from skyfurrow.jobs import models
from skyfurrow.ml import classifier, evaluation, features, forecasts
from skyfurrow.ml.classifier import Forest
from skyfurrow.ml.training import MAX_CATEGORY_VALUES, settled
from skyfurrow.plans import learning, live, quality, shared_sql
from skyfurrow.plans.index import get_equivalent_sql, get_queries_by_name
from skyfurrow.schema import (
    ZONE_CLAIMED,
    DRONE_DISABLED,
    ZONE_DISCOVERED,
    KNOWN_EVENT_TYPES,
    ZONE_PROCESSED,
    STATES_BY_TYPE,
)
from skyfurrow.sources.tables import read_events
from tests import made_up_tables
from tests.support import (
    time_after_start,
    assert_matches_sql,
    assert_rows,
    make_event,
    create_events_df,
    get_query_plan,
    table,
)

SMALL_FOREST_PARAMS = {"trees": 8, "depth": 5}
TYPE_BY_STATE = {
    state: event_type
    for event_type, states in STATES_BY_TYPE.items()
    for state in states
}


@pytest.fixture(scope="module", autouse=True)
def observed_session(spark):
    """Make the session unserializable with an Observation, so no model can rely on serializing it."""
    spark.range(1).observe(Observation(), F.count("*")).collect()


def generate_learnable_events(count: int = 600) -> list[dict]:
    """Generate events whose type can be predicted from either battery level or state."""
    rng = random.Random(count)
    battery_by_type = {ZONE_DISCOVERED: 90, ZONE_CLAIMED: 60, ZONE_PROCESSED: 30}
    return [
        make_event(
            event_type,
            zone_id=n,
            x=rng.uniform(200, 1200),
            battery=battery_by_type[event_type] + rng.uniform(0, 9),
        )
        for n, event_type in enumerate(
            rng.choices(list(battery_by_type), [5, 3, 2], k=count)
        )
    ]


def test_split_is_proportional_per_class_and_independent_of_partitioning(
    spark, sample_dir
):
    split_df = learning.train_test_split(spark, sample_dir)
    assert_matches_sql(split_df.drop("split"), sample_dir, quality.COMPLETE_EVENTS_SQL)
    repartitioned_df = features.filter_complete_events(
        read_events(spark, sample_dir).repartition(7)
    )
    assert features.with_split(repartitioned_df).exceptAll(split_df).isEmpty()
    assert split_df.distinct().count() == split_df.drop("split").distinct().count()

    test_fraction = F.avg(features.is_held_out().cast("int"))
    for _, row_count, fraction in (
        split_df.groupBy("event_type").agg(F.count("*"), test_fraction).collect()
    ):
        assert row_count < 2000 or 0.18 < fraction < 0.22


def test_training_logs_metrics_and_saves_accurate_model(
    spark, sample_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "skyfurrow")
    result = learning.train_event_classifier(spark, sample_dir, str(tmp_path))
    labels_sql = f"SELECT event_type, label FROM ({learning.FEATURE_VECTORS_SQL})"
    assert_matches_sql(result.select("event_type", "label"), sample_dir, labels_sql)
    assert result.where("(split = 'train') <> (predicted_type IS NULL)").isEmpty()

    test_df = result.where(features.is_held_out())
    accuracy = evaluation.accuracy(test_df).first().accuracy
    assert accuracy > 0.98 and f"Test accuracy: {accuracy:.4f}" in caplog.text
    assert (
        "|-- battery: double" in caplog.text
        and "Sample of the training rows" in caplog.text
    )

    loaded_model = classifier.load_model(spark, str(tmp_path / models.CLASSIFIER))
    assert classifier.label_mapping(loaded_model)[:4] == list(KNOWN_EVENT_TYPES)
    assert_rows(
        classifier.predict(loaded_model, test_df.drop("predicted_type")),
        test_df.collect(),
    )


@pytest.mark.parametrize("one_hot", [False, True])
def test_classifier_handles_edge_case_and_unseen_values(spark, one_hot):
    malformed_rows = [
        make_event(f"type {n}", state=f"fault {n}", mode=n) for n in range(150)
    ]
    edge_cases = [make_event(state="", x=math.inf), make_event("", y=-math.inf)] * 2
    train_df = create_events_df(
        spark, generate_learnable_events() + malformed_rows + edge_cases
    )
    model = classifier.train_classifier(
        train_df, Forest(one_hot=one_hot, **SMALL_FOREST_PARAMS)
    )

    unseen_rows = [
        make_event(ZONE_DISCOVERED, battery=95.0, mode=999),
        make_event(state="new", x=-math.inf),
    ]
    first, second = classifier.predict(
        model, create_events_df(spark, unseen_rows)
    ).collect()
    assert first.predicted_type == ZONE_DISCOVERED
    assert second.predicted_type in classifier.label_mapping(model)


def test_classifier_supports_100_event_types_and_states(spark):
    common_rows = [make_event(f"type {n}", state=f"state {n}") for n in range(99)] * 21
    rare_rows = [make_event("rare", state="rare", battery=1.0)] * 20
    config = Forest(features=["state", "battery"], trees=8, depth=8)
    model = classifier.train_classifier(
        create_events_df(spark, common_rows + rare_rows), config
    )
    assert len(set(classifier.label_mapping(model))) == 100
    assert (
        classifier.predict(model, create_events_df(spark, rare_rows))
        .first()
        .predicted_type
        == "rare"
    )


def test_training_rejects_high_cardinality_categorical_feature(spark):
    events = [make_event(state=f"fault {n}") for n in range(MAX_CATEGORY_VALUES + 1)]
    with pytest.raises(ValueError, match="state has over"):
        classifier.train_classifier(
            create_events_df(spark, events), Forest(**SMALL_FOREST_PARAMS)
        )


def test_training_data_is_downsampled_and_repartitioned_in_one_shuffle(spark, capsys):
    with settled(spark.range(10_000), max_rows=1000, partitions=5) as train_df:
        assert get_query_plan(train_df, capsys).count(") Exchange") == 1
        assert 900 < train_df.count() < 1100
        assert train_df.select(F.spark_partition_id()).distinct().count() == 5


def test_airframes_are_one_hot_encoded(spark):
    airframes = [f"QX-{n}" for n in range(40)]
    roster = table(
        spark, "drone_roster", [{"model": name} for name in [*airframes, "new", None]]
    )
    indicators = forecasts.airframe_indicators(roster.where("model LIKE 'QX%'"))
    indices = [
        row.index(True) for row in roster.select(*indicators).collect() if sum(row) == 1
    ]
    assert sorted(indices[:40]) == list(range(40)) and indices[40:] == [40, 40]


def test_folds_meet_min_accuracy_and_confusion_matrix_matches_test_counts(
    spark, sample_dir, data_root
):
    cv_results = learning.classifier_cross_validation(spark, sample_dir).collect()
    assert len(cv_results) == 6 and all(result.accuracy > 0.43 for result in cv_results)

    small_dir = str(data_root / "sf0.001")
    matrix = learning.classifier_confusion_matrix(spark, small_dir)
    split_df = features.with_split(
        features.filter_complete_events(read_events(spark, small_dir)), ["zone_id"]
    )
    test_counts = split_df.where(features.is_held_out()).groupBy("event_type").count()
    assert_rows(matrix.groupBy("event_type").sum("test_rows"), test_counts.collect())


def test_saved_and_streaming_models_predict_type_implied_by_state(spark, sample_dir):
    min_accuracy_by_query = {
        learning.score_events_saved_model: 0.97,
        live.stream_event_scoring: 0.9,
    }
    for query, min_accuracy in min_accuracy_by_query.items():
        scored = [
            row
            for row in query(spark, sample_dir).collect()
            if row.state in TYPE_BY_STATE
        ]
        num_correct = sum(
            row.predicted_type == TYPE_BY_STATE[row.state] for row in scored
        )
        assert len(scored) >= 50 and num_correct >= min_accuracy * len(scored)


@pytest.mark.parametrize("size", [1, 3])
def test_classifier_trains_on_very_few_rows(spark, size):
    events = create_events_df(
        spark, [make_event(state=f"state {n}", mode=n) for n in range(size)]
    )
    model = classifier.train_classifier(events, Forest(**SMALL_FOREST_PARAMS))
    assert evaluation.accuracy(classifier.predict(model, events)).first() == (size, 1.0)


def test_training_is_independent_of_input_partitioning(spark):
    events = create_events_df(spark, generate_learnable_events())
    original_importances, repartitioned_importances = (
        classifier.feature_importances(
            classifier.train_classifier(df, Forest(**SMALL_FOREST_PARAMS))
        )
        for df in (events, events.repartition(5))
    )
    assert original_importances == pytest.approx(repartitioned_importances)


def test_recent_events_are_scored_but_excluded_from_training(spark, workspace):
    week_seconds = 7 * 86_400
    recent_rows = [
        make_event(
            "novel",
            received_at=time_after_start(week_seconds),
            state="SCOUT",
            battery=95.0,
        ),
        make_event(None, received_at=time_after_start(1), state="WORKED", battery=35.0),
        make_event(received_at=time_after_start(1), x=math.nan),
    ]
    events = create_events_df(spark, generate_learnable_events() + recent_rows * 50)
    scored = models.score_recent_events(events, workspace)
    assert_rows(
        scored.groupBy("event_type", "predicted_type").count(),
        [("novel", ZONE_DISCOVERED, 50), (None, ZONE_PROCESSED, 50)],
    )


@pytest.mark.parametrize("one_hot", [False, True])
def test_loaded_scorer_matches_mllib_including_at_split_thresholds(
    spark, tmp_path, one_hot
):
    rng = random.Random(1)
    path = str(tmp_path / "model")
    feature_grid = [
        {"state": f"state {state}", "mode": mode, "x": step / 2}
        for state in range(9)
        for mode in range(3)
        for step in range(20)
    ]
    train_samples = [
        sample
        for sample in feature_grid
        if sample["x"].is_integer() and sample["mode"] < 2
    ]
    train_df = create_events_df(
        spark,
        [
            make_event(rng.choice(KNOWN_EVENT_TYPES), **sample)
            for sample in train_samples * 3
        ],
    )
    config = Forest(one_hot=one_hot, **SMALL_FOREST_PARAMS)
    classifier.save_model(spark, classifier.train_classifier(train_df, config), path)

    edge_cases = [
        make_event(state="new", x=math.inf, drone_id=10**12),
        make_event(x=-math.inf),
    ]
    test_df = create_events_df(
        spark, [make_event(**sample) for sample in feature_grid] + edge_cases
    )
    expected = classifier.predict(classifier.load_model(spark, path), test_df).collect()
    assert len({row.predicted_type for row in expected}) > 1
    assert_rows(
        classifier.predict(classifier.load_scorer(spark, path), test_df), expected
    )


def test_classifier_without_state_beats_majority_class_baseline(spark, sample_dir):
    report = learning.classifier_without_state(spark, sample_dir).toPandas()
    test_count = report.test_rows.sum()
    assert test_count == report.predicted_rows.sum()
    assert test_count / report.events.sum() == pytest.approx(0.2, abs=0.03)
    assert (report.correct_rows.sum() - report.test_rows.max()) / test_count > 0.08


def test_cross_validation_selects_best_depth(spark):
    events = create_events_df(spark, generate_learnable_events())
    config = Forest(features=["battery"], trees=3)
    cv_results = evaluation.cross_validate_depth(
        events, depths=(1, 3), forest=config
    ).toPandas()
    assert cv_results.groupby("max_depth").test_rows.sum().to_dict() == {1: 600, 3: 600}
    assert list(cv_results.chosen) == list(cv_results.max_depth == 3)
    assert cv_results[cv_results.chosen].accuracy.min() > 0.9


def test_feature_importances_reveal_target_leakage_from_state(spark, data_root):
    ranking = learning.classifier_feature_importance(
        spark, str(data_root / "sf0.001")
    ).collect()
    assert [row["rank"] for row in ranking] == list(range(1, 9))
    assert ranking[0].feature == "state" and ranking[0].importance > 0.5
    assert sum(row.importance for row in ranking) == pytest.approx(1)


def test_stream_rerun_reuses_model_and_scores_each_event_once(spark, tmp_path):
    valid_rows = generate_learnable_events()
    invalid_type_rows = [
        row | {"event_type": event_type}
        for row in valid_rows[:30]
        for event_type in (None, "ZONE")
    ]
    rows = [*valid_rows, *invalid_type_rows, make_event(None, x=None)]
    data_dir = made_up_tables.write(tmp_path, {"drone_events": rows})
    output = tmp_path / "output"

    live.stream_event_scoring(spark, data_dir, str(output))
    model_files = set(output.glob("*/model/**/part-*"))
    scored = live.stream_event_scoring(spark, data_dir, str(output)).collect()
    assert model_files and set(output.glob("*/model/**/part-*")) == model_files
    assert [row.predicted_type for row in scored] == [
        TYPE_BY_STATE[row.state] for row in scored
    ]
    assert len(scored) == len(invalid_type_rows)


def test_duration_forecast_beats_median_baseline(spark, sample_dir):
    model_error, baseline_error = forecasts.duration_errors(
        learning.processing_time_model(spark, sample_dir)
    )
    assert model_error < 0.7 * baseline_error


def test_abandonment_risk_meets_min_auc_and_is_calibrated(spark, sample_dir):
    scored = learning.claim_abandonment_model(spark, sample_dir)
    assert forecasts.area_under_roc(scored, "abandoned") > 0.58
    calibration_bias = F.avg(F.col("risk") - F.col("abandoned").cast("int"))
    assert (
        abs(scored.where(features.is_held_out()).agg(calibration_bias).first()[0])
        < 0.03
    )


def test_failure_risk_meets_min_auc(spark, data_root):
    scored = learning.drone_failure_risk(spark, str(data_root / "sf0.1"))
    assert forecasts.area_under_roc(scored, "failed") > 0.66


TASKS_CTE = f"""
WITH {shared_sql.COMPLETE_EVENTS_CTE},
tasks AS (
    SELECT zone_id, drone_id, min(timestamp) AS claimed_at FROM complete
    WHERE event_type = 'zone_claimed' GROUP BY 1, 2
)"""
FORECAST_ROWS_SQL = {
    learning.processing_time_model: f"""{TASKS_CTE}
        SELECT zone_id, drone_id, min(timestamp - claimed_at) AS actual_sec
        FROM tasks JOIN complete USING (zone_id, drone_id)
        WHERE event_type = 'zone_processed' AND timestamp > claimed_at GROUP BY 1, 2""",
    learning.claim_abandonment_model: f"""{TASKS_CTE}
        SELECT zone_id, drone_id, NOT bool_or(event_type = 'zone_processed') AS abandoned
        FROM tasks JOIN drone_events USING (zone_id, drone_id) GROUP BY 1, 2""",
    learning.drone_failure_risk: """
        SELECT mission_id, drone_id, count(*) FILTER (event_type = 'drone_disabled') > 0 AS failed
        FROM drone_events JOIN missions USING (mission_id)
        WHERE drone_id <> -1 AND started_at IS NOT NULL GROUP BY 1, 2""",
}


@pytest.mark.parametrize("query", FORECAST_ROWS_SQL)
def test_forecasts_return_expected_rows_for_edge_case_tables(spark, awkward_dir, query):
    scored = query(spark, awkward_dir)
    assert_matches_sql(
        scored.select(scored.columns[:3]), awkward_dir, FORECAST_ROWS_SQL[query]
    )
    upper_bound = 1 if "risk" in scored.columns else 1e30
    assert all(0 <= row[-1] <= upper_bound for row in scored.collect())


def test_preflight_features_exclude_events_received_after_takeoff(spark):
    start_offsets = {1: 0, 2: 100, 3: 200, 4: 300}
    missions = [
        {"mission_id": n, "started_at": time_after_start(offset)}
        for n, offset in start_offsets.items()
    ]
    events = [
        make_event(mission_id=1, received_at=time_after_start(10)),
        make_event(DRONE_DISABLED, mission_id=1, received_at=time_after_start(200)),
        make_event(DRONE_DISABLED, mission_id=2, received_at=time_after_start(99)),
        make_event(mission_id=3, received_at=time_after_start(210)),
        make_event(mission_id=4, received_at=time_after_start(310)),
    ]
    features_df = forecasts.preflight_features(
        create_events_df(spark, events),
        table(spark, "missions", missions),
        table(spark, "drone_roster", []),
    )
    assert_rows(
        features_df.select("mission_id", "past_flights", "past_failures"),
        [(1, 0, 0), (2, 1, 0), (3, 2, 1), (4, 3, 2)],
    )


QUERIES_WITHOUT_SQL = [
    query for query in get_queries_by_name().values() if not get_equivalent_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_run_on_empty_tables(spark, empty_dir, query):
    expected_row_counts = {
        "approx_distinct_activity": 1,
        "classifier_cross_validation": 6,
        "classifier_feature_importance": 8,
    }
    assert len(query(spark, empty_dir).collect()) == expected_row_counts.get(
        query.__name__, 0
    )
