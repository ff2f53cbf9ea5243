"""Tests for the histogram-based random forest trainer used on large tables, with synthetic events."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)

from skyfurrow.jobs import models
from skyfurrow.ml import classifier, evaluation, large_forest
from skyfurrow.ml.classifier import Forest
from skyfurrow.ml.training import settled
from skyfurrow.plans import learning, live
from skyfurrow.schema import ZONE_CLAIMED, ZONE_DISCOVERED, ZONE_PROCESSED
from skyfurrow.settings import LARGE_FOREST_ROWS_KEY
from tests import made_up_tables
from tests.support import (
    time_after_start,
    assert_rows,
    make_event,
    create_events_df,
    session_settings,
)
from tests.test_models import generate_learnable_events

SMALL_FOREST = Forest(trees=6, depth=3)


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    """Force the large-table path and fail on MLlib's fit, which stores data per row and tree."""
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("fitted by MLlib")
    )
    with session_settings(spark, {LARGE_FOREST_ROWS_KEY: "0"}):
        yield


def generate_noisy_events(count: int = 1500) -> list[dict]:
    rng = random.Random(count)
    rows = [make_event(x=math.inf), make_event(x=-math.inf)]
    for n in range(count):
        state = rng.randrange(9)
        mode = rng.randrange(3)
        x = rng.random()
        score = int(state % 2 + mode % 2 + x * rng.random() * 2)
        event_type = [ZONE_DISCOVERED, ZONE_CLAIMED, ZONE_PROCESSED][score % 3]
        rows.append(
            make_event(event_type, zone_id=n, state=f"state {state}", mode=mode, x=x)
        )
    return rows


def test_cross_validation_fits_one_forest_per_fold(spark, monkeypatch):
    train_sizes = []

    def fit_spy(estimator, examples, size, classes):
        train_sizes.append(size)
        return large_forest.fit_large_forest(estimator, examples, size, classes)

    monkeypatch.setattr(classifier, "fit_large_forest", fit_spy)
    events = create_events_df(spark, generate_learnable_events())
    config = Forest(features=["battery"], trees=3)
    cv_results = evaluation.cross_validate_depth(
        events, depths=(1, 3), forest=config
    ).toPandas()
    assert len(train_sizes) == 3 and sum(train_sizes) == 2 * 600
    assert cv_results.groupby("max_depth").test_rows.sum().to_dict() == {1: 600, 3: 600}
    assert list(cv_results.chosen) == [False] * 3 + [True] * 3
    assert cv_results[cv_results.chosen].accuracy.min() > 0.9


@pytest.mark.parametrize("one_hot", [False, True])
def test_truncated_forest_matches_mllib_model_of_same_depth(spark, one_hot):
    config = replace(SMALL_FOREST, features=["x", "state", "mode"], one_hot=one_hot)
    events = create_events_df(spark, generate_noisy_events())
    shallow_model = classifier.train_classifier(events.repartition(5), config)
    with settled(events.select("event_type", *config.features)) as train_df:
        truncated_model, _ = classifier.fit_depths(train_df, config, None, [3, 4])
    test_df = create_events_df(
        spark, [*generate_noisy_events(400), make_event(state="new", mode=99)]
    )
    assert_rows(
        classifier.predict(truncated_model, test_df),
        classifier.predict(shallow_model, test_df).collect(),
    )


def test_bootstrap_samples_duplicate_rows_independently(spark, monkeypatch):
    monkeypatch.setattr(large_forest, "_BLOCK_ROWS", 100)
    events = create_events_df(
        spark, [make_event(ZONE_CLAIMED)] * 3000 + [make_event(ZONE_PROCESSED)] * 1000
    )
    assert Forest().max_rows is None
    model = classifier.train_classifier(events, Forest(features=["mode"], partitions=3))
    (probabilities,) = model.transform(events).select("_probability").first()
    assert list(probabilities) == pytest.approx([0.75, 0.25, 0], abs=0.005)


def test_tree_level_over_counter_limit_is_fitted_in_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(large_forest, "_MOST_COUNTERS", 1)
    events = create_events_df(
        spark, [make_event(f"type {n}", mode=n) for n in range(4)] * 50
    )
    model = classifier.train_classifier(
        events, replace(SMALL_FOREST, features=["mode"])
    )
    assert evaluation.accuracy(classifier.predict(model, events)).first() == (200, 1.0)


def test_classification_report_covers_all_event_types(spark, tmp_path):
    data_dir = made_up_tables.write(
        tmp_path, {"drone_events": generate_learnable_events()}
    )
    report = learning.classifier_without_state(spark, data_dir).toPandas()
    assert len(report) == 3 and report.events.sum() == 600
    assert report.test_rows.sum() == report.predicted_rows.sum()
    assert report.correct_rows.sum() > 0.9 * report.test_rows.sum()


def test_saved_model_scores_recent_events_with_unseen_modes(spark, tmp_path):
    historical_rows = generate_learnable_events()
    recent_rows = [
        row | {"received_at": time_after_start(8 * 86_400), "mode": 99}
        for row in historical_rows[:40]
    ]
    data_dir = made_up_tables.write(
        tmp_path, {"drone_events": historical_rows + recent_rows}
    )
    scored = learning.score_events_saved_model(spark, data_dir)
    expected = [(row["zone_id"], row["event_type"]) for row in recent_rows]
    assert_rows(scored.select("zone_id", "predicted_type"), expected)


def test_minority_class_with_identical_features_is_predicted_as_majority(spark):
    samples = [(ZONE_CLAIMED, 60.0)] * 3 + [
        (ZONE_PROCESSED, 60.0),
        (ZONE_DISCOVERED, 90.0),
    ]
    rows = [
        make_event(event_type, zone_id=n, battery=battery)
        for n in range(100)
        for event_type, battery in samples
    ]
    config = replace(SMALL_FOREST, features=["battery"])
    matrix = evaluation.confusion_matrix(create_events_df(spark, rows), config)
    num_zones = min(row.test_rows for row in matrix.collect())
    predicted_as_claimed = [
        (ZONE_CLAIMED, ZONE_CLAIMED, 3 * num_zones),
        (ZONE_PROCESSED, ZONE_CLAIMED, num_zones),
    ]
    assert_rows(
        matrix, [*predicted_as_claimed, (ZONE_DISCOVERED, ZONE_DISCOVERED, num_zones)]
    )


def test_loaded_model_scores_stream(spark, tmp_path):
    labeled_rows = generate_learnable_events()
    unlabeled_rows = [row | {"event_type": None} for row in labeled_rows[:30]]
    data_dir = made_up_tables.write(
        tmp_path, {"drone_events": labeled_rows + unlabeled_rows}
    )
    scored = live.stream_event_scoring(spark, data_dir)
    expected = [(row["zone_id"], row["event_type"]) for row in labeled_rows[:30]]
    assert_rows(scored.select("zone_id", "predicted_type"), expected)


def test_training_returns_all_events_and_scores_only_test_split(spark, tmp_path):
    data_dir = made_up_tables.write(
        tmp_path, {"drone_events": generate_learnable_events()}
    )
    rows = learning.train_event_classifier(spark, data_dir).collect()
    assert len(rows) == 600 and {row.split for row in rows} == {"train", "test"}
    expected = [row.event_type if row.split == "test" else None for row in rows]
    assert [row.predicted_type for row in rows] == expected


def test_feature_importances_equal_normalized_impurity_decrease(spark):
    # The root impurity is 5/8: splitting on state reduces it by 3/8 and on battery by 2/8.
    rows = [
        make_event(ZONE_DISCOVERED, state="a", battery=battery)
        for battery in (10.0, 20.0)
    ]
    rows += [
        make_event(ZONE_CLAIMED, state="b", battery=10.0),
        make_event(ZONE_PROCESSED, state="b", battery=20.0),
    ]
    ranking = evaluation.importance_ranking(
        create_events_df(spark, rows * 1000), Forest(trees=1)
    )
    importances = {
        row.feature: row.importance for row in ranking.collect() if row.importance
    }
    assert importances == pytest.approx({"state": 0.6, "battery": 0.4}, abs=0.02)


@pytest.fixture
def without_vectors(monkeypatch):
    """Fail if training or scoring assembles feature vectors only to convert them to arrays."""
    monkeypatch.setattr(
        large_forest, "vector_to_array", lambda *_: pytest.fail("built vectors")
    )


@pytest.fixture
def in_batches(monkeypatch):
    """Fail if scoring uses MLlib's row-by-row tree traversal."""
    monkeypatch.setattr(
        RandomForestClassificationModel,
        "transform",
        lambda *_: pytest.fail("scored row by row"),
    )


def test_classification_report_scores_held_out_zones_in_batches(spark, in_batches):
    events = create_events_df(spark, generate_learnable_events())
    report = evaluation.classification_report(
        events, replace(SMALL_FOREST, features=["state"])
    ).toPandas()
    assert report.events.sum() == 600 and report.test_rows.min() > 0
    assert (
        list(report.test_rows)
        == list(report.predicted_rows)
        == list(report.correct_rows)
    )


@pytest.mark.parametrize(("depth", "bins"), [(0, 32), (2, 32), (3, 32), (7, 300)])
def test_histograms_match_row_by_row_counts(depth, bins):
    rng = np.random.default_rng(depth)
    num_classes = 9
    seed = (42, 1)
    block_key = (3, 4)
    block = rng.integers([bins] * 4 + [num_classes], size=(1001, 5)).astype(
        np.min_scalar_type(bins)
    )
    nodes = np.arange(2 ** (depth + 1) - 1)
    is_split = nodes < 2**depth - 1
    tree = {
        "depth": depth,
        "feature": rng.integers(4, size=len(nodes)),
        "left": np.where(is_split, 2 * nodes + 1, nodes),
        "goes_right": (rng.random((len(nodes), bins)) < 0.5) & is_split[:, None],
        "open": nodes[~is_split],
        "tried": rng.integers(4, size=(2**depth, 2)),
    }
    random_bits = np.random.default_rng([*seed, *block_key]).integers(
        2**16, size=len(block), dtype="uint16"
    )
    expected = np.zeros((2**depth, 2, num_classes, bins), int)
    for row, sample_weight in zip(block, large_forest._TIMES_DRAWN[random_bits]):
        node = 0
        while is_split[node]:
            goes_right = tree["goes_right"][node, row[tree["feature"][node]]]
            node = tree["left"][node] + goes_right
        leaf_index = node - tree["open"][0]
        expected[
            leaf_index, [0, 1], row[-1], row[tree["tried"][leaf_index]]
        ] += sample_weight
    actual = large_forest._histograms([(block_key, block)], tree, num_classes, seed)
    assert np.array_equal(actual, expected)


def test_recent_events_model_trains_without_feature_vectors(
    spark, workspace, without_vectors
):
    historical_rows = [
        make_event(ZONE_CLAIMED, x=1.0, battery=60.0),
        make_event(ZONE_PROCESSED, x=2.0, battery=30.0),
    ]
    recent_rows = [
        row | {"received_at": time_after_start(8 * 86_400)} for row in historical_rows
    ]
    scored = models.score_recent_events(
        create_events_df(spark, historical_rows * 50 + recent_rows * 2), workspace
    )
    expected = [(ZONE_CLAIMED, ZONE_CLAIMED), (ZONE_PROCESSED, ZONE_PROCESSED)] * 2
    assert_rows(scored.select("event_type", "predicted_type"), expected)


def test_confusion_matrix_is_computed_without_feature_vectors(
    spark, without_vectors, in_batches
):
    modes = {ZONE_CLAIMED: 1, ZONE_PROCESSED: 2}
    rows = [
        make_event(event_type, zone_id=n, mode=mode)
        for n in range(100)
        for event_type, mode in modes.items()
    ]
    config = replace(SMALL_FOREST, features=["mode", "x"])
    matrix = evaluation.confusion_matrix(create_events_df(spark, rows), config)
    num_zones = matrix.first().test_rows
    assert_rows(
        matrix,
        [
            (ZONE_CLAIMED, ZONE_CLAIMED, num_zones),
            (ZONE_PROCESSED, ZONE_PROCESSED, num_zones),
        ],
    )


def test_stream_scoring_model_trains_without_feature_vectors(
    spark, tmp_path, without_vectors
):
    labeled_rows = [
        make_event(ZONE_CLAIMED, x=1.0, battery=60.0),
        make_event(ZONE_PROCESSED, x=2.0, battery=30.0),
    ]
    unlabeled_rows = [row | {"event_type": None} for row in labeled_rows]
    data_dir = made_up_tables.write(
        tmp_path, {"drone_events": labeled_rows * 50 + unlabeled_rows}
    )
    scored = live.stream_event_scoring(spark, data_dir)
    assert_rows(
        scored.select("battery", "predicted_type"),
        [(60.0, ZONE_CLAIMED), (30.0, ZONE_PROCESSED)],
    )


def test_training_scores_in_batches_and_saves_mllib_model(spark, tmp_path, in_batches):
    base_rows = [
        make_event(ZONE_CLAIMED, x=1.0, battery=60.0),
        make_event(ZONE_PROCESSED, x=2.0, battery=30.0),
    ]
    rows = [row | {"timestamp": float(n)} for n in range(100) for row in base_rows]
    data_dir = made_up_tables.write(tmp_path, {"drone_events": rows})
    result = learning.train_event_classifier(spark, data_dir, str(tmp_path / "output"))
    assert evaluation.accuracy(result.where("split = 'test'")).first().accuracy == 1.0
    loaded_model = classifier.load_model(
        spark, str(tmp_path / "output" / models.CLASSIFIER)
    )
    assert sum(classifier.feature_importances(loaded_model).values()) == pytest.approx(
        1
    )


def test_importances_preserve_column_order_without_feature_vectors(
    spark, without_vectors
):
    # `mode` is a categorical feature between two numeric ones, and the only predictive feature.
    rows = [
        make_event(ZONE_CLAIMED, state="a", mode=1),
        make_event(ZONE_PROCESSED, state="a", mode=2),
    ]
    ranking = evaluation.importance_ranking(
        create_events_df(spark, rows * 100), Forest(trees=1)
    )
    assert_rows(ranking.where("importance > 0"), [("mode", 1.0, 1)])


def test_loaded_model_scores_recent_events_in_batches(spark, workspace, in_batches):
    historical_rows = [
        make_event(ZONE_CLAIMED, x=1.0, battery=60.0),
        make_event(ZONE_PROCESSED, x=2.0, battery=30.0),
    ]
    recent_rows = [
        row | {"received_at": time_after_start(8 * 86_400), "event_type": None}
        for row in historical_rows
    ]
    scored = models.score_recent_events(
        create_events_df(spark, historical_rows * 50 + recent_rows), workspace
    )
    assert_rows(
        scored.select("battery", "predicted_type"),
        [(60.0, ZONE_CLAIMED), (30.0, ZONE_PROCESSED)],
    )
