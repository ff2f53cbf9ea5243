"""Training jobs: fit a model, evaluate it on held-out data and save it."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.clock import add_seconds, from_micros, to_micros
from skyfurrow.jobs.progress import format_metric, log_rows
from skyfurrow.ml import classifier, drift, features, forecasts
from skyfurrow.ml.classifier import PREDICTION, Forest
from skyfurrow.ml.evaluation import accuracy
from skyfurrow.ml.features import LABEL, is_held_out
from skyfurrow.operators.cleaning import drop_incomplete
from skyfurrow.sources import catalog
from skyfurrow.sources.scratch import materialize
from skyfurrow.sources.workspace import Workspace

logger = logging.getLogger(__name__)

CLASSIFIER = "event_classifier"


def train_event_classifier(
    workspace: Workspace, table: str, forest_config: Forest = Forest()
) -> DataFrame:
    """Train, evaluate and save a classifier on an 80/20 split of a catalog table's complete events.

    Returns those events with their label and split, plus predictions for the test rows.
    """
    events = features.filter_complete_events(catalog.load_table(workspace.spark, table))
    _log_training_sample(events)
    indexes = features.category_indexes(events)
    labelled = features.with_indexes(events, indexes, [LABEL]).toDF(
        *events.columns, "label"
    )
    dataset = features.with_split(labelled, events.columns)

    training = dataset.filter(~is_held_out())
    model = classifier.train_scorer(training, forest_config, indexes)
    classifier.save_model(workspace.spark, model, workspace.folder(CLASSIFIER))

    predictions = materialize(classifier.predict(model, dataset.filter(is_held_out())))
    logger.info(
        "Test accuracy: %s", format_metric(accuracy(predictions).first().accuracy, 4)
    )
    logger.info("Labels: %s", dict(enumerate(classifier.label_mapping(model))))
    examples = predictions.select(
        LABEL, PREDICTION, "drone_id", "zone_id", "battery", "state"
    )
    log_rows("Example predictions", examples)
    return training.unionByName(predictions, allowMissingColumns=True)


def score_recent_events(
    events: DataFrame, workspace: Workspace, days: int = 7
) -> DataFrame:
    """Train on older events, then score those received in the last ``days`` with the reloaded model."""
    is_recent = _is_recently_received(events, days)
    model_path = workspace.folder(CLASSIFIER)
    training = features.filter_complete_events(events.filter(~is_recent))
    classifier.save_model(
        workspace.spark, classifier.train_classifier(training), model_path
    )

    recent_events = drop_incomplete(events.filter(is_recent), features.FEATURES)
    model = classifier.load_scorer(workspace.spark, model_path)
    return classifier.predict(model, recent_events.select(LABEL, *features.FEATURES))


def inspect_training_input(
    workspace: Workspace, table: str, days: int = 7
) -> DataFrame:
    """Compute input drift between a catalog table's last ``days`` and its earlier events.

    Also logs a sample of the earlier complete events.
    """
    events = catalog.load_table(workspace.spark, table)
    is_recent = _is_recently_received(events, days)
    _log_training_sample(features.filter_complete_events(events.filter(~is_recent)))
    return drift.input_drift(drop_incomplete(events), is_recent)


def forecast_processing_time(events: DataFrame) -> DataFrame:
    """Forecast task durations and log the test MAE against a constant median baseline."""
    predictions = materialize(forecasts.processing_time_forecast(events))
    mae, baseline_mae = (
        format_metric(value, 3) for value in forecasts.duration_errors(predictions)
    )
    logger.info(
        "Mean absolute test error: %s s, against %s s for the median", mae, baseline_mae
    )
    return predictions


def forecast_abandonment(events: DataFrame) -> DataFrame:
    """Forecast abandoned claims and log the test ROC AUC."""
    return _log_ranking_metrics(forecasts.abandonment_forecast(events), "abandoned")


def forecast_failures(
    events: DataFrame, missions: DataFrame, roster: DataFrame
) -> DataFrame:
    """Forecast drone failures and log the test ROC AUC."""
    return _log_ranking_metrics(
        forecasts.failure_forecast(events, missions, roster), "failed"
    )


def _is_recently_received(events: DataFrame, days: int) -> Column:
    (cutoff_micros,) = events.agg(
        to_micros(add_seconds(F.max("received_at"), -days * 86_400))
    ).first()
    return F.coalesce(F.col("received_at") > from_micros(cutoff_micros), F.lit(False))


def _log_training_sample(df: DataFrame) -> None:
    logger.info("Schema of the training rows:\n%s", df.schema.treeString())
    log_rows("Sample of the training rows", df, limit=5)


def _log_ranking_metrics(forecast: DataFrame, label_column: str) -> DataFrame:
    predictions = materialize(forecast)
    auc = forecasts.area_under_roc(predictions, label_column)
    logger.info(
        "Test area under the ROC curve for %s: %s", label_column, format_metric(auc, 4)
    )
    return predictions
