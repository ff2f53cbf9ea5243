"""Queries for feature engineering, model training and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from skyfurrow.jobs import batch, models
from skyfurrow.ml import evaluation, features
from skyfurrow.plans import shared_sql as sql
from skyfurrow.sources.tables import read_events, read_tables, resolve_table_path
from skyfurrow.sources.workspace import Workspace

_INDEXES = f"""{sql.COMPLETE_EVENTS_CTE},
indexes AS (
    SELECT column_name, value,
        row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT - 1
            AS category_index,
        count(*) AS occurrences
    FROM (
        SELECT unnest(['event_type', 'state', 'mode']) AS column_name,
            unnest([event_type, state, mode::VARCHAR]) AS value
        FROM complete
    )
    GROUP BY column_name, value
),
indexed AS (
    SELECT complete.*, t.category_index AS label, s.category_index AS state_index,
        m.category_index AS mode_index
    FROM complete
        JOIN indexes t ON t.column_name = 'event_type' AND t.value = event_type
        JOIN indexes s ON s.column_name = 'state' AND s.value = state
        JOIN indexes m ON m.column_name = 'mode' AND m.value = mode::VARCHAR
)"""


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category index the classifier uses for each event type, state and mode."""
    return features.category_indexes(
        features.filter_complete_events(read_events(spark, data_dir))
    )


CATEGORY_INDEXES_SQL = f"WITH {_INDEXES} SELECT * FROM indexes"


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's label and eight-element feature vector for each complete event."""
    return features.feature_vectors(read_events(spark, data_dir))


FEATURE_VECTORS_SQL = f"""
WITH {_INDEXES}
SELECT event_type, drone_id, zone_id, label,
    [drone_id, zone_id, x, y, battery, state_index, mode_index, mission_time]::DOUBLE[] AS features
FROM indexed
"""


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each complete event's state and mode for use in linear models."""
    return features.one_hot_features(read_events(spark, data_dir))


ONE_HOT_FEATURES_SQL = f"""
WITH {_INDEXES}
SELECT drone_id, zone_id, state, mode,
    list_transform(range(last_state), lambda i: (i = state_index)::DOUBLE) AS state_vec,
    list_transform(range(last_mode), lambda i: (i = mode_index)::DOUBLE) AS mode_vec
FROM (
    SELECT *, max(state_index) OVER () AS last_state, max(mode_index) OVER () AS last_mode
    FROM indexed
)
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign complete events to a deterministic 80/20 train/test split."""
    return features.with_split(
        features.filter_complete_events(read_events(spark, data_dir))
    )


def classifier_input_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inspect the classifier's training data and measure the last week's drift from it (PSI)."""
    workspace = Workspace.at(spark, output_dir)
    table = batch.register_parquet_events(
        resolve_table_path(spark, data_dir, "drone_events"), workspace
    )
    return models.inspect_training_input(workspace, table)


CLASSIFIER_INPUT_DRIFT_SQL = f"""
WITH {sql.COMPLETE_EVENTS_CTE},
names AS (SELECT ['event_type', 'state', 'mode', 'x', 'y', 'battery', 'mission_time'] AS names),
sided AS (
    SELECT *, received_at > (SELECT max(received_at) FROM drone_events) - INTERVAL 7 DAY AS recent
    FROM complete
),
entries AS (
    SELECT recent, unnest((FROM names)) AS column_name,
        unnest([event_type, state, mode::VARCHAR]) AS category,
        unnest([NULL, NULL, NULL, x, y, battery, mission_time]) AS number
    FROM sided
),
cuts AS (
    SELECT column_name,
        list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS cuts
    FROM (
        SELECT column_name, list(number ORDER BY number) AS sorted
        FROM entries WHERE NOT recent GROUP BY column_name
    )
),
bins AS (
    SELECT column_name, count(*) FILTER (NOT recent) AS earlier, count(*) FILTER (recent) AS later,
        greatest(earlier / sum(earlier) OVER (PARTITION BY column_name), 0.0001) AS t,
        greatest(later / sum(later) OVER (PARTITION BY column_name), 0.0001) AS r
    FROM entries LEFT JOIN cuts USING (column_name)
    GROUP BY column_name, category, len(list_filter(cuts, lambda cut: cut < number))
)
SELECT column_name, coalesce(sum(earlier), 0)::BIGINT AS training_rows,
    coalesce(sum(later), 0)::BIGINT AS recent_rows,
    coalesce(sum(later) FILTER (earlier = 0), 0)::BIGINT AS unseen_rows,
    CASE WHEN training_rows > 0 AND recent_rows > 0 THEN sum((r - t) * ln(r / t)) END AS psi
FROM (SELECT unnest(names) AS column_name FROM names) LEFT JOIN bins USING (column_name)
GROUP BY column_name
"""


def train_event_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and save the random forest event type classifier, and return predictions."""
    workspace = Workspace.at(spark, output_dir)
    table = batch.register_parquet_events(
        resolve_table_path(spark, data_dir, "drone_events"), workspace
    )
    return models.train_event_classifier(workspace, table)


def score_events_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the last week's events with a saved model trained only on earlier events."""
    return models.score_recent_events(
        read_events(spark, data_dir), Workspace.at(spark, output_dir)
    )


def classifier_without_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report classifier precision and recall, excluding ``state`` to avoid target leakage."""
    return evaluation.classification_report(read_events(spark, data_dir))


def classifier_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for the event type classifier without the ``state`` feature."""
    return evaluation.confusion_matrix(read_events(spark, data_dir))


def classifier_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the tree depth using three-fold cross-validation grouped by zone."""
    return evaluation.cross_validate_depth(read_events(spark, data_dir))


def classifier_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the classifier's features by importance to help detect target leakage."""
    return evaluation.importance_ranking(read_events(spark, data_dir))


def processing_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a zone's processing time in seconds using only the claim event."""
    return models.forecast_processing_time(read_events(spark, data_dir))


def claim_abandonment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether a claimed zone will need another drone using only the claim event."""
    return models.forecast_abandonment(read_events(spark, data_dir))


def drone_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether a drone will fail on its next mission based on its age and history."""
    tables = read_tables(spark, data_dir, "drone_events", "missions", "drone_roster")
    return models.forecast_failures(*tables)
