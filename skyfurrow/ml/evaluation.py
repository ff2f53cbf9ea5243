"""Evaluation metrics and feature importances for the event classifier.

Entire zones are held out: events in a zone share its id and position, so splitting a zone would
leak information between the training and test sets.
"""

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.values import null_to_zero
from skyfurrow.ml.classifier import (
    PREDICTION,
    Forest,
    feature_importances,
    fit_depths,
    predict,
    train_classifier,
    train_scorer,
)
from skyfurrow.ml.features import (
    FEATURES_WITHOUT_STATE,
    LABEL,
    category_indexes,
    filter_complete_events,
    is_held_out,
    with_fold,
    with_split,
)
from skyfurrow.ml.training import settled
from skyfurrow.scaling.concurrent import run_concurrently
from skyfurrow.sources.tables import create_literal_table

FOREST_WITHOUT_STATE = Forest(features=FEATURES_WITHOUT_STATE)


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the prediction count and accuracy. Accuracy is null for empty input."""
    is_correct = F.equal_null(LABEL, PREDICTION).cast("int")
    return predictions.agg(
        F.count("*").alias("test_rows"), F.avg(is_correct).alias("accuracy")
    )


def confusion_matrix(
    events: DataFrame, forest: Forest = FOREST_WITHOUT_STATE
) -> DataFrame:
    """Count held-out events by actual and predicted type."""
    df = with_split(filter_complete_events(events), ["zone_id"])
    model = train_scorer(df.filter(~is_held_out()), forest)
    predictions = predict(model, df.filter(is_held_out()))
    return predictions.groupBy(LABEL, PREDICTION).agg(F.count("*").alias("test_rows"))


def classification_report(
    events: DataFrame, forest: Forest = FOREST_WITHOUT_STATE
) -> DataFrame:
    """Compute precision and recall for each event type on held-out zones."""
    unpivoted = confusion_matrix(events, forest).select(
        "*",
        (F.col(LABEL) == F.col(PREDICTION)).alias("is_right"),
        F.posexplode(F.array(LABEL, PREDICTION)).alias("side", "type"),
    )
    is_actual = F.col("side") == 0
    row_count = F.col("test_rows")
    count_exprs = {
        "test_rows": F.sum(F.when(is_actual, row_count)),
        "predicted_rows": F.sum(F.when(~is_actual, row_count)),
        "correct_rows": F.sum(F.when(is_actual & F.col("is_right"), row_count)),
    }
    test_counts = unpivoted.groupBy(F.col("type").alias(LABEL)).agg(
        *(c.alias(n) for n, c in count_exprs.items())
    )
    event_counts = (
        filter_complete_events(events).groupBy(LABEL).agg(F.count("*").alias("events"))
    )
    report = event_counts.join(test_counts, LABEL, "left").withColumns(
        {name: null_to_zero(name) for name in count_exprs}
    )
    return report.withColumns(
        {
            "precision": F.try_divide("correct_rows", "predicted_rows"),
            "recall": F.try_divide("correct_rows", "test_rows"),
        }
    )


def cross_validate_depth(
    events: DataFrame,
    depths: Sequence[int] = (5, 10),
    num_folds: int = 3,
    forest: Forest = FOREST_WITHOUT_STATE,
) -> DataFrame:
    """Compute accuracy per tree depth and fold. ``chosen`` flags the depth with the best mean."""
    spark = events.sparkSession
    df = with_fold(filter_complete_events(events), ["zone_id"], num_folds)
    indexes = category_indexes(df, [LABEL, *forest.categories])

    def evaluate_fold(fold: int) -> list[tuple]:
        held_out = F.col("fold") == fold
        models = fit_depths(train_df.filter(~held_out), forest, indexes, depths)
        return [
            (depth, fold, *accuracy(predict(model, df.filter(held_out))).first())
            for depth, model in zip(depths, models)
        ]

    def mean_accuracy(depth: int) -> float:
        return fmean(
            [s for d, _, _, s in results if d == depth and s is not None] or [0.0]
        )

    examples = df.select("fold", LABEL, *forest.features)
    with settled(examples, forest.max_rows, forest.partitions) as train_df:
        fold_results = run_concurrently(
            spark, evaluate_fold, range(1, num_folds + 1), width=num_folds
        )
    results = [
        result for depth_results in zip(*fold_results) for result in depth_results
    ]
    best_depth = max(sorted(depths), key=mean_accuracy)
    return create_literal_table(
        spark,
        [(*result, result[0] == best_depth) for result in results],
        {
            "max_depth": "int",
            "fold": "int",
            "test_rows": "bigint",
            "accuracy": "double",
            "chosen": "boolean",
        },
    )


def importance_ranking(events: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Train a forest on all complete events and rank its features by descending importance."""
    model = train_classifier(filter_complete_events(events), forest)
    importances = feature_importances(model, forest.features)
    ranked = sorted(importances, key=lambda feature: (-importances[feature], feature))
    return create_literal_table(
        events.sparkSession,
        [
            (feature, importances[feature], rank)
            for rank, feature in enumerate(ranked, start=1)
        ],
        {"feature": "string", "importance": "double", "rank": "int"},
    )
