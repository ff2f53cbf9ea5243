"""Classifier features as plain DataFrames, and deterministic data splits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.values import DEFAULT_SEED, hash_uniform
from skyfurrow.operators.cleaning import drop_incomplete, select_event_columns
from skyfurrow.operators.distributions import rank_by_frequency
from skyfurrow.scaling.joins import fits_broadcast, join_lookup

LABEL = "event_type"
# The state almost fully determines the event type, so using it as a feature leaks the label.
FEATURES = ("drone_id", "zone_id", "x", "y", "battery", "state", "mode", "mission_time")
FEATURES_WITHOUT_STATE = tuple(name for name in FEATURES if name != "state")
CATEGORIES = ("state", "mode")


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Select the event columns and drop rows with missing values."""
    return drop_incomplete(select_event_columns(events))


def category_indexes(
    df: DataFrame, columns: Sequence[str] = (LABEL, *CATEGORIES)
) -> DataFrame:
    """Assign zero-based indexes to each column's values by descending frequency.

    The indexes match MLlib's ``StringIndexer`` but are returned as a DataFrame: fault dumps make
    ``state`` free text, so its distinct values may not fit in a single process's memory.
    """
    return rank_by_frequency(df, columns).select(
        "column_name", "value", F.col("position").alias("category_index"), "occurrences"
    )


def with_indexes(
    df: DataFrame, indexes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_index`` for each column by joining to a `category_indexes` table."""
    can_broadcast = fits_broadcast(indexes)
    for name in columns:
        lookup_df = indexes.filter(F.col("column_name") == name).select(
            F.col("value").try_cast(df.schema[name].dataType).alias(name),
            F.col("category_index").alias(f"{name}_index"),
        )
        df = join_lookup(df, lookup_df, [name], small=can_broadcast)
    return df


def feature_vectors(events: DataFrame) -> DataFrame:
    """Return each complete event's label and unscaled features, with categories index-encoded."""
    df = filter_complete_events(events).select(LABEL, *FEATURES)
    indexed = with_indexes(df, category_indexes(df), (LABEL, *CATEGORIES))
    input_cols = [f"{name}_index" if name in CATEGORIES else name for name in FEATURES]
    return indexed.select(
        LABEL,
        "drone_id",
        "zone_id",
        F.col(f"{LABEL}_index").alias("label"),
        F.array(*(F.col(name).cast("double") for name in input_cols)).alias("features"),
    )


def one_hot_features(events: DataFrame) -> DataFrame:
    """One-hot encode each complete event's state and mode; the rarest value maps to all zeros."""
    df = filter_complete_events(events).select("drone_id", "zone_id", *CATEGORIES)
    indexes = category_indexes(df, CATEGORIES)
    max_indexes = dict(
        indexes.groupBy("column_name").agg(F.max("category_index")).collect()
    )
    vectors = [
        _one_hot(F.col(f"{name}_index"), max_indexes.get(name, 0)).alias(f"{name}_vec")
        for name in CATEGORIES
    ]
    return with_indexes(df, indexes, CATEGORIES).select(*df.columns, *vectors)


def with_split(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    test_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') by hashing the keys, or all columns if none are given.

    Rows with equal keys get the same split, so duplicates of a training row cannot leak into the
    test set. Unlike ``randomSplit``, the assignment does not depend on partitioning.
    """
    is_test = hash_uniform(*(keys or df.columns), seed=seed) < test_fraction
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def with_fold(
    df: DataFrame, keys: Sequence[str], num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold``, from 1 to ``num_folds``, by hashing the keys."""
    return df.withColumn(
        "fold", (hash_uniform(*keys, seed=seed) * num_folds).cast("int") + 1
    )


def is_held_out() -> Column:
    """Return a predicate for rows that `with_split` assigned to the test set."""
    return F.col("split") == "test"


def _one_hot(index: Column, length: int) -> Column:
    zero = F.lit(0.0)
    full_vector = F.concat(
        F.array_repeat(zero, index),
        F.array(F.lit(1.0)),
        F.array_repeat(zero, length - index),
    )
    return F.slice(full_vector, 1, length)
