"""Training data preparation and validation shared by all models."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from skyfurrow.functions.values import DEFAULT_SEED, hash_uniform

MAX_TRAINING_ROWS = 20_000_000

# A model stores every value of a categorical feature, and its tree nodes store a count for each.
# Above this cardinality a column is considered free text, and training fails rather than merging
# distinct values.
MAX_CATEGORY_VALUES = 2000

# MLlib rejects infinities, so clamp them to this value. This is safe as trees only compare values.
_MAX_FEATURE_VALUE = "1e300D"
_MAX_PARTITION_ROWS = 4_000_000


def finite_double_sql(col_name: str) -> str:
    """Return a SQL expression that casts a numeric column to double, clamped to a finite range."""
    return f"greatest(least(double(`{col_name}`), {_MAX_FEATURE_VALUE}), -{_MAX_FEATURE_VALUE})"


def validate_cardinality(col_name: str, cardinality: int) -> None:
    """Raise ValueError if a categorical column has too many distinct values for a model."""
    if cardinality > MAX_CATEGORY_VALUES:
        raise ValueError(
            f"{col_name} has over {MAX_CATEGORY_VALUES} distinct values, too many for a model. "
            "Clean the column, or leave it out of the features."
        )


@contextmanager
def settled(
    rows: DataFrame,
    max_rows: int | None = MAX_TRAINING_ROWS,
    partitions: int | None = None,
) -> Iterator[DataFrame]:
    """Cache the rows, or a sample of about ``max_rows``, with deterministic partitioning and order.

    A forest's bootstrap samples depend on partition and row index. Fixing both makes a seeded fit
    reproducible on any cluster, even when partitions are recomputed after an executor is lost.
    """
    row_count = rows.count()
    sample_size = row_count if max_rows is None else min(row_count, max_rows)
    # Use a different seed from the train/test splits to avoid biasing the sample toward one side.
    row_hash = hash_uniform(*rows.columns, seed=DEFAULT_SEED + 1)
    sampled_df = (
        rows.filter(row_hash < sample_size / row_count)
        if row_count > sample_size
        else rows
    )
    partitioned_df = sampled_df.repartition(
        partitions or _choose_num_partitions(sample_size), row_hash
    )
    cached_df = partitioned_df.sortWithinPartitions(row_hash).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def _choose_num_partitions(rows: int) -> int:
    """Choose a low partition count, as each one stores and shuffles stats for all open tree nodes."""
    return max(
        math.ceil(math.sqrt(rows / 4000)), math.ceil(rows / _MAX_PARTITION_ROWS), 1
    )
