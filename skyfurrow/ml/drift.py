"""Measure data drift between recent events and the classifier's training data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.values import null_to_zero
from skyfurrow.ml.features import CATEGORIES, LABEL
from skyfurrow.scaling.ordered import OrderedGroups, sum_preceding
from skyfurrow.sources.scratch import materialize
from skyfurrow.sources.tables import create_literal_table

# Lower bound on a bin's fraction of rows, which keeps the PSI finite when a bin is empty.
_MIN_BIN_FRACTION = 0.0001


def input_drift(
    df: DataFrame,
    is_recent: Column,
    categorical_cols: Sequence[str] = (LABEL, *CATEGORIES),
    numeric_cols: Sequence[str] = ("x", "y", "battery", "mission_time"),
    num_bins: int = 10,
) -> DataFrame:
    """Compute each column's population stability index (``psi``) for recent vs. training rows.

    Categorical columns get one bin per value; numeric columns are binned at the exact quantiles of
    the training set. ``unseen_rows`` counts recent rows in bins with no training rows. The PSI is
    null if either set is empty. A PSI above 0.25 is a common threshold for retraining.
    """
    n_training, n_recent = df.agg(F.count_if(~is_recent), F.count_if(is_recent)).first()

    def build_value_struct(name: str) -> Column:
        value, null_value = F.col(name), F.lit(None)
        category, number = (
            (value, null_value) if name in categorical_cols else (null_value, value)
        )
        fields = category.cast("string").alias("category"), number.cast("double").alias(
            "number"
        )
        return F.struct(F.lit(name).alias("column_name"), *fields)

    names = [*categorical_cols, *numeric_cols]
    unpivoted = df.select(
        is_recent.alias("is_recent"), F.inline(F.array(*map(build_value_struct, names)))
    )
    value_counts = unpivoted.groupBy("column_name", "category", "number").agg(
        F.count_if(~F.col("is_recent")).alias("training"),
        F.count_if("is_recent").alias("recent"),
    )
    ordered = OrderedGroups.of(
        materialize(value_counts), ["column_name"], ["category", "number"]
    )
    # A value's bin index is the number of complete training quantiles below it.
    bin_index = F.least(
        F.expr(f"below * {num_bins} DIV {max(n_training, 1)}"), F.lit(num_bins - 1)
    )
    binned = ordered.scan(below=sum_preceding("training")).rows.groupBy(
        "column_name", "category", F.when(F.isnotnull("number"), bin_index)
    )
    bin_counts = binned.agg(
        F.sum("training").alias("training"), F.sum("recent").alias("recent")
    )

    expected, actual = (
        F.greatest(F.col(count_col) / max(total, 1), F.lit(_MIN_BIN_FRACTION))
        for count_col, total in (("training", n_training), ("recent", n_recent))
    )
    drift = bin_counts.groupBy("column_name").agg(
        F.sum(F.when(F.col("training") == 0, F.col("recent"))).alias("unseen_rows"),
        F.sum((actual - expected) * F.log(actual / expected)).alias("psi"),
    )
    columns_df = create_literal_table(
        df.sparkSession, list(zip(names)), {"column_name": "string"}
    )
    return columns_df.join(drift, "column_name", "left").select(
        "column_name",
        F.lit(n_training).cast("bigint").alias("training_rows"),
        F.lit(n_recent).cast("bigint").alias("recent_rows"),
        null_to_zero("unseen_rows").alias("unseen_rows"),
        F.when(F.lit(n_training > 0 and n_recent > 0), F.col("psi")).alias("psi"),
    )
