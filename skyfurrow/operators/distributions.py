"""Exact frequency ranks, quantiles and box plots for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. These operators
use value counts and cumulative sums instead, which can be distributed across tasks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.values import round_for_comparison, is_finite, null_to_zero
from skyfurrow.scaling.ordered import (
    OrderedGroups,
    group_max,
    group_total,
    sum_preceding,
)
from skyfurrow.sources.scratch import materialize

# The 1-based rank of quantile p among n sorted values. Chart libraries use Hazen's method for
# box plots; SQL's ``percentile`` uses the linear method.
QUANTILE_RANKS: dict[str, Callable[[Column, float], Column]] = {
    "hazen": lambda n, p: n * p + 0.5,
    "linear": lambda n, p: (n - 1) * p + 1,
}

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_IQR_MULTIPLIER = 1.5


def rank_by_frequency(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank each column's non-null values, cast to strings, by descending frequency from 0.

    Ties are broken by code-point order. ``total`` is the number of non-null values in the column.
    """
    value_structs = [
        F.struct(
            F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value")
        )
        for name in columns
    ]
    counts = materialize(
        df.select(F.inline(F.array(*value_structs)))
        .filter(F.isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("occurrences"))
    )
    ordered = OrderedGroups.of(
        counts.withColumn("rarity", -F.col("occurrences")),
        ["column_name"],
        ["rarity", "value"],
    )
    ranked = ordered.scan(
        position=sum_preceding(1), total=group_total("occurrences")
    ).rows
    return ranked.withColumn("position", F.col("position").cast("int")).drop("rarity")


def compute_exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    method: str = "linear",
) -> DataFrame:
    """Compute the count ``n``, ``mean`` and named quantiles of each group's finite values."""
    counts = _compute_counts_with_quantiles(
        df, group_cols, value_col, probabilities, method
    )
    return counts.groupBy(*group_cols, "n").agg(
        (F.sum(F.col("value") * F.col("count")) / F.col("n")).alias("mean"),
        *(F.first(name).alias(name) for name in probabilities),
    )


def compute_box_plot_stats(
    df: DataFrame, group_col: str, value_col: str, method: str = "hazen"
) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts per group.

    Whiskers extend to the furthest values within 1.5 interquartile ranges of the box.
    """
    counts = _compute_counts_with_quantiles(
        df.filter(F.isnotnull(group_col)), [group_col], value_col, _QUARTILES, method
    )
    fence_offset = (F.col("q3") - F.col("q1")) * _IQR_MULTIPLIER
    fences = round_for_comparison(F.col("q1") - fence_offset), round_for_comparison(
        F.col("q3") + fence_offset
    )
    flagged = counts.withColumn("fits", round_for_comparison("value").between(*fences))
    is_inlier = F.col("fits")
    return flagged.groupBy(group_col, "n", *_QUARTILES).agg(
        F.min(F.when(is_inlier, F.col("value"))).alias("low_whisker"),
        F.max(F.when(is_inlier, F.col("value"))).alias("high_whisker"),
        null_to_zero(F.sum(F.when(~is_inlier, F.col("count")))).alias("outliers"),
    )


def _compute_counts_with_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    method: str,
) -> DataFrame:
    """Return each distinct ``value`` with its ``count`` and its group's ``n`` and quantiles."""
    finite_df = df.filter(is_finite(value_col))
    counts = materialize(
        finite_df.groupBy(*group_cols, F.col(value_col).alias("value")).count()
    )
    ordered = OrderedGroups.of(counts, group_cols, ["value"])
    cumulative_counts = ordered.scan(
        below=sum_preceding("count"), n=group_total("count")
    )

    interpolation_bounds, quantiles = {}, {}
    for name, probability in probabilities.items():
        rank = F.greatest(QUANTILE_RANKS[method](F.col("n"), probability), F.lit(1.0))
        for side, integer_rank in [("lower", F.floor(rank)), ("upper", F.ceil(rank))]:
            candidate_value = F.when(F.col("below") < integer_rank, F.col("value"))
            interpolation_bounds[f"{name}_{side}"] = group_max(candidate_value)
        lower = F.col(f"{name}_lower")
        upper = F.col(f"{name}_upper")
        quantiles[name] = lower + (upper - lower) * (rank - F.floor(rank))
    return cumulative_counts.scan(**interpolation_bounds).rows.withColumns(quantiles)
