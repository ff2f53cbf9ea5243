"""Mix sources to target weights using Pareto order sampling (Rosén, 1997)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfurrow.functions.values import null_to_zero
from skyfurrow.llm.columns import (
    index_range,
    pack_columns,
    unpack_columns,
    temp_column_name,
    word_count,
)
from skyfurrow.llm.ordering import with_global_position
from skyfurrow.scaling.joins import equi_join, join_lookup
from skyfurrow.settings import get_shuffle_partitions
from skyfurrow.sources.scratch import materialize, scratch_scope

_RANDOM_BITS = 52
_BUCKETS_PER_TASK = 16


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_copies: int = 2,
    importance: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``inclusion`` and ``copies`` to each document.

    Sizes are in words. A total of ``budget`` times the corpus size is allocated using the
    ``source`` and ``weight`` columns of ``weights``. Each target is capped at ``max_copies`` times
    the source size, and the excess is redistributed to the other sources. Each source is repeated
    in full as many times as fit into its target. The remainder is sampled without replacement,
    with a document's ``inclusion`` probability proportional to its ``importance`` and capped at 1.
    Importance defaults to log size, which favours whole documents over fragments. Documents are
    ranked by the ratio of random odds to inclusion odds. The sample size is fixed in words: the
    rank cutoff brings the source as close as possible to its target, within half a document.

    Null is treated as a regular source, and sources without a positive weight get no copies. Null
    text has size 0. Documents whose importance is not positive and finite get full copies only.
    The random draw is a hash of ``seed``, id and text, so results are deterministic regardless of
    partitioning, and duplicate rows are sampled together as one larger document. Empty input
    returns no rows, and the new columns overwrite existing columns with the same names.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "The budget cannot be negative, and max_copies must be at least 1"
        )
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), id_col, text_col), 64 - _RANDOM_BITS
    )
    size = word_count(text_col)
    raw_importance = F.log1p(size) if importance is None else importance
    packed = pack_columns(
        docs,
        source=F.col(source_col),
        size=size,
        # Use decimals so that sums do not depend on row order.
        importance=F.greatest(raw_importance.try_cast("decimal(18,9)"), F.lit(0)),
        draw=(hash_bits + 0.5) / 2**_RANDOM_BITS,
    )
    with scratch_scope() as keep:
        doc_stats = materialize(packed.select("source", "size", "importance", "draw"))
        sources = materialize(
            _allocate_source_targets(doc_stats, weights, budget, max_copies)
        )
        cutoffs = _compute_rank_cutoffs(
            _with_sampling_rank(_join_on_source(doc_stats, sources))
        )
        sources = keep(equi_join(sources, cutoffs, ["source"], "left"))
    sampled = null_to_zero((F.col("rank") <= F.col("cutoff")).cast("int"))
    planned = _with_sampling_rank(_join_on_source(packed, sources)).withColumn(
        "copies", F.col("whole") + sampled
    )
    return unpack_columns(
        planned, "size", "source_size", "target", "inclusion", "copies"
    )


def mix(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Repeat each document by its `plan_mix` copy count, keeping only the original columns."""
    original_col = temp_column_name("original")
    planned = plan_mix(docs.withColumn(original_col, F.struct("*")), weights, **options)
    return planned.select(original_col, F.explode(index_range(F.col("copies")))).select(
        f"{original_col}.*"
    )


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code-point order, nulls last."""
    sources = materialize(docs.select(F.col(source_col).alias("source")).distinct())
    weight = F.get(
        F.lit([float(w) for w in cycle]), (F.col("position") % len(cycle)).cast("int")
    )
    return with_global_position(sources, [F.asc_nulls_last("source")]).select(
        "source", weight.alias("weight")
    )


def _allocate_source_targets(
    doc_stats: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's target as full copies (``whole``) plus words to sample (``rest``)."""
    sizes = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("importance") * F.col("size").cast("int"))
        .cast("double")
        .alias("mass"),
    )
    weight = F.col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    source_weights = valid_weights.groupBy("source").agg(F.sum(weight).alias("weight"))
    sources = materialize(
        equi_join(sizes, source_weights, ["source"], "left").fillna({"weight": 0.0})
    )

    max_target = (F.col("source_size") * max_copies).cast("double")
    target = F.least(
        max_target, weight * _solve_words_per_weight(sources, max_target, budget)
    )
    full_copies = null_to_zero(F.floor(F.try_divide(target, "source_size"))).cast("int")
    remainder = target - full_copies * F.col("source_size")
    return sources.withColumns(
        {"target": target, "whole": full_copies, "rest": remainder}
    ).drop("weight")


def _solve_words_per_weight(
    sources: DataFrame, max_target: Column, budget: float
) -> float:
    """Solve for words per unit weight, redistributing capped sources' excess until convergence."""
    rate = 0.0
    while True:
        is_capped = max_target <= F.col("weight") * rate
        remaining = F.sum("source_size") * float(budget) - null_to_zero(
            F.sum(F.when(is_capped, max_target))
        )
        next_rate = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


def _join_on_source(df: DataFrame, sources: DataFrame, how: str = "left") -> DataFrame:
    return join_lookup(df, sources, ["source"], how, null_safe=True)


def _with_sampling_rank(df: DataFrame) -> DataFrame:
    """Add ``inclusion`` and ``rank``, the odds ratio Q mapped to [0, 1] as Q / (1 + Q)."""
    uncapped_prob = F.try_divide(F.col("rest") * F.col("importance"), "mass")
    prob, draw = F.col("inclusion"), F.col("draw")
    q_numerator = draw * (1 - prob)
    q_denominator = (1 - draw) * prob
    with_inclusion = df.withColumn(
        "inclusion", F.least(F.greatest(uncapped_prob, F.lit(0.0)), F.lit(1.0))
    )
    return with_inclusion.withColumn(
        "rank", q_numerator / (q_numerator + q_denominator)
    )


def _compute_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Compute the highest rank to sample from each source without a full sort.

    Sizes are first aggregated into narrow rank buckets. Only the bucket in which the target is
    reached is then sorted, and it holds a small fraction of one task's rows.
    """
    n_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(ranked.sparkSession)
    bucketed = ranked.filter(F.col("inclusion") > 0).withColumn(
        "band", F.floor(F.col("rank") * n_buckets)
    )
    needed_buckets = _cumulative_sizes(bucketed, "band").filter(
        F.col("before") < F.col("rest")
    )
    last_buckets = needed_buckets.groupBy("source").agg(
        F.max("band").alias("last_band"), F.max("before").alias("settled")
    )
    boundary_rows = _join_on_source(bucketed, materialize(last_buckets), "inner")
    boundary_rows = boundary_rows.filter(F.col("band") == F.col("last_band"))
    boundary_rows = boundary_rows.withColumn("rest", F.col("rest") - F.col("settled"))

    reduces_error = F.col("before") + F.col("size") / 2 <= F.col("rest")
    max_sampled_rank = F.max(F.when(reduces_error, F.col("rank")))
    below_min_rank = F.min("rank") * (1 - 2.0**-53)
    cutoff = F.coalesce(max_sampled_rank, below_min_rank).alias("cutoff")
    return _cumulative_sizes(boundary_rows, "rank").groupBy("source").agg(cutoff)


def _cumulative_sizes(df: DataFrame, order_col: str) -> DataFrame:
    """Sum sizes by source and ``order_col``, adding the exclusive running total as ``before``."""
    sizes = df.groupBy("source", "rest", order_col).agg(F.sum("size").alias("size"))
    running_total = F.sum("size").over(Window.partitionBy("source").orderBy(order_col))
    return sizes.withColumn("before", running_total - F.col("size"))
