"""Skew-resistant joins for data in which a few hot keys account for most rows."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from skyfurrow.scaling.hot_keys import (
    BucketSizes,
    HotGroups,
    bucket_id,
    find_skewed_buckets,
    detect_hot_groups,
)
from skyfurrow.settings import (
    get_broadcast_threshold,
    get_oversized_group_threshold,
    get_max_splits,
    get_shuffle_partitions,
)
from skyfurrow.sources.scratch import materialize

# Each split replicates only one bucket of the lookup table, so fine-grained splits are cheap.
_LOOKUP_SPLITS_PER_TASK = 16

_FIELD_BYTES = 8
_BUCKET = "_bucket"
_SALT = "_salt"
_KEY_HASH = "_key_hash"
_GRID_ROW = "_grid_row"
_GRID_COLUMN = "_grid_column"


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    small: bool | None = None,
    sizes: BucketSizes | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row, or a bounded number of rows, per key.

    The lookup table is broadcast if it fits the session's broadcast threshold. Otherwise both
    sides are shuffled, with hot keys salted across several tasks and their lookup rows replicated
    per salt. Size estimation evaluates ``lookup_df``, so materialize it first if it is expensive.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. With ``null_safe``, null keys
    match each other. In a loop, call `fits_broadcast` once and pass the result as ``small``.
    Skew detection evaluates ``df`` unless ``sizes`` provides its `compute_bucket_sizes` result.
    """
    if fits_broadcast(lookup_df) if small is None else small:
        return equi_join(df, F.broadcast(lookup_df), keys, how, null_safe)
    spark = df.sparkSession
    skewed_buckets = find_skewed_buckets(df, keys, _LOOKUP_SPLITS_PER_TASK, sizes)
    if not skewed_buckets:
        # Without the hint, Spark might still broadcast the table based on its compressed size.
        return equi_join(df, lookup_df.hint("merge"), keys, how, null_safe)
    salt_count_map = F.from_json(
        F.lit(json.dumps(skewed_buckets)), "map<string, bigint>"
    )
    salt_counts_df = spark.range(0, 1, numPartitions=1).select(
        F.explode(salt_count_map)
    )
    salt_counts_df = F.broadcast(
        salt_counts_df.selectExpr(f"bigint(key) AS {_BUCKET}", f"value AS {_SALT}")
    )

    def with_salt_counts(side_df: DataFrame) -> DataFrame:
        bucketed_df = side_df.withColumn(_BUCKET, bucket_id(spark, keys))
        return bucketed_df.join(salt_counts_df, _BUCKET, "left").drop(_BUCKET)

    salted_df = _assign_salt(with_salt_counts(df), _SALT)
    replicated_df = _replicate_per_salt(
        with_salt_counts(_align_key_types(lookup_df, df, keys)), _SALT
    )
    return equi_join(
        salted_df, replicated_df.hint("merge"), [*keys, _SALT], how, null_safe
    ).drop(_SALT)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    hot: HotGroups | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add each group's named aggregates as columns on its rows.

    Uses a window unless there are hot groups; pass ``hot`` to skip detection. With hot groups,
    the aggregates are computed first and joined back, so no task has to hold an entire group.
    """
    if not (hot or detect_hot_groups(df, keys)).exist:
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
    aggregated_df = df.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return join_lookup(df, materialize(aggregated_df), keys, null_safe=True)


def match_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    split: bool = True,
    tile_rows: int | None = None,
) -> DataFrame:
    """Perform a many-to-many inner equi-join.

    Each hot key is salted over a 2D grid. Left rows are assigned a grid row and replicated across
    grid columns, and right rows vice versa, so each match is produced in exactly one tile.
    Pass ``split=False`` to skip salting when `has_oversized_group` has already ruled out hot keys.
    A tile holds about ``tile_rows`` rows per side, defaulting to `get_oversized_group_threshold`.
    """
    spark = left.sparkSession
    key_hash = F.xxhash64(*keys)
    all_keys_df = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    grids_df = (
        _compute_salt_grids(all_keys_df.withColumn(_KEY_HASH, key_hash), tile_rows)
        if split
        else None
    )
    if grids_df is None or not (num_hot_keys := grids_df.count()):
        return left.join(right, list(keys))

    def with_grid_size(side_df: DataFrame) -> DataFrame:
        hashed_df = _align_key_types(side_df, all_keys_df, keys).withColumn(
            _KEY_HASH, key_hash
        )
        can_broadcast = row_count_fits_broadcast(grids_df, num_hot_keys)
        return join_lookup(hashed_df, grids_df, [_KEY_HASH], small=can_broadcast).drop(
            _KEY_HASH
        )

    salted_keys = [*keys, _GRID_ROW, _GRID_COLUMN]
    salted_left_df = _replicate_per_salt(
        _assign_salt(with_grid_size(left), _GRID_ROW), _GRID_COLUMN
    )
    salted_right_df = _replicate_per_salt(
        _assign_salt(with_grid_size(right), _GRID_COLUMN), _GRID_ROW
    )
    # Tiles are small but compute-heavy. An explicit partition count prevents AQE coalescing.
    salted_left_df = salted_left_df.repartition(
        get_shuffle_partitions(spark), *salted_keys
    )
    return salted_left_df.join(salted_right_df.hint("merge"), salted_keys).drop(
        _GRID_ROW, _GRID_COLUMN
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Estimate the size of ``df`` and return whether it fits the session's broadcast threshold."""
    threshold = get_broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return False
    return (df.agg(F.sum(F.lit(_estimate_row_bytes(df)))).first()[0] or 0) <= threshold


def row_count_fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Like `fits_broadcast`, but runs no job. Requires numeric columns and a known row count."""
    return max_rows * _estimate_row_bytes(df) <= get_broadcast_threshold(
        df.sparkSession
    )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = True,
) -> DataFrame:
    """Equi-join on ``keys``, preserving the left column order. Null-safe by default."""
    aliases = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    join_condition = " AND ".join(
        f"`{key}` {equality_op} `{alias}`" for key, alias in aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(aliases), F.expr(join_condition), how
    )
    return joined_df.drop(*aliases.values())


def _compute_salt_grids(all_keys_df: DataFrame, tile_rows: int | None) -> DataFrame:
    """Return the salt grid dimensions for each key hash that needs more than one tile."""
    spark = all_keys_df.sparkSession
    rows_per_split = tile_rows or get_oversized_group_threshold(spark)
    # A key missing from one side is still shuffled on the other, so count at least one row.
    left_count, right_count = (
        F.greatest(F.count_if(F.col("_left") == is_left), F.lit(1.0))
        for is_left in (True, False)
    )
    max_splits = F.lit(get_max_splits(spark))
    grids_df = all_keys_df.groupBy(_KEY_HASH).agg(
        F.least(F.ceil(left_count / rows_per_split), max_splits).alias(_GRID_ROW),
        F.least(F.ceil(right_count / rows_per_split), max_splits).alias(_GRID_COLUMN),
    )
    return materialize(grids_df.filter(F.col(_GRID_ROW) * F.col(_GRID_COLUMN) > 1))


def _align_key_types(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the join keys to their types in ``reference_df`` so equal keys get the same hash."""
    return df.withColumns(
        {key: F.col(key).cast(reference_df.schema[key].dataType) for key in keys}
    )


def _assign_salt(df: DataFrame, salt_col: str) -> DataFrame:
    """Replace the salt count in ``salt_col`` (null means 1) with the row's salt value."""
    # The partition id spreads duplicate rows. Neither it nor the hash depends on row order, so a
    # retried task assigns exactly the same salts.
    row_hash = F.xxhash64(F.spark_partition_id(), "*")
    return df.withColumn(salt_col, F.coalesce(F.pmod(row_hash, salt_col), F.lit(0)))


def _replicate_per_salt(df: DataFrame, salt_col: str) -> DataFrame:
    """Explode the salt count in ``salt_col`` (null means 1) into one row per salt value."""
    max_salt = F.coalesce(salt_col, F.lit(1)) - 1
    return df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), max_salt)))


def _estimate_row_bytes(df: DataFrame) -> Column | int:
    return sum(
        _estimate_value_bytes(df[field.name], field.dataType) for field in df.schema
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value).cast("bigint")
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0).cast("bigint"),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        return _FIELD_BYTES + sum(
            _estimate_value_bytes(value[f.name], f.dataType) for f in data_type
        )
    else:
        return _FIELD_BYTES
    return F.coalesce(payload_bytes, F.lit(0)) + _FIELD_BYTES
