"""Hilbert curve sharding, so a filter on any of the clustering columns can skip most files."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from skyfurrow.functions.values import null_to_zero
from skyfurrow.llm.columns import ROW_COL, count_leading, pack_columns, unpack_columns
from skyfurrow.llm.ordering import with_global_position
from skyfurrow.scaling.hot_keys import HotGroups
from skyfurrow.scaling.ordered import OrderedGroups, group_total, sum_preceding

_INDEX_BITS = 62
_MAX_BITS_PER_DIMENSION = 12


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    *,
    bits: int = 6,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add zero-based ``curve_index``, ``shard`` and ``slot`` (position within the shard) columns.

    Each dimension is quantized into ``2**bits`` cells by exact rank, comparing numbers numerically
    and other types as strings. Rows are sorted by Hilbert index and split into contiguous ranges
    whose row counts differ by at most one, so a skewed cell spans several shards.

    Nulls map to a dimension's first cell and NaN ranks last. Within a cell, rows are ordered by
    ``id_col`` (nulls first), then by row hash; duplicate rows get adjacent positions. With fewer
    rows than shards, some shards are empty, and empty input returns no rows. Existing columns with
    the same names are overwritten.
    """
    if (
        n_shards < 1
        or not 1 <= bits <= _MAX_BITS_PER_DIMENSION
        or not 0 < bits * len(dimensions) <= _INDEX_BITS
    ):
        raise ValueError(
            f"Need a shard, a dimension, and 1 to {_MAX_BITS_PER_DIMENSION} bits each up to {_INDEX_BITS} in all"
        )
    cells = {
        f"axis_{i}": cell
        for i, cell in enumerate(_quantize_by_rank(df, dimensions, bits))
    }
    indexed = with_hilbert_index(
        pack_columns(df, id=F.col(id_col), **cells), list(cells), bits
    )
    keyed = indexed.select(
        ROW_COL, "curve_index", "id", F.xxhash64(ROW_COL).alias("tie")
    )
    ordered = with_global_position(keyed, ["curve_index", "id", "tie"])

    total_rows = max(ordered.count(), 1)
    shard = F.expr(f"CAST(position * {n_shards}BD DIV {total_rows} AS int)")
    shard_offset = F.expr(f"(shard * {total_rows}BD + {n_shards - 1}) DIV {n_shards}")
    sharded = ordered.withColumn("shard", shard)
    sharded = sharded.withColumn("slot", F.col("position") - shard_offset)
    return unpack_columns(sharded, "curve_index", "shard", "slot")


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard pruning statistics: ``n_rows`` and each dimension's ``min_`` and ``max_``."""
    min_max_exprs = [
        agg_func(name).alias(f"{prefix}_{name}")
        for name in dimensions
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    return sharded.groupBy("shard").agg(F.count("*").alias("n_rows"), *min_max_exprs)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by shard.

    Rows are already in Hilbert order, so no shuffle is needed and large shards are written by
    multiple tasks.
    """
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace integer coordinates below ``2**bits`` with their Hilbert index, ``curve_index``.

    Follows Skilling, "Programming the Hilbert curve" (2004). From the most significant bit down,
    the lower bits are inverted or swapped to undo the curve's rotation at each level.
    Interleaving the resulting bits gives the Gray code of the index.
    """
    df = df.withColumns({axis: F.col(axis).cast("bigint") for axis in axes})
    first = F.col(axes[0])
    for level in range(bits - 1, 0, -1):
        low_mask = 2**level - 1
        for axis in axes:
            coord = F.col(axis)
            is_set = F.bit_get(coord, F.lit(level)) == 1
            swap_mask = F.when(is_set, 0).otherwise(
                first.bitwiseXOR(coord).bitwiseAND(low_mask)
            )
            first_mask = F.when(is_set, low_mask).otherwise(swap_mask)
            updates = {axis: coord.bitwiseXOR(swap_mask)} | {
                axes[0]: first.bitwiseXOR(first_mask)
            }
            df = df.withColumns(updates)

    index_bits = (
        F.shiftleft(F.shiftright(axis, level).bitwiseAND(1), level * len(axes) + offset)
        for level in range(bits)
        for offset, axis in enumerate(reversed(axes))
    )
    df = df.withColumn(
        "curve_index", functools.reduce(lambda a, b: a.bitwiseOR(b), index_bits)
    )
    index = F.col("curve_index")
    for step in range((bits * len(axes)).bit_length()):
        df = df.withColumn(
            "curve_index", index.bitwiseXOR(F.shiftright(index, 2**step))
        )
    return df.drop(*axes)


def _quantize_by_rank(
    df: DataFrame, dimensions: Sequence[str], bits: int
) -> list[Column]:
    """Return one expression per dimension that maps a value to the cell containing its midrank."""
    dtypes = [
        (
            "double"
            if isinstance(df.select(name).schema[0].dataType, NumericType)
            else "string"
        )
        for name in dimensions
    ]
    values = [F.col(name).cast(dtype) for name, dtype in zip(dimensions, dtypes)]
    entries = [
        F.struct(
            F.lit(axis).alias("axis"),
            *(
                (value if t == dtype else F.lit(None)).cast(t).alias(t)
                for t in ("double", "string")
            ),
        )
        for axis, (value, dtype) in enumerate(zip(values, dtypes))
    ]
    # A dimension's cardinality can be as high as the row count, so rank each one in blocks.
    ranked = OrderedGroups.merging(
        df.select(F.inline(F.array(*entries))),
        ["axis"],
        ["double", "string"],
        F.count("*").alias("n"),
        hot=HotGroups(True, F.lit(True)),
    ).scan(before=sum_preceding("n"), total=group_total("n"))
    cell = F.floor(
        (F.col("before") + F.col("n") / 2) / F.col("total") * 2**bits
    ).alias("cell")
    min_exprs = (F.min(dtype).alias(dtype) for dtype in ("double", "string"))
    lower_bounds = sorted(ranked.rows.groupBy("axis", cell).agg(*min_exprs).collect())

    def lookup_cell(axis: int, value: Column, dtype: str) -> Column:
        axis_rows = [
            row for row in lower_bounds if row.axis == axis and row[dtype] is not None
        ]
        bounds = F.lit([row[dtype] for row in axis_rows]).cast(f"array<{dtype}>")
        insertion_point = count_leading(
            bounds, len(axis_rows), lambda bound: bound <= value
        )
        return null_to_zero(
            F.get(F.lit([row.cell for row in axis_rows]), insertion_point - 1)
        )

    return [lookup_cell(axis, *pair) for axis, pair in enumerate(zip(values, dtypes))]
