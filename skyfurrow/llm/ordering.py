"""Assign global row numbers in sort order without shuffling to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfurrow.functions.values import ColumnOrName
from skyfurrow.sources.scratch import materialize

# `monotonically_increasing_id` stores the partition id above this many row-number bits.
_ROW_BITS = 33


def with_global_position(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``position``, a consecutive zero-based row number in the given sort order.

    Rows are range-partitioned, sorted and materialized with their index in the partition, so a task
    retry cannot renumber them. Only the per-partition counts are gathered and broadcast. Ties are
    broken by input partition id, which limits skew when many rows have the same sort key.
    """
    sort_keys = [*order_by, "_origin"]
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *sort_keys
    )
    sorted_df = partitioned.sortWithinPartitions(*sort_keys).drop("_origin")
    sorted_df = materialize(
        sorted_df.withColumn("position", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_range", F.shiftright("position", _ROW_BITS))

    rows_before = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offset = rows_before - F.shiftleft("_range", _ROW_BITS)
    offsets = (
        sorted_df.groupBy("_range").count().select("_range", offset.alias("_shift"))
    )
    position = (F.col("position") + F.col("_shift")).alias("position")
    return sorted_df.join(F.broadcast(offsets), "_range").select(*df.columns, position)
