"""Running aggregates over ordered groups of any size.

Spark processes each window partition in a single task, regardless of size. `OrderedGroups`
therefore isolates hot groups, range-partitions them into blocks, scans each block independently
and combines the result with the carry-in from the group's other blocks. All other groups use a
regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyfurrow.functions.values import ColumnOrName, column, null_to_zero
from skyfurrow.scaling.hot_keys import HotGroups, detect_hot_groups
from skyfurrow.scaling.joins import equi_join
from skyfurrow.settings import get_max_splits
from skyfurrow.sources.scratch import materialize

Aggregate = Callable[[Column], Column]
Combine = Callable[[Column, Column], Column]

_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class WindowScan:
    """A window computation that can be evaluated block by block.

    ``summarize`` reduces a block to a partial aggregate. ``over`` evaluates the scan over an
    ordered window of rows or partial aggregates. ``combine`` merges the carry-in from other blocks
    with the block-local result.
    """

    value: Column
    summarize: Aggregate
    over: Callable[[Column, WindowSpec], Column]
    combine: Combine


def sum_preceding(value: ColumnOrName | int) -> WindowScan:
    """Build a scan for the sum of the group's preceding rows, which is 0 for the first row."""
    return _preceding_rows_scan(
        value, F.sum, lambda carry, local: null_to_zero(carry) + null_to_zero(local)
    )


def min_preceding(value: ColumnOrName) -> WindowScan:
    """Build a scan for the minimum non-null value in the group's preceding rows."""
    return _preceding_rows_scan(value, F.min, F.least)


def max_preceding(value: ColumnOrName) -> WindowScan:
    """Build a scan for the maximum non-null value in the group's preceding rows."""
    return _preceding_rows_scan(value, F.max, F.greatest)


def group_total(value: ColumnOrName) -> WindowScan:
    """Build a scan for the sum over all rows in the group."""
    return WindowScan(
        column(value),
        F.sum,
        _running_aggregate(Window.unboundedFollowing, F.sum),
        F.coalesce,
    )


def group_max(value: ColumnOrName) -> WindowScan:
    """Build a scan for the maximum non-null value in the group."""
    return WindowScan(
        column(value),
        F.max,
        _running_aggregate(Window.unboundedFollowing, F.max),
        F.coalesce,
    )


def _preceding_rows_scan(
    value: ColumnOrName | int, agg_fn: Aggregate, combine_fn: Combine
) -> WindowScan:
    return WindowScan(column(value), agg_fn, _running_aggregate(-1, agg_fn), combine_fn)


def _running_aggregate(
    frame_end: int, agg_fn: Aggregate
) -> Callable[[Column, WindowSpec], Column]:
    return lambda value, window: agg_fn(value).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _adjacent_row_scan(
    row_struct: Column, boundary_fn: Aggregate, offset_fn: Aggregate
) -> WindowScan:
    return WindowScan(
        row_struct,
        boundary_fn,
        lambda value, window: offset_fn(value).over(window),
        lambda carry, local: F.coalesce(local, carry),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which is unique within a group.

    `of` and `merging` detect hot groups unless ``hot`` is provided. Pass it when it can be
    computed from a cheaper DataFrame; it may be based on a subset of the keys.
    """

    keys: Sequence[str]
    order: Sequence[str]
    _whole_groups: DataFrame
    _blocks: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot: HotGroups | None = None,
    ) -> OrderedGroups:
        """Build ordered groups from rows that are already unique on the key and order columns."""
        hot = hot or detect_hot_groups(df, keys)
        if not hot.exist:
            return cls(keys, order, df, None)
        blocks_df = _assign_range_blocks(df.filter(hot.contain), [*keys, *order])
        return cls(keys, order, df.filter(~hot.contain), blocks_df)

    @classmethod
    def merging(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *aggregates: Column,
        hot: HotGroups | None = None,
    ) -> OrderedGroups:
        """Build ordered groups, deduplicating on the key and order columns using ``aggregates``."""

        def deduplicate(subset_df: DataFrame) -> DataFrame:
            if aggregates:
                return subset_df.groupBy(*keys, *order).agg(*aggregates)
            return subset_df.select(*keys, *order).distinct()

        hot = hot or detect_hot_groups(df, keys)
        blocks_df = None
        if hot.exist:
            blocks_df = _assign_range_blocks(
                deduplicate(df.filter(hot.contain)), [*keys, *order]
            )
            df = df.filter(~hot.contain)
        # Repartition once so that deduplication and the window scans share a single shuffle.
        return cls(keys, order, deduplicate(df.repartition(*keys)), blocks_df)

    @classmethod
    def in_blocks(
        cls, df: DataFrame, keys: Sequence[str], block_col: str, order: Sequence[str]
    ) -> OrderedGroups:
        """Build groups from existing blocks, such as file splits, sorted first by ``block_col``."""
        blocks_df = df.withColumn(_BLOCK_COLUMN, F.struct(*keys, block_col))
        return cls(keys, [block_col, *order], df.filter(F.lit(False)), blocks_df)

    @property
    def rows(self) -> DataFrame:
        """All rows, including the columns added by scans."""
        if self._blocks is None:
            return self._whole_groups
        return self._whole_groups.unionByName(self._blocks.drop(_BLOCK_COLUMN))

    def with_previous(self, *columns: str) -> OrderedGroups:
        """Add ``previous``: a struct of the preceding row's order columns and ``columns``."""
        return self.scan(
            previous=_adjacent_row_scan(F.struct(*self.order, *columns), F.max, F.lag)
        )

    def with_next(self, *columns: str) -> OrderedGroups:
        """Add ``next``: a struct of the following row's order columns and ``columns``."""
        return self.scan(
            next=_adjacent_row_scan(F.struct(*self.order, *columns), F.min, F.lead)
        )

    def scan(self, **scans: WindowScan) -> OrderedGroups:
        """Add one column per scan, named after its keyword argument."""
        null_carry_df = self._whole_groups.withColumns(
            dict.fromkeys(scans, F.lit(None))
        )
        scanned_groups = replace(
            self, _whole_groups=self._scanned(null_carry_df, self.keys, scans)
        )
        if self._blocks is None:
            return scanned_groups
        block_keys = [_BLOCK_COLUMN, *self.keys]
        with_carry_df = equi_join(
            self._blocks, F.broadcast(self._carries(scans)), block_keys, "left"
        )
        return replace(
            scanned_groups, _blocks=self._scanned(with_carry_df, block_keys, scans)
        )

    def _scanned(
        self, df: DataFrame, partition_cols: Sequence[str], scans: dict[str, WindowScan]
    ) -> DataFrame:
        """Replace the carry-in value in each scan's column with the final scan result."""
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        result_cols = {
            name: scan.combine(F.col(name), scan.over(scan.value, window))
            for name, scan in scans.items()
        }
        return df.withColumns(result_cols)

    def _carries(self, scans: dict[str, WindowScan]) -> DataFrame:
        """Compute per-block carry-in values for groups that may span multiple blocks.

        Only the last group in a block can continue into the next, so the result has at most two
        rows per block. The block count is set by configuration and does not depend on the data.
        """
        last_groups_df = self._blocks.groupBy(_BLOCK_COLUMN).agg(
            F.max(F.struct(*self.keys)).alias("_last")
        )
        boundary_groups_df = equi_join(
            self._blocks,
            F.broadcast(last_groups_df.select("_last.*")),
            self.keys,
            "semi",
        )
        partial_aggs_df = boundary_groups_df.groupBy(_BLOCK_COLUMN, *self.keys).agg(
            *(scan.summarize(scan.value).alias(name) for name, scan in scans.items())
        )
        window = Window.partitionBy(*self.keys).orderBy(_BLOCK_COLUMN)
        return partial_aggs_df.withColumns(
            {name: scan.over(F.col(name), window) for name, scan in scans.items()}
        )


def _assign_range_blocks(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Assign block ids by range partition. Materialize them, as range bounds vary between runs."""
    partitioned_df = df.repartitionByRange(get_max_splits(df.sparkSession), *sort_cols)
    return materialize(partitioned_df.withColumn(_BLOCK_COLUMN, F.spark_partition_id()))


def rank_top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with a leading 1-based ``rank``. Each task emits only its top k."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("rank"), "*")
