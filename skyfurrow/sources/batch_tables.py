"""Parquet tables with exactly-once writes per batch id.

Each batch writes to its own directory and is committed once Spark writes the ``_SUCCESS`` marker.
Partial writes are therefore invisible to readers, and replaying a committed batch is a no-op.
No table format beyond plain Parquet is required.

A run deletes only the obsolete directories that it created. Those from earlier runs get a
`SUPERSEDED_MARKER` file instead, which tells storage administrators they are safe to delete.
"""

import math
import re
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyfurrow.scaling.joins import equi_join, join_lookup
from skyfurrow.sources import folders
from skyfurrow.sources.scratch import materialize
from skyfurrow.sources.tables import create_empty_table

SUPERSEDED_MARKER = "_SUPERSEDED"

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_NUM_TIERS = 5


class Partition(NamedTuple):
    """The location of one batch's rows for a single partition value."""

    batch_id: int
    value: str
    folder: str


class BatchLog:
    """An append-only table containing the rows of all committed batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition_by = partition_by
        self._own_folders: dict[int, folders.OwnedFolder] = {}

    def batches(self, before: float = math.inf) -> list[int]:
        """Return the committed batch ids below ``before``, oldest first."""
        return [batch_id for batch_id in self._marked("_SUCCESS") if batch_id < before]

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return folders.exists(self._spark, f"{self._folder(batch_id)}/_SUCCESS")

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed."""
        if self.has(batch_id):
            return
        batch_dir = self._folder(batch_id)
        if not folders.exists(self._spark, batch_dir):
            self._own_folders[batch_id] = folders.OwnedFolder(self._spark, batch_dir)
        schema = StructType.fromDDL(self._schema)
        typed_df = df.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in schema
            )
        )
        writer = typed_df.write.mode("overwrite").options(**_SUCCESS_MARKER_OPTIONS)
        writer.parquet(batch_dir, partitionBy=self._partition_by)

    def partitions(self, value: str = "*") -> list[Partition]:
        """List the partitions of all committed batches, optionally filtered by partition value."""
        pattern = (
            f"{folders.escape_glob(self._path)}/batch=*/{self._partition_by}={value}"
        )
        committed_ids = set(self.batches())
        matches = (
            re.search(r"batch=(-?\d+)/\w+=([^/]*)$", partition_dir)
            for partition_dir in folders.glob_paths(self._spark, pattern)
        )
        return [
            Partition(int(m[1]), m[2], m.string)
            for m in matches
            if int(m[1]) in committed_ids
        ]

    def release_partition(self, batch_id: int, value: str) -> None:
        """Expire a single partition of a batch; see `release`."""
        partition_name = f"{self._partition_by}={value}"
        if batch_id in self._own_folders:
            self._own_folders[batch_id].remove(partition_name)
        elif folders.exists(
            self._spark, partition_dir := f"{self._folder(batch_id)}/{partition_name}"
        ):
            folders.touch(self._spark, f"{partition_dir}/{SUPERSEDED_MARKER}")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        if not batch_ids:
            return create_empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *map(self._folder, batch_ids)
        )

    def latest(self, before: float = math.inf) -> DataFrame:
        """Read only the latest batch, for small tables that each batch rewrites in full."""
        return self.read(self.batches(before)[-1:])

    def release(self, before: int) -> None:
        """Expire batches with ids below ``before``.

        Batches created by this instance are deleted; the rest are marked as superseded.
        """
        for batch_id in [
            owned_id for owned_id in self._own_folders if owned_id < before
        ]:
            self._own_folders.pop(batch_id).remove()
        for batch_id in set(self.batches(before)).difference(
            self._marked(SUPERSEDED_MARKER)
        ):
            folders.touch(self._spark, f"{self._folder(batch_id)}/{SUPERSEDED_MARKER}")

    def release_old(self, num_retained: int = 10) -> None:
        """Expire all but the latest ``num_retained`` batches, which slow readers may still need."""
        if batch_ids := self.batches():
            self.release(before=batch_ids[-num_retained:][0])

    def _marked(self, marker: str) -> list[int]:
        marker_paths = folders.glob_paths(
            self._spark, f"{folders.escape_glob(self._path)}/batch=*/{marker}"
        )
        return sorted(
            int(re.search(rf"batch=(-?\d+)/{marker}$", path)[1])
            for path in marker_paths
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/batch={batch_id}"


class TieredLog:
    """A `BatchLog` with tiered compaction, so its full history is read from a few directories.

    Every ``fan_in`` batches are compacted into a run sorted by ``sorted_by``, every ``fan_in`` runs
    into a larger run, and so on. Each row is rewritten once per tier, and filters on the sort
    column skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        sorted_by: str,
        fan_in: int = 16,
    ) -> None:
        tier_paths = [path, *(f"{path}_tier_{n}" for n in range(1, _NUM_TIERS))]
        self._tiers = [BatchLog(spark, tier_path, schema) for tier_path in tier_paths]
        self._sorted_by = sorted_by
        self._fan_in = fan_in

    def is_empty(self, before: float) -> bool:
        """Return whether there are no committed batches with ids below ``before``."""
        return not any(self._parts(before))

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the committed batches with ids below ``before``, or all of them by default."""
        tier_dfs = (
            tier.read(batch_ids)
            for tier, batch_ids in zip(self._tiers, self._parts(before))
        )
        return reduce(DataFrame.union, tier_dfs)

    def written_by(self, batch_id: int) -> DataFrame:
        """Read the batch that was just written."""
        return self._tiers[0].read([batch_id])

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed, then compact earlier batches if due."""
        self._tiers[0].write(batch_id, df.sortWithinPartitions(self._sorted_by))
        for level, (tier, next_tier) in enumerate(zip(self._tiers, self._tiers[1:])):
            batch_ids = self._parts(batch_id)[level]
            if len(batch_ids) < self._fan_in:
                break
            next_tier.write(
                batch_ids[-1], tier.read(batch_ids).orderBy(self._sorted_by)
            )
            # Readers may still be using the directories just compacted, so expire only older ones.
            tier.release(before=batch_ids[0])

    def _parts(self, before: float) -> list[list[int]]:
        """Return each tier's batch ids that have not been compacted into a higher tier.

        A compacted run is identified by the id of its last batch.
        """
        ids_by_tier, compacted_through = [], -math.inf
        for tier in reversed(self._tiers):
            ids_by_tier.insert(
                0,
                [
                    batch_id
                    for batch_id in tier.batches(before)
                    if batch_id > compacted_through
                ],
            )
            compacted_through = max(ids_by_tier[0], default=compacted_through)
        return ids_by_tier


class KeyedTable:
    """A merge-on-read table with one row per key, where each batch writes only changed rows.

    Reads return the latest version of each key. Every ``snapshot_every`` batches, the changes are
    compacted into a snapshot sorted by key. This bounds the number of versions per key and lets
    per-batch lookups skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ) -> None:
        versioned_schema = f"{schema}, _batch bigint, _deleted boolean"
        self._changes = BatchLog(spark, f"{path}/changes", versioned_schema)
        self._snapshots = BatchLog(spark, f"{path}/snapshots", versioned_schema)
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def last_batch(self, before: float = math.inf) -> int | None:
        """Return the id of the latest committed batch, or None if there is none."""
        return max(self._changes.batches(before), default=None)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been applied. Assumes batches arrive in id order."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and last_batch_id >= batch_id

    def read(
        self, before: float = math.inf, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table state prior to batch ``before``, or the current state by default.

        ``among`` holds a subset of the key columns and restricts the result to matching rows.
        """
        return self._current(
            before, None if among is None else partial(restrict, among=among)
        )

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by a committed batch."""
        return (
            self._changes.read([batch_id])
            .filter(~F.col("_deleted"))
            .drop("_batch", "_deleted")
        )

    def upsert(
        self, batch_id: int, df: DataFrame, deleted: Column | bool = False
    ) -> None:
        """Insert or update rows, and delete the keys of rows where ``deleted`` is true."""
        if self.has(batch_id):
            return
        self._snapshot_if_due(batch_id)
        metadata_cols = {"_batch": F.lit(batch_id), "_deleted": F.lit(deleted)}
        self._changes.write(batch_id, df.withColumns(metadata_cols))

    def merge(
        self,
        batch_id: int,
        df: DataFrame,
        *aggregates: Column,
        deleted: Column | bool = False,
    ) -> None:
        """Aggregate ``df``, which has the table's schema, into the stored rows by key.

        ``aggregates`` compute the non-key columns. They are applied to the batch and then again to
        that result unioned with the stored rows, so they must be associative (e.g. sum, min, max).
        """
        if self.has(batch_id):
            return
        merged_df = df.groupBy(*self._keys).agg(*aggregates)
        if self.last_batch() is not None:
            merged_df = materialize(merged_df)
            existing_df = self._current(
                batch_id, partial(self._with_keys_of, merged_df)
            )
            merged_df = (
                existing_df.unionByName(merged_df).groupBy(*self._keys).agg(*aggregates)
            )
        self.upsert(batch_id, merged_df, deleted)

    def replace(self, batch_id: int, old: DataFrame, new: DataFrame) -> None:
        """Replace the stored rows ``old`` with ``new``, writing only the differences."""
        if self.has(batch_id):
            return
        if self.last_batch() is None:
            self.upsert(batch_id, new)
            return

        def to_key_value(df: DataFrame, value_col: str) -> DataFrame:
            return df.select(F.struct(*self._keys), F.struct(*old.columns)).toDF(
                "_key", value_col
            )

        joined_df = to_key_value(new, "_new").join(
            to_key_value(old, "_old"), "_key", "full"
        )
        changed_df = joined_df.filter("NOT _new <=> _old").withColumn(
            "_row", F.coalesce("_new", "_old")
        )
        self.upsert(
            batch_id, changed_df.select("_row.*", "_new"), deleted=F.isnull("_new")
        )

    def _current(
        self, before: float, filter_fn: Callable[[DataFrame], DataFrame] | None
    ) -> DataFrame:
        """Return each key's latest version after applying ``filter_fn``, excluding deleted keys."""
        snapshot_ids, change_ids = self._parts(before)
        versions_df = self._changes.read(change_ids)
        if snapshot_ids:
            versions_df = versions_df.unionByName(self._snapshots.read(snapshot_ids))
        if filter_fn and snapshot_ids + change_ids:
            versions_df = filter_fn(versions_df)
        if len(snapshot_ids + change_ids) > 1:
            version_rank = F.row_number().over(
                Window.partitionBy(*self._keys).orderBy(F.desc("_batch"))
            )
            versions_df = versions_df.withColumn("_age", version_rank).filter(
                F.col("_age") == 1
            )
        return versions_df.filter(~F.col("_deleted")).drop("_batch", "_deleted", "_age")

    def _with_keys_of(self, batch_df: DataFrame, versions_df: DataFrame) -> DataFrame:
        """Like `restrict`, but semi-joins on the full key, which cannot be skewed."""
        candidates_df = filter_to_batch_range(versions_df, batch_df, self._keys[0])
        return equi_join(
            candidates_df, batch_df.select(*self._keys), self._keys, "left_semi"
        )

    def _parts(self, before: float) -> tuple[list[int], list[int]]:
        """Return the ids of the latest snapshot, if any, and of the change batches after it."""
        snapshot_ids = self._snapshots.batches(before)[-1:]
        compacted_through = max(snapshot_ids, default=-math.inf)
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batches(before)
            if batch_id > compacted_through
        ]

    def _snapshot_if_due(self, batch_id: int) -> None:
        snapshot_ids, change_ids = self._parts(batch_id)
        if len(change_ids) < self._snapshot_every:
            return
        self._snapshots.write(
            change_ids[-1],
            self.read(batch_id)
            .withColumns({"_batch": F.lit(change_ids[-1]), "_deleted": F.lit(False)})
            .orderBy(*self._keys),
        )
        # Readers may still be using the snapshot just superseded, so expire only older data.
        for superseded_id in snapshot_ids:
            self._snapshots.release(before=superseded_id)
            self._changes.release(before=superseded_id)


def restrict(stored: DataFrame, among: DataFrame) -> DataFrame:
    """Filter ``stored`` with a null-safe semi-join on all columns of ``among``."""
    keys_df = materialize(among.distinct())
    candidates_df = filter_to_batch_range(stored, keys_df, keys_df.columns[0])
    return join_lookup(
        candidates_df, keys_df, keys_df.columns, "left_semi", null_safe=True
    )


def filter_to_batch_range(
    stored: DataFrame, batch_df: DataFrame, col_name: str
) -> DataFrame:
    """Filter ``stored`` to the batch's min/max range of ``col_name``, plus nulls if it has any.

    The bounds are pushed down to the scan as literals. Since ids increase over time, Parquet
    statistics let Spark skip the files of older missions.
    """
    min_value, max_value, has_null = batch_df.agg(
        F.min(col_name).cast("string"),
        F.max(col_name).cast("string"),
        F.bool_or(F.isnull(col_name)),
    ).first()
    data_type = stored.schema[col_name].dataType
    in_range = F.col(col_name).between(
        F.lit(min_value).cast(data_type), F.lit(max_value).cast(data_type)
    )
    return stored.filter(in_range | F.isnull(col_name) if has_null else in_range)
