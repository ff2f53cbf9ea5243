"""Hot key detection without per-key counts.

Rows are counted by hash bucket. The number of buckets depends on the number of tasks rather than
the data, so counting only needs a scan of the key columns and a minimal shuffle. A hot key always
skews its bucket, and the few cold keys in the same bucket are also treated as hot.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfurrow.settings import (
    get_oversized_group_threshold,
    get_hot_group_threshold,
    get_shuffle_partitions,
)

BucketSizes = dict[int, int]

_BUCKETS_PER_TASK = 64


def bucket_id(spark: SparkSession, keys: Sequence[str]) -> Column:
    """Return the hash bucket id for the key columns."""
    return F.pmod(
        F.xxhash64(*keys), F.lit(_BUCKETS_PER_TASK * get_shuffle_partitions(spark))
    )


def compute_bucket_sizes(
    df: DataFrame, *groupings: tuple[Sequence[str], Column]
) -> list[BucketSizes]:
    """Count the matching rows per bucket for each ``(keys, condition)`` grouping.

    All groupings share one scan. Pass a result as ``sizes`` to avoid recounting downstream.
    """
    spark = df.sparkSession
    buckets = F.array(
        *(F.when(condition, bucket_id(spark, keys)) for keys, condition in groupings)
    )
    bucket_assignments = df.select(
        F.posexplode(buckets).alias("pair", "bucket")
    ).dropna()
    sizes: list[BucketSizes] = [{} for _ in groupings]
    for grouping_index, bucket, size in (
        bucket_assignments.groupBy("pair", "bucket").count().collect()
    ):
        sizes[grouping_index][bucket] = size
    return sizes


def find_skewed_buckets(
    df: DataFrame,
    keys: Sequence[str],
    pieces_per_task: int,
    sizes: BucketSizes | None = None,
) -> dict[int, int]:
    """Map each bucket that exceeds the target split size to the number of splits it needs."""
    spark = df.sparkSession
    if sizes is None:
        sizes = dict(df.groupBy(bucket_id(spark, keys)).count().collect())
    avg_partition_size = sum(sizes.values()) / get_shuffle_partitions(spark)
    split_size = max(
        get_hot_group_threshold(spark), avg_partition_size / pieces_per_task
    )
    return {
        bucket: math.ceil(size / split_size)
        for bucket, size in sizes.items()
        if size > split_size
    }


@dataclass(frozen=True)
class HotGroups:
    """Skew detection result: whether hot groups exist, and a key predicate matching all of them."""

    exist: bool
    contain: Column


def detect_hot_groups(
    df: DataFrame, keys: Sequence[str], sizes: BucketSizes | None = None
) -> HotGroups:
    """Detect groups that may exceed both the hot group threshold and the average partition size."""
    skewed_buckets = find_skewed_buckets(df, keys, pieces_per_task=1, sizes=sizes)
    return HotGroups(
        bool(skewed_buckets),
        bucket_id(df.sparkSession, keys).isin(list(skewed_buckets)),
    )


def find_oversized_groups(
    df: DataFrame, keys: Sequence[str], *subgroup_cols: Column
) -> DataFrame:
    """Return the keys with too many rows to self-join, counted per ``subgroup_cols`` if given.

    These groups can be far too small to detect from bucket sizes, so this uses exact per-key counts.
    """
    group_sizes = df.groupBy(*keys, *subgroup_cols).count()
    oversized_groups = group_sizes.filter(
        F.col("count") > get_oversized_group_threshold(df.sparkSession)
    )
    return oversized_groups.select(*keys).distinct()


def has_oversized_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether `find_oversized_groups` finds any groups."""
    return not find_oversized_groups(df, keys).isEmpty()
