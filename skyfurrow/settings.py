"""SparkSession setup and the configuration that controls partitioning and skew handling."""

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOT_GROUP_ROWS_KEY = "spark.skyfurrow.hotGroupRows"
LARGE_FOREST_ROWS_KEY = "spark.skyfurrow.largeForestRows"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI or tests. The library also accepts any other session."""
    builder = SparkSession.builder.appName("skyfurrow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which a group is not worth splitting across tasks."""
    return int(spark.conf.get(HOT_GROUP_ROWS_KEY, "50000"))


def get_oversized_group_threshold(spark: SparkSession) -> int:
    """Return the split threshold for groups matched pairwise, which is far more work per row."""
    return math.ceil(get_hot_group_threshold(spark) / 50)


def get_large_forest_threshold(spark: SparkSession) -> int:
    """Return the maximum training row count at which a fit can keep a record per row and tree."""
    return int(spark.conf.get(LARGE_FOREST_ROWS_KEY, "500000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_splits(spark: SparkSession) -> int:
    """Return the maximum number of splits for a hot group.

    Splits are hash-partitioned, so having several per task balances the load.
    """
    return 4 * get_shuffle_partitions(spark)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, unless explicitly configured.

    A pipeline whose steps each write a table then only needs shuffle space for its largest step.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None):
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
