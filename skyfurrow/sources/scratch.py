"""Intermediate tables on shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from skyfurrow.sources.folders import OwnedFolder

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="skyfurrow-"))
    return context.getCheckpointDir()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    This truncates lineage, gives the optimizer accurate size statistics and enables column pruning
    downstream. The table is deleted when the enclosing `scratch_scope` exits, or on application
    exit if there is no scope.
    """
    spark = rows.sparkSession
    folder = OwnedFolder(
        spark, f"{get_checkpoint_dir(spark)}/skyfurrow-scratch-{uuid.uuid4().hex}"
    )
    scope_folders = _scoped_folders.get()
    if scope_folders is None:
        folder.remove_on_exit()
    else:
        scope_folders.append(folder)
    rows.write.mode("append").parquet(folder.path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(folder.path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint. Faster than `materialize` for loop state."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized in the block on exit, so long-running jobs don't leak them.

    Yields a `materialize` bound to the outer scope, for results that must outlive the block.
    """
    outer_context = copy_context()
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield lambda rows: outer_context.run(materialize, rows)
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()
