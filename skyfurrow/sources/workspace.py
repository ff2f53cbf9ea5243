"""A job's output location: a root folder for files and a database for tables."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyfurrow.sources import catalog, folders
from skyfurrow.sources.scratch import get_checkpoint_dir


@dataclass(frozen=True)
class Workspace:
    """The output folder and database of a job.

    Jobs write only to named subfolders of ``root``, never to ``root`` itself. A missing database is
    created under ``root``; an existing one keeps its location.
    """

    spark: SparkSession
    root: str
    database: str = catalog.DEFAULT_DATABASE

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> Workspace:
        """Return a persistent workspace in ``output_dir``, or a session-scoped one if None."""
        if output_dir is not None:
            return cls(spark, folders.qualify_path(spark, output_dir))
        run_id = uuid.uuid4().hex
        root = folders.qualify_path(
            spark, f"{get_checkpoint_dir(spark)}/skyfurrow-run-{run_id}"
        )
        folders.OwnedFolder(spark, root).remove_on_exit()
        return cls(spark, root, f"{catalog.DEFAULT_DATABASE}_{run_id}")

    def folder(self, name: str) -> str:
        """Return the path of a workspace subfolder."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        """Return the qualified name of a workspace table, creating the database if needed."""
        self._ensure_database()
        return f"{self.database}.{name}"

    def find_table(self, name: str) -> str:
        """Return the qualified name of a table from an earlier run, re-registering it if needed."""
        table = self.table(name)
        if not self.spark.catalog.tableExists(table):
            location = catalog.get_managed_location(self.spark, self.database, name)
            self.spark.catalog.createTable(
                table, folders.require_path(self.spark, location), "parquet"
            )
        return table

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a managed workspace table from ``df`` and read it back."""
        self._ensure_database()
        return catalog.replace_table(df, self.database, name)

    def _ensure_database(self) -> None:
        catalog.ensure_database(self.spark, self.database, self.folder("tables"))
