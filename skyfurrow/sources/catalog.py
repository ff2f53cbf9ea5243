"""Manage databases and tables in the session catalog (in-memory or Hive metastore)."""

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from skyfurrow.sources import folders

logger = logging.getLogger(__name__)

DEFAULT_DATABASE = "drone_db"


def ensure_database(
    spark: SparkSession, name: str = DEFAULT_DATABASE, location: str | None = None
) -> None:
    """Create a database if it does not exist."""
    location_clause = f" LOCATION {_quote_sql_string(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER({_quote_sql_string(name)}){location_clause}"
    )


def use_database(spark: SparkSession, name: str = DEFAULT_DATABASE) -> None:
    """Set the current database for unqualified table names, creating it if needed."""
    ensure_database(spark, name)
    spark.catalog.setCurrentDatabase(name)


def list_databases(spark: SparkSession) -> list[str]:
    """Return all database names. Also useful as a cheap metastore connectivity check."""
    return [database.name for database in spark.catalog.listDatabases()]


def load_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a catalog table. Raises `MissingInputError` if it is not registered."""
    if not spark.catalog.tableExists(table):
        raise folders.MissingInputError(
            f"Table {table} is not registered. Load the events first."
        )
    return spark.table(table)


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table if it exists. The data files of an external table are not deleted."""
    spark.sql(f"DROP TABLE IF EXISTS IDENTIFIER({_quote_sql_string(table)})")


def register_external(
    spark: SparkSession,
    table: str,
    path: str,
    schema: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    partitioned_by: str | None = None,
) -> DataFrame:
    """Register files as an external table, replacing any previous definition, and return it."""
    clauses = [
        f"CREATE TABLE IDENTIFIER({_quote_sql_string(table)}) ({schema}) USING {file_format}"
    ]
    if options:
        options_sql = ", ".join(
            f"{_quote_sql_string(name)} {_quote_sql_string(value)}"
            for name, value in options.items()
        )
        clauses.append(f"OPTIONS ({options_sql})")
    if partitioned_by:
        clauses.append(f"PARTITIONED BY ({partitioned_by})")
    clauses.append(f"LOCATION {_quote_sql_string(folders.qualify_path(spark, path))}")

    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType == "MANAGED"
    ):
        raise ValueError(
            f"Will not drop {table}: it is managed, so its rows would go with it"
        )
    drop_table(spark, table)
    spark.sql(" ".join(clauses))
    if partitioned_by:
        spark.catalog.recoverPartitions(table)
    return spark.table(table)


def replace_table(df: DataFrame, database: str, name: str) -> DataFrame:
    """Create or replace a managed Parquet table from ``df`` and return it.

    The data is written to a staging table first, so a failed write leaves the old table readable.
    """
    spark = df.sparkSession
    run_id = uuid.uuid4().hex
    target_table = f"{database}.{name}"
    staging_table = f"{database}.{name}_staging_{run_id}"
    location = folders.prepare_output_path(
        spark, get_managed_location(spark, database, name)
    )
    df.write.format("parquet").saveAsTable(staging_table)
    drop_table(spark, target_table)
    # An in-memory catalog leaves an orphaned directory when its session ends, and Spark will not
    # create a managed table there. The files belong to another run, so move them, don't delete.
    if folders.exists(spark, location):
        folders.rename(
            spark, location, backup_path := f"{location}.superseded-{run_id}"
        )
        logger.warning(
            "The files that an earlier session left of %s are now in %s",
            target_table,
            backup_path,
        )
    spark.sql(
        f"ALTER TABLE IDENTIFIER({_quote_sql_string(staging_table)}) RENAME TO `{database}`.`{name}`"
    )
    return spark.table(target_table)


def get_managed_location(spark: SparkSession, database: str, name: str) -> str:
    """Return the storage location of the managed table ``name`` in ``database``."""
    return f"{spark.catalog.getDatabase(database).locationUri}/{name}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
