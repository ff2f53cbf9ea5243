"""Readers for the input tables, each stored as a Parquet file or folder in one data directory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyfurrow.schema import TABLE_SCHEMAS
from skyfurrow.sources import folders

# By default Spark ignores files a week older than the latest one, which would drop backfills.
_MAX_FILE_AGE = "1000000d"


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path, raising `MissingInputError` if it does not exist."""
    return folders.require_path(spark, f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        resolve_table_path(spark, data_dir, name)
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``drone_events`` telemetry table."""
    return read_table(spark, data_dir, "drone_events")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a file stream, picking up new files regardless of modification time."""
    resolve_table_path(spark, data_dir, name)
    # A file stream requires a folder or glob. The braces form a glob, so a single file works too.
    pattern = f"{folders.escape_glob(str(data_dir))}/{{{name}.parquet}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from joins and unions."""
    nulls = [
        F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*nulls).filter(F.lit(False))


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so no Python worker is needed."""
    structs = [
        F.struct(
            *(F.lit(v).cast(columns[name]).alias(name) for v, name in zip(row, columns))
        )
        for row in rows
    ]
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*structs)))
