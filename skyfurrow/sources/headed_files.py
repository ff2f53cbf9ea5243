"""Read quoted CSV files with schema drift: columns may be reordered, dropped or added per file.

Spark's CSV source applies one header to all files. This module parses each file by its own header.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfurrow.functions.text import (
    BYTE_ORDER_MARK,
    csv_fields,
    csv_records,
    is_numeric_string,
    parse_value,
)
from skyfurrow.scaling.expand import (
    CHUNK_NO,
    chunk_indices,
    explode_chunks,
    split_into_chunks,
)
from skyfurrow.schema import EVENT_COLUMNS
from skyfurrow.sources import folders
from skyfurrow.sources.scratch import materialize

logger = logging.getLogger(__name__)

READ_COLUMNS = {**EVENT_COLUMNS, "note": "string"}

# Larger files should be read in splits with `large_csv` rather than loaded as a single value.
MAX_WHOLE_FILE_BYTES = 16 << 20

_MAX_FILES_IN_WARNING = 10


def read_file_folder(
    spark: SparkSession, path: str, max_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read each file of at most ``max_bytes`` as one row. Content is null if not valid UTF-8."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return (
        reader.load(folders.require_path(spark, path))
        .filter(F.col("length") <= max_bytes)
        .select(
            F.xxhash64("path").alias("file_id"),
            F.substring_index("path", "/", -1).alias("file_name"),
            F.try_validate_utf8(F.col("content").cast("string")).alias("content"),
        )
    )


def find_unreadable_files(files: DataFrame) -> DataFrame:
    """Return the files whose content is null or blank (no header)."""
    is_blank = F.col("content").rlike(rf"\A{BYTE_ORDER_MARK}?(?:\r?\n)*+\z")
    return files.filter(F.isnull("content") | is_blank).select("file_id", "file_name")


def log_unreadable_files(files: DataFrame) -> int:
    """Log the number of unreadable files with a sample of their names, and return the count."""
    skipped = materialize(find_unreadable_files(files))
    count = skipped.count()
    if count:
        names = [
            f"{name} ({file_id})"
            for file_id, name in skipped.take(_MAX_FILES_IN_WARNING)
        ]
        logger.warning(
            "Skipping %d missing or unreadable files: %s", count, ", ".join(names)
        )
    return count


def parse_file_records(files: DataFrame) -> DataFrame:
    """Return one row per record, with its ``fields`` and its file's ``header`` (record 0)."""
    split_files = files.select(
        "file_id",
        csv_records("content").alias("records"),
        chunk_indices("content").alias("numbers"),
    )
    with_header = split_files.withColumn("header", csv_fields(F.get("records", 0)))
    chunks = split_into_chunks(with_header, "records", "numbers").hint(
        "rebalance", "file_id", CHUNK_NO
    )
    records = explode_chunks(chunks, position="record_no", item="record")
    return records.select(
        "file_id", "record_no", "header", csv_fields("record").alias("fields")
    )


def get_field_by_header(name: str) -> Column:
    """Return the first field with this header name in a `parse_file_records` row, or null."""
    return F.get("fields", F.array_position("header", name).cast("int") - 1)


def parse_events_by_header(files: DataFrame) -> DataFrame:
    """Parse all files into typed events, including the free-text ``note`` column."""
    return records_to_events(parse_file_records(files))


def records_to_events(records: DataFrame) -> DataFrame:
    """Convert rows with the `parse_file_records` schema to typed events, skipping headers."""
    data_rows = records.filter(F.col("record_no") > 0)
    raw_events = data_rows.withColumns(
        {name: get_field_by_header(name) for name in READ_COLUMNS}
    )
    typed_columns = [
        parse_value(name, dtype).alias(name) for name, dtype in READ_COLUMNS.items()
    ]
    return raw_events.select("file_id", "record_no", *typed_columns)


def infer_schemas(files: DataFrame) -> DataFrame:
    """Infer the narrowest type and count missing values for each column of each file."""
    # Headers are never empty. The outer explode only stops Spark from reparsing each file to check.
    columns = F.posexplode_outer("header").alias("index", "column_name")
    cells = parse_file_records(files).select("*", columns)
    is_data_row = F.col("record_no") > 0
    field = F.get("fields", F.col("index"))
    cells = cells.withColumn(
        "value", F.when(is_data_row & ~field.isin("", "NaN"), field)
    )

    non_null_count = F.count("value")
    inferred_type = (
        F.when(non_null_count == 0, "empty")
        .when(F.count(parse_value("value", "bigint")) == non_null_count, "bigint")
        .when(F.count_if(is_numeric_string("value")) == non_null_count, "double")
        .otherwise("string")
    )
    return cells.groupBy(
        "file_id", (F.col("index") + 1).alias("position"), "column_name"
    ).agg(
        inferred_type.alias("inferred_type"),
        F.count_if(is_data_row).alias("records"),
        (F.count_if(is_data_row) - non_null_count).alias("missing"),
    )
