"""Read quoted CSV files of any size in parallel, including files with multiline records.

Spark's reader assigns such a file to one task, because a split may start inside a quoted field.
This module computes each line's final quote state for both possible initial states, then resolves
the actual state with running aggregates.
"""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfurrow.functions.text import csv_fields, ends_in_quotes
from skyfurrow.functions.values import null_to_zero
from skyfurrow.scaling.joins import join_lookup
from skyfurrow.scaling.ordered import OrderedGroups, max_preceding, sum_preceding
from skyfurrow.sources import folders
from skyfurrow.sources.headed_files import records_to_events
from skyfurrow.sources.scratch import materialize, scratch_scope
from skyfurrow.sources.tables import create_empty_table

logger = logging.getLogger(__name__)

_RECORD_SCHEMA = (
    "file_id bigint, record_no bigint, header array<string>, fields array<string>"
)


def read_large_csv(spark: SparkSession, path: str, larger_than: int = 0) -> DataFrame:
    """Read typed events from UTF-8 files over ``larger_than`` bytes at a file or folder path.

    The output matches `parse_events_by_header`. Missing, corrupt or non-UTF-8 input logs a warning
    and yields no rows.
    """
    try:
        records = _read_records(spark, folders.require_path(spark, path), larger_than)
    except (folders.MissingInputError, Py4JJavaError) as error:
        if isinstance(error, Py4JJavaError) and "FAILED_READ_FILE" not in str(error):
            raise
        logger.warning("Skipping %s: it is missing or unreadable", path)
        records = create_empty_table(spark, _RECORD_SCHEMA)
    return records_to_events(records)


def _read_records(spark: SparkSession, path: str, larger_than: int) -> DataFrame:
    raw_lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    line = F.col("value")
    has_quote = line.contains('"')
    lines = raw_lines.filter(F.col("_metadata.file_size") > larger_than).select(
        F.col("_metadata.file_path").alias("path"),
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_no"),
        F.try_validate_utf8(line).alias("line"),
        (has_quote & ends_in_quotes(line)).alias("opens"),
        (~has_quote | ends_in_quotes(F.concat(F.lit('"'), line))).alias("stays_open"),
    )
    with scratch_scope() as materialize_result:
        lines = materialize(lines)
        if lines.isEmpty():
            return create_empty_table(spark, _RECORD_SCHEMA)
        records = materialize_result(_assemble_records(_filter_text_files(lines)))
    headers = records.filter("record_no = 0").select(
        "file_id", csv_fields("record").alias("header")
    )
    return join_lookup(records, headers, ["file_id"]).withColumn(
        "fields", csv_fields("record")
    )


def _filter_text_files(lines: DataFrame) -> DataFrame:
    invalid_files = materialize(
        lines.filter(F.isnull("line")).select("file_id", "path").distinct()
    )
    if example := invalid_files.first():
        logger.warning(
            "Skipping %d files that are not UTF-8: %s",
            invalid_files.count(),
            example.path,
        )
        lines = join_lookup(
            lines, invalid_files.select("file_id"), ["file_id"], "left_anti"
        )
    return lines.drop("path")


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Concatenate lines into CSV records, numbered per file with the header as record 0.

    Each line preserves the quote state, toggles it, or resets it to a fixed value. The state at the
    start of a line is therefore the value of the last reset, inverted once per toggle since then.
    """
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    offset = (F.col("flips") + opens.cast("int")).alias("offset")
    state_reset = F.when(opens == stays_open, F.struct("split", "line_no", offset))
    is_continuation = (F.col("flips") + null_to_zero("fixed.offset")) % 2 == 1
    start_flag = (~is_continuation & ~F.col("line").isin("", "\r")).cast("int")
    ordered = OrderedGroups.in_blocks(lines, ["file_id"], "split", ["line_no"])
    ordered = ordered.scan(flips=sum_preceding((opens & ~stays_open).cast("int")))
    ordered = ordered.scan(fixed=max_preceding(state_reset)).scan(
        earlier=sum_preceding(start_flag)
    )
    numbered = ordered.rows.withColumn("record_no", F.col("earlier") + start_flag - 1)

    keys = ["file_id", "record_no"]
    single_line = numbered.filter((start_flag == 1) & ~opens).select(*keys, "line")
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line_no", "line")))[
        "line"
    ]
    multiline = (
        numbered.filter(is_continuation | opens)
        .groupBy(*keys)
        .agg(F.array_join(sorted_lines, "\n"))
    )
    without_line_end = F.regexp_replace("line", r"\r\z", "")
    return single_line.union(multiline).select(*keys, without_line_end.alias("record"))
