"""Parse uploaded flight logs: Windows-1251 text with a header and unquoted, positional fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfurrow.functions.clock import from_micros
from skyfurrow.functions.text import BYTE_CHARSET, decode_code_page, parse_value
from skyfurrow.scaling.expand import (
    CHUNK_NO,
    chunk_indices,
    explode_chunks,
    split_into_chunks,
)
from skyfurrow.scaling.joins import fits_broadcast
from skyfurrow.schema import EVENT_COLUMNS, EVENT_SCHEMA
from skyfurrow.sources import folders

LOG_ENCODING = "cp1251"
NULL_FIELD = "\\N"

VERSION_SCHEMA = "file_name string, uploaded_at timestamp_ntz, upload_id bigint"
LOGGED_EVENT_SCHEMA = (
    f"file_name string, line_no bigint, {EVENT_SCHEMA}, upload_id bigint"
)


def read_upload_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under a folder as uploads, using modification time as the upload time.

    ``file_name`` is the path relative to the folder, so logs in different subfolders don't collide.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = reader.load(folders.require_path(spark, path))
    depth = folders.get_base_folder(spark, path).count("/") + 1
    return files.select(
        F.xxhash64("path", "modificationTime").alias("upload_id"),
        F.regexp_replace("path", f"^(?:[^/]*/){{{depth}}}", "").alias("file_name"),
        from_micros(F.unix_micros("modificationTime")).alias("uploaded_at"),
        "content",
    )


def get_latest_versions(
    uploads: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return the latest upload of each file name, without its content.

    Files that already have the same or a newer version in ``existing`` are excluded.
    """
    version = F.struct("uploaded_at", "upload_id")
    latest = uploads.groupBy("file_name").agg(F.max(version).alias("version"))
    if existing is not None:
        latest = latest.join(
            existing.select("file_name", version.alias("known")), "file_name", "left"
        )
        latest = latest.filter(F.isnull("known") | (F.col("version") > F.col("known")))
    return latest.select("file_name", "version.*")


def parse_log_events(uploads: DataFrame, versions: DataFrame) -> DataFrame:
    """Parse the uploads in ``versions`` into typed events with line number, upload ID and date.

    Parsing is permissive: missing or malformed fields become null, and extra fields are ignored.
    """
    lines = _parse_body_lines(
        _chunk_selected_uploads(uploads, versions.select("upload_id"))
    )
    typed_columns = [
        _parse_field(index, dtype).alias(name)
        for index, (name, dtype) in enumerate(EVENT_COLUMNS.items())
    ]
    return lines.select(
        "file_name", "line_no", *typed_columns, "upload_id", "uploaded_on"
    )


def validate_log_lines(uploads: DataFrame) -> DataFrame:
    """Return every data line of every upload with its failure ``reason``, or null if valid."""
    chunks = _chunk_files(uploads.select("upload_id", "content"))
    lines = _parse_body_lines(chunks.hint("rebalance", "upload_id", CHUNK_NO))
    first_invalid_field = F.coalesce(
        *(
            F.when(
                _is_field_present(index) & F.isnull(_parse_field(index, dtype)),
                index + 1,
            )
            for index, dtype in enumerate(EVENT_COLUMNS.values())
            if dtype != "string"
        )
    )
    format_error = (
        F.when(F.col("line") == F.col("header"), "repeated_header")
        .when(F.size("fields") < len(EVENT_COLUMNS), "too_few_fields")
        .when(F.size("fields") > len(EVENT_COLUMNS), "too_many_fields")
    )
    return lines.withColumn(
        "bad_field", F.when(format_error.isNull(), first_invalid_field)
    ).select(
        "upload_id",
        "line_no",
        F.when(F.isnotnull("bad_field"), "bad_number")
        .otherwise(format_error)
        .alias("reason"),
        "bad_field",
        decode_code_page("line", LOG_ENCODING).alias("line"),
    )


def _chunk_selected_uploads(uploads: DataFrame, upload_ids: DataFrame) -> DataFrame:
    """Apply `_chunk_files` to the uploads in ``upload_ids``, shuffling file content only once."""
    with_date = uploads.withColumn("uploaded_on", F.to_date("uploaded_at"))
    if fits_broadcast(upload_ids):
        selected_uploads = with_date.join(
            F.broadcast(upload_ids), "upload_id", "left_semi"
        )
        return _chunk_files(selected_uploads).hint("rebalance", "uploaded_on", CHUNK_NO)
    # Filtering needs a shuffle join here. Joining by chunk also spreads large files across tasks.
    chunk_keys = uploads.select(
        "upload_id", F.explode(chunk_indices("content")).alias(CHUNK_NO)
    )
    selected_keys = chunk_keys.join(upload_ids, "upload_id").hint("shuffle_hash")
    return _chunk_files(with_date).join(
        selected_keys, ["upload_id", CHUNK_NO], "left_semi"
    )


def _chunk_files(files: DataFrame) -> DataFrame:
    """Split each file's lines into chunks of bounded size, each with the file's ``header``."""
    lines = F.split(F.decode("content", BYTE_CHARSET), r"\r?\n")
    split_files = files.withColumns(
        {"lines": lines, "numbers": chunk_indices("content")}
    ).drop("content")
    return split_into_chunks(
        split_files.withColumn("header", F.get("lines", 0)), "lines", "numbers"
    )


def _parse_body_lines(chunks: DataFrame) -> DataFrame:
    """Split the non-empty lines after the header into fields, with 1-based file line numbers."""
    lines = explode_chunks(chunks, position="line_no", item="line")
    body = lines.filter((F.col("line_no") > 0) & (F.col("line") != ""))
    return body.withColumns(
        {"line_no": F.col("line_no") + 1, "fields": F.split("line", ",")}
    )


def _is_field_present(index: int) -> Column:
    return ~F.get("fields", index).isin("", NULL_FIELD)


def _parse_field(index: int, dtype: str) -> Column:
    field = F.get("fields", index)
    if dtype == "string":
        return F.when(_is_field_present(index), decode_code_page(field, LOG_ENCODING))
    return parse_value(field, dtype)
