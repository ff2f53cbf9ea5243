"""Native Spark CSV I/O for event data, report exports and reads with schema inference."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfurrow.functions.text import (
    BYTE_CHARSET,
    BYTE_ORDER_MARK,
    decode_code_page,
    parse_value,
)
from skyfurrow.operators.cleaning import select_event_columns, replace_nan_with_null
from skyfurrow.schema import EVENT_COLUMNS, EVENT_SCHEMA, to_ddl
from skyfurrow.sources import catalog, folders

logger = logging.getLogger(__name__)

# Standard, lossless CSV: quotes are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Stored events may contain line breaks. An explicit lineSep preserves them inside quoted fields.
_EVENT_TABLE_OPTIONS = {**_CSV_OPTIONS, "multiLine": "true", "lineSep": "\n"}
# Hive text tables do not support quoting and encode null as \N.
_HIVE_TEXT_OPTIONS = {"quote": "", "nullValue": "\\N"}

_TEXT_COLUMNS = [
    name for name, data_type in EVENT_COLUMNS.items() if data_type == "string"
]


def read_event_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    code_page: str | None = None,
    hive_text: bool = False,
) -> DataFrame:
    """Read event CSV files by column position. Spark splits large files across tasks.

    Short rows are padded with nulls, extra fields are dropped, and numbers are parsed as strictly
    as in uploads. Text is UTF-8 unless ``code_page`` names a single-byte encoding like ``cp1251``.
    """
    options = {
        **_CSV_OPTIONS,
        **(_HIVE_TEXT_OPTIONS if hive_text else {}),
        "header": header,
    }
    reader = spark.read.schema(to_ddl(dict.fromkeys(EVENT_COLUMNS, "string"))).options(
        **options
    )
    events_df = reader.csv(
        folders.require_path(spark, path), encoding=BYTE_CHARSET if code_page else None
    )
    if code_page:
        events_df = events_df.withColumns(
            {c: decode_code_page(c, code_page) for c in _TEXT_COLUMNS}
        )
    return events_df.withColumns(
        {c: parse_value(c, data_type) for c, data_type in EVENT_COLUMNS.items()}
    )


def write_event_csv(events_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the events as UTF-8 CSV. NaN and empty strings are stored as null."""
    blanks_as_null = {name: F.nullif(name, F.lit("")) for name in _TEXT_COLUMNS}
    cleaned_df = replace_nan_with_null(select_event_columns(events_df)).withColumns(
        blanks_as_null
    )
    _overwrite_csv(cleaned_df, path, _EVENT_TABLE_OPTIONS)


def register_event_csv(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Register the output of `write_event_csv` as an external table and return it."""
    return catalog.register_external(
        spark, table, path, EVENT_SCHEMA, "csv", _EVENT_TABLE_OPTIONS
    )


def export_csv(df: DataFrame, path: str, bom: bool = True) -> DataFrame:
    """Overwrite ``path`` with ``df`` as CSV files written in parallel, and read the export back.

    Every file has a header. The byte-order mark (BOM) lets spreadsheets detect UTF-8.
    """
    _write_export(df, path, bom)
    return _read_export(df, path)


def export_report(report_df: DataFrame, output_dir: str) -> DataFrame:
    """Like `export_csv`, but writes a small, ordered report as one file at `get_report_path`."""
    spark = report_df.sparkSession
    _write_export(report_df.coalesce(1), output_dir, bom=True)
    (part_file,) = folders.glob_paths(
        spark, f"{folders.escape_glob(output_dir)}/part-*"
    )
    folders.rename(spark, part_file, get_report_path(output_dir))
    return _read_export(report_df, get_report_path(output_dir))


def get_report_path(output_dir: str) -> str:
    """Return the path of the file written by `export_report`, named after its directory."""
    return f"{output_dir}/{output_dir.rsplit('/', 1)[-1]}.csv"


def try_read_csv(
    spark: SparkSession, path: str, max_rows: int | None = None
) -> DataFrame | None:
    """Read a CSV with a header and an inferred schema. Warn and return None if it is missing."""
    try:
        folders.require_path(spark, path)
    except folders.MissingInputError:
        logger.warning("Skipping %s: no such file", path)
        return None
    df = spark.read.options(**_CSV_OPTIONS).csv(path, inferSchema=True, multiLine=True)
    df = replace_nan_with_null(
        df.toDF(*(name.removeprefix(BYTE_ORDER_MARK) for name in df.columns))
    )
    return df if max_rows is None else df.limit(max_rows)


def _write_export(df: DataFrame, path: str, bom: bool) -> None:
    if bom:
        # The CSV writer has no BOM option, so prefix the first column name, which starts each file.
        df = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
    _overwrite_csv(df, path, _CSV_OPTIONS)


def _overwrite_csv(df: DataFrame, path: str, options: dict[str, str]) -> None:
    df.write.mode("overwrite").options(**options).csv(
        folders.prepare_output_path(df.sparkSession, path)
    )


def _read_export(df: DataFrame, path: str) -> DataFrame:
    reader = df.sparkSession.read.schema(df.schema).options(**_EVENT_TABLE_OPTIONS)
    exported_df = reader.csv(path)
    if exported_df.isEmpty():
        logger.warning("The export %s has no rows", path)
    return exported_df
