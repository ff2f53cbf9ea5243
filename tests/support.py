"""Helpers for building small test inputs and comparing results."""

import itertools
import math
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyfurrow.schema import ZONE_CLAIMED, STATES_BY_TYPE, TABLE_SCHEMAS
from skyfurrow.settings import HOT_GROUP_ROWS_KEY
from skyfurrow.sources.batch_tables import BatchLog

LARGE_SCALE_CONF = {
    HOT_GROUP_ROWS_KEY: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Ten minutes before daylight saving time starts in the test time zone.
START_TIME = datetime(2025, 3, 9, 1, 50)


def make_event(event_type: str | None = ZONE_CLAIMED, **overrides) -> dict:
    """Return a valid event at the centre of the field, with any overrides applied."""
    timestamp = overrides.get("timestamp", 0.0)
    return {
        "timestamp": timestamp,
        "event_type": event_type,
        "drone_id": 1,
        "zone_id": 1,
        "x": 800.0,
        "y": 350.0,
        "battery": 80.0,
        "state": STATES_BY_TYPE.get(event_type, ["IDLE"])[0],
        "mode": 0,
        "mission_time": timestamp,
        "mission_id": 1,
        "received_at": START_TIME,
    } | overrides


def time_after_start(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    ddl = TABLE_SCHEMAS[table_name].replace("`", '"')
    ddl = ddl.replace(
        "array<struct<x: double, y: double>>", "struct(x double, y double)[]"
    )
    with duckdb.connect() as conn:
        conn.sql(f"CREATE TABLE layout ({ddl.replace('timestamp_ntz', 'timestamp')})")
        schema = conn.table("layout").to_arrow_table().schema
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def create_events_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return table(spark, "drone_events", rows)


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'")
        result = conn.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    expected_columns, expected_rows = run_sql(data_dir, query)
    assert df.columns == expected_columns
    assert_rows(df, expected_rows)


def assert_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that rows match in any order, including duplicates, within a float tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_after_writes(count: int):
    """Raise `Stopped` immediately after `count` batch directories have been written."""
    original_write = BatchLog.write
    write_counter = itertools.count(1)

    def write_then_stop(log, batch_id, rows):
        original_write(log, batch_id, rows)
        if next(write_counter) >= count:
            raise Stopped

    with mock.patch.object(BatchLog, "write", write_then_stop):
        yield


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11)
    return type(one) is type(other) and one == other
