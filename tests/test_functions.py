"""Tests for column expression builders on boundary values and edge cases."""

import csv
import io
import math
import random
from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from skyfurrow.functions import clock, labels, telemetry, text
from tests.support import START_TIME, time_after_start


def assert_column_results(spark, data_type: str, build_column, expected: dict) -> None:
    df = spark.createDataFrame([(value,) for value in expected], f"value {data_type}")
    assert [row[0] for row in df.select(build_column("value")).collect()] == list(
        expected.values()
    )


def test_zone_priority(spark):
    expected = {
        199.9: "High",
        200.0: "Medium",
        400.0: "Medium",
        400.1: "Low",
        math.nan: "Low",
    }
    assert_column_results(
        spark, "double", telemetry.zone_priority, expected | {None: "Low"}
    )


def test_battery_status(spark):
    expected = {
        70.1: "High",
        70.0: "Medium",
        30.0: "Medium",
        29.9: "Critical",
        None: "Critical",
    }
    assert_column_results(
        spark, "double", telemetry.battery_status, expected | {math.nan: "Critical"}
    )


def test_drone_efficiency(spark):
    expected = {
        5: "Highly Effective",
        4: "Effective",
        2: "Effective",
        1: "Needs Optimization",
    }
    assert_column_results(spark, "bigint", telemetry.drone_efficiency, expected)


def test_battery_tier_ignores_floating_point_noise(spark):
    expected = {
        80 - 1e-12: "High",
        79.99999: "Medium",
        50 - 1e-12: "Medium",
        49.99999: "Low",
    }
    assert_column_results(spark, "double", telemetry.battery_tier, expected)


def test_report_decimal_rounds_decimal_representation_half_up(spark):
    expected = {
        1.005: Decimal("1.01"),
        -1.005: Decimal("-1.01"),
        999.994: Decimal("999.99"),
    }
    null_cases = dict.fromkeys([999.995, 1e300, math.inf, math.nan, None])
    assert_column_results(
        spark, "double", labels.to_report_decimal, expected | null_cases
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0.1] * 19 + [0.2], Decimal("0.11")),
        ([50.0, 1e30], None),
        ([None], None),
        ([1e3], None),
    ],
)
def test_report_mean_is_exact(spark, values, expected):
    df = spark.createDataFrame([(value,) for value in values], "value double")
    assert df.agg(labels.report_mean(F.col("value"))).first()[0] == expected


def test_label_formatting(spark):
    percent_cases = {
        72.0: "72.0%",
        72.25: "72.2%",
        72.35: "72.4%",
        72.2500001: "72.2%",
        None: None,
    }
    assert_column_results(
        spark, "double", labels.percent_label, percent_cases | {1e7: "10000000.0%"}
    )
    assert_column_results(
        spark, "bigint", labels.count_label, {0: "0", 1234567: "1,234,567"}
    )
    mean_cases = {
        1234.56: "1234.6",
        0.0: "N/A",
        -1.0: "N/A",
        None: "N/A",
        math.nan: "N/A",
    }
    assert_column_results(spark, "double", labels.mean_label, mean_cases)


def test_event_time_ignores_session_time_zone_and_is_null_for_invalid_offsets(spark):
    start_time = F.lit(str(START_TIME)).cast("timestamp_ntz")
    expected = {
        1200.0: time_after_start(1200),
        0.0016: time_after_start(0.002),
        86_400.0: time_after_start(86_400),
    }
    null_cases = dict.fromkeys([-0.001, 86_400.001, 1.8e19, math.nan, math.inf, None])
    assert_column_results(
        spark, "double", partial(clock.event_time, start_time), expected | null_cases
    )


def test_period_start_floors_to_interval_boundary(spark):
    expected = {
        time_after_start(599.999999): START_TIME,
        time_after_start(600): time_after_start(600),
        datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23, 50),
    }
    assert_column_results(
        spark, "timestamp_ntz", lambda ts: clock.period_start(ts, 600), expected
    )


def test_numbers_are_parsed_strictly(spark):
    null_cases = dict.fromkeys(
        ["", " 1", "1\n", "1.", ".5", "1d", "NaN", "Infinity", "1e999", "٣"]
    )
    double_cases = {"+7": 7.0, "-1.5e-1": -0.15, "1E2": 100.0}
    assert_column_results(
        spark,
        "string",
        lambda field: text.parse_value(field, "double"),
        double_cases | null_cases,
    )
    int_cases = {
        "+007": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
        "1e2": None,
    }
    assert_column_results(
        spark,
        "string",
        lambda field: text.parse_value(field, "int"),
        int_cases | null_cases,
    )


def test_decode_code_page_handles_every_byte(spark):
    content = bytes(range(256))

    def decode(column_name):
        return text.decode_code_page(F.decode(column_name, text.BYTE_CHARSET), "cp1251")

    assert_column_results(
        spark, "binary", decode, {content: content.decode("cp1251", "replace")}
    )


def test_quoted_csv_round_trips(spark):
    rng = random.Random(1)
    tokens = ["a", "я", ",", '"', '""', "\n", "\r\n", "\r", " ", "\\"]
    expected = {}
    for _ in range(200):
        records = [
            [
                "".join(rng.choices(tokens, k=rng.randrange(4)))
                for _ in range(rng.randint(1, 4))
            ]
            for _ in range(rng.randint(1, 4))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerows(records)
        expected[buffer.getvalue()] = records
    expected['"' + 'a""\n' * 200_000 + '"'] = [['a"\n' * 200_000]]

    def parse_csv(column_name):
        return F.transform(text.csv_records(column_name), text.csv_fields)

    assert_column_results(spark, "string", parse_csv, expected)


def test_quote_in_unquoted_field_does_not_merge_records(spark):
    assert_column_results(
        spark, "string", text.csv_records, {'a,5" disc\nb,c\n': ['a,5" disc', "b,c"]}
    )
