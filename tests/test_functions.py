from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from marketlake.functions import dates, numbers, stats
from tests.builders import make_df
from tests.compare import collect_rows

pytestmark = pytest.mark.usefixtures("spark")


def assert_maps(column_fn, value_type: str, expected: dict):
    df = make_df(f"value {value_type}", [(value,) for value in expected])
    assert dict(collect_rows(df.select("value", column_fn(F.col("value"))))) == expected


def test_finite_number_parses_only_finite_decimals():
    invalid_cases = dict.fromkeys(
        ["", "n/a", "NaN", "Infinity", "1e999", "0,5", "1d", "0x1p3", "."]
    )
    expected = {
        "1": 1.0,
        "-.5": -0.5,
        "+2.": 2.0,
        "1.5e3": 1500.0,
        " 7 ": 7.0,
        **invalid_cases,
    }
    assert_maps(numbers.finite_number, "string", expected)


def test_whole_number_parses_without_precision_loss():
    max_bigint = 2**63 - 1
    expected = {str(max_bigint): max_bigint, "007": 7, "-12.00": -12, "1.2e1": 12}
    expected |= dict.fromkeys([str(max_bigint + 1), "1.5", "12-34", " ", "true"])
    assert_maps(numbers.whole_number, "string", expected)


def test_volumes_round_half_to_even_within_64_bits():
    expected = {
        0.5: 0,
        1.5: 2,
        2.5: 2,
        -2.5: -2,
        399.7: 400,
        -(2.0**63): -(2**63),
        2.0**63: None,
    }
    assert_maps(numbers.nearest_bigint, "double", expected)


def test_sic_codes_are_one_to_nine_ascii_digits():
    invalid_cases = dict.fromkeys(["1234567890", "+1", "1 ", "1\n", "١٢", "1.0", ""])
    assert_maps(
        numbers.sic_code,
        "string",
        {"0100": 100, "999999999": 999999999, **invalid_cases},
    )


def test_parse_compact_timestamp_requires_valid_datetime_and_exact_format():
    expected = {
        "20240229T235959": datetime(2024, 2, 29, 23, 59, 59),
        "20250309T023000": datetime(2025, 3, 9, 2, 30),
    }
    expected |= dict.fromkeys(["20230229T000000", "20240101T240000", "20240101T000060"])
    expected |= dict.fromkeys(
        ["20240101T0000", "20240101T000000\n", "00000101T000000", ""]
    )
    assert_maps(dates.parse_compact_timestamp, "string", expected)


def test_utc_date_changes_at_utc_midnight():
    expected = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        86_399_999: date(1970, 1, 1),
        86_400_000: date(1970, 1, 2),
        2**63 - 1: None,
        -(2**63): None,
    }
    assert_maps(dates.utc_date, "bigint", expected)


def test_wall_time_and_epoch_millis_round_trip():
    timestamps = {
        1_741_487_400_123: datetime(2025, 3, 9, 2, 30, 0, 123_000),
        0: datetime(1970, 1, 1),
    }
    assert_maps(dates.utc_wall_time, "bigint", timestamps)
    assert_maps(
        dates.utc_millis, "timestamp_ntz", {ts: ms for ms, ts in timestamps.items()}
    )


def test_calendar_attributes():
    dates_df = make_df("day date", [(date(2025, 6, 30),)])
    attributes_df = dates_df.select(*dates.calendar_attributes(F.col("day")).values())
    assert collect_rows(attributes_df) == [
        (20250630, date(2025, 6, 30), "Monday", "June", "2", 2025)
    ]


def test_correlation_is_null_for_constant_column_regardless_of_partitioning():
    rows = [("constant", 0.1, float(n)) for n in range(50)] + [("constant", 9.0, None)]
    rows += [("single", 1.0, 2.0), ("line", 1.0, 3.0), ("line", 2.0, 1.0)]
    pairs_df = make_df("kind string, x double, y double", rows).repartition(7)
    result_df = pairs_df.groupBy("kind").agg(stats.correlation(F.col("x"), F.col("y")))
    assert dict(collect_rows(result_df)) == {
        "constant": None,
        "single": None,
        "line": -1.0,
    }
