"""Test edge cases of the column expression helpers."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from haulhouse.functions import numbers, times, trips
from tests.builders import at, create_df, aware_datetime
from tests.comparing import to_arrow_table


@pytest.fixture
def evaluate(spark):
    def evaluate_column(schema, rows, column):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return to_arrow_table(create_df(spark, schema, rows).select(column))[
            0
        ].to_pylist()

    return evaluate_column


def test_minute_and_hour_differences_count_boundaries_crossed(evaluate):
    intervals = [
        (at("05:00:59"), at("05:01:00")),
        (at("06:00:00"), at("08:00:59")),
        (at("09:01:00"), at("08:59:59")),
        (datetime(1969, 12, 31, 23, 59, 59, 999999), datetime(1970, 1, 1)),
        (None, at("05:00:00")),
    ]
    schema = "a timestamp, b timestamp"
    assert evaluate(schema, intervals, times.minutes_between("a", "b")) == [
        1,
        120,
        -2,
        1,
        None,
    ]
    assert evaluate(schema, intervals, times.hours_between("a", "b")) == [
        0,
        2,
        -1,
        1,
        None,
    ]


def test_dates_and_shifts_use_utc(evaluate):
    timestamps = [at("05:59:59"), at("06:00:00"), at("17:59:59"), at("23:30:00"), None]
    shifts = ["NIGHT", "DAY", "DAY", "NIGHT", "NIGHT"]
    shift_starts = [
        datetime(2025, 3, 31, 18),
        at("06:00"),
        at("06:00"),
        at("18:00"),
        None,
    ]
    assert evaluate("t timestamp", timestamps, trips.shift_of("t")) == shifts
    assert evaluate("t timestamp", timestamps, trips.shift_start("t")) == shift_starts
    assert evaluate("t timestamp", timestamps, times.utc_date("t")) == [
        date(2025, 4, 1)
    ] * 4 + [None]


def test_next_tick_rounds_up_one_microsecond_after_boundary(evaluate):
    timestamps = [at("04:30:00"), at("06:00:00"), at("06:00:00.000001"), at("07:00:00")]
    tick = times.next_tick("t", aware_datetime("06:00"), times.HOUR)
    assert evaluate("t timestamp", timestamps, tick) == [-1, 0, 1, 1]


def test_clean_code_trims_only_spaces_and_preserves_default(evaluate):
    codes = ["  tårv pit ", "ore\t", "  ", None]
    cleaned = ["TÅRV PIT", "ORE\t", ""]
    assert evaluate("c string", codes, trips.clean_code("c", "n/a")) == [
        *cleaned,
        "n/a",
    ]
    assert evaluate("c string", codes, trips.clean_code("c", "")) == [*cleaned, None]


def test_crusher_takes_precedence_over_stockpile(evaluate):
    codes = ["STOCKPILE-CRUSHER-FEED", "MY STOCKPILE", "TIP", None]
    dump_types = ["CRUSHER", "STOCKPILE", "UNKNOWN", "UNKNOWN"]
    assert evaluate("c string", codes, trips.dump_type(col("c"))) == dump_types


def test_status_order_requires_exact_match(evaluate):
    statuses = ["LOADING", "HAULING", "DUMPING", "IDLE", "idle", "IDLE ", None]
    assert evaluate("s string", statuses, trips.status_order(col("s"))) == [
        1,
        2,
        3,
        4,
        0,
        0,
        0,
    ]


def test_ratio_rounds_half_away_from_zero(evaluate):
    ratios = [
        (201, 200),
        (-201, 200),
        (1, -8),
        (-1, -8),
        (1, 3),
        (2, 3),
        (0, 5),
        (1, 0),
        (None, 1),
    ]
    expected = [1.01, -1.01, -0.13, 0.13, 0.33, 0.67, 0.0, None, None]
    ratio = numbers.rounded_ratio(col("a"), col("b"))
    assert evaluate("a bigint, b bigint", ratios, ratio) == expected


def test_stddev_is_exact_for_rounding_ties_and_large_values(evaluate):
    large_value = 1_000_000_000
    sums = [
        (64, 1, 1),
        (2, 2 * large_value + 1, large_value**2 + (large_value + 1) ** 2),
        (3, 15, 75),
        (1, 5, 25),
    ]
    stddev = numbers.rounded_stddev(col("n"), col("s"), col("q"))
    assert evaluate("n bigint, s bigint, q bigint", sums, stddev) == [
        0.13,
        0.71,
        0.0,
        None,
    ]
