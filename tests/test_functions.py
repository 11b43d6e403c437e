"""Tests for column expressions, using Python arithmetic and parsers as the reference."""

import random
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, transform

from starhaul.functions import dates, fields, money
from starhaul.functions.columns import nulls_last_key
from starhaul.session import overridden
from tests.builders import csv_line, make_df
from tests.messy import BAD_DATES, EDGE_DATES

few_large_examples = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def evaluate(spark, data_type, values, expression):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def parse_timestamp_strict(text):
    match = re.fullmatch(
        r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d)", text or "", re.ASCII
    )
    if not match:
        return None
    month, day, year, hour, minute = map(int, match.groups())
    try:
        return datetime(year, month, day, hour, minute)
    except ValueError:
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_valid_timestamps_in_strict_format(spark, ansi):
    choice = random.Random(1).choice
    numbers = [
        "0",
        "00",
        "1",
        "02",
        "9",
        "12",
        "13",
        "23",
        "24",
        "29",
        "31",
        "59",
        "60",
        "001",
        "",
    ]
    years = ["0000", "0001", "1582", "1900", "2023", "2024", "9999", "24", "20240"]
    inputs = [
        f"{choice(numbers)}/{choice(numbers)}/{choice(years)} {choice(numbers)}:{choice(numbers)}"
        for _ in range(3000)
    ]
    inputs += [
        *BAD_DATES,
        *EDGE_DATES,
        None,
        "3/7/2023 9:05\n",
        "3/7/2023  9:05",
        "٣/7/2023 9:05",
        "10/10/1582 0:00",
    ]
    expected = [parse_timestamp_strict(text) for text in inputs]

    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            evaluate(spark, "string", inputs, dates.parse_timestamp("value"))
            == expected
        )
        assert evaluate(spark, "string", inputs, dates.parse_date("value")) == [
            ts and ts.date() for ts in expected
        ]


def test_time_arithmetic_ignores_daylight_saving(spark):
    dst_gap_ts = datetime(2023, 3, 12, 2, 30, 15)
    assert evaluate(
        spark, "timestamp_ntz", [dst_gap_ts], dates.hour_start("value")
    ) == [datetime(2023, 3, 12, 2)]
    epoch_minutes = (dst_gap_ts - datetime(1970, 1, 1)).total_seconds() // 60
    assert evaluate(
        spark, "timestamp_ntz", [dst_gap_ts], dates.minute_index("value")
    ) == [epoch_minutes]


def test_weeks_start_on_monday(spark):
    days = [date(2023, 12, 31), date(2024, 1, 1)]
    assert evaluate(spark, "date", days, dates.week_start("value")) == [
        date(2023, 12, 25),
        date(2024, 1, 1),
    ]


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "int",
            {
                "+007": 7,
                "-2147483648": -(2**31),
                "2147483648": None,
                "1.0": None,
                " 1": None,
                "1\n": None,
            },
        ),
        (
            "bigint",
            {
                "0" * 30 + "5": 5,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
                "1e3": None,
                "-": None,
            },
        ),
        (
            "double",
            {
                ".5": 0.5,
                "5.": 5.0,
                "-1E+2": -100.0,
                "NaN": None,
                "1d": None,
                "0x1p3": None,
                ".": None,
            },
        ),
    ],
)
def test_strict_cast_accepts_only_valid_numbers(spark, kind, cases):
    assert evaluate(
        spark, "string", cases, expr(fields.strict_cast_sql("value", kind))
    ) == list(cases.values())


@few_large_examples
@given(
    records=st.lists(
        st.lists(st.text(' a,"\n\ré\\', max_size=5), min_size=2, max_size=6),
        min_size=20,
        max_size=40,
    ),
    line_end=st.sampled_from(["\n", "\r\n"]),
)
def test_csv_write_and_split_round_trip(spark, records, line_end):
    text = line_end.join(map(csv_line, records))
    split_expr = transform(fields.split_records("value"), fields.split_fields)
    assert evaluate(spark, "string", [text, text + line_end], split_expr) == [
        records,
        records,
    ]


def test_csv_split_does_not_truncate_long_fields(spark):
    record = ['say "hi", \n' * 50_000, "end"]
    split_expr = transform(fields.split_records("value"), fields.split_fields)
    assert evaluate(spark, "string", [csv_line(record)], split_expr) == [[record]]


def test_money_total_is_exact_regardless_of_partitioning(spark):
    randrange = random.Random(2).randrange
    cents = [randrange(-(10**9), 10**9) for _ in range(5000)]
    amounts_df = make_df(spark, "value double", [(value / 100,) for value in cents])
    totals = {
        amounts_df.repartition(partitions).agg(money.total("value")).first()[0]
        for partitions in (1, 3, 7)
    }
    assert totals == {sum(cents) / 100}


def test_money_total_preserves_fractional_cents_and_large_amounts(spark):
    assert evaluate(spark, "double", [0.004, 0.004], money.total("value")) == [
        pytest.approx(0.008)
    ]
    assert evaluate(spark, "double", [1e40, 1e40], money.total("value")) == [
        pytest.approx(2e40)
    ]


def test_half_cents_round_away_from_zero(spark):
    assert evaluate(
        spark,
        "double",
        [1.005, -1.005, 0.004],
        money.cents_to_amount(money.to_cents("value")),
    ) == [1.01, -1.01, 0]


def test_format_dollars(spark):
    cases = {
        1234.5: "$1,234.50",
        -1234.5: "$-1,234.50",
        -0.001: "$0.00",
        0.125: "$0.13",
    }
    assert evaluate(spark, "double", cases, money.format_dollars("value")) == list(
        cases.values()
    )


def test_nulls_last_key_sorts_nulls_last_in_each_column(spark):
    rows = [("a", 1), ("a", None), ("b", 0), (None, 0), (None, None)]
    sorted_df = make_df(spark, "text string, number int", rows[::-1]).orderBy(
        nulls_last_key("text", "number")
    )
    assert sorted_df.collect() == rows
