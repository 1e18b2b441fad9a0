"""Tests for date, join key and money column expressions."""

from datetime import date
from decimal import Decimal

import pytest

from keelson.functions.dates import between_days, day_range, shifted_days, utc_date
from keelson.functions.keys import join_key
from keelson.functions.money import ratio
from tests.support import parse_utc, make_df


def test_dates_use_utc_regardless_of_session_time_zone(strained_spark):
    timestamps = [
        "1969-12-31 23:59:59.999999",
        "2024-01-29 23:59:59.999999",
        "2024-01-30 00:00:00",
    ]
    events_df = make_df(
        strained_spark,
        [[parse_utc(ts)] for ts in timestamps],
        "event_timestamp timestamp",
    )

    actual = events_df.select(
        utc_date(), between_days(date(2024, 1, 29), date(2024, 1, 29))
    ).collect()

    assert actual == [
        (date(1969, 12, 31), False),
        (date(2024, 1, 29), True),
        (date(2024, 1, 30), False),
    ]


def test_date_partitions_shift_across_month_ends_and_beyond_four_digit_years():
    assert shifted_days(["2024-03-01"], -1, 0) == {"2024-02-29", "2024-03-01"}
    assert shifted_days(["9999-12-31", "-0001-12-31"], 1) == {
        "+10000-01-01",
        "0000-01-01",
    }
    assert shifted_days(["+10000-01-01", "0000-01-01"], -1) == {
        "9999-12-31",
        "-0001-12-31",
    }


def test_day_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before the first"):
        day_range(date(2024, 1, 2), date(2024, 1, 1))


def test_join_key_concatenates_ids_and_propagates_nulls(spark):
    ids = [("1", "23"), ("12", "3"), ("", "a "), (None, "a"), ("1", None)]

    keys = (
        make_df(spark, ids, "session_id string, user_id string")
        .select(join_key())
        .collect()
    )

    assert [row.join_key for row in keys] == ["123", "123", "a ", None, None]


@pytest.mark.parametrize(
    ("amount", "users", "expected"),
    [
        ("0.01", 2, "0.01"),
        ("-0.01", 2, "-0.01"),
        ("4999999.99", 1_000_000_000, "0.00"),
        ("10.00", 3, "3.33"),
        ("1.00", 0, None),
    ],
)
def test_ratio_rounds_half_up_without_double_rounding(spark, amount, users, expected):
    df = make_df(
        spark, [(Decimal(amount), users)], "amount decimal(38,2), users bigint"
    )

    assert df.select(ratio("amount", "users")).first()[0] == (
        expected and Decimal(expected)
    )
