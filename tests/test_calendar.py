from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.functions.calendar import (
    ALL_DAYS,
    DayRange,
    consecutive_ranges,
    day_start,
    round_to_second,
    seconds_between,
)
from tallyhouse.operators.days import collect_distinct_days, filter_by_days
from tests.rows import parse_timestamp, listed, transactions, make_transaction


def test_timestamps_round_half_up_regardless_of_year_and_time_zone(spark):
    expected = {
        "2022-10-01 23:59:59.499999": "2022-10-01 23:59:59",
        "2022-10-01 23:59:59.500": "2022-10-02 00:00:00",
        "1969-12-31 23:59:58.499": "1969-12-31 23:59:58",
        "1969-12-31 23:59:58.500": "1969-12-31 23:59:59",
        "0001-01-01 00:00:00.200": "0001-01-01 00:00:00",
        # These fall in the session time zone's DST gap and DST overlap, respectively.
        "2022-03-13 02:30:00.700": "2022-03-13 02:30:01",
        "2022-11-06 01:59:59.900": "2022-11-06 02:00:00",
    }
    df = transactions(
        *[make_transaction(time, time) for time in expected],
        make_transaction("none", None),
    )
    rounded = dict(
        df.select("operation_id", round_to_second("transaction_dt")).collect()
    )
    assert rounded == {
        **{time: parse_timestamp(result) for time, result in expected.items()},
        "none": None,
    }


def test_day_has_86400_seconds_across_dst_transition(spark):
    df = transactions(make_transaction("a", "2022-11-07"))
    assert listed(
        df.select(seconds_between(day_start(date(2022, 11, 6)), "transaction_dt"))
    ) == [(86400,)]


def test_day_range_covers_midnight_to_midnight(spark):
    times = [
        "2022-09-30 23:59:59.999999",
        "2022-10-01",
        "2022-10-02 23:59:59.999999",
        "2022-10-03",
    ]
    df = transactions(
        *[make_transaction(str(index), time) for index, time in enumerate(times)],
        make_transaction("x", None),
    )

    def get_ids_in_range(day_range: DayRange) -> str:
        return "".join(
            listed(df.where(day_range.covers("transaction_dt")), "operation_id")
        )

    assert get_ids_in_range(DayRange(date(2022, 10, 1), date(2022, 10, 2))) == "12"
    assert get_ids_in_range(DayRange(date(2022, 10, 1))) == "123"
    assert get_ids_in_range(DayRange(date(2022, 10, 3), date.max)) == "3"
    assert get_ids_in_range(ALL_DAYS) == "0123"


def test_day_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        DayRange(date(2022, 10, 2), date(2022, 10, 1))


@given(st.lists(st.dates(date(2022, 1, 1), date(2022, 1, 31))))
def test_consecutive_ranges_cover_exactly_the_input_days(days):
    ranges = consecutive_ranges(days)
    month_days = [date(2022, 1, day_of_month) for day_of_month in range(1, 32)]
    assert [
        day for day in month_days for day_range in ranges if day in day_range
    ] == sorted(set(days))
    assert len(ranges) == len(
        {day for day in days if day - timedelta(days=1) not in days}
    )


@pytest.mark.parametrize("count", [0, 3, 40])
def test_filter_by_days_handles_few_or_many_nonconsecutive_days(spark, count):
    all_days = [date(2022, 1, 1) + timedelta(days=n) for n in range(80)]
    df = transactions(*[make_transaction("a", f"{day} 23:59:59") for day in all_days])
    selected_days = all_days[::2][:count]
    assert (
        collect_distinct_days(
            filter_by_days(df, "transaction_dt", selected_days), "transaction_dt"
        )
        == selected_days
    )
