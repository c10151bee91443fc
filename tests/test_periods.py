"""Tests for time window boundaries and labels."""

from datetime import date, datetime

import pytest

from meterfold import Calendar, Period
from meterfold.functions.instants import format_timestamp, parse_timestamp
from tests.builders import CALENDAR, MICROSECOND, day_end, make_df


def evaluate_columns(spark, timestamps, *columns):
    df = make_df(
        spark, [(timestamp,) for timestamp in timestamps], "measured_at timestamp_ntz"
    )
    return [tuple(row) for row in df.select(*columns).collect()]


def test_midnight_belongs_to_previous_day_and_month(spark):
    timestamps = [
        day_end(0),
        day_end(0) + MICROSECOND,
        day_end(30),
        day_end(30) + MICROSECOND,
    ]
    columns = [CALENDAR.day_of(), CALENDAR.month_of(), CALENDAR.closes_day()]
    assert evaluate_columns(
        spark, timestamps, *columns, CALENDAR.month(2016, 4).contains()
    ) == [
        (date(2016, 3, 31), date(2016, 3, 1), True, False),
        (date(2016, 4, 1), date(2016, 4, 1), False, True),
        (date(2016, 4, 30), date(2016, 4, 1), True, True),
        (date(2016, 5, 1), date(2016, 5, 1), False, False),
    ]


def test_day_boundaries_align_with_non_midnight_period_start(spark):
    period = Period.parse("2016-04-01T06:00:00-03:30", "2016-04-02T12:00:00Z")
    assert period.labels == (
        "2016-04-01T06:00:00.000-03:30",
        "2016-04-02T12:00:00.000Z",
    )
    assert period.day_ends == [
        "2016-04-02T06:00:00.000-03:30",
        "2016-04-03T06:00:00.000-03:30",
    ]
    calendar = period.calendar
    boundary = datetime(2016, 4, 2, 9, 30)
    actual = evaluate_columns(
        spark,
        [boundary, boundary + MICROSECOND],
        calendar.day_of(),
        calendar.closes_day(),
    )
    assert actual == [(date(2016, 4, 1), True), (date(2016, 4, 2), False)]


def test_day_boundaries_before_unix_epoch(spark):
    boundary = datetime(1969, 6, 1, 22)
    timestamps = [boundary - MICROSECOND, boundary, boundary + MICROSECOND]
    assert evaluate_columns(
        spark, timestamps, CALENDAR.day_of(), CALENDAR.closes_day()
    ) == [
        (date(1969, 6, 1), False),
        (date(1969, 6, 1), True),
        (date(1969, 6, 2), False),
    ]


def test_december_ends_in_the_next_year():
    december = Calendar.at("Z").month(2015, 12)
    assert december.labels == ("2015-12-01T00:00:00.000Z", "2016-01-01T00:00:00.000Z")
    assert len(december.days) == 31


@pytest.mark.parametrize("end", ["2016-04-01T02:00:00+02:00", "2016-05-01T00:00:00"])
def test_period_requires_ordered_bounds_with_utc_offsets(end):
    with pytest.raises(ValueError):
        Period.parse("2016-04-01T00:00:00Z", end)


def test_formats_and_parses_timestamps_in_session_time_zone_dst_gap(spark):
    dst_gap_time = datetime(2016, 3, 27, 2, 30, 0, 999_999)
    labels = [
        format_timestamp("measured_at", offset_minutes) for offset_minutes in (0, -210)
    ]
    assert evaluate_columns(spark, [dst_gap_time], *labels) == [
        ("2016-03-27T02:30:00.999Z", "2016-03-26T23:00:00.999-03:30")
    ]
    assert evaluate_columns(
        spark, [dst_gap_time], parse_timestamp("'2016-03-27T02:30:00.250-00:15'")
    ) == [(datetime(2016, 3, 27, 2, 45, 0, 250_000),)]


def test_narrowed_period_covers_selected_days_within_original_bounds():
    period = Period.parse("2016-04-01T06:00:00+02:00", "2016-04-04T12:00:00+02:00")
    _, second_day_end, _, last_day_end = period.day_ends
    assert period.narrowed_to([second_day_end]).day_ends == [second_day_end]
    assert period.narrowed_to([last_day_end, second_day_end]) == Period.parse(
        period.day_ends[0], period.labels[1]
    )
