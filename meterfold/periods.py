"""Day, month and reporting period boundaries.

A measurement is timestamped with the end of the interval it covers, so all windows are
start-exclusive and end-inclusive: midnight belongs to the previous day.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterfold.functions.instants import DAY_MICROS, micros_between

DAY = timedelta(days=1)
_MICROSECOND = timedelta(microseconds=1)


def format_timestamp(instant: datetime) -> str:
    """An instant as text like ``2016-04-02T00:00:00.000+02:00``, with ``Z`` for offset zero."""
    return instant.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def is_on_utc_dates(dates: Collection[date], instant: str = "measured_at") -> Column:
    """Build a filter for timestamps on the given UTC dates, as ranges for predicate pushdown."""
    date_set = set(dates)
    range_starts = sorted(day for day in date_set if day - DAY not in date_set)
    range_ends = sorted(day + DAY for day in date_set if day + DAY not in date_set)
    predicates = (
        f"{instant} >= TIMESTAMP_NTZ '{start}' AND {instant} < TIMESTAMP_NTZ '{end}'"
        for start, end in zip(range_starts, range_ends, strict=True)
    )
    return F.expr(" OR ".join(predicates) or "false")


def _interval_sql(duration: timedelta) -> str:
    return f"INTERVAL {duration // _MICROSECOND} MICROSECONDS"


def instant_sql(instant: datetime) -> str:
    """Convert a timezone-aware datetime to a SQL ``TIMESTAMP_NTZ`` literal in UTC."""
    if instant.utcoffset() is None:
        raise ValueError(f"{instant} needs a UTC offset")
    return f"TIMESTAMP_NTZ '{instant.astimezone(UTC).replace(tzinfo=None).isoformat()}'"


@dataclass(frozen=True)
class Calendar:
    """A calendar of 24-hour days at a fixed UTC offset, starting ``day_start`` after midnight.

    Methods that return a Column accept a column name or a SQL expression.
    """

    offset: timedelta
    day_start: timedelta = timedelta(0)

    @classmethod
    def at(cls, offset: str) -> Calendar:
        """Create a calendar whose days start at midnight at an offset like ``+02:00`` or ``Z``."""
        return cls(datetime.strptime(offset, "%z").utcoffset())

    def opening(self, day: date) -> datetime:
        """Return the start timestamp of a day, which is also the end of the previous day."""
        return datetime.combine(day, time(), timezone(self.offset)) + self.day_start

    def closing(self, day: date) -> datetime:
        """Return the end timestamp of a day."""
        return self.opening(day + DAY)

    def month(self, year: int, month: int) -> Period:
        """Return the period covering a calendar month."""
        first_day = date(year, month, 1)
        return Period(
            self.opening(first_day), self.opening((first_day + 31 * DAY).replace(day=1))
        )

    def day_of(self, instant: str = "measured_at") -> Column:
        """Return the date of the day containing a timestamp."""
        return F.expr(self._day_sql(instant))

    def week_of(self, instant: str = "measured_at") -> Column:
        """Return the Monday of the week containing a timestamp."""
        return F.expr(f"trunc({self._day_sql(instant)}, 'week')")

    def month_of(self, instant: str = "measured_at") -> Column:
        """Return the first date of the month containing a timestamp."""
        return F.expr(f"trunc({self._day_sql(instant)}, 'month')")

    def closes_day(self, instant: str = "measured_at") -> Column:
        """Return whether a timestamp falls exactly on a day boundary."""
        reference_boundary = instant_sql(self.closing(date(2000, 1, 1)))
        return micros_between(reference_boundary, instant) % DAY_MICROS == 0

    def opening_instant(self, day: str) -> Column:
        """Return the start timestamp of a day in UTC."""
        return F.expr(f"CAST({day} AS TIMESTAMP_NTZ) - {_interval_sql(self._shift)}")

    def opening_label(self, day: str) -> Column:
        """Return the formatted start timestamp of a day."""
        return F.expr(f"concat(CAST({day} AS STRING), '{self._label_tail}')")

    def closing_label(self, day: str) -> Column:
        """Return the formatted end timestamp of a day."""
        return self.opening_label(f"date_add({day}, 1)")

    def day_opened_by(self, label: str) -> Column:
        """Parse an ``opening_label`` value back to its date; null unless it matches exactly."""
        day_expr = f"try_cast(left({label}, 10) AS DATE)"
        expected_label = f"concat(CAST({day_expr} AS STRING), '{self._label_tail}')"
        return F.expr(f"CASE WHEN {label} = {expected_label} THEN {day_expr} END")

    @property
    def _shift(self) -> timedelta:
        return self.offset - self.day_start

    @property
    def _label_tail(self) -> str:
        return format_timestamp(self.opening(date(2000, 1, 1))).removeprefix(
            "2000-01-01"
        )

    def _day_sql(self, instant: str) -> str:
        return f"CAST({instant} + {_interval_sql(self._shift - _MICROSECOND)} AS DATE)"


@dataclass(frozen=True)
class Period:
    """A time interval from ``start`` (exclusive) to ``end`` (inclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.utcoffset() is None or self.end.utcoffset() is None:
            raise ValueError("both bounds of a period need a UTC offset")
        if self.end <= self.start:
            raise ValueError(
                f"the period's end {self.end} is not after its start {self.start}"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> Period:
        """Read bounds like ``2016-04-01T00:00:00+02:00``."""
        return cls(datetime.fromisoformat(start), datetime.fromisoformat(end))

    @property
    def calendar(self) -> Calendar:
        """The calendar aligned to the time of day and UTC offset of ``start``."""
        midnight = self.start.replace(hour=0, minute=0, second=0, microsecond=0)
        return Calendar(self.start.utcoffset(), self.start - midnight)

    @property
    def days(self) -> list[date]:
        """The dates of the period's days; the last day may extend past ``end``."""
        full_days, remainder = divmod(
            self.end.astimezone(UTC) - self.start.astimezone(UTC), DAY
        )
        return [self.start.date() + i * DAY for i in range(full_days + bool(remainder))]

    @property
    def utc_dates(self) -> list[date]:
        """The UTC dates that the period overlaps."""
        first, last = (bound.astimezone(UTC).date() for bound in (self.start, self.end))
        return [first + i * DAY for i in range((last - first).days + 1)]

    @property
    def labels(self) -> tuple[str, str]:
        """The formatted start and end timestamps, each with its own UTC offset."""
        return format_timestamp(self.start), format_timestamp(self.end)

    @property
    def day_labels(self) -> list[tuple[str, str]]:
        """The formatted start and end timestamps of each day."""
        start_of = self.calendar.opening
        end_of = self.calendar.closing
        return [
            (format_timestamp(start_of(day)), format_timestamp(end_of(day)))
            for day in self.days
        ]

    @property
    def day_ends(self) -> list[str]:
        """The formatted end timestamp of each day."""
        return [end for _, end in self.day_labels]

    def narrowed_to(self, day_ends: Collection[str]) -> Period:
        """Return the smallest subperiod covering the days with the given end labels."""
        days = [
            day
            for day, end in zip(self.days, self.day_ends, strict=True)
            if end in day_ends
        ]
        calendar = self.calendar
        return Period(
            calendar.opening(days[0]), min(calendar.closing(days[-1]), self.end)
        )

    def contains(self, instant: str = "measured_at") -> Column:
        """Build a filter for timestamps in the period that supports predicate pushdown."""
        return F.expr(
            f"{instant} > {instant_sql(self.start)} AND {instant} <= {instant_sql(self.end)}"
        )

    def each_day(self) -> Column:
        """Return an expression that explodes a row into one row per date in the period."""
        days = self.days
        return F.expr(f"explode(sequence(DATE '{days[0]}', DATE '{days[-1]}'))")
