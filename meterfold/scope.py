"""Filters that select the measurements and tags included in a rollup."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterfold.periods import Calendar, Period


@dataclass(frozen=True)
class Scope:
    """The channel and period that a rollup covers."""

    channel: str
    period: Period

    @property
    def calendar(self) -> Calendar:
        """The calendar that defines the period's days."""
        return self.period.calendar

    def select(self, measurements: DataFrame) -> DataFrame:
        """Filter measurements to this channel and period."""
        return filter_by_channel(measurements, self.channel).filter(
            self.period.contains()
        )


@dataclass(frozen=True)
class TagFilter:
    """Rules for excluding tags from rollups. ``None`` disables an exclusion.

    The defaults exclude the key that identifies individual assets and the value that the
    registry uses as a placeholder.
    """

    excluded_key: str | None = "asset"
    excluded_value: str | None = "channel"

    def select(self, tags: DataFrame) -> DataFrame:
        """Drop tags that have a null value or exactly match an exclusion."""
        filtered_df = tags.filter("tag_value IS NOT NULL")
        if self.excluded_key is not None:
            filtered_df = filtered_df.filter(F.col("tag_key") != self.excluded_key)
        if self.excluded_value is not None:
            filtered_df = filtered_df.filter(F.col("tag_value") != self.excluded_value)
        return filtered_df


def filter_by_channel(df: DataFrame, channel: str) -> DataFrame:
    """Filter rows to the given channel (case-sensitive)."""
    return df.filter(F.col("channel") == channel)
