"""Snapshot table access and default parameters for the named queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meterfold import schemas
from meterfold.jobs.upkeep import copy_consolidations, copy_measurements
from meterfold.periods import Calendar
from meterfold.scope import Scope, TagFilter
from meterfold.sources.lines import read_lines
from meterfold.sources.paths import StoragePath
from meterfold.sources.quarantine import Quarantine
from meterfold.sources.scratch import create_scratch_folder
from meterfold.sources.tables import (
    read_validated,
    read_consolidations,
    read_dated_tags,
    read_measurements,
)
from meterfold.streaming.feed import Feed

# Reports cover gas in April 2016, with day boundaries at midnight UTC+02:00.
CALENDAR = Calendar.at("+02:00")
GAS = "GDT"
APRIL = CALENDAR.month(2016, 4)
APRIL_GAS = Scope(GAS, APRIL)


class Snapshot:
    """Provides access to a snapshot's tables and scratch space for one query's output."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def location(self, table_name: str) -> str:
        """Return the path of a snapshot table."""
        return f"{self._folder}/{table_name}.parquet"

    def output(self, name: str) -> str:
        """Return an output path in this query's scratch space."""
        return str(self._scratch / name)

    def measurements(self) -> DataFrame:
        """Read the daily measurements table."""
        return read_measurements(self._spark, self.location("daily_measurements"))

    def tags(self) -> DataFrame:
        """Read the unfiltered tag registry."""
        return read_validated(self._spark, self.location("source_tags"), schemas.TAGS)

    def usable_tags(self) -> DataFrame:
        """Read the tag registry, filtered to the tags used by rollups."""
        return TagFilter().select(self.tags())

    def dated_tags(self) -> DataFrame:
        """Read the unfiltered, effective-dated tag history."""
        return read_dated_tags(self._spark, self.location("tag_history"))

    def consolidations(self) -> DataFrame:
        """Read the consolidation table."""
        return read_consolidations(self._spark, self.location("consolidations"))

    def lines(self, table_name: str) -> DataFrame:
        """Read a table of raw lines."""
        return read_lines(self._spark, self.location(table_name))

    def feed(self, table_name: str) -> Feed:
        """Create a file stream source for a table."""
        return Feed(self.location(table_name), self.output("checkpoint"))

    def quarantine(self) -> Quarantine:
        """Create a non-strict quarantine in scratch space."""
        return Quarantine(self.output("quarantine"))

    def copy_of_measurements(self, by_day: bool = False) -> str:
        """Create a writable copy of the daily measurements table and return its path."""
        source_path = self.location("daily_measurements")
        target_path = self.output("daily")
        copy_measurements(
            self._spark, source=source_path, target=target_path, by_day=by_day
        )
        return target_path

    def copy_of_consolidations(self) -> str:
        """Create a writable copy of the consolidation table and return its path."""
        target_path = self.output("consolidations")
        copy_consolidations(
            self._spark, source=self.location("consolidations"), target=target_path
        )
        return target_path

    @cached_property
    def _scratch(self) -> StoragePath:
        return create_scratch_folder(self._spark)


def rename_zip_code_columns(df: DataFrame) -> DataFrame:
    """Rename ``tag_value`` to ``zip_code`` and drop ``tag_key`` and ``channel``.

    The input must contain only postal code tags.
    """
    return df.drop("tag_key", "channel").withColumnRenamed("tag_value", "zip_code")
