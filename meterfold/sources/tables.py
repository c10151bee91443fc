"""Access to the daily measurement, consolidation and tag tables.

Jobs write to keyed tables; load and rollup jobs can also write to catalog tables. All jobs can read
either kind, as well as plain Parquet.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterfold import schemas
from meterfold.errors import MeterfoldError
from meterfold.operators.parsing import TAG_FIELDS, parse_stored_tag_lines
from meterfold.periods import Period, is_on_utc_dates
from meterfold.sources.catalog import CatalogTable, is_catalog_location, read_table
from meterfold.sources.keyed_table import KeyedTable, TableLayout
from meterfold.sources.lines import is_table_location, read_lines
from meterfold.sources.paths import StoragePath
from meterfold.sources.quarantine import Quarantine

# In addition to the measures, each row records the streamed line it came from and whether it is
# the compacted summary of an entire archived month.
DAILY_LAYOUT = TableLayout(
    schemas.build_schema(
        **schemas.MEASUREMENT_COLUMNS, line_id=schemas.LONG, compacted=schemas.BOOLEAN
    ),
    key=schemas.MEASUREMENT_KEY,
    day="date(measured_at)",
    sort=("channel",),
)

CONSOLIDATION_LAYOUT = TableLayout(
    schemas.CONSOLIDATIONS,
    key=schemas.CONSOLIDATION_KEY,
    day="try_cast(left(window_end, 7) AS DATE)",
    sort=("channel", "tag_key", "window_end"),
)

# Dated tags have no key, so any change rewrites the entire table.
DATED_TAG_LAYOUT = TableLayout(schemas.DATED_TAGS, key=())


def open_daily_table(
    spark: SparkSession, location: str, by_day: bool = False
) -> KeyedTable:
    """Open the keyed table with one summary per source, channel and timestamp."""
    return _open_writable_table(spark, location, DAILY_LAYOUT, by_day)


def open_consolidation_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the keyed table with one rollup per tag, channel and window."""
    return _open_writable_table(spark, location, CONSOLIDATION_LAYOUT)


def open_measurement_target(
    spark: SparkSession, location: str
) -> KeyedTable | CatalogTable:
    """Open the daily table for an upsert-only job, as a keyed or catalog table."""
    if is_catalog_location(location):
        return CatalogTable(
            spark, location, TableLayout(schemas.MEASUREMENTS, schemas.MEASUREMENT_KEY)
        )
    return open_daily_table(spark, location)


def open_consolidation_target(
    spark: SparkSession, location: str
) -> KeyedTable | CatalogTable:
    """Open the consolidation table for an upsert-only job, as a keyed or catalog table."""
    if is_catalog_location(location):
        return CatalogTable(spark, location, CONSOLIDATION_LAYOUT)
    return open_consolidation_table(spark, location)


def open_dated_tag_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the table with one row per tag and validity period."""
    return _open_writable_table(spark, location, DATED_TAG_LAYOUT)


def read_dated_tags(spark: SparkSession, location: str) -> DataFrame:
    """Read tags with their validity periods."""
    if _is_plain_table(spark, location):
        return read_validated(spark, location, schemas.DATED_TAGS)
    return _open_existing_table(spark, location, DATED_TAG_LAYOUT).read()


def read_validated(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read plain Parquet or a catalog table and validate it against a schema."""
    return schemas.conform_to_schema(read_table(spark, location), schema, location)


def read_measurements(
    spark: SparkSession, location: str, period: Period | None = None
) -> DataFrame:
    """Read daily measurements, optionally filtered to a period."""
    df = _load_measurements(spark, location, period and period.utc_dates)
    return df if period is None else df.filter(period.contains())


def read_measurements_for_dates(
    spark: SparkSession, location: str, dates: Collection[date]
) -> DataFrame:
    """Read daily measurements for the given UTC dates."""
    return _load_measurements(spark, location, dates).filter(is_on_utc_dates(dates))


def read_consolidations(
    spark: SparkSession, location: str, window_ends: Sequence[str] | None = None
) -> DataFrame:
    """Read stored consolidations, optionally filtered to the given ``window_end`` labels."""
    if _is_plain_table(spark, location):
        df = read_validated(spark, location, schemas.CONSOLIDATIONS)
    else:
        months = None if window_ends is None else get_partition_months(window_ends)
        df = _open_existing_table(spark, location, CONSOLIDATION_LAYOUT).read(months)
    return (
        df
        if window_ends is None
        else df.filter(F.col("window_end").isin(list(window_ends)))
    )


def get_partition_months(window_ends: Sequence[str]) -> set[date]:
    """Return the consolidation table's month partitions for the given window ends."""
    return {date.fromisoformat(f"{window_end[:7]}-01") for window_end in window_ends}


def read_tags(
    spark: SparkSession, location: str, quarantine: Quarantine, label: str | None = None
) -> DataFrame:
    """Read tags from stored tuple lines, or from a table with one column per field."""
    if is_table_location(spark, location):
        table_df = read_table(spark, location)
        if "line_text" not in table_df.columns:
            return schemas.conform_to_schema(table_df, schemas.TAGS, location)
    parsed_df = parse_stored_tag_lines(read_lines(spark, location))
    return quarantine.screen(parsed_df, "stored_tags", label).select(*TAG_FIELDS)


def _load_measurements(
    spark: SparkSession, location: str, dates: Collection[date] | None
) -> DataFrame:
    if _is_plain_table(spark, location):
        return read_validated(spark, location, schemas.MEASUREMENTS)
    return (
        _open_existing_table(spark, location, DAILY_LAYOUT)
        .read(dates)
        .select(*schemas.MEASUREMENTS.names)
    )


def _is_plain_table(spark: SparkSession, location: str) -> bool:
    if is_catalog_location(location):
        return True
    path = StoragePath(spark, location)
    entry = path.first_child()
    return path.is_file() or (entry is not None and not entry.name.startswith("batch="))


def _open_writable_table(
    spark: SparkSession, location: str, layout: TableLayout, by_day: bool = False
) -> KeyedTable:
    if _is_plain_table(spark, location):
        raise MeterfoldError(
            f"{location} is no keyed table; copy it into one before changing it"
        )
    return KeyedTable(spark, location, layout, by_day)


def _open_existing_table(
    spark: SparkSession, location: str, layout: TableLayout
) -> KeyedTable:
    table = KeyedTable(spark, location, layout)
    if not table.exists():
        raise FileNotFoundError(f"there is no table at {location}")
    return table
