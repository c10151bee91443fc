"""Builders for synthetic test data and a fault injection helper for interrupting jobs."""

import os
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterfold import Calendar, Quarantine, Scope, schemas

NAN, INF = float("nan"), float("inf")
HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)

CALENDAR = Calendar.at("+02:00")
APRIL_GAS = Scope("GDT", CALENDAR.month(2016, 4))
STRICT_QUARANTINE = Quarantine(strict=True)

SNAPSHOT_TABLES = {
    "daily_measurements": schemas.MEASUREMENTS,
    "measurement_lines": schemas.DELIVERIES,
    "tag_lines": schemas.NUMBERED_LINES,
    "stored_tag_lines": schemas.LINES,
    "source_tags": schemas.TAGS,
    "tag_history": schemas.DATED_TAGS,
    "consolidations": schemas.CONSOLIDATIONS,
    "rollup_lines": schemas.TREE_LISTING,
    "run_requests": schemas.REQUESTS,
}


def day_end(day: int) -> datetime:
    """Return the end of an April 2016 day in UTC; days outside 1-30 roll into other months."""
    return datetime(2016, 3, 31, 22) + timedelta(days=day)


def label(day: int) -> str:
    """Format ``day_end(day)`` as a window label."""
    return f"{(day_end(day) + 2 * HOUR).date()}T00:00:00.000+02:00"


def make_measurement(
    source, day_or_timestamp, total=10.0, *, high=2.0, low=1.0, count=4, channel="GDT"
) -> tuple:
    """Build a daily measurement row for a day number or timestamp."""
    measured_at = (
        day_end(day_or_timestamp)
        if isinstance(day_or_timestamp, int)
        else day_or_timestamp
    )
    return source, channel, measured_at, total, high, low, count


def make_measurement_line(*args, **kwargs) -> str:
    """Build a raw input line from the same arguments as ``make_measurement``."""
    source, channel, measured_at, *measures = make_measurement(*args, **kwargs)
    epoch_millis = (measured_at - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
    measure_fields = (
        str(value).replace("nan", "NaN").replace("inf", "Infinity")
        for value in measures
    )
    return ",".join([source, channel, str(epoch_millis), *measure_fields])


def make_day_row(
    zip_code, day, total=1.0, low=1.0, high=2.0, counter=4, *, channel="GDT"
) -> tuple:
    """Build a daily consolidation row for a postal code."""
    return (
        "zipCode",
        zip_code,
        channel,
        "day",
        label(day - 1),
        label(day),
        total,
        low,
        high,
        counter,
    )


def make_april_row(zip_code, total=1.0, low=1.0, high=2.0, counter=4) -> tuple:
    """Build the April consolidation row for a postal code."""
    return (
        "zipCode",
        zip_code,
        "GDT",
        "month",
        label(0),
        label(30),
        total,
        low,
        high,
        counter,
    )


def make_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_table(path, rows, schema: StructType, arrival: int | None = None) -> str:
    """Write one Parquet file; ``arrival`` sets its modification time to control file order."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return _set_arrival_time(path, arrival)


def write_text(path, *lines: str, arrival: int | None = None) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return _set_arrival_time(path, arrival)


def write_snapshot(folder: Path, **tables) -> str:
    """Write all snapshot tables, leaving unspecified tables empty."""
    for name, schema in SNAPSHOT_TABLES.items():
        write_table(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def read_sorted_lines(folder) -> list[str]:
    """Return the sorted lines from a folder's part files."""
    contents = (
        path.read_text(encoding="utf-8") for path in Path(folder).glob("part-*")
    )
    return sorted(line for content in contents for line in content.splitlines())


def read_files_recursively(folder) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@contextmanager
def stopped_at(owner, method: str, call: int = 1, *, after: bool = False):
    """Inject a failure before (or ``after``) the nth method call and assert the block raises it."""
    original, calls = getattr(owner, method), []

    def inject_failure(*args, **kwargs):
        calls.append(method)
        should_fail = len(calls) == call
        result = None if should_fail and not after else original(*args, **kwargs)
        if should_fail:
            raise RuntimeError("stopped on purpose")
        return result

    with mock.patch.object(owner, method, inject_failure):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def _set_arrival_time(path, arrival: int | None) -> str:
    if arrival is not None:
        os.utime(path, (1_500_000_000 + arrival,) * 2)
    return str(path)
