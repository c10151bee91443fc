"""Tests for loads and rollups into session catalog tables. The malformed line is synthetic."""

from datetime import UTC
from pathlib import Path

import pytest

from meterfold import MeterfoldError, SchemaMismatch
from meterfold.jobs.chain import load_into_catalog
from meterfold.sources.catalog import CatalogTable, insert_into, build_table_location
from meterfold.sources.tables import open_measurement_target, read_measurements
from tests.builders import (
    APRIL_GAS,
    make_april_row,
    day_end,
    make_day_row,
    read_files_recursively,
    make_measurement_line,
    make_measurement,
    stopped_at,
    write_text,
)
from tests.comparison import assert_same_rows

DAILY_COLUMN_MAPPING = {
    "source_id": "source",
    "measured_at": "date",
    "sum_value": "sum",
    "reading_count": "count",
}
STORED_MEASUREMENTS = [
    make_measurement("a", 1, 1.0),
    make_measurement("b", 1, None, channel="it's/odd"),
]
OLD_ROLLUPS = [make_day_row("1", 1, 99.0), make_day_row("gone", 1, None)]


@pytest.fixture
def create(spark, at):
    def create_table(name, schema, rows, partition_clause=""):
        storage_clause = f"USING parquet {partition_clause} LOCATION '{at(name)}'"
        spark.sql(f"CREATE TABLE {name} ({schema}) {storage_clause}")
        insert_into(spark.createDataFrame(rows, schema), build_table_location(name))

    yield create_table
    for name in ("own_daily", "own_rollups"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@pytest.fixture
def arguments(at, create, quarantine, request):
    create(
        "own_daily",
        "note string, source string, channel string, date timestamp, sum double, max_value double,"
        " min_value double, count int",
        [
            ("checked", *row[:2], row[2].replace(tzinfo=UTC), *row[3:])
            for row in STORED_MEASUREMENTS
        ],
        getattr(request, "param", ""),
    )
    create(
        "own_rollups",
        "key string, value string, channel string, granularity string, window_start string,"
        " end string, sum_value double, min_value double, max_value double, counter long",
        OLD_ROLLUPS,
    )
    return {
        "lines": write_text(
            at("drop.csv"),
            make_measurement_line("a", 1, 2.0),
            make_measurement_line("a", 2, 3.0),
            "junk",
        ),
        "tags": write_text(at("tags.txt"), "(a,GDT,zipCode,1)"),
        "daily_name": "own_daily",
        "rollup_name": "own_rollups",
        "daily_columns": DAILY_COLUMN_MAPPING,
        "rollup_columns": {"tag_key": "key", "tag_value": "value", "window_end": "end"},
        "scope": APRIL_GAS,
        "quarantine": quarantine,
    }


@pytest.mark.parametrize(
    "arguments", ["", "PARTITIONED BY (channel, date)"], indirect=True
)
def test_interrupted_load_preserves_data_and_reruns_are_idempotent(
    spark, arguments, quarantine
):
    daily_location = build_table_location("own_daily", DAILY_COLUMN_MAPPING)
    with stopped_at(CatalogTable, "_point_at"):
        load_into_catalog(spark, **arguments)
    assert_same_rows(read_measurements(spark, daily_location), STORED_MEASUREMENTS)

    new_rollups = [
        make_day_row("1", 1, 2.0),
        make_day_row("1", 2, 3.0),
        make_april_row("1", 5.0, counter=8),
    ]
    for _ in range(2):
        assert_same_rows(
            load_into_catalog(spark, **arguments), [*new_rollups, OLD_ROLLUPS[1]]
        )
    expected_measurements = [
        make_measurement("a", 1, 2.0),
        make_measurement("a", day_end(2), 3.0),
        STORED_MEASUREMENTS[1],
    ]
    assert_same_rows(read_measurements(spark, daily_location), expected_measurements)
    assert spark.table("own_daily").filter("note = 'checked'").count() == 2
    assert quarantine.read(spark, "measurement_lines").count() == 1


def test_missing_column_fails_job_before_any_write(spark, arguments, at):
    files_before = read_files_recursively(at("."))
    with pytest.raises(
        SchemaMismatch, match="own_rollups lacks the mapped columns name"
    ):
        load_into_catalog(spark, **arguments | {"rollup_columns": {"tag_key": "name"}})
    assert read_files_recursively(at(".")) == files_before
    assert not Path(at("own_daily.versions")).exists()


@pytest.mark.parametrize("arguments", ["PARTITIONED BY (note)"], indirect=True)
def test_rejects_table_partitioned_by_non_key_column(spark, arguments):
    with pytest.raises(MeterfoldError, match="partitioned only by its key"):
        open_measurement_target(
            spark, build_table_location("own_daily", DAILY_COLUMN_MAPPING)
        )
