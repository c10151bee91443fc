"""Tests for maintenance and export job outputs, including reruns after an interruption."""

from datetime import date
from pathlib import Path

import pytest

from meterfold import MeterfoldError, schemas
from meterfold.jobs import exports, upkeep
from meterfold.sources.keyed_table import KeyedTable
from meterfold.sources.tables import read_consolidations, read_measurements
from tests.builders import (
    APRIL_GAS,
    CALENDAR,
    HOUR,
    NAN,
    STRICT_QUARANTINE,
    make_april_row,
    day_end,
    make_day_row,
    read_files_recursively,
    label,
    make_measurement_line,
    read_sorted_lines,
    make_measurement,
    stopped_at,
    write_table,
    write_text,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def daily_with(spark, at):
    def create_table(*rows):
        source_path = write_table(at("daily.parquet"), rows, schemas.MEASUREMENTS)
        upkeep.copy_measurements(spark, source=source_path, target=at("daily"))
        return at("daily")

    return create_table


@pytest.fixture
def table_with(spark, at):
    def create_table(*rows):
        source_path = write_table(at("table.parquet"), rows, schemas.CONSOLIDATIONS)
        upkeep.copy_consolidations(spark, source=source_path, target=at("table"))
        return at("table")

    return create_table


@pytest.fixture
def tags(at):
    return write_text(at("tags.txt"), "(a,GDT,zipCode,1)", "(b,GDT,zipCode,2)")


def test_late_data_refresh_recovers_from_interruption_between_upserts(
    spark, at, daily_with, tags
):
    existing_rows = [
        make_measurement("a", 1, 99.0, high=99.0),
        make_measurement("a", 2),
        make_measurement("b", 1),
    ]
    kwargs = {
        "lines": write_text(
            at("late.csv"), make_measurement_line("a", 1), make_measurement_line("b", 1)
        ),
        "measurements": daily_with(*existing_rows),
        "tags": tags,
        "consolidations": at("table"),
        "scope": APRIL_GAS,
        "quarantine": STRICT_QUARANTINE,
    }
    with stopped_at(KeyedTable, "upsert", call=2):
        upkeep.refresh_late_data(spark, **kwargs)
    upkeep.refresh_late_data(spark, **kwargs)
    assert upkeep.refresh_late_data(spark, **kwargs).count() == 0

    expected = [make_day_row("1", 1, 10.0), make_april_row("1", 20.0, counter=8)]
    superseded_df = upkeep.compact_tables(
        spark, measurements=at("daily"), consolidations=at("table")
    )
    assert superseded_df.count() == 6
    assert_same_rows(read_consolidations(spark, at("table")), expected)
    assert_same_rows(
        read_measurements(spark, at("daily")),
        [make_measurement("a", 1), *existing_rows[1:]],
    )


def test_replace_windows_is_atomic(spark, at, daily_with, table_with, tags):
    unrelated_rows = [make_day_row("1", 31), make_day_row("1", 1, channel="ELC")]
    existing_rows = [
        make_day_row("1", 1),
        make_day_row("gone", 1),
        make_day_row("1", 5),
        *unrelated_rows,
    ]
    kwargs = {
        "measurements": daily_with(make_measurement("a", 1)),
        "tags": tags,
        "consolidations": table_with(*existing_rows),
        "change_log": at("changes"),
        "scope": APRIL_GAS,
        "quarantine": STRICT_QUARANTINE,
    }
    with stopped_at(KeyedTable, "apply"):
        upkeep.replace_windows(spark, **kwargs)
    assert_same_rows(read_consolidations(spark, at("table")), existing_rows)
    actions = sorted(row.action for row in spark.read.parquet(at("changes")).collect())
    assert actions == ["delete", "delete", "insert", "update"]

    upkeep.replace_windows(spark, **kwargs)
    expected = [make_day_row("1", 1, 10.0), make_april_row("1", 10.0), *unrelated_rows]
    assert_same_rows(read_consolidations(spark, at("table")), expected)


def test_import_inserts_missing_keys_and_reports_rejects_and_mismatches(
    spark, at, table_with, quarantine
):
    completed_folder, incomplete_folder = (
        f"consolidation/day/{label(day)}" for day in (1, 2)
    )
    # Synthetic lines: a duplicate, an existing key, conflicting values and an invalid number.
    values = ["new,1", "new,1.0", "known,7", "torn,1", "torn,2", "bad,x"]
    write_text(
        at(f"tree/{completed_folder}/part-0"),
        *(f"(zipCode,{value},1,2,4)" for value in values),
    )
    write_text(at(f"tree/{completed_folder}/_SUCCESS"))
    write_text(at(f"tree/{incomplete_folder}/part-0"), "(zipCode,new,1,1,2,4)")
    paths = {"tree": at("tree"), "consolidations": table_with(make_day_row("known", 1))}
    kwargs = {**paths, "channel": "GDT", "calendar": CALENDAR}

    upkeep.import_text_tree(spark, **kwargs, quarantine=quarantine)
    table_df = read_consolidations(spark, at("table"))
    assert_same_rows(table_df, [make_day_row("known", 1), make_day_row("new", 1)])
    skipped_folders_df = quarantine.read(spark, "folders").select("folder", "problem")
    assert_same_rows(skipped_folders_df, [(incomplete_folder, "unfinished")])
    quarantined_df = quarantine.read(spark, "rollup_lines").select("problem")
    assert_same_rows(quarantined_df, [("conflict",), ("conflict",), ("number",)])
    mismatches_df = upkeep.reconcile_sinks(spark, **kwargs).select(
        "tag_value", "status"
    )
    assert_same_rows(mismatches_df, [("known", "totals")])


def test_repair_archives_original_rows_and_is_idempotent(spark, at, table_with):
    swapped_row = make_day_row("1", 1, low=2.0, high=1.0)
    unaffected_rows = [
        make_day_row("2", 1, low=NAN),
        make_april_row("1", low=2.0, high=1.0),
    ]
    kwargs = {
        "consolidations": table_with(swapped_row, *unaffected_rows),
        "archive": at("archive"),
    }
    upkeep.repair_extremes(spark, **kwargs)
    rerun_df = upkeep.repair_extremes(spark, **kwargs)
    assert_same_rows(
        rerun_df, [(*row, False) for row in [make_day_row("1", 1), *unaffected_rows]]
    )
    assert_same_rows(spark.read.parquet(at("archive")).drop("batch"), [swapped_row])


@pytest.mark.parametrize("by_day", [False, True])
def test_retention_retry_does_not_lose_or_duplicate_rows(spark, at, daily_with, by_day):
    expired_rows = [
        make_measurement("a", -3),
        make_measurement("a", 0),
        make_measurement("a", -1, None),
    ]
    source_path = daily_with(*expired_rows, make_measurement("a", 1))
    upkeep.copy_measurements(
        spark, source=source_path, target=at("table"), by_day=by_day
    )
    kwargs = {
        "measurements": at("table"),
        "archive": at("archive"),
        "cutoff": date(2016, 4, 1),
        "calendar": CALENDAR,
    }
    with stopped_at(KeyedTable, "upsert", after=True):
        upkeep.apply_retention(spark, **kwargs)
    expected = [
        (*make_measurement("a", 0, 20.0, count=8), True),
        (*make_measurement("a", 1), False),
    ]
    assert_same_rows(upkeep.apply_retention(spark, **kwargs), expected)
    assert_same_rows(read_measurements(spark, at("archive")), expired_rows)

    files_before = read_files_recursively(at("."))
    assert_same_rows(upkeep.apply_retention(spark, **kwargs), expected)
    assert read_files_recursively(at(".")) == files_before


def test_correction_to_archived_day_updates_summary(spark, at, daily_with):
    daily_path = daily_with(
        make_measurement("a", -3), make_measurement("a", -2), make_measurement("a", 0)
    )
    kwargs = {
        "measurements": daily_path,
        "cutoff": date(2016, 4, 1),
        "calendar": CALENDAR,
    }
    upkeep.apply_retention(spark, **kwargs, archive=at("archive"))
    daily_with(make_measurement("a", -3, 1.0), make_measurement("a", -40))
    with pytest.raises(MeterfoldError, match="not the archive"):
        upkeep.apply_retention(spark, **kwargs, archive=at("elsewhere"))
    assert_same_rows(
        upkeep.apply_retention(spark, **kwargs, archive=at("archive")),
        [
            (*make_measurement("a", 0, 21.0, count=12), True),
            (*make_measurement("a", -31), True),
        ],
    )


def test_audit_lists_failed_checks_per_row(spark, at, daily_with):
    daily_path = daily_with(
        make_measurement("sound", 1, 6.0),
        make_measurement("mean", 1, 9.0),
        make_measurement("both", day_end(1) + HOUR, None, high=NAN),
    )
    exports.audit_measurements(
        spark, measurements=daily_path, faults=at("faults"), calendar=CALENDAR
    )
    assert_same_rows(
        spark.read.parquet(at("faults")).select("source_id", "failed_checks"),
        [("mean", ["bad_mean"]), ("both", ["null", "nonfinite", "off_midnight"])],
    )


def test_postal_export_writes_json_lines_without_source_ids(
    spark, at, daily_with, tags
):
    daily_path = daily_with(make_measurement("a", 1), make_measurement("b", 1))
    kwargs = {
        "measurements": daily_path,
        "tags": tags,
        "scope": APRIL_GAS,
        "quarantine": STRICT_QUARANTINE,
    }
    exports.export_postal_totals(spark, **kwargs, output=at("pooled"), min_sources=2)
    exports.export_postal_totals(spark, **kwargs, output=at("withheld"), min_sources=3)
    expected_line = (
        '{"zip_code":"","source_count":2,"sum_value":20.0,"per_source":10.0}'
    )
    assert read_sorted_lines(at("pooled")) == [expected_line]
    assert Path(at("withheld")).exists() and read_sorted_lines(at("withheld")) == []
