"""Tests for text file loads: quarantine, strict mode and restarts. Malformed lines are synthetic."""

from datetime import UTC
from pathlib import Path

import pytest

from meterfold import OutputExists, RejectedInput, schemas
from meterfold.jobs import loading
from meterfold.sources.batches import BatchFolder
from meterfold.sources.keyed_table import KeyedTable
from meterfold.sources.tables import (
    open_daily_table,
    read_dated_tags,
    read_measurements,
    read_tags,
)
from tests.builders import (
    STRICT_QUARANTINE,
    day_end,
    read_files_recursively,
    make_df,
    make_measurement_line,
    read_sorted_lines,
    make_measurement,
    stopped_at,
    write_text,
)
from tests.comparison import assert_same_rows

EXISTING_MEASUREMENTS = [
    make_measurement("a", 1, 1.0),
    make_measurement("kept", 1, None),
]


@pytest.fixture
def daily(spark, at):
    open_daily_table(spark, at("daily")).upsert(
        make_df(spark, EXISTING_MEASUREMENTS, schemas.MEASUREMENTS)
    )
    return at("daily")


def test_tag_load_quarantines_invalid_lines_and_does_not_overwrite(
    spark, at, quarantine, tmp_path
):
    lines = [" s ,GDT,name,Hall (east)", "s,GDT,k,v", "s,GDT,k,v", "s,GDT"]
    export_path = write_text(at("export.csv"), *lines)
    loading.load_tags(spark, export=export_path, tags=at("tags"), quarantine=quarantine)
    assert read_sorted_lines(at("tags")) == [
        "(s,GDT,k,v)",
        "(s,GDT,k,v)",
        "(s,GDT,name,Hall (east))",
    ]
    assert (
        read_tags(spark, at("tags"), STRICT_QUARANTINE)
        .filter("tag_value = 'Hall east'")
        .count()
        == 1
    )
    quarantined_df = quarantine.read(spark, "tag_lines")
    assert_same_rows(
        quarantined_df.select("line_text", "problem"), [("s,GDT", "fields")]
    )

    files_before = read_files_recursively(tmp_path)
    with pytest.raises(OutputExists):
        loading.load_tags(
            spark, export=export_path, tags=at("tags"), quarantine=quarantine
        )
    assert read_files_recursively(tmp_path) == files_before


def test_failed_strict_tag_load_writes_no_output(spark, at):
    export_path = write_text(at("export.csv"), "s,GDT,k,v", "s,GDT,k, ")
    with pytest.raises(RejectedInput, match="'value'"):
        loading.load_tags(
            spark, export=export_path, tags=at("tags"), quarantine=STRICT_QUARANTINE
        )
    assert not Path(at("tags")).exists()


def test_load_keeps_latest_delivered_record_and_is_idempotent(
    spark, at, daily, quarantine
):
    write_text(
        at("drop/z.csv"),
        make_measurement_line("a", 1, 9.0),
        make_measurement_line("b", 1, 8.0),
        make_measurement_line("b", 1, 7.0),
        arrival=1,
    )
    write_text(
        at("drop/a.csv"),
        make_measurement_line("a", 1, 2.0),
        "a,GDT,yesterday,1,1,1,1",
        arrival=2,
    )
    expected = [
        make_measurement("a", 1, 2.0),
        make_measurement("b", 1, 7.0),
        EXISTING_MEASUREMENTS[1],
    ]
    for _ in range(2):
        loaded_df = loading.load_measurements(
            spark, lines=at("drop"), measurements=daily, quarantine=quarantine
        )
        assert_same_rows(loaded_df, expected)
    assert_same_rows(
        quarantine.read(spark, "measurement_lines").select("problem"), [("time",)]
    )


def test_subsequent_load_quarantines_only_new_rejects(spark, at, daily, quarantine):
    for name in ("first", "second"):
        write_text(at(f"drop/{name}.csv"), "junk", "junk")
        loading.load_measurements(
            spark, lines=at("drop"), measurements=daily, quarantine=quarantine
        )
    assert quarantine.read(spark, "measurement_lines").count() == 4


def test_failed_strict_load_leaves_table_unchanged(spark, at, daily):
    input_path = write_text(at("drop/a.csv"), make_measurement_line("a", 1, 2.0), "")
    files_before = read_files_recursively(daily)
    with pytest.raises(RejectedInput):
        loading.load_measurements(
            spark, lines=input_path, measurements=daily, quarantine=STRICT_QUARANTINE
        )
    assert read_files_recursively(daily) == files_before


def test_repaired_lines_load_with_original_values(spark, at, quarantine):
    repairable = {
        make_measurement_line('"a"', 1): ["quotes"],
        make_measurement_line("\ufeffb", 1) + "\xa0": ["invisible_characters"],
        make_measurement_line("c", 1).replace("000,", ",", 1): ["stamp_in_seconds"],
        make_measurement_line("d", 1).replace("000,", "000.0,", 1)
        + ".00": ["decimal_stamp", "decimal_count"],
    }
    unrepairable = {
        make_measurement_line("e", 1) + ".5": "count",
        '"source","channel"': "fields",
        "": "fields",
        '7,GDT,1459548000000,"10,5","4,0","0,1",24': "quoting",
    }
    input_path = write_text(
        at("drop.csv"), make_measurement_line("sound", 1), *repairable, *unrepairable
    )
    malformed_df = loading.mend_lines(
        spark, lines=input_path, output=at("mended"), quarantine=quarantine
    )
    repaired_df = malformed_df.filter("problem IS NULL")
    unrepaired_df = malformed_df.filter("problem IS NOT NULL")
    assert_same_rows(
        repaired_df.select("delivered_text", "repairs"), repairable.items()
    )
    assert_same_rows(unrepaired_df.select("line_text", "problem"), unrepairable.items())
    assert_same_rows(
        quarantine.read(spark, "unmended_lines").select(*malformed_df.columns),
        unrepaired_df,
    )
    loaded_df = loading.load_measurements(
        spark,
        lines=at("mended"),
        measurements=at("daily"),
        quarantine=STRICT_QUARANTINE,
    )
    assert_same_rows(loaded_df, [make_measurement(source, 1) for source in "abcd"])


@pytest.fixture
def gate(spark, at, daily, quarantine):
    write_text(
        at("drop/good.csv"),
        make_measurement_line("a", 1, 2.0),
        make_measurement_line("b", 1),
        arrival=1,
    )
    write_text(
        at("drop/bad.csv"), make_measurement_line("a", 1, 3.0), "junk", arrival=2
    )
    return lambda: loading.gate_deliveries(
        spark,
        lines=at("drop"),
        measurements=daily,
        ledger=at("ledger"),
        quarantine=quarantine,
    ).selectExpr(
        "substring_index(file_name, '/', -1)", "loaded", "inserted", "replaced"
    )


def test_rejected_file_is_fully_quarantined_and_loads_after_repair(
    spark, at, daily, quarantine, gate
):
    assert_same_rows(gate(), [("good.csv", True, 1, 1), ("bad.csv", False, 0, 0)])
    assert quarantine.read(spark, "refused_files").count() == 2
    assert (
        read_measurements(spark, daily).filter("source_id = 'a'").first().sum_value
        == 2.0
    )

    files_before = read_files_recursively(at("."))
    assert_same_rows(gate(), [])
    assert read_files_recursively(at(".")) == files_before

    write_text(at("drop/bad.csv"), make_measurement_line("a", 1, 3.0), arrival=3)
    assert_same_rows(gate(), [("bad.csv", True, 0, 1)])
    ledger = loading.read_ledger(spark, ledger=at("ledger"))
    assert_same_rows(ledger.select("loaded"), [(True,)] * 2)


@pytest.mark.parametrize("after", [False, True])
def test_restart_after_interrupted_upsert_records_each_file_once(
    spark, at, gate, after
):
    with stopped_at(KeyedTable, "upsert", after=after):
        gate()
    gate()
    ledger = BatchFolder(spark, at("ledger")).read(loading.LEDGER)
    assert_same_rows(ledger.filter("loaded").select("inserted", "replaced"), [(1, 1)])


def test_exports_close_and_open_tag_validity_periods(spark, at, quarantine):
    def apply_export(day, *lines, quarantine=quarantine):
        return loading.update_tag_history(
            spark,
            export=write_text(at(f"export{day}.csv"), *lines),
            history=at("history"),
            taken_at=day_end(day).replace(tzinfo=UTC),
            quarantine=quarantine,
        ).drop("source_id", "channel")

    apply_export(1, "s,GDT,zipCode,1", "s,GDT,tariff,day")
    with stopped_at(KeyedTable, "replace_all", after=True):
        apply_export(5, "s,GDT,zipCode,2", "s,GDT,tariff,day")
    expected = [
        ("zipCode", "1", day_end(1), day_end(5)),
        ("zipCode", "2", day_end(5), None),
        ("tariff", "day", day_end(1), None),
    ]
    assert_same_rows(apply_export(5, "s,GDT,zipCode,2", "s,GDT,tariff,day"), expected)
    with pytest.raises(RejectedInput):
        apply_export(9, "junk", quarantine=STRICT_QUARANTINE)
    assert_same_rows(
        read_dated_tags(spark, at("history")).drop("source_id", "channel"), expected
    )
