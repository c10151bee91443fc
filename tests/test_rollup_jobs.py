"""Tests for the rollup jobs and the end-to-end pipeline, from text input to text and table output."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterfold import MeterfoldError, OutputExists, RejectedInput, Scope, schemas
from meterfold.jobs import chain, exports, rollups
from meterfold.sources.keyed_table import KeyedTable
from meterfold.sources.paths import StoragePath
from meterfold.sources.tables import open_consolidation_table
from tests.builders import (
    APRIL_GAS,
    CALENDAR,
    STRICT_QUARANTINE,
    make_april_row,
    make_day_row,
    read_files_recursively,
    make_df,
    label,
    make_measurement_line,
    read_sorted_lines,
    make_measurement,
    stopped_at,
    write_table,
    write_text,
)
from tests.comparison import assert_same_rows

DAILY_ROWS = [make_day_row("1", day, 10.0) for day in (1, 2, 30)]
MONTHLY_ROW = make_april_row("1", 30.0, counter=12)
DAILY_LINE = "(zipCode,1,10.0,1.0,2.0,4)"


@pytest.fixture
def inputs(at, quarantine):
    rows = [make_measurement("a", day) for day in (1, 2, 30)] + [
        make_measurement("a", 3, None)
    ]
    # The last tag line is deliberately truncated.
    write_text(at("tags/part-00000"), "(a,GDT,zipCode,1)", "(a,GDT,asset,x)", "(a,GDT)")
    return {
        "measurements": write_table(at("daily.parquet"), rows, schemas.MEASUREMENTS),
        "tags": at("tags"),
        "quarantine": quarantine,
    }


@pytest.fixture
def day_folder(at):
    return lambda day: Path(at(f"tree/consolidation/day/{label(day)}"))


def test_daily_rollup_writes_completed_folder_per_day_with_data(
    spark, at, inputs, quarantine, day_folder
):
    rollups.days_to_text(spark, **inputs, tree=at("tree"), scope=APRIL_GAS)
    assert sorted(day_folder(1).parent.iterdir()) == [
        day_folder(day) for day in (1, 2, 30)
    ]
    assert read_sorted_lines(day_folder(30)) == [DAILY_LINE]
    assert (day_folder(30) / "_SUCCESS").exists()
    assert quarantine.read(spark, "stored_tags").first().line_text == "(a,GDT)"
    assert quarantine.read(spark, "measurements").first().problem == "null_measure"
    assert_same_rows(
        rollups.read_day_rollups(
            spark, tree=at("tree"), tag_key="zipCode", quarantine=STRICT_QUARANTINE
        ),
        [(label(day), "zipCode", "1", "10.0", "1.0", "2.0", "4") for day in (1, 2, 30)],
    )


@pytest.mark.parametrize(
    ("job", "granularity"),
    [(rollups.days_to_text, "day"), (rollups.month_to_text, "month")],
)
def test_text_rollup_fails_fast_if_output_exists(spark, at, inputs, job, granularity):
    write_text(at(f"tree/consolidation/{granularity}/{label(30)}/part-00000"))
    files_before = read_files_recursively(at("."))
    with pytest.raises(OutputExists):
        job(spark, **inputs, tree=at("tree"), scope=APRIL_GAS)
    assert read_files_recursively(at(".")) == files_before


def test_strict_rollup_rejects_malformed_tags_and_null_measures(spark, at, inputs):
    kwargs = {
        **inputs,
        "quarantine": STRICT_QUARANTINE,
        "consolidations": at("out"),
        "scope": APRIL_GAS,
    }
    with pytest.raises(RejectedInput, match="stored_tags"):
        rollups.days_to_table(spark, **kwargs)
    write_text(at("tags/part-00000"), "(a,GDT,zipCode,1)")
    with pytest.raises(RejectedInput, match="null_measure"):
        rollups.month_to_table(spark, **kwargs)
    assert not Path(at("out")).exists()


def test_strict_read_rejects_line_with_missing_fields(spark, at, day_folder):
    write_text(day_folder(1) / "part-00000", "(region,north,1.0)")
    with pytest.raises(RejectedInput, match="fields"):
        rollups.read_day_rollups(
            spark, tree=at("tree"), tag_key="zipCode", quarantine=STRICT_QUARANTINE
        )


def test_daily_and_monthly_rollups_share_table_and_preserve_unrelated_rows(
    spark, at, inputs
):
    unrelated_rows = [make_day_row("gone", 1), make_day_row("1", 1, channel="ELC")]
    existing_df = make_df(
        spark, [make_day_row("1", 1, -1.0), *unrelated_rows], schemas.CONSOLIDATIONS
    )
    open_consolidation_table(spark, at("table")).upsert(existing_df)
    for job in (rollups.days_to_table, rollups.month_to_table, rollups.days_to_table):
        table_df = job(spark, **inputs, consolidations=at("table"), scope=APRIL_GAS)
    assert_same_rows(table_df, [*DAILY_ROWS, MONTHLY_ROW, *unrelated_rows])
    result_df = rollups.look_up_consolidations(
        spark, consolidations=at("table"), tag_key="zipCode", scope=APRIL_GAS
    )
    assert sorted(row.mean_value for row in result_df.collect()) == [
        0.25,
        2.5,
        2.5,
        2.5,
        2.5,
    ]


def test_rollup_reads_catalog_views_and_exports_to_catalog_table(spark, at, inputs):
    spark.read.parquet(inputs["measurements"]).createOrReplaceTempView("daily")
    make_df(
        spark, [("a", "GDT", "zipCode", "1")], schemas.TAGS
    ).createOrReplaceTempView("registry")
    reordered_df = make_df(spark, [], schemas.CONSOLIDATIONS).select(
        schemas.CONSOLIDATIONS.names[::-1]
    )
    reordered_df.write.option("path", at("served")).saveAsTable("served")
    common_kwargs = {"consolidations": at("table"), "scope": APRIL_GAS}

    view_inputs = {**inputs, "measurements": "table:daily", "tags": "table:registry"}
    rollups.days_to_table(spark, **view_inputs, **common_kwargs)
    exports.export_consolidations(spark, target="table:served", **common_kwargs)
    assert_same_rows(
        spark.table("served").select(schemas.CONSOLIDATIONS.names), DAILY_ROWS
    )


def test_resume_skips_completed_days_and_replaces_incomplete_days(
    spark, at, inputs, day_folder
):
    for day in (1, 2, 5, 40):
        write_text(day_folder(day) / "part-00000", "leftover")
    write_text(day_folder(1) / "_SUCCESS")
    kwargs = {**inputs, "tree": at("tree"), "scope": APRIL_GAS}

    written_df = rollups.resume_days_to_text(spark, **kwargs)
    assert sorted(row.window_end for row in written_df.collect()) == [
        label(2),
        label(30),
    ]
    lines_by_day = {
        day: read_sorted_lines(day_folder(day)) for day in (1, 2, 5, 30, 40)
    }
    assert lines_by_day == {
        1: ["leftover"],
        2: [DAILY_LINE],
        5: [],
        30: [DAILY_LINE],
        40: ["leftover"],
    }

    files_before = read_files_recursively(at("tree/consolidation"))
    assert rollups.resume_days_to_text(spark, **kwargs).count() == 0
    assert read_files_recursively(at("tree/consolidation")) == files_before


def test_text_rollup_resumes_after_interruption_between_days(
    spark, at, inputs, day_folder
):
    kwargs = {**inputs, "tree": at("tree"), "scope": APRIL_GAS}
    with stopped_at(StoragePath, "move_to", call=2, after=True):
        rollups.days_to_text(spark, **kwargs)
    assert rollups.resume_days_to_text(spark, **kwargs).count() == 2
    assert [read_sorted_lines(day_folder(day)) for day in (1, 2, 30)] == [
        [DAILY_LINE]
    ] * 3


def test_invalid_requests_do_not_block_valid_requests(spark, at, inputs, quarantine):
    granularities = enumerate(["day", "month", "week"])
    requests = [
        (i, granularity, "GDT", label(0), label(30)) for i, granularity in granularities
    ]
    requests_path = write_table(at("requests.parquet"), requests, schemas.REQUESTS)
    assert (
        rollups.run_requests(
            spark, **inputs, requests=requests_path, output=at("out")
        ).count()
        == 4
    )
    assert spark.read.parquet(at("out/request_id=1")).first().sum_value == 30.0
    invalid_df = quarantine.read(spark, "requests").select("request_id", "problem")
    assert_same_rows(invalid_df, [(2, "granularity")])


def test_backfill_is_idempotent_and_single_window_can_be_overwritten(spark, at, inputs):
    kwargs = {**inputs, "consolidations": at("table"), "calendar": CALENDAR}
    with stopped_at(KeyedTable, "upsert", after=True):
        rollups.backfill(spark, **kwargs)
    assert_same_rows(rollups.backfill(spark, **kwargs), [*DAILY_ROWS, MONTHLY_ROW])

    table = open_consolidation_table(spark, at("table"))
    is_second_day = (F.col("channel") == "GDT") & (F.col("window_end") == label(2))
    table.replace_where(
        is_second_day, make_df(spark, [make_day_row("9", 2)], schemas.CONSOLIDATIONS)
    )
    assert_same_rows(
        table.read(), [DAILY_ROWS[0], make_day_row("9", 2), DAILY_ROWS[2], MONTHLY_ROW]
    )


@pytest.fixture
def chain_arguments(at, quarantine):
    return {
        "export": write_text(at("export.csv"), "a,GDT,zipCode,1", "a,GDT,asset,x"),
        "lines": write_text(
            at("lines.csv"),
            *(make_measurement_line("a", day) for day in (1, 2, 30, 31, 32)),
        ),
        **{
            name: at(name)
            for name in ["tags", "measurements", "consolidations", "tree"]
        },
        "run_folder": at("run"),
        "scope": APRIL_GAS,
        "quarantine": quarantine,
    }


def test_pipeline_recovers_from_interruption_at_every_stage(spark, at, chain_arguments):
    # Each attempt writes the progress record the previous one missed, then fails before the next.
    for completed_stages in range(6):
        with stopped_at(StoragePath, "write_text", call=2):
            chain.raw_to_consolidations(spark, **chain_arguments)
        assert len(chain.stage_counts(spark, at("run"))) == completed_stages
    assert_same_rows(
        chain.raw_to_consolidations(spark, **chain_arguments),
        [*DAILY_ROWS, MONTHLY_ROW],
    )
    assert read_sorted_lines(at(f"tree/consolidation/day/{label(30)}")) == [DAILY_LINE]
    assert read_sorted_lines(at(f"tree/consolidation/month/{label(30)}")) == [
        "(zipCode,1,30.0,1.0,2.0,12)"
    ]
    assert list(chain.stage_counts(spark, at("run")).values()) == [2, 5, 4, 4, 3, 1]


def test_completed_pipeline_is_not_rerun(spark, at, chain_arguments):
    chain.raw_to_consolidations(spark, **chain_arguments)
    files_before = read_files_recursively(at("."))
    chain.raw_to_consolidations(spark, **chain_arguments)
    with pytest.raises(MeterfoldError, match="other parameters"):
        other_scope = Scope("ELC", APRIL_GAS.period)
        chain.raw_to_consolidations(spark, **{**chain_arguments, "scope": other_scope})
    with pytest.raises(OutputExists):
        chain.raw_to_consolidations(
            spark, **{**chain_arguments, "run_folder": at("new run")}
        )
    assert read_files_recursively(at(".")) == files_before
