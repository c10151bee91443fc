"""Tests for keyed tables, text file readers, the text tree and scratch storage."""

import shutil
from datetime import UTC, date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from meterfold import MeterfoldError, OutputExists, SchemaMismatch, schemas
from meterfold.sources import text_tree
from meterfold.sources.keyed_table import KeyedTable, TableLayout
from meterfold.sources.lines import read_deliveries
from meterfold.sources.outputs import publish, publish_by_key, read_by_key
from meterfold.sources.scratch import (
    iterate_until_converged,
    materialize,
    scratch_scope,
)
from meterfold.sources.tables import open_daily_table, read_measurements
from meterfold.sources.text_tree import TextTree
from tests.builders import (
    APRIL_GAS,
    day_end,
    read_files_recursively,
    make_df,
    label,
    make_measurement,
    write_table,
    write_text,
)
from tests.comparison import assert_same_rows, get_physical_plan

NAME_AMOUNT_SCHEMA = schemas.build_schema(name=schemas.STRING, amount=schemas.LONG)


@pytest.fixture
def table(spark, at):
    keyed_table = KeyedTable(
        spark, at("pairs"), TableLayout(NAME_AMOUNT_SCHEMA, key=["name"])
    )
    keyed_table.upsert(
        make_df(spark, [("a", 1), ("b", 2), ("", 3)], NAME_AMOUNT_SCHEMA)
    )
    return keyed_table


def create_failing_df(spark):
    amount_expr = "if(id < 7, id, raise_error('x')) AS amount"
    return spark.range(8).selectExpr("string(id) AS name", amount_expr)


def test_upsert_keeps_latest_value_per_key_even_if_null(spark, table):
    snapshot_df = table.read()
    table.upsert(make_df(spark, [("a", 10), ("c", 4)], NAME_AMOUNT_SCHEMA))
    table.upsert(make_df(spark, [("a", None)], NAME_AMOUNT_SCHEMA))
    assert_same_rows(table.read(), [("a", None), ("b", 2), ("", 3), ("c", 4)])
    assert_same_rows(snapshot_df, [("a", 1), ("b", 2), ("", 3)])


def test_replace_where_only_overwrites_rows_matching_predicate(spark, table):
    table.replace_where(
        F.col("name") >= "a", make_df(spark, [("b", 5)], NAME_AMOUNT_SCHEMA)
    )
    assert_same_rows(table.read(), [("b", 5), ("", 3)])
    table.upsert(make_df(spark, [("a", 6)], NAME_AMOUNT_SCHEMA))
    assert_same_rows(table.read(), [("a", 6), ("b", 5), ("", 3)])


def test_labelled_upsert_is_idempotent(spark, table):
    table.upsert(make_df(spark, [("a", 7)], NAME_AMOUNT_SCHEMA), "first")
    table.upsert(make_df(spark, [("a", 8)], NAME_AMOUNT_SCHEMA), "second")
    table.upsert(make_df(spark, [("a", 7)], NAME_AMOUNT_SCHEMA), "first")
    assert table.read().filter("name = 'a'").first().amount == 8


def test_failed_write_is_not_committed_and_can_be_retried(spark, table):
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace_all(create_failing_df(spark), "retried")
    assert table.read().count() == 3
    table.replace_all(make_df(spark, [("z", 0)], NAME_AMOUNT_SCHEMA), "retried")
    assert_same_rows(table.read(), [("z", 0)])


def test_auto_compaction_retains_superseded_files(spark, table):
    for amount in range(9):
        table.upsert(make_df(spark, [("a", amount)], NAME_AMOUNT_SCHEMA))
    assert_same_rows(table.read(), [("a", 8), ("b", 2), ("", 3)])
    assert len(table.superseded()) == 9
    assert all(
        Path(folder.removeprefix("file:")).exists() for folder in table.superseded()
    )


def test_period_read_prunes_month_partitions(spark, at):
    rows = [make_measurement("a", day) for day in (-40, 0, 1, 30, 31)]
    open_daily_table(spark, at("daily")).upsert(
        make_df(spark, rows, schemas.MEASUREMENTS)
    )
    (february_file,) = Path(at("daily")).glob("*/stored_month=2016-02-01/*.parquet")
    # Corrupt the file so the test fails if this partition is scanned.
    february_file.write_text("not Parquet")
    assert_same_rows(read_measurements(spark, at("daily"), APRIL_GAS.period), rows[2:4])


def test_only_changed_partitions_are_joined_and_compacted(spark, at):
    table = open_daily_table(spark, at("daily"))
    rows = [make_measurement("a", day) for day in (-40, -10, 1)]
    table.upsert(make_df(spark, rows, schemas.MEASUREMENTS))
    table.upsert(make_df(spark, [make_measurement("a", 1, 7.0)], schemas.MEASUREMENTS))
    table.apply(
        make_df(spark, [rows[1]], schemas.MEASUREMENTS).withColumn(
            "deleted", F.lit(True)
        )
    )
    assert "Join" not in get_physical_plan(table.read([date(2016, 2, 20)]))
    february_files = table.read([date(2016, 2, 1)]).inputFiles()

    table.compact()
    assert "Join" not in get_physical_plan(table.read())
    assert set(february_files) < set(table.read().inputFiles())
    for folder in table.superseded():
        shutil.rmtree(folder.removeprefix("file:"))
    assert_same_rows(
        read_measurements(spark, at("daily")), [rows[0], make_measurement("a", 1, 7.0)]
    )


def test_schema_validation_checks_column_names_and_types(spark, at):
    schema = schemas.build_schema(source_id=schemas.LONG, channel=schemas.STRING)
    with pytest.raises(
        SchemaMismatch, match="source_id should be string but is bigint.*missing"
    ):
        read_measurements(spark, write_table(at("bad.parquet"), [], schema))


def test_timezone_aware_timestamps_are_read_as_utc(spark, at):
    tz_aware_df = make_df(
        spark, [make_measurement("a", 1)], schemas.MEASUREMENTS
    ).withColumn("measured_at", F.lit(day_end(1).replace(tzinfo=UTC)))
    tz_aware_df.write.parquet(at("zoned"))
    assert_same_rows(read_measurements(spark, at("zoned")), [make_measurement("a", 1)])
    with pytest.raises(MeterfoldError, match="no keyed table"):
        open_daily_table(spark, at("zoned"))


def test_missing_table_raises_file_not_found(spark, at):
    with pytest.raises(FileNotFoundError):
        read_measurements(spark, at("nowhere"))


def test_line_ids_follow_arrival_order_across_splits(spark, at, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"line {i}" for i in range(300)]
    write_text(at("drop/z +%.csv"), *lines[:200], arrival=1)
    write_text(at("drop/a.csv"), *lines[200:203], arrival=2)
    write_text(at("drop/sub/b.csv"), *lines[203:], arrival=2)
    rows = read_deliveries(spark, at("drop")).orderBy("line_id").collect()
    assert [(row.line_id, row.line_text) for row in rows] == list(
        enumerate(lines, start=1)
    )
    assert rows[0].file_name.endswith("/drop/z +%.csv")


def test_failed_publish_can_be_retried_at_same_path(spark, at):
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        publish(create_failing_df(spark), at("out"))
    assert publish(spark.range(3), at("out")).count() == 3
    with pytest.raises(OutputExists):
        publish(spark.range(3), at("out"))


def test_read_by_key_supports_arbitrary_string_keys(spark, at):
    rows = [("", 1), ("a/b", 2), ("A/b", 3), ("x" * 1000, 4)]
    publish_by_key(make_df(spark, rows, NAME_AMOUNT_SCHEMA), at("out"), "name")
    for row in rows:
        assert_same_rows(read_by_key(spark, at("out"), "name", row[0]), [row])


@pytest.mark.parametrize("colon", [":", "%3A"])
def test_restores_text_tree_from_listing(spark, at, monkeypatch, colon):
    monkeypatch.setattr(
        text_tree, "_SCHEMES_WITHOUT_COLONS", [] if colon == ":" else ["file"]
    )
    completed_folder, empty_folder = (
        f"consolidation/day/{label(day)}" for day in (1, 2)
    )
    tree_entries = [
        (completed_folder, "_SUCCESS", None),
        (completed_folder, "part", "(k,v,1,1,1,1)"),
        (empty_folder, "_SUCCESS", None),
        ("consolidation/month/copy", "part", "text"),
    ]
    tree = TextTree(spark, at("my tree"))
    tree.restore(
        make_df(
            spark, [*tree_entries, ("../outside", "part", "text")], schemas.TREE_LISTING
        )
    )
    listing_df = tree.listing().withColumn(
        "file_name", F.substring_index("file_name", "-", 1)
    )
    assert_same_rows(listing_df, tree_entries)
    assert Path(at("my tree"), completed_folder.replace(":", colon)).is_dir()
    assert not Path(at("outside")).exists()


def test_restore_preserves_nonstandard_folders_and_hidden_files(spark, at):
    names = [
        "old copy",
        "é" * 150,
        "",
        "a//b/c/d",
        "..",
        "_tmp",
        "50%",
        "%41",
        "k=v",
        "a+b",
        "*",
    ]
    nonstandard_entries = [
        (f"consolidation/day/{name}", "part", f"line of {name}") for name in names
    ]
    hidden_entries = [
        ("consolidation/day/..", "..", "hidden line"),
        ("", "_SUCCESS", "marker line"),
    ]
    tree = TextTree(spark, at("tree"))
    tree.restore(
        make_df(spark, nonstandard_entries + hidden_entries, schemas.TREE_LISTING)
    )
    listing_df = tree.listing().withColumn(
        "file_name", F.substring_index("file_name", "-", 1)
    )
    assert_same_rows(listing_df, nonstandard_entries)
    assert {b"hidden line\n", b"marker line\n"} < set(
        read_files_recursively(at("tree")).values()
    )


def test_scratch_scope_only_deletes_files_created_within_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        files = [
            Path(urlparse(uri).path) for uri in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)
    assert outer_df.count() == 3


def test_iteration_retains_only_final_state(spark):
    final_df = iterate_until_converged(
        spark.range(1), lambda df: df.selectExpr("id + 1 AS id"), "id < 3"
    )
    assert final_df.first().id == 3
    assert (
        len(list(Path(urlparse(final_df.inputFiles()[0]).path).parents[1].iterdir()))
        == 1
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in uri for uri in files)
