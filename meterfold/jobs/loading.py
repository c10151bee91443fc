"""Ingest raw text files into tag storage and the daily table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterfold import schemas
from meterfold.operators import deliveries
from meterfold.operators.dated_tags import merge_tag_snapshot
from meterfold.operators.mending import repair_lines
from meterfold.operators.parsing import (
    MEASUREMENT_FIELDS,
    filter_valid,
    parse_measurement_lines,
    parse_tag_lines,
    stored_tag_lines,
)
from meterfold.sources.batches import BatchFolder, create_empty_df
from meterfold.sources.keyed_table import KeyedTable, TableLayout
from meterfold.sources.lines import read_deliveries, read_lines
from meterfold.sources.outputs import publish, require_absent
from meterfold.sources.quarantine import Quarantine
from meterfold.sources.scratch import materialize
from meterfold.sources.splits import small_splits
from meterfold.sources.tables import (
    open_daily_table,
    open_dated_tag_table,
    open_measurement_target,
    read_measurements,
    read_measurements_for_dates,
)

LEDGER = schemas.build_schema(
    file_name=schemas.STRING,
    line_count=schemas.LONG,
    bad_lines=schemas.LONG,
    first_bad_line_id=schemas.LONG,
    loaded=schemas.BOOLEAN,
    inserted=schemas.LONG,
    replaced=schemas.LONG,
    checksum=schemas.LONG,
)
_LEDGER_LAYOUT = TableLayout(LEDGER, key=["file_name"])


def load_tags(
    spark: SparkSession, *, export: str, tags: str, quarantine: Quarantine
) -> DataFrame:
    """Write a registry export in the tuple text format that the rollup jobs read.

    Fails without side effects if the ``tags`` directory already exists.
    """
    require_absent(spark, tags)
    valid_df = quarantine.screen(
        parse_tag_lines(read_lines(spark, export)), "tag_lines"
    )
    return publish(stored_tag_lines(valid_df), tags, file_format="text").toDF(
        "stored_line"
    )


def update_tag_history(
    spark: SparkSession,
    *,
    export: str,
    history: str,
    taken_at: datetime,
    quarantine: Quarantine,
) -> DataFrame:
    """Merge a full registry snapshot into the tag history (SCD Type 2) and return the history.

    Removed tags expire at ``taken_at`` and new tags take effect then, so past days keep their tags.
    The update is atomic, and reloading the same export leaves the table unchanged.
    """
    table = open_dated_tag_table(spark, history)
    snapshot_df = quarantine.screen(
        parse_tag_lines(read_lines(spark, export)), "tag_lines"
    )
    table.replace_all(merge_tag_snapshot(table.read(), snapshot_df, taken_at))
    return table.read()


def validate_measurements(
    spark: SparkSession, *, lines: str, quarantine: Quarantine
) -> DataFrame:
    """Parse input lines without loading them; quarantine invalid ones with a rejection reason."""
    parsed_df = parse_measurement_lines(read_deliveries(spark, lines))
    quarantine.screen(parsed_df, "measurement_lines")
    return parsed_df.select("line_id", "problem", *MEASUREMENT_FIELDS)


def mend_lines(
    spark: SparkSession, *, lines: str, output: str, quarantine: Quarantine
) -> DataFrame:
    """Apply known repairs to malformed lines and write the repaired ones for review and loading.

    Unrepairable lines are quarantined. Returns both sets, with ``problem`` set on the latter.
    """
    require_absent(spark, output)
    repair_results_df = materialize(repair_lines(read_deliveries(spark, lines)))
    publish(quarantine.screen(repair_results_df, "unmended_lines"), output)
    return repair_results_df


def load_measurements(
    spark: SparkSession, *, lines: str, measurements: str, quarantine: Quarantine
) -> DataFrame:
    """Upsert input lines into the daily table, keeping the last line for each key."""
    table = open_measurement_target(spark, measurements)
    table.upsert(read_latest_lines(spark, lines, quarantine))
    return read_measurements(spark, measurements)


def read_latest_lines(
    spark: SparkSession, lines: str, quarantine: Quarantine
) -> DataFrame:
    """Parse input lines and return the latest valid measurement for each key."""
    df = parse_measurement_lines(read_deliveries(spark, lines))
    return deliveries.get_latest_lines(quarantine.screen(df, "measurement_lines")).drop(
        "line_id"
    )


def gate_deliveries(
    spark: SparkSession,
    *,
    lines: str,
    measurements: str,
    ledger: str,
    quarantine: Quarantine,
) -> DataFrame:
    """Load fully valid files, quarantine files with any invalid line, and record both in a ledger.

    The ledger has one entry per file. Previously loaded files and unchanged rejected files are
    skipped, so a rerun on the same files writes nothing. Returns the new ledger entries.
    """
    table = open_daily_table(spark, measurements)
    ledger_table = KeyedTable(spark, ledger, _LEDGER_LAYOUT)
    staging = BatchFolder(spark, f"{ledger}/_drafts")
    _commit_applied_drafts(staging, table, ledger_table)

    loaded_files_df = ledger_table.read().filter("loaded")
    incoming_df = read_deliveries(spark, lines).join(
        loaded_files_df, "file_name", "left_anti"
    )
    validation_df = materialize(
        deliveries.validate_files(parse_measurement_lines(incoming_df)).join(
            ledger_table.read(),
            ["file_name", "line_count", "bad_lines", "checksum"],
            "left_anti",
        )
    )
    if validation_df.isEmpty():
        return create_empty_df(spark, LEDGER).drop("checksum")

    def parse_files_where(condition: str) -> DataFrame:
        files_df = validation_df.filter(condition).select("file_name", "file_no")
        return parse_measurement_lines(incoming_df.join(files_df, "file_name"))

    rejected_df = parse_files_where("NOT loaded").select(
        *incoming_df.columns, "problem"
    )
    quarantine.hold(rejected_df, "refused_files")
    with small_splits(spark):
        latest_df = materialize(
            deliveries.get_latest_lines(parse_files_where("loaded"), "file_no")
        )
    batch = staging.append(
        deliveries.build_delivery_ledger(
            validation_df, latest_df, table.read_near(latest_df)
        )
    )
    table.upsert(latest_df.drop("line_id"), batch.label)
    _commit_applied_drafts(staging, table, ledger_table)
    return staging.read(LEDGER, [batch]).drop("batch_no", "checksum")


def read_ledger(spark: SparkSession, *, ledger: str) -> DataFrame:
    """Return the latest load status recorded by ``gate_deliveries`` for each file."""
    return KeyedTable(spark, ledger, _LEDGER_LAYOUT).read().drop("checksum")


def _commit_applied_drafts(
    staging: BatchFolder, table: KeyedTable, ledger_table: KeyedTable
) -> None:
    """Commit the latest staged batch to the ledger if its files were upserted into the table.

    Ledger entries are staged before the upsert, while new keys can still be told from existing
    ones. If a run fails after its upsert, the next run commits its entries with the correct counts.
    """
    batch = staging.last()
    if batch and table.has_applied(batch.label):
        ledger_table.upsert(staging.read(LEDGER, [batch]), batch.label)


def record_revisions(
    spark: SparkSession, *, lines: str, measurements: str, history: str
) -> DataFrame:
    """Write the revision history of each measurement that loading the input lines would update.

    Only the dates present in the input are read from the table.
    """
    parsed_df = parse_measurement_lines(read_deliveries(spark, lines))
    valid_df = materialize(filter_valid(parsed_df).drop("file_name", "line_text"))
    existing_df = read_measurements_for_dates(
        spark, measurements, deliveries.utc_dates(valid_df)
    )
    return publish(deliveries.build_revision_history(existing_df, valid_df), history)
