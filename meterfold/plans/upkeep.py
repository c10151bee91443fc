"""Plans that query, refresh and repair the output of earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from meterfold.jobs import rollups, upkeep
from meterfold.operators import consolidations
from meterfold.operators.usage import POSTAL_CODE_KEY
from meterfold.periods import Calendar, Period
from meterfold.plans.snapshot import APRIL, APRIL_GAS, CALENDAR, GAS, Snapshot
from meterfold.scope import Scope

WINTER_GAS = Scope(
    GAS, Period.parse("2015-10-01T00:00:00+02:00", "2016-02-01T00:00:00+02:00")
)


def consolidation_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up last winter's stored gas rollups by postal code, including the mean reading."""
    return rollups.look_up_consolidations(
        spark,
        consolidations=Snapshot(spark, folder).location("consolidations"),
        tag_key=POSTAL_CODE_KEY,
        scope=WINTER_GAS,
    )


def months_from_stored_days(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Aggregate the stored daily rollups into monthly rollups."""
    return consolidations.roll_up_days_to_months(
        Snapshot(spark, folder).consolidations(), calendar
    )


def late_data_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the April gas rollups affected by late-arriving or corrected lines."""
    snapshot = Snapshot(spark, folder)
    return upkeep.refresh_late_data(
        spark,
        lines=snapshot.location("measurement_lines"),
        measurements=snapshot.copy_of_measurements(),
        tags=snapshot.location("source_tags"),
        consolidations=snapshot.output("consolidations"),
        scope=APRIL_GAS,
        quarantine=snapshot.quarantine(),
    )


def consolidation_window_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Replace April's gas windows and return the resulting inserts, updates and deletes."""
    snapshot = Snapshot(spark, folder)
    return upkeep.replace_windows(
        spark,
        measurements=snapshot.location("daily_measurements"),
        tags=snapshot.location("stored_tag_lines"),
        consolidations=snapshot.copy_of_consolidations(),
        change_log=snapshot.output("changes"),
        scope=APRIL_GAS,
        quarantine=snapshot.quarantine(),
    )


def text_tree_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the text tree's rollups as table rows, flagging those missing from the table."""
    snapshot = Snapshot(spark, folder)
    return upkeep.import_text_tree(
        spark,
        tree=snapshot.location("rollup_lines"),
        consolidations=snapshot.copy_of_consolidations(),
        channel=GAS,
        calendar=CALENDAR,
        quarantine=snapshot.quarantine(),
    )


def sink_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the text tree and the consolidation table."""
    snapshot = Snapshot(spark, folder)
    return upkeep.reconcile_sinks(
        spark,
        tree=snapshot.location("rollup_lines"),
        consolidations=snapshot.location("consolidations"),
        channel=GAS,
        calendar=CALENDAR,
    )


def consolidation_minmax_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Fix swapped daily min and max values and return the repaired consolidation table."""
    snapshot = Snapshot(spark, folder)
    return upkeep.repair_extremes(
        spark,
        consolidations=snapshot.copy_of_consolidations(),
        archive=snapshot.output("archive"),
    )


def daily_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the months before April and return the resulting daily table."""
    snapshot = Snapshot(spark, folder)
    return upkeep.apply_retention(
        spark,
        measurements=snapshot.copy_of_measurements(),
        archive=snapshot.output("archive"),
        cutoff=APRIL.days[0],
        calendar=CALENDAR,
    )
