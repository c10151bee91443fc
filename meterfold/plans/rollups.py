"""Queries for the daily and monthly rollup jobs and their inputs."""

from pyspark.sql import DataFrame, SparkSession

from meterfold import schemas
from meterfold.jobs import chain, exports, rollups
from meterfold.operators import measurements, requests, rollup
from meterfold.operators.usage import POSTAL_CODE_KEY
from meterfold.periods import Calendar
from meterfold.plans.snapshot import APRIL_GAS, CALENDAR, Snapshot
from meterfold.scope import Scope
from meterfold.sources.tables import read_validated
from meterfold.sources.text_tree import TextTree, read_listing


def day_rollup(spark: SparkSession, folder: str, scope: Scope = APRIL_GAS) -> DataFrame:
    """Roll up the scope's day-boundary rows by registry tag and day, without writing output."""
    snapshot = Snapshot(spark, folder)
    return rollup.build_day_consolidations(
        snapshot.measurements(), snapshot.usable_tags(), scope
    )


def month_rollup(
    spark: SparkSession, folder: str, scope: Scope = APRIL_GAS
) -> DataFrame:
    """Roll up the entire scope by registry tag, without writing output."""
    snapshot = Snapshot(spark, folder)
    return rollup.build_month_consolidations(
        snapshot.measurements(), snapshot.usable_tags(), scope
    )


def day_rollup_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write April's daily gas rollups per tag to text folders and read them back."""
    snapshot = Snapshot(spark, folder)
    return rollups.days_to_text(
        spark,
        measurements=snapshot.location("daily_measurements"),
        tags=snapshot.location("stored_tag_lines"),
        tree=snapshot.output("tree"),
        scope=APRIL_GAS,
        quarantine=snapshot.quarantine(),
    )


def month_rollup_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write April's monthly gas rollups per tag to the month's text folder and read them back."""
    snapshot = Snapshot(spark, folder)
    return rollups.month_to_text(
        spark,
        measurements=snapshot.location("daily_measurements"),
        tags=snapshot.location("stored_tag_lines"),
        tree=snapshot.output("tree"),
        scope=APRIL_GAS,
        quarantine=snapshot.quarantine(),
    )


def day_rollup_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert April's daily gas rollups and return the updated consolidation table."""
    snapshot = Snapshot(spark, folder)
    return rollups.days_to_table(
        spark,
        measurements=snapshot.location("daily_measurements"),
        tags=snapshot.location("stored_tag_lines"),
        consolidations=snapshot.copy_of_consolidations(),
        scope=APRIL_GAS,
        quarantine=snapshot.quarantine(),
    )


def month_rollup_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert April's monthly gas rollups and return the updated consolidation table."""
    snapshot = Snapshot(spark, folder)
    return rollups.month_to_table(
        spark,
        measurements=snapshot.location("daily_measurements"),
        tags=snapshot.location("stored_tag_lines"),
        consolidations=snapshot.copy_of_consolidations(),
        scope=APRIL_GAS,
        quarantine=snapshot.quarantine(),
    )


def read_day_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Read the postal code rollup lines from all daily folders of the text tree."""
    snapshot = Snapshot(spark, folder)
    return rollups.read_day_rollups(
        spark,
        tree=snapshot.location("rollup_lines"),
        tag_key=POSTAL_CODE_KEY,
        quarantine=snapshot.quarantine(),
    )


def day_rollup_by_tag_key(spark: SparkSession, folder: str) -> DataFrame:
    """Write new daily rollups to text files and read back the postal code lines."""
    snapshot = Snapshot(spark, folder)
    tree_path = snapshot.output("tree")
    quarantine = snapshot.quarantine()
    rollups.days_to_text(
        spark,
        measurements=snapshot.location("daily_measurements"),
        tags=snapshot.location("stored_tag_lines"),
        tree=tree_path,
        scope=APRIL_GAS,
        quarantine=quarantine,
    )
    lines_df = rollups.read_day_rollups(
        spark, tree=tree_path, tag_key=POSTAL_CODE_KEY, quarantine=quarantine
    )
    return lines_df.selectExpr(
        "window_end",
        "tag_value AS zip_code",
        "double(sum_text) AS sum_value",
        "double(min_text) AS min_value",
        "double(max_text) AS max_value",
        "bigint(count_text) AS counter",
    )


def day_rollup_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Resume April's interrupted daily rollup and return the lines added to the text tree."""
    snapshot = Snapshot(spark, folder)
    listing = read_listing(spark, snapshot.location("rollup_lines"))
    TextTree(spark, snapshot.output("tree")).restore(listing)
    return rollups.resume_days_to_text(
        spark,
        measurements=snapshot.location("daily_measurements"),
        tags=snapshot.location("stored_tag_lines"),
        tree=snapshot.output("tree"),
        scope=APRIL_GAS,
        quarantine=snapshot.quarantine(),
    )


def raw_to_consolidations(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline from raw lines and return the updated consolidation table."""
    snapshot = Snapshot(spark, folder)
    return chain.raw_to_consolidations(
        spark,
        export=snapshot.location("tag_lines"),
        lines=snapshot.location("measurement_lines"),
        tags=snapshot.output("tags"),
        measurements=snapshot.copy_of_measurements(),
        consolidations=snapshot.copy_of_consolidations(),
        tree=snapshot.output("tree"),
        run_folder=snapshot.output("run"),
        scope=APRIL_GAS,
        quarantine=snapshot.quarantine(),
    )


def history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a new consolidation table with daily and monthly rollups for every channel."""
    snapshot = Snapshot(spark, folder)
    return rollups.backfill(
        spark,
        measurements=snapshot.location("daily_measurements"),
        tags=snapshot.location("source_tags"),
        consolidations=snapshot.output("consolidations"),
        calendar=CALENDAR,
        quarantine=snapshot.quarantine(),
    )


def day_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the windows covered by each run request, or its validation error."""
    path = Snapshot(spark, folder).location("run_requests")
    validated_df = requests.validate_requests(
        read_validated(spark, path, schemas.REQUESTS)
    )
    return requests.build_request_windows(validated_df)


def requested_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rollups for all valid run requests."""
    snapshot = Snapshot(spark, folder)
    return rollups.run_requests(
        spark,
        requests=snapshot.location("run_requests"),
        measurements=snapshot.location("daily_measurements"),
        tags=snapshot.location("source_tags"),
        output=snapshot.output("rollups"),
        quarantine=snapshot.quarantine(),
    )


def measurement_window(
    spark: SparkSession, folder: str, scope: Scope = APRIL_GAS
) -> DataFrame:
    """Return the measurements in scope with their labels and a day-boundary flag."""
    return measurements.label_scope_measurements(
        Snapshot(spark, folder).measurements(), scope
    )


def tagged_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Join April's gas measurements to their rollup tags, one row per measurement and tag."""
    snapshot = Snapshot(spark, folder)
    return exports.export_tagged_measurements(
        spark,
        measurements=snapshot.location("daily_measurements"),
        tags=snapshot.location("source_tags"),
        output=snapshot.output("detail"),
        scope=APRIL_GAS,
        quarantine=snapshot.quarantine(),
    )


def source_month_rollup(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Aggregate measurements by source, channel and calendar month."""
    return measurements.summarize_series_by_month(
        Snapshot(spark, folder).measurements(), calendar
    )
