"""Table maintenance jobs: refreshes, reruns, imports, repairs and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterfold.errors import MeterfoldError
from meterfold.jobs.loading import read_latest_lines
from meterfold.jobs.rollups import read_inputs
from meterfold.operators import consolidations as stored
from meterfold.operators.deliveries import preview_upsert
from meterfold.operators.measurements import month_end_summaries
from meterfold.operators.parsing import (
    filter_valid,
    parse_rollup_lines,
    filter_rejected,
)
from meterfold.operators.relational import skew_join
from meterfold.operators.rollup import build_scope_consolidations, get_affected_tags
from meterfold.periods import Calendar
from meterfold.schemas import CONSOLIDATION_KEY, CONSOLIDATIONS, MEASUREMENTS
from meterfold.scope import Scope, TagFilter, filter_by_channel
from meterfold.sources.batches import BatchFolder
from meterfold.sources.quarantine import Quarantine
from meterfold.sources.scratch import materialize
from meterfold.sources.tables import (
    open_consolidation_table,
    open_daily_table,
    open_dated_tag_table,
    get_partition_months,
    read_consolidations,
    read_dated_tags,
    read_measurements,
    read_tags,
)
from meterfold.sources.text_tree import read_listing

_KEY = list(CONSOLIDATION_KEY)


def copy_measurements(
    spark: SparkSession, *, source: str, target: str, by_day: bool = False
) -> None:
    """Upsert the rows of ``source``, which may be plain Parquet, into the daily table ``target``.

    Set ``by_day`` for large tables or streaming targets, so a late record only scans one day.
    """
    open_daily_table(spark, target, by_day).upsert(read_measurements(spark, source))


def copy_consolidations(spark: SparkSession, *, source: str, target: str) -> None:
    """Upsert the rows of ``source`` into the consolidation table ``target``."""
    open_consolidation_table(spark, target).upsert(read_consolidations(spark, source))


def copy_tag_history(spark: SparkSession, *, source: str, target: str) -> None:
    """Overwrite the dated tag table ``target`` with the rows of ``source``."""
    open_dated_tag_table(spark, target).replace_all(read_dated_tags(spark, source))


def compact_tables(
    spark: SparkSession, *, measurements: str, consolidations: str
) -> DataFrame:
    """Compact each table into a single snapshot and return the superseded folders."""
    folders = []
    for table in (
        open_daily_table(spark, measurements),
        open_consolidation_table(spark, consolidations),
    ):
        table.compact()
        folders += table.superseded()
    return spark.createDataFrame(
        [(folder,) for folder in folders], "superseded_folder string"
    )


def refresh_late_data(
    spark: SparkSession,
    *,
    lines: str,
    measurements: str,
    tags: str,
    consolidations: str,
    scope: Scope,
    quarantine: Quarantine,
    tag_filter: TagFilter = TagFilter(),
) -> DataFrame:
    """Load late-arriving and corrected lines and recompute only the affected in-scope rollups.

    Rollups are written before the daily table. If the job fails between the two writes, a retry
    detects the same changes, so no data is lost. Returns the recomputed rollups.
    """
    daily_table = open_daily_table(spark, measurements)
    rollup_table = open_consolidation_table(spark, consolidations)
    tags_df = tag_filter.select(read_tags(spark, tags, quarantine))
    latest_df = materialize(read_latest_lines(spark, lines, quarantine))
    existing_df = scope.select(read_measurements(spark, measurements, scope.period))
    merged_df = preview_upsert(existing_df, materialize(scope.select(latest_df)))
    changes_df = merged_df.filter("changed")
    affected_days = [
        day
        for (day,) in changes_df.select(scope.calendar.day_of()).distinct().collect()
    ]
    affected_tags_df = get_affected_tags(tags_df, changes_df)
    rollups_df = build_scope_consolidations(
        merged_df, affected_tags_df, scope, flags=["changed"], days=affected_days
    )
    refreshed_df = materialize(rollups_df.filter("changed").drop("changed"))
    rollup_table.upsert(refreshed_df)
    daily_table.upsert(latest_df)
    return refreshed_df


def replace_windows(
    spark: SparkSession,
    *,
    measurements: str,
    tags: str,
    consolidations: str,
    change_log: str,
    scope: Scope,
    quarantine: Quarantine,
    tag_filter: TagFilter = TagFilter(),
) -> DataFrame:
    """Recompute and overwrite a period's daily and monthly rollups, and log the changes.

    Unlike an upsert, this deletes keys that no longer have data. All windows in scope are replaced
    atomically; other windows and channels are unaffected.
    """
    table = open_consolidation_table(spark, consolidations)
    inputs = read_inputs(spark, measurements, tags, scope, quarantine, tag_filter)
    months = get_partition_months([*scope.period.day_ends, *scope.period.labels])
    existing_df = table.read(months).filter(stored.in_scope_windows(scope))
    diff_df = stored.diff_windows(
        existing_df, build_scope_consolidations(*inputs, scope)
    )
    changes_df = _append_to_log(diff_df, change_log)
    table.apply(changes_df.selectExpr("*", "action = 'delete' AS deleted"))
    return changes_df


def import_text_tree(
    spark: SparkSession,
    *,
    tree: str,
    consolidations: str,
    channel: str,
    calendar: Calendar,
    quarantine: Quarantine,
) -> DataFrame:
    """Insert rollups from completed text folders that are missing from the consolidation table.

    Malformed lines, conflicting lines and skipped folders are quarantined. Returns every
    importable row with an ``inserted`` flag.
    """
    table = open_consolidation_table(spark, consolidations)
    listing = read_listing(spark, tree)
    folders_df = quarantine.screen(
        materialize(stored.parse_folder_windows(listing, calendar)), "folders"
    )
    parsed_df = materialize(
        parse_rollup_lines(stored.read_window_lines(listing, folders_df, channel))
    )
    existing_keys_df = table.read_near(folders_df).selectExpr(*_KEY, "true AS known")
    deduped_df = materialize(
        stored.deduplicate_lines(filter_valid(parsed_df)).join(
            existing_keys_df, _KEY, "left"
        )
    )
    conflicts_df = skew_join(
        filter_valid(parsed_df),
        filter_rejected(deduped_df).select(*_KEY, "problem"),
        _KEY,
    )
    quarantine.hold(
        filter_rejected(parsed_df).unionByName(conflicts_df), "rollup_lines"
    )
    importable_df = filter_valid(deduped_df).selectExpr(
        *CONSOLIDATIONS.names, "known IS NULL AS inserted"
    )
    table.upsert(importable_df.filter("inserted"))
    return importable_df


def reconcile_sinks(
    spark: SparkSession,
    *,
    tree: str,
    consolidations: str,
    channel: str,
    calendar: Calendar,
) -> DataFrame:
    """Return mismatches between the text tree and consolidation table for windows in both."""
    listing = read_listing(spark, tree)
    folders_df = filter_valid(stored.parse_folder_windows(listing, calendar))
    lines_df = stored.read_window_lines(listing, folders_df, channel)
    text_df = materialize(
        filter_valid(
            stored.deduplicate_lines(filter_valid(parse_rollup_lines(lines_df)))
        )
    )
    table_df = filter_by_channel(read_consolidations(spark, consolidations), channel)
    return stored.find_rollup_mismatches(text_df, table_df)


def repair_extremes(
    spark: SparkSession, *, consolidations: str, archive: str
) -> DataFrame:
    """Fix daily rollups whose minimum and maximum are swapped.

    The original rows are archived first. Returns the table with a ``repaired`` flag.
    """
    table = open_consolidation_table(spark, consolidations)
    swapped_df = _append_to_log(stored.find_swapped_min_max_days(table.read()), archive)
    table.upsert(stored.fix_swapped_min_max(swapped_df))
    repaired_keys_df = swapped_df.selectExpr(*_KEY, "true AS repaired")
    return table.read().join(repaired_keys_df, _KEY, "left").fillna(False, ["repaired"])


def apply_retention(
    spark: SparkSession,
    *,
    measurements: str,
    archive: str,
    cutoff: date,
    calendar: Calendar,
) -> DataFrame:
    """Downsample rows before the month of ``cutoff`` to one summary per series and month.

    Raw rows are first upserted into the daily table ``archive``, so reruns create no duplicates.
    Summaries are computed from the archive, so a late correction to an archived day replaces that
    day in its summary on the next run. Monthly rollups are unchanged, and only months that contain
    raw rows are rewritten. Returns the table with a ``compacted`` flag.
    """
    table = open_daily_table(spark, measurements)
    archive_table = open_daily_table(spark, archive)
    expired_df = table.read(day for day in table.dates() if day <= cutoff).filter(
        F.col("measured_at")
        <= calendar.opening_instant(f"DATE '{cutoff.replace(day=1)}'")
    )
    if (
        not archive_table.exists()
        and not expired_df.filter("compacted = true").isEmpty()
    ):
        raise MeterfoldError(
            f"{archive} is not the archive that earlier runs have written"
        )
    raw_df = expired_df.filter("compacted IS NOT TRUE")
    pending_months = [
        month for (month,) in raw_df.select(calendar.month_of()).distinct().collect()
    ]
    if pending_months:
        archive_table.upsert(raw_df)
        dates = {
            day
            for month in pending_months
            for day in calendar.month(month.year, month.month).utc_dates
        }
        in_pending_month = calendar.month_of().isin(pending_months)
        summaries_df = month_end_summaries(
            archive_table.read(dates).filter(in_pending_month), calendar
        )
        compacted_df = summaries_df.withColumn("compacted", F.lit(True))
        retained_df = table.read(dates).filter(~in_pending_month)
        table.replace_partitions(
            dates, retained_df.unionByName(compacted_df, allowMissingColumns=True)
        )
    return table.read().selectExpr(
        *MEASUREMENTS.names, "compacted IS TRUE AS compacted"
    )


def _append_to_log(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the log at ``path`` and read back the written batch."""
    log = BatchFolder(df.sparkSession, path)
    return log.read(df.schema, [log.append(df)]).drop("batch_no")
