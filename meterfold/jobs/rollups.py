"""Aggregate measurements by tag and write the rollups to the text tree or consolidation table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterfold import schemas
from meterfold.functions.measures import is_complete
from meterfold.operators import requests as request_operators
from meterfold.operators import dated_tags, rollup, tag_rollups, time_rollups
from meterfold.operators.consolidations import (
    read_day_folder_lines,
    filter_lines_by_tag_key,
    lookup,
)
from meterfold.periods import Calendar
from meterfold.scope import Scope, TagFilter, filter_by_channel
from meterfold.sources.outputs import publish, require_absent
from meterfold.sources.quarantine import Quarantine
from meterfold.sources.tables import (
    open_consolidation_target,
    read_validated,
    read_consolidations,
    read_dated_tags,
    read_measurements,
    read_tags,
)
from meterfold.sources.text_tree import TextTree, read_listing


def read_inputs(
    spark: SparkSession,
    measurements: str,
    tags: str,
    scope: Scope,
    quarantine: Quarantine,
    tag_filter: TagFilter,
) -> tuple[DataFrame, DataFrame]:
    """Return the in-scope measurements and the valid tags that match the filter.

    Invalid tags are quarantined. Incomplete measurements are quarantined but still returned.
    """
    measurements_df = filter_by_channel(
        read_measurements(spark, measurements, scope.period), scope.channel
    )
    tags_df = tag_filter.select(read_tags(spark, tags, quarantine))
    incomplete_df = measurements_df.filter(~is_complete()).withColumn(
        "problem", F.lit("null_measure")
    )
    quarantine.hold(incomplete_df, "measurements")
    return measurements_df, tags_df


def days_to_text(
    spark: SparkSession,
    *,
    measurements: str,
    tags: str,
    tree: str,
    scope: Scope,
    quarantine: Quarantine,
    tag_filter: TagFilter = TagFilter(),
) -> DataFrame:
    """Write a text folder for each day in the period that has rows at its exact end timestamp.

    Fails without writing anything if a folder already exists for any day in the period.
    """
    target = TextTree(spark, tree)
    target.require_absent("day", scope.period.day_ends)
    inputs = read_inputs(spark, measurements, tags, scope, quarantine, tag_filter)
    return target.read(
        "day", target.write("day", rollup.build_day_consolidations(*inputs, scope))
    )


def month_to_text(
    spark: SparkSession,
    *,
    measurements: str,
    tags: str,
    tree: str,
    scope: Scope,
    quarantine: Quarantine,
    tag_filter: TagFilter = TagFilter(),
) -> DataFrame:
    """Write one text folder for the whole period. Fails without writing if it already exists."""
    target = TextTree(spark, tree)
    target.require_absent("month", scope.period.labels[1:])
    inputs = read_inputs(spark, measurements, tags, scope, quarantine, tag_filter)
    return target.read(
        "month",
        target.write("month", rollup.build_month_consolidations(*inputs, scope)),
    )


def resume_days_to_text(
    spark: SparkSession,
    *,
    measurements: str,
    tags: str,
    tree: str,
    scope: Scope,
    quarantine: Quarantine,
    tag_filter: TagFilter = TagFilter(),
) -> DataFrame:
    """Resume an interrupted ``days_to_text`` run, skipping completed days and rewriting the rest.

    Returns only the newly written lines.
    """
    target = TextTree(spark, tree)
    pending_days = target.unfinished("day", scope.period.day_ends)
    if not pending_days:
        return target.read("day", [])
    pending_scope = Scope(scope.channel, scope.period.narrowed_to(pending_days))
    inputs = read_inputs(
        spark, measurements, tags, pending_scope, quarantine, tag_filter
    )
    rollups_df = rollup.build_day_consolidations(*inputs, pending_scope)
    return target.read("day", target.complete("day", pending_days, rollups_df))


def days_to_table(
    spark: SparkSession,
    *,
    measurements: str,
    tags: str,
    consolidations: str,
    scope: Scope,
    quarantine: Quarantine,
    tag_filter: TagFilter = TagFilter(),
) -> DataFrame:
    """Upsert the period's daily rollups into the consolidation table and return the table."""
    table = open_consolidation_target(spark, consolidations)
    inputs = read_inputs(spark, measurements, tags, scope, quarantine, tag_filter)
    table.upsert(rollup.build_day_consolidations(*inputs, scope))
    return table.read()


def month_to_table(
    spark: SparkSession,
    *,
    measurements: str,
    tags: str,
    consolidations: str,
    scope: Scope,
    quarantine: Quarantine,
    tag_filter: TagFilter = TagFilter(),
) -> DataFrame:
    """Upsert the whole period's rollup into the consolidation table and return the table."""
    table = open_consolidation_target(spark, consolidations)
    inputs = read_inputs(spark, measurements, tags, scope, quarantine, tag_filter)
    table.upsert(rollup.build_month_consolidations(*inputs, scope))
    return table.read()


def read_day_rollups(
    spark: SparkSession, *, tree: str, tag_key: str, quarantine: Quarantine
) -> DataFrame:
    """Read the raw lines for a tag key from all day folders, along with their time windows."""
    lines_df = read_day_folder_lines(read_listing(spark, tree, ["day"]))
    return filter_lines_by_tag_key(quarantine.screen(lines_df, "rollup_lines"), tag_key)


def look_up_consolidations(
    spark: SparkSession, *, consolidations: str, tag_key: str, scope: Scope
) -> DataFrame:
    """Return a tag key's daily and monthly rollups ending in the period, with mean readings."""
    return lookup(
        read_consolidations(spark, consolidations, scope.period.day_ends),
        tag_key,
        scope,
    )


def run_requests(
    spark: SparkSession,
    *,
    requests: str,
    measurements: str,
    tags: str,
    output: str,
    quarantine: Quarantine,
    tag_filter: TagFilter = TagFilter(),
) -> DataFrame:
    """Run a batch of rollup requests, partitioning output by request. Quarantine invalid ones."""
    require_absent(spark, output)
    requests_df = request_operators.validate_requests(
        read_validated(spark, requests, schemas.REQUESTS)
    )
    quarantine.screen(requests_df, "requests")
    rollups_df = request_operators.compute_requested_rollups(
        requests_df,
        read_measurements(
            spark, measurements, request_operators.get_covering_period(requests_df)
        ),
        tag_filter.select(read_tags(spark, tags, quarantine)),
    )
    return publish(
        rollups_df.hint("rebalance", "request_id"), output, partition_by=["request_id"]
    )


def backfill(
    spark: SparkSession,
    *,
    measurements: str,
    tags: str,
    consolidations: str,
    calendar: Calendar,
    quarantine: Quarantine,
    tag_filter: TagFilter = TagFilter(),
) -> DataFrame:
    """Backfill daily and monthly rollups for every channel's full history in a single upsert.

    Creates the table if needed. Existing rows with no remaining measurements are left unchanged.
    ``replace_windows`` can later rewrite one channel's period without affecting other rows.
    """
    table = open_consolidation_target(spark, consolidations)
    measurements_df = read_measurements(spark, measurements)
    tags_df = tag_filter.select(read_tags(spark, tags, quarantine))
    table.upsert(
        rollup.build_history_consolidations(measurements_df, tags_df, calendar)
    )
    return table.read()


def local_days(
    spark: SparkSession,
    *,
    measurements: str,
    tags: str,
    channel: str,
    zone: str,
    quarantine: Quarantine,
    tag_filter: TagFilter = TagFilter(),
) -> DataFrame:
    """Roll one channel up by the calendar days of a time zone such as ``Europe/Brussels``."""
    measurements_df = filter_by_channel(read_measurements(spark, measurements), channel)
    tags_df = tag_filter.select(read_tags(spark, tags, quarantine))
    return time_rollups.rollup_by_local_day(measurements_df, tags_df, zone).drop(
        "channel"
    )


def dated_days(
    spark: SparkSession,
    *,
    measurements: str,
    history: str,
    scope: Scope,
    tag_filter: TagFilter = TagFilter(),
) -> DataFrame:
    """Compute daily rollups using the tags in ``history`` that were effective on each day."""
    measurements_df = read_measurements(spark, measurements, scope.period)
    tags_df = tag_filter.select(read_dated_tags(spark, history))
    return dated_tags.dated_day_rollup(measurements_df, tags_df, scope)


def selected_days(
    spark: SparkSession,
    *,
    measurements: str,
    tags: str,
    condition: Column,
    calendar: Calendar,
    quarantine: Quarantine,
) -> DataFrame:
    """Aggregate the series whose tags match ``condition`` by channel and day."""
    return tag_rollups.rollup_by_selector(
        read_measurements(spark, measurements),
        read_tags(spark, tags, quarantine),
        condition,
        calendar,
    )
