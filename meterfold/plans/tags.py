"""Plans for tag registry quality checks and tag-defined meter hierarchies."""

from pyspark.sql import DataFrame, SparkSession

from meterfold.jobs import exports
from meterfold.operators import hierarchy, tag_quality, tag_rollups
from meterfold.operators.parsing import round_trip_tags, extract_stored_tags
from meterfold.operators.rollup import build_month_consolidations
from meterfold.operators.usage import POSTAL_CODE_KEY
from meterfold.periods import Calendar, Period
from meterfold.plans.snapshot import (
    APRIL,
    APRIL_GAS,
    CALENDAR,
    GAS,
    Snapshot,
    rename_zip_code_columns,
)
from meterfold.schemas import ROLLUP_MEASURES, TAG
from meterfold.scope import Scope, TagFilter


def tag_roundtrip_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Find tag export lines that would be rejected or altered when stored."""
    return tag_quality.find_lossy_tag_lines(Snapshot(spark, folder).lines("tag_lines"))


def tag_export_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tags added or removed in the export relative to the stored tags."""
    return tag_quality.diff_tags(*_load_old_and_new_tags(Snapshot(spark, folder)))


def retag_restatement(
    spark: SparkSession, folder: str, scope: Scope = APRIL_GAS
) -> DataFrame:
    """Compute how the scope's rollups change when the export replaces the stored tags."""
    snapshot = Snapshot(spark, folder)
    return tag_rollups.compute_restatement(
        snapshot.measurements(), *_load_old_and_new_tags(snapshot), scope
    )


def month_rollup_distinct_tags(
    spark: SparkSession, folder: str, scope: Scope = APRIL_GAS
) -> DataFrame:
    """Roll up the scope by deduplicated tag and report how much the duplicates would add."""
    snapshot = Snapshot(spark, folder)
    return tag_rollups.rollup_by_distinct_tag(
        snapshot.measurements(), snapshot.usable_tags(), scope
    )


def tag_coverage(spark: SparkSession, folder: str, period: Period = APRIL) -> DataFrame:
    """Compute each tag key's coverage of each channel's usage in a period."""
    snapshot = Snapshot(spark, folder)
    return tag_quality.compute_tag_coverage(
        snapshot.measurements().filter(period.contains()), snapshot.tags()
    )


def unmatched_series(spark: SparkSession, folder: str) -> DataFrame:
    """Find series that have April measurements but no usable tag, or vice versa."""
    snapshot = Snapshot(spark, folder)
    unmatched_df = tag_quality.find_unmatched_series(
        snapshot.measurements(), snapshot.usable_tags(), APRIL
    )
    return unmatched_df.withColumnRenamed("period_rows", "april_rows")


def tag_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find series with multiple values for the same tag key."""
    return tag_quality.find_tag_conflicts(Snapshot(spark, folder).usable_tags())


def tag_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find tags with spelling variants, along with the most common spelling of each."""
    return tag_quality.find_spelling_variants(Snapshot(spark, folder).tags())


def respelled_month_rollup(
    spark: SparkSession, folder: str, scope: Scope = APRIL_GAS
) -> DataFrame:
    """Roll up the scope by tag, normalizing spelling so that variants are grouped together."""
    snapshot = Snapshot(spark, folder)
    tags = TagFilter().select(tag_quality.normalize_tag_spelling(snapshot.tags()))
    return build_month_consolidations(snapshot.measurements(), tags, scope).select(
        *TAG, *ROLLUP_MEASURES
    )


def source_tag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Export the tags in wide format, with one row per series."""
    snapshot = Snapshot(spark, folder)
    return exports.export_tag_profiles(
        spark,
        tags=snapshot.location("source_tags"),
        output=snapshot.output("profiles"),
        quarantine=snapshot.quarantine(),
    )


def asset_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group sources connected by shared assets into installations."""
    return hierarchy.asset_groups(Snapshot(spark, folder).tags())


def meter_tree_rollup(
    spark: SparkSession, folder: str, scope: Scope = APRIL_GAS
) -> DataFrame:
    """Roll up the usage of each upstream meter and all its descendants."""
    snapshot = Snapshot(spark, folder)
    return hierarchy.tree_rollup(snapshot.measurements(), snapshot.tags(), scope)


def net_month_rollup(
    spark: SparkSession, folder: str, scope: Scope = APRIL_GAS
) -> DataFrame:
    """Roll up usage by tag, net of submeter usage to avoid double counting."""
    snapshot = Snapshot(spark, folder)
    links = hierarchy.parent_links(snapshot.tags(), scope.channel)
    return hierarchy.net_rollup(
        snapshot.measurements(), snapshot.usable_tags(), links, scope
    )


def submeter_balance(
    spark: SparkSession, folder: str, channel: str = GAS, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Find days on which submeters report more usage than their parent meter."""
    snapshot = Snapshot(spark, folder)
    return hierarchy.find_submeter_excess(
        snapshot.measurements(), snapshot.tags(), channel, calendar
    )


def inherited_zip_codes(
    spark: SparkSession, folder: str, channel: str = GAS
) -> DataFrame:
    """Resolve missing submeter postal codes by inheriting them from upstream meters."""
    tags = Snapshot(spark, folder).tags()
    return rename_zip_code_columns(
        hierarchy.resolve_inherited_values(tags, channel, POSTAL_CODE_KEY)
    )


def _load_old_and_new_tags(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    old_tags = extract_stored_tags(snapshot.lines("stored_tag_lines"))
    new_tags = round_trip_tags(snapshot.lines("tag_lines"))
    return TagFilter().select(old_tags), TagFilter().select(new_tags)
