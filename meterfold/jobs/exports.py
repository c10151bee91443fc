"""Export extracts and reports for downstream users and systems."""

from pyspark.sql import DataFrame, SparkSession

from meterfold.operators import measurement_quality, sketches, tag_quality, tag_rollups
from meterfold.operators.consolidations import in_scope_windows
from meterfold.operators.measurements import join_tags
from meterfold.operators.usage import POSTAL_CODE_KEY
from meterfold.periods import Calendar
from meterfold.scope import Scope, TagFilter
from meterfold.sources.catalog import insert_into
from meterfold.sources.outputs import publish, publish_by_key
from meterfold.sources.quarantine import Quarantine
from meterfold.sources.tables import read_consolidations, read_measurements, read_tags

# Tag keys to pivot into the wide table, mapped to their output column names.
PROFILE_COLUMNS = {
    POSTAL_CODE_KEY: "zip_code",
    "region": "region",
    "segment": "segment",
    "tariff": "tariff",
    "model": "model",
}


def export_consolidations(
    spark: SparkSession, *, consolidations: str, target: str, scope: Scope
) -> None:
    """Insert a period's daily and monthly rollups into a catalog table like ``table:serving.tags``."""
    period = scope.period
    rollups_df = read_consolidations(
        spark, consolidations, [*period.day_ends, *period.labels]
    )
    insert_into(rollups_df.filter(in_scope_windows(scope)), target)


def export_tagged_measurements(
    spark: SparkSession,
    *,
    measurements: str,
    tags: str,
    output: str,
    scope: Scope,
    quarantine: Quarantine,
    tag_filter: TagFilter = TagFilter(),
) -> DataFrame:
    """Export a period's tagged measurements, laid out so each tag key can be read separately."""
    measurements_df = scope.select(read_measurements(spark, measurements, scope.period))
    tags_df = tag_filter.select(read_tags(spark, tags, quarantine))
    return publish_by_key(join_tags(measurements_df, tags_df), output, "tag_key")


def export_postal_totals(
    spark: SparkSession,
    *,
    measurements: str,
    tags: str,
    output: str,
    scope: Scope,
    quarantine: Quarantine,
    min_sources: int = 5,
) -> DataFrame:
    """Export totals per postal code as JSON Lines, anonymized so no source can be identified."""
    totals_df = tag_rollups.compute_publishable_totals(
        read_measurements(spark, measurements, scope.period),
        read_tags(spark, tags, quarantine),
        scope,
        POSTAL_CODE_KEY,
        min_sources,
    )
    return publish(
        totals_df.withColumnRenamed("tag_value", "zip_code"), output, file_format="json"
    )


def export_tag_profiles(
    spark: SparkSession, *, tags: str, output: str, quarantine: Quarantine
) -> DataFrame:
    """Export the tags as a dimension table with one row per series."""
    profiles = tag_quality.build_series_profiles(
        read_tags(spark, tags, quarantine), PROFILE_COLUMNS
    )
    return publish(profiles, output)


def audit_measurements(
    spark: SparkSession, *, measurements: str, faults: str, calendar: Calendar
) -> DataFrame:
    """Write invalid rows with their failed quality checks; count failures by channel and month."""
    checked_df = measurement_quality.with_checks(
        read_measurements(spark, measurements), calendar
    )
    publish(measurement_quality.get_invalid_rows(checked_df), faults)
    return measurement_quality.count_failed_checks(checked_df, calendar)


def sketch_active_sources(
    spark: SparkSession,
    *,
    measurements: str,
    tags: str,
    output: str,
    calendar: Calendar,
    quarantine: Quarantine,
    tag_filter: TagFilter = TagFilter(),
) -> DataFrame:
    """Write daily source sketches per tag and merge them to estimate monthly distinct counts."""
    daily_sketches_df = sketches.build_daily_source_sketches(
        read_measurements(spark, measurements),
        tag_filter.select(read_tags(spark, tags, quarantine)),
        calendar,
    )
    return sketches.estimate_active_sources(publish(daily_sketches_df, output))
