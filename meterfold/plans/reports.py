"""Reporting queries: rankings and rollups over additional time windows and tag combinations."""

from pyspark.sql import DataFrame, SparkSession

from meterfold.jobs import exports, rollups
from meterfold.operators import rankings, sketches, tag_rollups, time_rollups
from meterfold.operators.rollup import build_day_consolidations
from meterfold.operators.tag_rollups import has_tag
from meterfold.operators.usage import POSTAL_CODE_KEY, SEGMENT_KEY, filter_tags_by_key
from meterfold.periods import Calendar
from meterfold.plans.snapshot import (
    APRIL_GAS,
    CALENDAR,
    GAS,
    Snapshot,
    rename_zip_code_columns,
)
from meterfold.schemas import ROLLUP_MEASURES, TAG
from meterfold.scope import Scope, filter_by_channel

# Maps the gas, electricity, water and feed-in channels to their pivoted column names.
_PIVOT_COLUMNS = {
    "GDT": "gdt_sum",
    "ELC": "elc_sum",
    "WTR": "wtr_sum",
    "SOL": "sol_sum",
}


def day_rollup_interval(
    spark: SparkSession, folder: str, scope: Scope = APRIL_GAS
) -> DataFrame:
    """Compute daily rollups from all rows within each day, not just those on the day boundary."""
    snapshot = Snapshot(spark, folder)
    daily_df = build_day_consolidations(
        snapshot.measurements(), snapshot.usable_tags(), scope, exact=False
    )
    return daily_df.select("window_end", *TAG, *ROLLUP_MEASURES)


def day_rollup_local_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up gas usage by tag and Brussels calendar day, across the DST transition."""
    snapshot = Snapshot(spark, folder)
    return rollups.local_days(
        spark,
        measurements=snapshot.location("daily_measurements"),
        tags=snapshot.location("source_tags"),
        channel=GAS,
        zone="Europe/Brussels",
        quarantine=snapshot.quarantine(),
    )


def week_rollup(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Roll up every channel by tag and calendar week."""
    snapshot = Snapshot(spark, folder)
    return time_rollups.week_rollup(
        snapshot.measurements(), snapshot.usable_tags(), calendar
    )


def rolling_week_rollup(
    spark: SparkSession, folder: str, channel: str = GAS, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Roll up one channel by postal code over a trailing seven-day window."""
    snapshot = Snapshot(spark, folder)
    channel_df = filter_by_channel(snapshot.measurements(), channel)
    postal_tags_df = filter_tags_by_key(snapshot.tags(), POSTAL_CODE_KEY)
    return rename_zip_code_columns(
        time_rollups.rollup_trailing_days(channel_df, postal_tags_df, calendar)
    )


def month_to_date_rollup(
    spark: SparkSession, folder: str, scope: Scope = APRIL_GAS
) -> DataFrame:
    """Compute cumulative period-to-date rollups for each tag and day."""
    snapshot = Snapshot(spark, folder)
    return time_rollups.rollup_period_to_date(
        snapshot.measurements(), snapshot.usable_tags(), scope
    )


def zip_channel_pivot(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Pivot gas, electricity, water and feed-in totals into columns, per postal code and day."""
    snapshot = Snapshot(spark, folder)
    postal_tags_df = filter_tags_by_key(snapshot.tags(), POSTAL_CODE_KEY)
    pivoted_df = time_rollups.pivot_by_channel(
        snapshot.measurements(), postal_tags_df, calendar, _PIVOT_COLUMNS
    )
    return rename_zip_code_columns(pivoted_df)


def tag_pair_subtotals(
    spark: SparkSession, folder: str, scope: Scope = APRIL_GAS
) -> DataFrame:
    """Aggregate the scope by region and segment, with subtotals and a grand total."""
    snapshot = Snapshot(spark, folder)
    return tag_rollups.compute_pair_subtotals(
        snapshot.measurements(), snapshot.tags(), scope, "region", SEGMENT_KEY
    )


def tag_selector_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily rollups for offices and shops that have a postal code and no night tariff."""
    snapshot = Snapshot(spark, folder)
    is_business = has_tag(SEGMENT_KEY, "office", "shop")
    return rollups.selected_days(
        spark,
        measurements=snapshot.location("daily_measurements"),
        tags=snapshot.location("source_tags"),
        condition=is_business & has_tag(POSTAL_CODE_KEY) & ~has_tag("tariff", "night"),
        calendar=CALENDAR,
        quarantine=snapshot.quarantine(),
    )


def publishable_zip_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up April gas usage by postal code, pooling codes with fewer than five sources."""
    snapshot = Snapshot(spark, folder)
    return exports.export_postal_totals(
        spark,
        measurements=snapshot.location("daily_measurements"),
        tags=snapshot.location("source_tags"),
        output=snapshot.output("postal_totals"),
        scope=APRIL_GAS,
        quarantine=snapshot.quarantine(),
    )


def period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each tag's April gas usage month over month and year over year."""
    snapshot = Snapshot(spark, folder)
    comparison_df = tag_rollups.compare_periods(
        snapshot.measurements(),
        snapshot.usable_tags(),
        snapshot.consolidations(),
        APRIL_GAS,
        previous=CALENDAR.month(2016, 3),
        last_year=CALENDAR.month(2015, 4),
    )
    return comparison_df.withColumnsRenamed(
        {"current_sum": "april_sum", "previous_sum": "march_sum"}
    )


def top_tag_values(
    spark: SparkSession, folder: str, scope: Scope = APRIL_GAS
) -> DataFrame:
    """Return the top ten values by usage for each tag key."""
    snapshot = Snapshot(spark, folder)
    return rankings.top_tag_values(
        snapshot.measurements(), snapshot.usable_tags(), scope
    )


def top_sources_per_zip(
    spark: SparkSession, folder: str, scope: Scope = APRIL_GAS
) -> DataFrame:
    """Return the top five sources by usage for each postal code."""
    snapshot = Snapshot(spark, folder)
    top_sources_df = rankings.top_sources(
        snapshot.measurements(), snapshot.tags(), scope, POSTAL_CODE_KEY
    )
    return rename_zip_code_columns(top_sources_df).withColumnRenamed(
        "tag_sum", "zip_sum"
    )


def peak_attribution(
    spark: SparkSession, folder: str, scope: Scope = APRIL_GAS
) -> DataFrame:
    """Find the source and timestamp of each tag's maximum, and the tag's peak usage day."""
    snapshot = Snapshot(spark, folder)
    return rankings.find_peaks(snapshot.measurements(), snapshot.usable_tags(), scope)


def peer_benchmark(
    spark: SparkSession, folder: str, scope: Scope = APRIL_GAS
) -> DataFrame:
    """Rank each source by usage within its segment."""
    snapshot = Snapshot(spark, folder)
    ranked_df = rankings.rank_within_peer_groups(
        snapshot.measurements(), snapshot.tags(), scope, SEGMENT_KEY
    )
    return ranked_df.withColumnRenamed("tag_value", "segment")


def approx_active_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of active sources per tag and channel, monthly and overall."""
    snapshot = Snapshot(spark, folder)
    return exports.sketch_active_sources(
        spark,
        measurements=snapshot.location("daily_measurements"),
        tags=snapshot.location("source_tags"),
        output=snapshot.output("day_sketches"),
        calendar=CALENDAR,
        quarantine=snapshot.quarantine(),
    )


def approx_usage_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of reported sums per tag and channel."""
    snapshot = Snapshot(spark, folder)
    return sketches.estimate_usage_quantiles(
        snapshot.measurements(), snapshot.usable_tags()
    )


def sampled_month_estimate(
    spark: SparkSession, folder: str, scope: Scope = APRIL_GAS
) -> DataFrame:
    """Estimate total usage per tag from a 10% sample of the rows."""
    snapshot = Snapshot(spark, folder)
    scoped_df = scope.select(snapshot.measurements())
    return sketches.estimate_totals_from_sample(scoped_df, snapshot.usable_tags()).drop(
        "channel"
    )
