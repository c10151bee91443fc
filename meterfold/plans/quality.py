"""Data quality checks, gap analysis and anomaly detection for measurements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterfold.jobs import exports
from meterfold.models.temperature import TEMPERATURE_CHANNEL
from meterfold.operators import measurement_quality, series
from meterfold.operators.usage import POSTAL_CODE_KEY
from meterfold.periods import Calendar
from meterfold.plans.snapshot import (
    APRIL_GAS,
    CALENDAR,
    GAS,
    Snapshot,
    rename_zip_code_columns,
)
from meterfold.scope import Scope, filter_by_channel

REPORT_DAY = date(2016, 5, 15)


def measurement_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count incomplete, invalid and mistimed rows per channel and month."""
    snapshot = Snapshot(spark, folder)
    return exports.audit_measurements(
        spark,
        measurements=snapshot.location("daily_measurements"),
        faults=snapshot.output("faults"),
        calendar=CALENDAR,
    )


def day_month_reconciliation(
    spark: SparkSession, folder: str, scope: Scope = APRIL_GAS
) -> DataFrame:
    """Reconcile each tag's daily and monthly rollups by quantifying rows off the day boundary."""
    snapshot = Snapshot(spark, folder)
    return measurement_quality.off_boundary_shares(
        snapshot.measurements(), snapshot.usable_tags(), scope
    )


def reporting_gaps(
    spark: SparkSession,
    folder: str,
    calendar: Calendar = CALENDAR,
    report_day: date = REPORT_DAY,
) -> DataFrame:
    """Find each series' runs of consecutive days without measurements, up to ``report_day``."""
    measurements_df = Snapshot(spark, folder).measurements()
    return measurement_quality.reporting_gaps(measurements_df, calendar, report_day)


def rollup_completeness(
    spark: SparkSession, folder: str, scope: Scope = APRIL_GAS
) -> DataFrame:
    """Compute the share of each postal code's sources included in each daily rollup."""
    snapshot = Snapshot(spark, folder)
    completeness_df = measurement_quality.compute_completeness(
        snapshot.measurements(), snapshot.tags(), scope, POSTAL_CODE_KEY
    )
    return rename_zip_code_columns(completeness_df)


def gap_filled_days(
    spark: SparkSession, folder: str, channel: str = GAS, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return daily usage per source, imputing gaps of up to a week."""
    channel_df = filter_by_channel(Snapshot(spark, folder).measurements(), channel)
    return series.fill_gaps(channel_df, calendar).drop("channel")


def gap_filled_months(
    spark: SparkSession, folder: str, channel: str = GAS, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Estimate the usage missing from each tag's monthly totals due to short outages."""
    snapshot = Snapshot(spark, folder)
    channel_df = filter_by_channel(snapshot.measurements(), channel)
    return series.compute_gap_filled_months(
        channel_df, snapshot.usable_tags(), calendar
    ).drop("channel")


def stuck_source_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of five or more consecutive measurements with an identical sum."""
    return series.find_stuck_runs(Snapshot(spark, folder).measurements())


def source_day_outliers(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Detect daily outliers relative to each series' baseline."""
    return series.detect_daily_outliers(
        Snapshot(spark, folder).measurements(), calendar
    )


def usage_level_shifts(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Detect series with a sustained level shift, excluding the temperature channel."""
    df = Snapshot(spark, folder).measurements()
    return series.detect_level_shifts(
        df.filter(df.channel != TEMPERATURE_CHANNEL), calendar
    )
