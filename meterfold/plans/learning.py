"""Regression, forecasting and other machine learning queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterfold.jobs import learning
from meterfold.models import neighbours, suspects, tag_rules, temperature
from meterfold.operators.usage import POSTAL_CODE_KEY, filter_tags_by_key
from meterfold.periods import Calendar
from meterfold.plans.snapshot import (
    APRIL_GAS,
    CALENDAR,
    GAS,
    Snapshot,
    rename_zip_code_columns,
)
from meterfold.scope import Scope

TRAINING_CUTOFF = date(2016, 5, 8)


def temperature_response(
    spark: SparkSession, folder: str, channel: str = GAS, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Fit each source's base load and usage per heating degree."""
    measurements_df = Snapshot(spark, folder).measurements()
    return temperature.fit_temperature_response(measurements_df, channel, calendar)


def weather_adjusted_months(
    spark: SparkSession, folder: str, channel: str = GAS, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return monthly usage per postal code, both as reported and normalized to average weather."""
    snapshot = Snapshot(spark, folder)
    df = snapshot.measurements()
    postal_tags_df = filter_tags_by_key(snapshot.tags(), POSTAL_CODE_KEY)
    return rename_zip_code_columns(
        temperature.weather_adjusted_months(df, postal_tags_df, channel, calendar)
    )


def zip_day_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-week gas usage forecast per postal code, alongside the actuals."""
    snapshot = Snapshot(spark, folder)
    forecast_df = learning.forecast_use(
        spark,
        measurements=snapshot.location("daily_measurements"),
        tags=snapshot.location("source_tags"),
        output=snapshot.output("forecast"),
        channel=GAS,
        learn_until=TRAINING_CUTOFF,
        calendar=CALENDAR,
        quarantine=snapshot.quarantine(),
    )
    return rename_zip_code_columns(forecast_df)


def day_total_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Return estimated and reported daily totals for each gas source in April."""
    snapshot = Snapshot(spark, folder)
    return learning.estimate_missing_days(
        spark,
        measurements=snapshot.location("daily_measurements"),
        tags=snapshot.location("source_tags"),
        output=snapshot.output("estimates"),
        scope=APRIL_GAS,
        quarantine=snapshot.quarantine(),
    )


def usage_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group gas sources into five clusters by weekly usage profile."""
    snapshot = Snapshot(spark, folder)
    return learning.cluster_profiles(
        spark,
        measurements=snapshot.location("daily_measurements"),
        output=snapshot.output("clusters"),
        channel=GAS,
        calendar=CALENDAR,
    )


def segment_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each gas source's segment as predicted from its usage, alongside its segment tag."""
    snapshot = Snapshot(spark, folder)
    return learning.learn_segments(
        spark,
        measurements=snapshot.location("daily_measurements"),
        tags=snapshot.location("source_tags"),
        output=snapshot.output("segments"),
        channel=GAS,
        calendar=CALENDAR,
        quarantine=snapshot.quarantine(),
    )


def similar_sources(
    spark: SparkSession, folder: str, scope: Scope = APRIL_GAS
) -> DataFrame:
    """Find each source's five nearest neighbours by daily usage pattern."""
    patterns_df = neighbours.build_daily_patterns(
        Snapshot(spark, folder).measurements(), scope
    )
    return neighbours.find_nearest_neighbours(patterns_df)


def suspect_source_ranking(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Rank the series of all channels by how anomalous they are relative to their segment."""
    snapshot = Snapshot(spark, folder)
    return suspects.rank_suspects(snapshot.measurements(), snapshot.tags(), calendar)


def tag_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine association rules from frequently co-occurring tags."""
    return tag_rules.mine_association_rules(Snapshot(spark, folder).usable_tags())
