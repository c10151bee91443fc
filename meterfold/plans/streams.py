"""Queries that run the streaming jobs over a snapshot table until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from meterfold.plans.snapshot import (
    APRIL_GAS,
    CALENDAR,
    GAS,
    Snapshot,
    rename_zip_code_columns,
)
from meterfold.streaming import alerts, day_close, loading, rollups, volume


def stream_load_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw measurement lines into the daily table and return the resulting rows."""
    snapshot = Snapshot(spark, folder)
    return loading.stream_measurements(
        spark,
        feed=snapshot.feed("measurement_lines"),
        measurements=snapshot.copy_of_measurements(by_day=True),
        quarantine=snapshot.quarantine(),
    )


def stream_day_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily gas rollups inserted or updated by the streamed lines."""
    snapshot = Snapshot(spark, folder)
    return rollups.stream_day_rollups(
        spark,
        feed=snapshot.feed("measurement_lines"),
        measurements=snapshot.copy_of_measurements(by_day=True),
        tags=snapshot.location("source_tags"),
        rollups=snapshot.output("days"),
        channel=GAS,
        calendar=CALENDAR,
        quarantine=snapshot.quarantine(),
    )


def stream_month_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally build monthly rollups for every channel from streamed daily summaries."""
    snapshot = Snapshot(spark, folder)
    return rollups.stream_month_rollups(
        spark,
        feed=snapshot.feed("daily_measurements"),
        tags=snapshot.location("source_tags"),
        rollups=snapshot.output("months"),
        calendar=CALENDAR,
        quarantine=snapshot.quarantine(),
    )


def stream_tag_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally build April's gas rollups per tag from streamed tag lines."""
    snapshot = Snapshot(spark, folder)
    return rollups.stream_tags(
        spark,
        feed=snapshot.feed("tag_lines"),
        measurements=snapshot.location("daily_measurements"),
        tags=snapshot.output("tags"),
        rollups=snapshot.output("month"),
        scope=APRIL_GAS,
        quarantine=snapshot.quarantine(),
    )


def stream_day_close(spark: SparkSession, folder: str) -> DataFrame:
    """Finalize daily gas rollups per postal code from lines that arrived within two days."""
    snapshot = Snapshot(spark, folder)
    finalized_df = day_close.stream_day_close(
        spark,
        feed=snapshot.feed("measurement_lines"),
        tags=snapshot.location("source_tags"),
        tree=snapshot.output("tree"),
        state=snapshot.output("state"),
        channel=GAS,
        calendar=CALENDAR,
        quarantine=snapshot.quarantine(),
        close_all=True,
    )
    return rename_zip_code_columns(finalized_df)


def stream_silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return inactivity alerts for series that delivered no data for more than three days."""
    snapshot = Snapshot(spark, folder)
    return alerts.stream_silences(
        spark,
        feed=snapshot.feed("measurement_lines"),
        alerts=snapshot.output("alerts"),
        state=snapshot.output("state"),
    )


def stream_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for lines whose maximum is over twice that of the series' previous seven."""
    snapshot = Snapshot(spark, folder)
    return alerts.stream_spikes(
        spark,
        feed=snapshot.feed("measurement_lines"),
        alerts=snapshot.output("alerts"),
        state=snapshot.output("state"),
    )


def stream_delivery_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count accepted and rejected lines per arrival hour."""
    snapshot = Snapshot(spark, folder)
    stream_source = snapshot.feed("measurement_lines")
    return volume.stream_volume(
        spark, feed=stream_source, volume=snapshot.output("volume")
    )
