"""Incrementally update the daily table from a stream of delivered lines."""

from pyspark.sql import DataFrame, SparkSession

from meterfold.operators.deliveries import get_latest_lines
from meterfold.operators.parsing import parse_measurement_lines
from meterfold.operators.relational import aggregate
from meterfold.periods import is_on_utc_dates
from meterfold.schemas import DELIVERIES, MEASUREMENT_KEY, MEASURES
from meterfold.sources.batches import Batch
from meterfold.sources.keyed_table import KeyedTable
from meterfold.sources.quarantine import Quarantine
from meterfold.sources.scratch import materialize
from meterfold.sources.tables import open_daily_table
from meterfold.streaming.feed import Feed


def stream_measurements(
    spark: SparkSession, *, feed: Feed, measurements: str, quarantine: Quarantine
) -> DataFrame:
    """Upsert incoming lines, keeping the highest ``line_id`` per key regardless of arrival order.

    Returns the table rows that originated from a streamed line.
    """
    table = open_daily_table(spark, measurements, by_day=True)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        valid_df = quarantine.screen(
            parse_measurement_lines(batch_df), "measurement_lines", label
        )
        upsert_latest(table, valid_df, label)

    feed.each_batch(spark, DELIVERIES, process_batch)
    return (
        table.read()
        .filter("line_id IS NOT NULL")
        .select(*MEASUREMENT_KEY, "line_id", *MEASURES)
    )


def upsert_latest(table: KeyedTable, lines_df: DataFrame, label: str) -> Batch:
    """Upsert the latest line per key, unless the table already has a newer line for that key.

    Only the dates in the batch are scanned, and only rows above the batch's minimum ``line_id``
    can be newer. When lines arrive in order, file statistics are enough to rule these out.
    """
    join_keys = list(MEASUREMENT_KEY)
    latest_df = materialize(get_latest_lines(lines_df))
    min_id, dates = latest_df.selectExpr(
        "coalesce(min(line_id), 0)", "collect_set(date(measured_at))"
    ).first()
    newer_df = (
        table.versions(dates)
        .filter(f"line_id > {min_id:d}")
        .filter(is_on_utc_dates(dates))
    )
    if newer_df.isEmpty():
        return table.upsert(latest_df, label)
    joined_df = latest_df.join(
        aggregate(newer_df, join_keys, "max(line_id) AS stored_id"), join_keys, "left"
    )
    return table.upsert(
        joined_df.filter("stored_id IS NULL OR line_id > stored_id"), label
    )
