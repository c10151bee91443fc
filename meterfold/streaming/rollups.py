"""Incrementally update daily and monthly rollups from streamed lines, summaries or tags."""

from pyspark.sql import DataFrame, SparkSession

from meterfold import schemas
from meterfold.operators.parsing import (
    parse_measurement_lines,
    parse_tag_lines,
    stored_tag_lines,
    extract_stored_tags,
)
from meterfold.operators.rollup import (
    MERGE_AGGS,
    day_rollup,
    aggregate_by_series,
    aggregate_by_tag,
    get_affected_tags,
)
from meterfold.periods import Calendar, is_on_utc_dates
from meterfold.scope import Scope, TagFilter, filter_by_channel
from meterfold.sources.batches import BatchFolder
from meterfold.sources.keyed_table import KeyedTable, TableLayout
from meterfold.sources.lines import read_lines
from meterfold.sources.quarantine import Quarantine
from meterfold.sources.scratch import materialize
from meterfold.sources.tables import open_daily_table, read_measurements, read_tags
from meterfold.streaming.feed import Feed
from meterfold.streaming.loading import upsert_latest
from meterfold.streaming.totals import merge_increments

DAY_ROLLUP_LAYOUT = TableLayout(
    schemas.build_schema(
        window_end=schemas.STRING,
        **schemas.TAG_COLUMNS,
        channel=schemas.STRING,
        **schemas.ROLLUP_COLUMNS,
    ),
    key=("window_end", *schemas.TAG, "channel"),
    day="date(left(window_end, 10))",
    sort=("window_end", "tag_key"),
)

MONTH_ROLLUP_LAYOUT = TableLayout(
    schemas.build_schema(
        **schemas.TAG_COLUMNS,
        channel=schemas.STRING,
        month_start=schemas.DATE,
        **schemas.ROLLUP_COLUMNS,
        latest_at=schemas.TIMESTAMP_NTZ,
    ),
    key=(*schemas.TAG, "channel", "month_start"),
    day="month_start",
    sort=("tag_key",),
)

PERIOD_ROLLUP_LAYOUT = TableLayout(
    schemas.build_schema(**schemas.TAG_COLUMNS, **schemas.ROLLUP_COLUMNS),
    key=schemas.TAG,
)


def stream_day_rollups(
    spark: SparkSession,
    *,
    feed: Feed,
    measurements: str,
    tags: str,
    rollups: str,
    channel: str,
    calendar: Calendar,
    quarantine: Quarantine,
    tag_filter: TagFilter = TagFilter(),
) -> DataFrame:
    """Ingest measurement lines and recompute the affected daily rollups, with no lateness limit.

    A correction can invalidate a minimum or maximum, so affected rollups are recomputed from the
    day's current rows rather than updated incrementally. Only the days present in a batch are
    read, and for each day only the tags of the batch's series for that day are aggregated.
    """
    daily_table = open_daily_table(spark, measurements, by_day=True)
    table = KeyedTable(spark, rollups, DAY_ROLLUP_LAYOUT)
    filtered_tags = tag_filter.select(read_tags(spark, tags, quarantine))

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        valid_lines = quarantine.screen(
            parse_measurement_lines(batch_df), "measurement_lines", batch_label
        )
        upserted = daily_table.written_by(
            upsert_latest(daily_table, valid_lines, batch_label)
        )
        updates = filter_by_channel(upserted, channel).filter(calendar.closes_day())
        min_line_id, dates = updates.selectExpr(
            "coalesce(min(line_id), 0)", "collect_set(date(measured_at))"
        ).first()
        stored = daily_table.read_grouped(dates, schemas.SERIES_KEY)
        current = filter_by_channel(stored, channel).filter(is_on_utc_dates(dates))
        affected_tags = materialize(
            get_affected_tags(filter_by_channel(filtered_tags, channel), updates)
        )
        touched_agg = f"bool_or(line_id >= {min_line_id:d}) AS touched"
        day_rollups = day_rollup(
            current, affected_tags, calendar, also=[touched_agg], touched_by=updates
        )
        window_end = calendar.closing_label("usage_day")
        table.upsert(
            day_rollups.filter("touched").withColumn("window_end", window_end),
            batch_label,
        )

    feed.each_batch(spark, schemas.DELIVERIES, process_batch)
    return filter_by_channel(table.read(), channel).drop("channel")


def stream_month_rollups(
    spark: SparkSession,
    *,
    feed: Feed,
    tags: str,
    rollups: str,
    calendar: Calendar,
    quarantine: Quarantine,
    tag_filter: TagFilter = TagFilter(),
) -> DataFrame:
    """Merge streamed daily summaries from all channels into the monthly rollups."""
    table = KeyedTable(spark, rollups, MONTH_ROLLUP_LAYOUT)
    filtered_tags = tag_filter.select(read_tags(spark, tags, quarantine))
    latest_aggs = ["max(latest_at) AS latest_at"]

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        daily_df = batch_df.selectExpr("*", "measured_at AS latest_at")
        summaries = aggregate_by_series(
            daily_df, also=latest_aggs, month_start=calendar.month_of()
        )
        increments = aggregate_by_tag(
            summaries, filtered_tags, "month_start", also=latest_aggs
        )
        merge_increments(table, increments, batch_label, *MERGE_AGGS, *latest_aggs)

    feed.each_batch(spark, schemas.MEASUREMENTS, process_batch)
    return table.read()


def stream_tags(
    spark: SparkSession,
    *,
    feed: Feed,
    measurements: str,
    tags: str,
    rollups: str,
    scope: Scope,
    quarantine: Quarantine,
    tag_filter: TagFilter = TagFilter(),
) -> DataFrame:
    """Append streamed tag lines to the stored tags and merge their series into the period rollups.

    Measurements are aggregated once at startup, so micro-batches never rescan them.
    """
    table = KeyedTable(spark, rollups, PERIOD_ROLLUP_LAYOUT)
    stored_tags = BatchFolder(spark, tags)
    measurements_df = scope.select(read_measurements(spark, measurements, scope.period))
    summaries = materialize(aggregate_by_series(measurements_df))

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        valid_tags = quarantine.screen(
            parse_tag_lines(batch_df), "tag_lines", batch_label
        )
        appended = stored_tags.save(
            stored_tag_lines(valid_tags).write.format("text"), batch_label
        )
        new_tags = extract_stored_tags(read_lines(spark, str(appended.folder)))
        merge_increments(
            table,
            aggregate_by_tag(summaries, tag_filter.select(new_tags)),
            batch_label,
            *MERGE_AGGS,
        )

    feed.each_batch(spark, schemas.NUMBERED_LINES, process_batch)
    return table.read()
