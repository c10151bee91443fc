"""Tag rollups over other time windows: local days, weeks, trailing days and month to date."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterfold.functions.measures import mean_reading
from meterfold.operators.relational import aggregate
from meterfold.operators.rollup import (
    MERGE_AGGS,
    compute_partial_day_summaries,
    interval_day_rollup,
    aggregate_by_series,
    aggregate_by_tag,
    join_tags,
)
from meterfold.periods import Calendar
from meterfold.schemas import ROLLUP_MEASURES, TAG
from meterfold.scope import Scope


def rollup_by_local_day(
    measurements: DataFrame, tags: DataFrame, time_zone: str
) -> DataFrame:
    """Roll up by calendar day in a named time zone. The day length, ``day_hours``, can vary."""
    utc_tz, local_tz = F.lit("UTC"), F.lit(time_zone)

    def day_start_utc(day_expr: str) -> Column:
        return F.convert_timezone(
            local_tz, utc_tz, F.expr(f"CAST({day_expr} AS TIMESTAMP_NTZ)")
        )

    inclusive_end = F.expr("measured_at - INTERVAL 1 MICROSECOND")
    local_day = F.convert_timezone(utc_tz, local_tz, inclusive_end).cast("date")
    day_length = day_start_utc("date_add(local_day, 1)") - day_start_utc("local_day")
    return (
        aggregate_by_tag(
            compute_partial_day_summaries(measurements, local_day), tags, "usage_day"
        )
        .withColumnRenamed("usage_day", "local_day")
        .withColumn("day_hours", day_length.cast("interval hour").cast("int"))
        .select("local_day", *TAG, "channel", "day_hours", *ROLLUP_MEASURES)
    )


def week_rollup(
    measurements: DataFrame, tags: DataFrame, calendar: Calendar
) -> DataFrame:
    """Roll up by week (Monday to Sunday), including the mean reading and the source count."""
    summaries = aggregate_by_series(measurements, week_start=calendar.week_of())
    rollup = aggregate_by_tag(
        summaries, tags, "week_start", also=["count(*) AS source_count"]
    )
    return rollup.withColumn("mean_value", mean_reading()).select(
        *TAG, "channel", "week_start", *ROLLUP_MEASURES, "mean_value", "source_count"
    )


def rollup_trailing_days(
    measurements: DataFrame, tags: DataFrame, calendar: Calendar, window_days: int = 7
) -> DataFrame:
    """Roll up every non-empty sliding window of ``window_days`` days, keyed by its ``last_day``.

    Daily rollups are computed first, so those rows are exploded per window instead of measurements.
    """
    window_rows = interval_day_rollup(measurements, tags, calendar).selectExpr(
        "*",
        f"explode(sequence(usage_day, date_add(usage_day, {window_days - 1:d}))) AS last_day",
    )
    return aggregate(
        window_rows,
        [*TAG, "channel", "last_day"],
        *MERGE_AGGS,
        "int(count(*)) AS day_count",
    )


def rollup_period_to_date(
    measurements: DataFrame, tags: DataFrame, scope: Scope
) -> DataFrame:
    """Compute each tag's cumulative rollup per ``through_day``, from its first data to period end."""
    daily_rollup = interval_day_rollup(scope.select(measurements), tags, scope.calendar)
    running_window = f"OVER (PARTITION BY {', '.join(TAG)} ORDER BY usage_day)"
    running_rollup = daily_rollup.selectExpr(
        *TAG,
        "usage_day",
        f"date_sub(lead(usage_day) {running_window}, 1) AS valid_until",
        f"sum(sum_value) {running_window} AS sum_value",
        f"min(min_value) {running_window} AS min_value",
        f"max(max_value) {running_window} AS max_value",
        f"sum(counter) {running_window} AS counter",
    )
    valid_days = (
        f"sequence(usage_day, coalesce(valid_until, DATE '{scope.period.days[-1]}'))"
    )
    return running_rollup.selectExpr(
        *TAG, f"explode({valid_days}) AS through_day", *ROLLUP_MEASURES
    )


def pivot_by_channel(
    measurements: DataFrame,
    tags: DataFrame,
    calendar: Calendar,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot channel sums to one row per tag and day; ``columns`` maps channels to column names."""
    is_selected_channel = F.col("channel").isin(list(columns))
    summaries = compute_partial_day_summaries(
        measurements.filter(is_selected_channel), calendar.day_of()
    )
    weighted_value = F.expr("sum_value * copies")
    channel_sums = [
        F.sum(F.when(F.col("channel") == channel, weighted_value)).alias(name)
        for channel, name in columns.items()
    ]
    return join_tags(summaries, tags).groupBy(*TAG, "usage_day").agg(*channel_sums)
