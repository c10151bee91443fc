"""Core rollups: aggregate measurements per series, join to tags, then aggregate per tag.

Both sides are pre-aggregated before the join. A high-volume source is reduced to a few rows per
window, and duplicate tag rows are collapsed into one weighted row. The final step uses partial
aggregation, so a tag shared by most sources shuffles only one row per task.

NaN sorts above every number and propagates through sums. Counters are 64-bit.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterfold.functions.instants import HOUR_MICROS, epoch_micros
from meterfold.functions.measures import is_complete
from meterfold.operators.relational import aggregate, skew_join
from meterfold.periods import Calendar, Period
from meterfold.schemas import CONSOLIDATION_KEY, ROLLUP_MEASURES, SERIES_KEY, TAG
from meterfold.scope import Scope

_MIN_MAX_AGGS = ("min(min_value) AS min_value", "max(max_value) AS max_value")
MERGE_AGGS = ("sum(sum_value) AS sum_value", *_MIN_MAX_AGGS, "sum(counter) AS counter")
WEIGHTED_MERGE_AGGS = (
    "sum(sum_value * copies) AS sum_value",
    *_MIN_MAX_AGGS,
    "sum(counter * copies) AS counter",
)
# A 256-bit bitmap of days, stored in four columns. Days that are 256 apart map to the same bit.
_DAY_BITMAP_COLUMNS = ("days_0", "days_1", "days_2", "days_3")
_DAY_WORD_INDEX_SQL = "int(pmod(unix_date(usage_day), 256) DIV 64)"
_DAY_BITMASK_SQL = "shiftleft(1L, pmod(unix_date(usage_day), 64))"


def to_summaries(measurements: DataFrame) -> DataFrame:
    """Return the measurements that have all four measures, using the rollup column names."""
    return measurements.filter(is_complete()).withColumnRenamed(
        "reading_count", "counter"
    )


def aggregate_by_series(
    measurements: DataFrame, *, also: Sequence[str] = (), **window_cols: Column
) -> DataFrame:
    """Aggregate measurements by series and ``window_cols``, with extra aggregates from ``also``."""
    summaries = to_summaries(measurements).withColumns(window_cols)
    return aggregate(summaries, [*SERIES_KEY, *window_cols], *MERGE_AGGS, *also)


def preaggregate_hot_series(df: DataFrame, day_col: str, *agg_exprs: str) -> DataFrame:
    """Reduce each series and day to at most one row per hour plus one, using SQL aggregates.

    Most series report once a day, on the hour, so aggregating those rows would shuffle the whole
    table for no gain. Only off-the-hour rows, the bulk of a gateway's volume, are aggregated.
    """
    is_on_the_hour = epoch_micros("measured_at") % HOUR_MICROS == 0
    aggregated = aggregate(
        df.filter(~is_on_the_hour), [*SERIES_KEY, day_col], *agg_exprs
    )
    return df.filter(is_on_the_hour).select(*aggregated.columns).union(aggregated)


def compute_partial_day_summaries(
    measurements: DataFrame, day_expr: Column
) -> DataFrame:
    """Return partial aggregates per series and ``usage_day`` that merge into the daily summary."""
    summaries = to_summaries(measurements).withColumn("usage_day", day_expr)
    return preaggregate_hot_series(summaries, "usage_day", *MERGE_AGGS)


def join_tags(series_df: DataFrame, tags: DataFrame) -> DataFrame:
    """Join each row to the distinct tags of its series, with each tag's row count in ``copies``.

    Rows of untagged series are dropped.
    """
    tag_counts = aggregate(tags, [*SERIES_KEY, *TAG], "count(*) AS copies")
    return skew_join(series_df, tag_counts, SERIES_KEY)


def get_affected_tags(tags: DataFrame, series_df: DataFrame) -> DataFrame:
    """Return all rows of every tag on the given series, i.e. the tags whose rollups may change."""
    matched_tags = tags.join(
        series_df.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi"
    )
    return skew_join(tags, matched_tags.select(*TAG).distinct(), TAG, "left_semi")


def aggregate_by_tag(
    summaries: DataFrame, tags: DataFrame, *window_cols: str, also: Sequence[str] = ()
) -> DataFrame:
    """Aggregate series summaries by tag, channel and window. Duplicate tag rows each count."""
    group_keys = [*TAG, "channel", *window_cols]
    return aggregate(
        join_tags(summaries, tags), group_keys, *WEIGHTED_MERGE_AGGS, *also
    )


def day_rollup(
    measurements: DataFrame,
    tags: DataFrame,
    calendar: Calendar,
    *,
    also: Sequence[str] = (),
    touched_by: DataFrame | None = None,
) -> DataFrame:
    """Roll up the rows timestamped exactly at end of day, by tag, channel and ``usage_day``.

    A series has at most one such row per day, so even a gateway is not a hot key in the join.

    If ``touched_by`` is given, a tag is aggregated only for the days on which one of its series has
    a row in it, plus any days that collide with those in the bitmap. Every returned rollup is complete.
    """
    end_of_day_rows = to_summaries(measurements).filter(calendar.closes_day())
    summaries = end_of_day_rows.withColumn("usage_day", calendar.day_of())
    if touched_by is None:
        return aggregate_by_tag(summaries, tags, "usage_day", also=also)
    affected_tags = _with_affected_days(
        tags, touched_by.withColumn("usage_day", calendar.day_of())
    )
    when_clauses = " ".join(
        f"WHEN {index} THEN {name}" for index, name in enumerate(_DAY_BITMAP_COLUMNS)
    )
    affected_summaries = summaries.join(affected_tags, list(SERIES_KEY)).filter(
        f"(CASE {_DAY_WORD_INDEX_SQL} {when_clauses} END & {_DAY_BITMASK_SQL}) != 0"
    )
    return aggregate(
        affected_summaries, [*TAG, "channel", "usage_day"], *WEIGHTED_MERGE_AGGS, *also
    )


def interval_day_rollup(
    measurements: DataFrame, tags: DataFrame, calendar: Calendar
) -> DataFrame:
    """Roll up like ``day_rollup``, but include every row that falls within the day."""
    return aggregate_by_tag(
        compute_partial_day_summaries(measurements, calendar.day_of()),
        tags,
        "usage_day",
    )


def build_day_consolidations(
    measurements: DataFrame, tags: DataFrame, scope: Scope, *, exact: bool = True
) -> DataFrame:
    """Build consolidation rows from the scope's daily rollups, either ``exact`` or by interval."""
    rollup_fn = day_rollup if exact else interval_day_rollup
    daily_rollup = rollup_fn(scope.select(measurements), tags, scope.calendar)
    return _to_consolidations(daily_rollup, _day_window_columns(scope.calendar))


def build_month_consolidations(
    measurements: DataFrame, tags: DataFrame, scope: Scope
) -> DataFrame:
    """Build consolidation rows for the scope's whole period, using rows from any time of day."""
    monthly_rollup = aggregate_by_tag(
        aggregate_by_series(scope.select(measurements)), tags
    )
    return _to_consolidations(monthly_rollup, _period_window_columns(scope.period))


def build_scope_consolidations(
    measurements: DataFrame,
    tags: DataFrame,
    scope: Scope,
    *,
    flags: Sequence[str] = (),
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Build the scope's monthly and daily consolidations, limiting the daily ones to ``days`` if given.

    Both come from one scan and one join. Rows excluded from the daily rollups form one extra summary
    per series, and a tag's monthly rollup merges its daily rollups with that remainder. Each boolean
    column in ``flags`` is passed through, and is true if it is true for any row in the group.
    """
    day_expr = scope.calendar.day_of()
    flag_aggs = [f"bool_or({name}) AS {name}" for name in flags]
    in_daily_rollup = scope.calendar.closes_day() & (
        F.lit(True) if days is None else day_expr.isin(list(days))
    )
    summaries = aggregate_by_series(
        scope.select(measurements),
        also=flag_aggs,
        usage_day=F.when(in_daily_rollup, day_expr),
    )
    partial_rollups = aggregate_by_tag(
        summaries, tags, "usage_day", also=flag_aggs
    ).withColumn("usage_day", F.expr("explode(array_distinct(array(usage_day, NULL)))"))
    day_window = _day_window_columns(scope.calendar)
    month_window = _period_window_columns(scope.period)
    window = {
        name: F.when(F.isnull("usage_day"), month_window[name]).otherwise(
            day_window[name]
        )
        for name in day_window
    }
    rollup = aggregate(
        partial_rollups, [*TAG, "channel", "usage_day"], *MERGE_AGGS, *flag_aggs
    )
    return _to_consolidations(rollup, window, *flags)


def build_history_consolidations(
    measurements: DataFrame, tags: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build daily and monthly consolidations for every channel and calendar month."""
    daily_rollup = day_rollup(measurements, tags, calendar)
    monthly_rollup = aggregate_by_tag(
        aggregate_by_series(measurements, month_start=calendar.month_of()),
        tags,
        "month_start",
    )
    return _to_consolidations(daily_rollup, _day_window_columns(calendar)).union(
        _to_consolidations(monthly_rollup, _month_window_columns(calendar))
    )


def _with_affected_days(tags: DataFrame, changed_rows: DataFrame) -> DataFrame:
    """Return distinct tag rows with ``copies`` and a bitmap of the days the tag's series changed."""
    bitmap_aggs = (
        f"bit_or(if({_DAY_WORD_INDEX_SQL} = {index}, {_DAY_BITMASK_SQL}, 0L)) AS {name}"
        for index, name in enumerate(_DAY_BITMAP_COLUMNS)
    )
    tag_counts = aggregate(tags, [*SERIES_KEY, *TAG], "count(*) AS copies")
    series_bitmaps = skew_join(
        tag_counts, aggregate(changed_rows, SERIES_KEY, *bitmap_aggs), SERIES_KEY
    )
    join_keys = [*TAG, "channel"]
    tag_bitmaps = aggregate(
        series_bitmaps,
        join_keys,
        *(f"bit_or({name}) AS {name}" for name in _DAY_BITMAP_COLUMNS),
    )
    return skew_join(tag_counts, tag_bitmaps, join_keys)


def _day_window_columns(calendar: Calendar) -> dict[str, Column]:
    return {
        "granularity": F.lit("day"),
        "window_start": calendar.opening_label("usage_day"),
        "window_end": calendar.closing_label("usage_day"),
    }


def _month_window_columns(calendar: Calendar) -> dict[str, Column]:
    return {
        "granularity": F.lit("month"),
        "window_start": calendar.opening_label("month_start"),
        "window_end": calendar.opening_label("add_months(month_start, 1)"),
    }


def _period_window_columns(period: Period) -> dict[str, Column]:
    start, end = period.labels
    return {
        "granularity": F.lit("month"),
        "window_start": F.lit(start),
        "window_end": F.lit(end),
    }


def _to_consolidations(
    rollup: DataFrame, window: dict[str, Column], *extra_cols: str
) -> DataFrame:
    return rollup.withColumns(window).select(
        *CONSOLIDATION_KEY, *ROLLUP_MEASURES, *extra_cols
    )
