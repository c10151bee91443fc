"""Effective-dated tags, for sources that move or change tariff.

A dated tag is valid in ``(valid_from, valid_until]``, where a null bound means unbounded. When a
tag changes at midnight, the day that has just ended therefore keeps the old tag.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterfold.functions.instants import epoch_micros
from meterfold.functions.measures import is_finite
from meterfold.operators.ordered import OrderedGroups
from meterfold.operators.relational import aggregate, skew_join
from meterfold.operators.rollup import WEIGHTED_MERGE_AGGS, to_summaries
from meterfold.periods import instant_sql
from meterfold.schemas import DATED_TAGS, ROLLUP_MEASURES, SERIES_KEY, TAG
from meterfold.scope import Scope
from meterfold.sources.scratch import materialize

_SERIES_TAG_COLUMNS = [*SERIES_KEY, *TAG]
_SERIES_TAG_KEY_COLUMNS = [*SERIES_KEY, "tag_key"]
# Sentinel for a null bound, in epoch microseconds. It exceeds any date with a four-digit year.
_UNBOUNDED = 2**60


def dated_day_rollup(
    measurements: DataFrame, history: DataFrame, scope: Scope
) -> DataFrame:
    """Roll up end-of-day rows by the tags that were valid at each row's timestamp.

    Every matching tag row counts, including duplicates and overlaps. A series has one end-of-day
    row per day, so each validity period joins to at most as many rows as the scope has days.
    """
    start, end = map(instant_sql, (scope.period.start, scope.period.end))
    tags_in_scope = history.filter(
        f"(valid_from >= {end} OR valid_until <= {start}) IS NOT TRUE"
    )
    periods = aggregate(tags_in_scope, DATED_TAGS.names, "count(*) AS copies")
    daily_summaries = to_summaries(scope.select(measurements)).filter(
        scope.calendar.closes_day()
    )
    matched = skew_join(daily_summaries, periods, SERIES_KEY).filter(
        "(valid_from >= measured_at OR valid_until < measured_at) IS NOT TRUE"
    )
    usage_day = scope.calendar.day_of().alias("usage_day")
    return aggregate(matched, [usage_day, *TAG], *WEIGHTED_MERGE_AGGS).select(
        scope.calendar.closing_label("usage_day").alias("window_end"),
        *TAG,
        *ROLLUP_MEASURES,
    )


def merge_tag_snapshot(
    history: DataFrame, snapshot: DataFrame, snapshot_time: datetime
) -> DataFrame:
    """Merge a full tag snapshot into the tag history (SCD Type 2).

    At ``snapshot_time``, current tags missing from the snapshot are closed and snapshot tags that
    are not current are opened. Past and future periods are unchanged, so the merge is idempotent.
    """
    as_of = instant_sql(snapshot_time)
    is_current = f"(valid_from > {as_of} OR valid_until <= {as_of}) IS NOT TRUE"
    snapshot = materialize(snapshot.select(*_SERIES_TAG_COLUMNS).distinct())
    flagged_history = history.join(
        snapshot.selectExpr("*", "true AS listed"), _SERIES_TAG_COLUMNS, "left"
    )
    updated_history = flagged_history.selectExpr(
        *_SERIES_TAG_COLUMNS,
        "valid_from",
        f"if(listed IS NULL AND {is_current}, {as_of}, valid_until) AS valid_until",
    )
    new_tags = snapshot.join(
        history.filter(is_current), _SERIES_TAG_COLUMNS, "left_anti"
    )
    return updated_history.unionByName(
        new_tags.selectExpr("*", f"{as_of} AS valid_from"), allowMissingColumns=True
    )


def find_gaps_and_overlaps(history: DataFrame, measurements: DataFrame) -> DataFrame:
    """Find each ``gap`` or ``overlap`` interval per series and tag key, with its usage.

    Rollups by dated tags omit the usage in a gap and double-count the usage in an overlap.
    """
    faults = materialize(_find_fault_intervals(history))
    usage = _aggregate_interval_usage(faults, measurements)
    return faults.join(usage, [*SERIES_KEY, "opens", "closes"], "left").selectExpr(
        *_SERIES_TAG_KEY_COLUMNS,
        "int(fault_no) AS fault_no",
        "fault",
        "fault_from",
        "fault_until",
        "coalesce(row_count, 0) AS row_count",
        "sum_value",
    )


def _clamped_position(timestamp_column: str, default: int) -> Column:
    micros = F.coalesce(epoch_micros(timestamp_column), F.lit(default))
    return F.greatest(F.least(micros, F.lit(_UNBOUNDED)), F.lit(-_UNBOUNDED))


def _find_fault_intervals(history: DataFrame) -> DataFrame:
    """Find gaps and overlaps with a sweep line, counting each key's active periods per boundary."""
    start = _clamped_position("valid_from", -_UNBOUNDED)
    end = _clamped_position("valid_until", _UNBOUNDED)
    periods = history.withColumns({"opens": start, "closes": end}).filter(
        "opens < closes"
    )
    boundaries = periods.selectExpr(
        *_SERIES_TAG_KEY_COLUMNS,
        "stack(2, opens, valid_from, 1, closes, valid_until, -1) AS (opens, fault_from, step)",
    )
    deltas = materialize(
        aggregate(
            boundaries,
            [*_SERIES_TAG_KEY_COLUMNS, "opens"],
            "min(fault_from) AS fault_from",
            "sum(step) AS step",
        )
    )
    groups = OrderedGroups.of(deltas, _SERIES_TAG_KEY_COLUMNS, "opens")
    active_counts = groups.with_running_total(deltas, "valid", "step")
    transitions = materialize(
        active_counts.filter("least(valid, 2) != least(valid - step, 2)")
    )
    intervals = groups.with_neighbours(
        transitions,
        lambda window: {
            "closes": F.lead("opens").over(window),
            "fault_until": F.lead("fault_from").over(window),
        },
    ).filter("valid != 1 AND closes IS NOT NULL")
    return groups.with_running_total(intervals, "fault_no", "1").withColumn(
        "fault", F.expr("if(valid = 0, 'gap', 'overlap')")
    )


def _aggregate_interval_usage(
    intervals: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Compute the row count and total usage of a series in each ``(opens, closes]`` interval.

    Joining on the series key would cross-join a gateway's rows with its faults. Instead, split
    the series into segments at the interval boundaries, then sum the segment totals per interval.
    """
    intervals = intervals.select(*SERIES_KEY, "opens", "closes").distinct()
    boundaries = intervals.selectExpr(
        *SERIES_KEY, "explode(array(opens, closes)) AS at", "1 AS is_cut"
    )
    faulty_series = intervals.select(*SERIES_KEY).distinct()
    usage_events = skew_join(
        measurements, faulty_series, SERIES_KEY, "left_semi"
    ).select(
        *SERIES_KEY,
        _clamped_position("measured_at", _UNBOUNDED).alias("at"),
        F.lit(0).alias("is_cut"),
        F.when(is_finite("sum_value"), F.col("sum_value")).alias("sum_value"),
    )
    # A measurement sorts before a boundary with the same timestamp.
    events = materialize(
        usage_events.unionByName(
            boundaries.distinct(), allowMissingColumns=True
        ).selectExpr("*", "2 * at + is_cut AS place")
    )
    groups = OrderedGroups.of(events, SERIES_KEY, "place")
    numbered_events = groups.with_running_total(events, "cuts", "is_cut")
    segments = materialize(
        aggregate(
            numbered_events.selectExpr("*", "cuts - is_cut AS segment"),
            [*SERIES_KEY, "segment"],
            "max(at) FILTER (WHERE is_cut = 1) AS ends",
            "count_if(is_cut = 0) AS row_count",
            "sum(sum_value) AS sum_value",
        )
    )
    preceding_segments = segments.selectExpr(
        *SERIES_KEY, "ends AS opens", "segment AS before"
    )
    last_segments = segments.selectExpr(
        *SERIES_KEY, "ends AS closes", "segment AS last"
    )
    interval_segments = (
        intervals.join(preceding_segments, [*SERIES_KEY, "opens"])
        .join(last_segments, [*SERIES_KEY, "closes"])
        .selectExpr("*", "explode(sequence(before + 1, last)) AS segment")
    )
    return aggregate(
        interval_segments.join(segments, [*SERIES_KEY, "segment"]),
        [*SERIES_KEY, "opens", "closes"],
        "sum(row_count) AS row_count",
        "sum(sum_value) AS sum_value",
    )
