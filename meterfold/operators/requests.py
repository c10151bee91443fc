"""Rollups driven by a table of requests, each with its own granularity, channel and time range."""

from collections.abc import Callable
from datetime import MAXYEAR, MINYEAR, UTC

from pyspark.sql import DataFrame

from meterfold.functions.instants import (
    DAY_MICROS,
    format_timestamp,
    micros_between,
    parse_timestamp,
    parse_offset_minutes,
)
from meterfold.operators.parsing import filter_valid
from meterfold.operators.relational import aggregate, skew_join
from meterfold.operators.rollup import MERGE_AGGS, to_summaries, aggregate_by_tag
from meterfold.periods import Period
from meterfold.schemas import ROLLUP_MEASURES, TAG
from meterfold.sources.scratch import materialize

_RANGE_KEY = ["channel", "opens_at", "closes_at"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse the bounds into timestamps and offsets, and set ``problem`` to the first failed check.

    The error codes are ``granularity``, ``channel``, ``bound`` and ``order``.
    """
    parsed = requests.withColumns(
        {
            "start_at": parse_timestamp("start_text"),
            "start_offset": parse_offset_minutes("start_text"),
            "end_at": parse_timestamp("end_text"),
            "end_offset": parse_offset_minutes("end_text"),
        }
    )
    return parsed.selectExpr(
        "*",
        """CASE WHEN granularity IS NULL OR granularity NOT IN ('day', 'month') THEN 'granularity'
                WHEN channel IS NULL THEN 'channel'
                WHEN start_at IS NULL OR end_at IS NULL THEN 'bound'
                WHEN end_at <= start_at THEN 'order' END AS problem""",
    )


def get_covering_period(validated: DataFrame) -> Period | None:
    """Return the shortest period covering all valid requests, for pruning the scan."""
    bounds = (
        aggregate(
            filter_valid(validated),
            [],
            "min(start_at) AS start_at",
            "max(end_at) AS end_at",
        )
        .filter(f"year(start_at) >= {MINYEAR} AND year(end_at) <= {MAXYEAR}")
        .first()
    )
    return bounds and Period(*(bound.replace(tzinfo=UTC) for bound in bounds))


def build_request_windows(validated: DataFrame) -> DataFrame:
    """Expand each request into numbered windows, or one row numbered 0 if it is invalid.

    A monthly request has one window. A daily request is split into 24-hour tumbling windows
    aligned to its start; the last window may extend past its end.
    """
    return _explode_windows(validated).select(
        "request_id", "window_no", "window_start", "window_end", "problem"
    )


def compute_requested_rollups(
    validated: DataFrame, measurements: DataFrame, tags: DataFrame
) -> DataFrame:
    """Compute rollups for all valid requests. Daily requests use only rows at a window's end.

    Windows shared by multiple requests are aggregated only once.
    """
    windows = materialize(
        _explode_windows(validated).filter("problem IS NULL AND closes_at <= end_at")
    )
    rows = to_summaries(measurements)

    def compute_rollups(
        granularity: str, summarize: Callable[..., DataFrame]
    ) -> DataFrame:
        requested = windows.filter(f"granularity = '{granularity}'")
        summaries = summarize(rows, requested.select(*_RANGE_KEY).distinct())
        return skew_join(
            aggregate_by_tag(summaries, tags, "opens_at", "closes_at"),
            requested,
            _RANGE_KEY,
        ).select("request_id", "window_start", "window_end", *TAG, *ROLLUP_MEASURES)

    return compute_rollups("day", _match_range_ends).union(
        compute_rollups("month", _aggregate_series_by_range)
    )


def _match_range_ends(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Return rows timestamped at the end of a time range; a series has at most one per range."""
    keyed_rows = rows.withColumnRenamed("measured_at", "closes_at")
    return skew_join(keyed_rows, spans, ["channel", "closes_at"])


def _aggregate_series_by_range(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Aggregate rows into one summary per series and time range.

    Each range is exploded into the months it overlaps, turning the range join into an equi-join.
    """
    months = (
        "sequence(trunc(date(opens_at), 'month'), date(closes_at), INTERVAL 1 MONTH)"
    )
    matched = (
        rows.selectExpr("*", "trunc(date(measured_at), 'month') AS month")
        .join(
            spans.selectExpr("*", f"explode({months}) AS month"), ["channel", "month"]
        )
        .filter("measured_at > opens_at AND measured_at <= closes_at")
    )
    return aggregate(matched, ["source_id", *_RANGE_KEY], *MERGE_AGGS)


def _explode_windows(validated: DataFrame) -> DataFrame:
    """Explode requests into one row per window, with its number, bounds and formatted bounds."""
    window_count = f"if(granularity = 'day', int((length - 1) DIV {DAY_MICROS}) + 1, 1)"
    numbered = validated.withColumn(
        "length", micros_between("start_at", "end_at")
    ).selectExpr(
        "*",
        f"explode(if(problem IS NULL, sequence(1, {window_count}), array(0))) AS window_no",
    )
    bounds = numbered.selectExpr(
        "*",
        "if(window_no > 0, start_at + INTERVAL 24 HOURS * (window_no - 1), NULL) AS opens_at",
        """CASE WHEN window_no = 0 THEN NULL WHEN granularity = 'month' THEN end_at
                ELSE start_at + INTERVAL 24 HOURS * window_no END AS closes_at""",
        "if(granularity = 'month', end_offset, start_offset) AS closing_offset",
    )
    return bounds.withColumns(
        {
            "window_start": format_timestamp("opens_at", "start_offset"),
            "window_end": format_timestamp("closes_at", "closing_offset"),
        }
    )
