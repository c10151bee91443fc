"""Estimate a source's daily usage from its other days and from its peers.

Estimates are leave-one-out: they never use the source's own rows for the day being estimated. The
error on observed days is therefore an out-of-sample measure of the error on missing days.
"""

from pyspark.sql import DataFrame

from meterfold.operators.relational import aggregate, skew_join
from meterfold.operators.usage import (
    SEGMENT_KEY,
    compute_day_totals,
    with_min_tag_value,
)
from meterfold.scope import Scope
from meterfold.sources.scratch import materialize

_SOURCE_PARTITION = "PARTITION BY source_id"

# Ratios are summed as fixed-point integers with this scale, so a source's own contribution can be
# subtracted from the total without rounding error.
_RATIO_UNIT = 1_000_000
# Smoothing prior: each peer group gets this many pseudo-observations with a ratio of 1.
_PRIOR_PEERS = 2


def estimate_days(
    measurements: DataFrame,
    tags: DataFrame,
    scope: Scope,
    peer_key: str = SEGMENT_KEY,
    min_days: int = 10,
    max_ratio: float = 3,
) -> DataFrame:
    """Return the ``observed`` total, a ``baseline`` and an ``estimate`` per source and day.

    The baseline is the mean of the source's other days. The estimate is the day's peer activity
    multiplied by the source's median usage-to-activity ratio on its other days, with equal weight
    on the overall median and the same-weekday median. A peer's daily total is capped at
    ``max_ratio`` times its median, so a single spike does not distort other sources' estimates.
    Non-finite estimates fall back to the baseline.
    """
    totals = compute_day_totals(scope.select(measurements), scope.calendar)
    sources = aggregate(
        totals,
        ["source_id", "channel"],
        "map_from_entries(collect_list(struct(usage_day, total))) AS totals",
        "median(total) AS usual",
    ).filter(f"size(totals) >= {min_days:d}")
    clipped_ratio = f"least(greatest(observed / usual, 0), {float(max_ratio)}D)"
    source_days = materialize(
        with_min_tag_value(sources, tags, peer_key, "peer_group")
        .withColumn("usage_day", scope.period.each_day())
        .selectExpr("*", "try_element_at(totals, usage_day) AS observed")
        .selectExpr(
            "source_id",
            "peer_group",
            "usage_day",
            "observed",
            f"""CASE WHEN observed IS NOT NULL AND usual > 0
                     THEN bigint(rint({clipped_ratio} * {_RATIO_UNIT})) END AS ratio""",
        )
    )
    day_window = f"{_SOURCE_PARTITION} ORDER BY usage_day"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        _with_peer_activity(source_days)
        .selectExpr("*", "observed / activity AS relation")
        .selectExpr(
            "*",
            f"""(coalesce(sum(observed) OVER ({day_window} {preceding_frame}), 0)
                 + coalesce(sum(observed) OVER ({day_window} DESC {preceding_frame}), 0))
                / (count(observed) OVER ({_SOURCE_PARTITION}) - int(observed IS NOT NULL)) AS baseline""",
            f"sort_array(collect_list(relation) OVER ({_SOURCE_PARTITION})) AS of_all_days",
            f"""sort_array(collect_list(relation) OVER ({_SOURCE_PARTITION}, weekday(usage_day)))
                AS of_weekday""",
        )
        .selectExpr(
            "*",
            f"{_leave_one_out_median('of_all_days')} AS overall",
            f"{_leave_one_out_median('of_weekday')} AS same_weekday",
        )
        .selectExpr(
            "*",
            "activity * (overall + coalesce(same_weekday, overall)) / 2 AS expected",
        )
        .selectExpr(
            "source_id",
            "usage_day",
            "observed",
            "baseline",
            "if(abs(expected) < double('Infinity'), round(expected, 6), baseline) AS estimate",
        )
    )


def _with_peer_activity(source_days: DataFrame) -> DataFrame:
    """Add ``activity``: the day's smoothed mean ratio of the source's peers. Always positive."""
    group_keys = ["peer_group", "usage_day"]
    peer_totals = aggregate(
        source_days,
        group_keys,
        "sum(coalesce(ratio, 0)) AS ratios",
        "count(ratio) AS peers",
    )
    return skew_join(source_days, materialize(peer_totals), group_keys).selectExpr(
        "source_id",
        "usage_day",
        "observed",
        f"""((ratios - coalesce(ratio, 0)) / {_RATIO_UNIT} + {_PRIOR_PEERS})
            / (peers - int(ratio IS NOT NULL) + {_PRIOR_PEERS}) AS activity""",
    )


def _leave_one_out_median(array_col: str) -> str:
    """Return SQL for the median of a sorted array, excluding the current row's ``relation``."""
    count = f"(size({array_col}) - int(relation IS NOT NULL))"

    def get_element(index: str) -> str:
        return f"get({array_col}, {index} + if(relation <= get({array_col}, {index}), 1, 0))"

    lower = get_element(f"int(({count} - 1) DIV 2)")
    upper = get_element(f"int({count} DIV 2)")
    return f"CASE WHEN {count} > 0 THEN ({lower} + {upper}) / 2 END"
