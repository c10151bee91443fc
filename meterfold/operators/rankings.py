"""Top-N rankings, peak usage and percentile ranks within peer groups.

Totals are compared at four decimal places so floating-point summation order does not affect ranks.
"""

from pyspark.sql import DataFrame

from meterfold.functions.measures import is_finite
from meterfold.operators.ordered import OrderedGroups
from meterfold.operators.relational import aggregate, skew_join, get_top_n_per_group
from meterfold.operators.rollup import join_tags
from meterfold.operators.usage import (
    compute_partial_day_totals,
    compute_series_totals,
    get_distinct_tag_values,
)
from meterfold.schemas import SERIES_KEY, TAG
from meterfold.scope import Scope
from meterfold.sources.scratch import materialize

_DECIMALS = 4


def top_tag_values(
    measurements: DataFrame, tags: DataFrame, scope: Scope, top_n: int = 10
) -> DataFrame:
    """Return the top N values of each tag key by usage, with their share of the key's total."""
    totals = aggregate(
        join_tags(compute_series_totals(scope.select(measurements)), tags),
        TAG,
        "sum(total * copies) AS sum_value",
    )
    top_ranked = get_top_n_per_group(
        totals, ["tag_key"], f"round(sum_value, {_DECIMALS}) DESC, tag_value", top_n
    )
    key_totals = aggregate(totals, ["tag_key"], "sum(sum_value) AS key_sum")
    return top_ranked.join(key_totals, "tag_key").selectExpr(
        "tag_key",
        "place",
        "tag_value",
        "sum_value",
        "CASE WHEN key_sum > 0 THEN sum_value / key_sum END AS share",
    )


def top_sources(
    measurements: DataFrame, tags: DataFrame, scope: Scope, tag_key: str, top_n: int = 5
) -> DataFrame:
    """Return each tag value's top N sources by usage, with their cumulative share of its total."""
    source_totals = _member_totals(measurements, tags, scope, tag_key)
    top_ranked = get_top_n_per_group(
        source_totals,
        ["tag_value"],
        f"round(total, {_DECIMALS}) DESC, source_id",
        top_n,
    ).selectExpr(
        "*", "sum(total) OVER (PARTITION BY tag_value ORDER BY place) AS running_sum"
    )
    tag_totals = aggregate(source_totals, ["tag_value"], "sum(total) AS tag_sum")
    return top_ranked.join(tag_totals, "tag_value").selectExpr(
        "tag_value",
        "place",
        "source_id",
        "total AS sum_value",
        "tag_sum",
        "CASE WHEN tag_sum > 0 THEN running_sum / tag_sum END AS running_share",
    )


def find_peaks(measurements: DataFrame, tags: DataFrame, scope: Scope) -> DataFrame:
    """Find each tag's peak measurement and highest-usage day, choosing the earliest on ties."""
    finite_rows = scope.select(measurements).filter(is_finite("sum_value", "max_value"))
    series_peaks = aggregate(
        finite_rows,
        SERIES_KEY,
        "min(struct(-max_value, measured_at, source_id, max_value)) AS peak",
    )
    tag_peaks = aggregate(join_tags(series_peaks, tags), TAG, "min(peak) AS peak")

    series_day_totals = compute_partial_day_totals(finite_rows, scope.calendar)
    tag_day_totals = aggregate(
        join_tags(series_day_totals, tags),
        [*TAG, "usage_day"],
        "sum(total * copies) AS total",
    )
    peak_days = aggregate(
        tag_day_totals,
        TAG,
        f"min(struct(-round(total, {_DECIMALS}), usage_day, total)) AS busiest",
    )
    return tag_peaks.join(peak_days, list(TAG)).selectExpr(
        *TAG,
        "peak.max_value",
        "peak.source_id",
        "peak.measured_at",
        "busiest.usage_day AS peak_day",
        "busiest.total AS peak_day_sum",
    )


def rank_within_peer_groups(
    measurements: DataFrame, tags: DataFrame, scope: Scope, tag_key: str
) -> DataFrame:
    """Compute each source's exact rank among sources sharing a tag value, and their exact median.

    A tag key may have low cardinality, so this avoids sorting a whole peer group in one task:
    sources are counted per distinct total, and the counts are accumulated block by block.
    """
    source_totals = materialize(
        _member_totals(measurements, tags, scope, tag_key).selectExpr(
            "tag_value", "source_id", f"round(total, {_DECIMALS}) AS sum_value"
        )
    )
    rank_keys = ["tag_value", "sum_value"]
    running_counts = OrderedGroups.of(
        source_totals, ["tag_value"], "sum_value"
    ).with_running_total(
        aggregate(source_totals, rank_keys, "count(*) AS ties"), "through", "ties"
    )
    group_sizes = aggregate(source_totals, ["tag_value"], "count(*) AS peer_count")
    medians = aggregate(
        skew_join(running_counts, group_sizes, ["tag_value"]),
        ["tag_value", "peer_count"],
        """min(sum_value) FILTER (WHERE 2 * through >= peer_count) / 2
           + min(sum_value) FILTER (WHERE 2 * through > peer_count) / 2 AS peer_median""",
    )
    return skew_join(
        skew_join(source_totals, running_counts, rank_keys), medians, ["tag_value"]
    ).selectExpr(
        "tag_value",
        "source_id",
        "sum_value",
        "peer_count",
        "through - ties AS lower_peers",
        "100 * (through - ties) / peer_count AS percentile",
        "peer_median",
    )


def _member_totals(
    measurements: DataFrame, tags: DataFrame, scope: Scope, tag_key: str
) -> DataFrame:
    """Join each source's total to its distinct values of ``tag_key``."""
    totals = compute_series_totals(scope.select(measurements))
    return skew_join(
        totals, get_distinct_tag_values(tags, tag_key, "tag_value"), SERIES_KEY
    )
