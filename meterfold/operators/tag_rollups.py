"""Rollups that combine, select, pool or compare tags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterfold.functions.measures import is_complete, is_finite
from meterfold.operators.measurements import reported_days
from meterfold.operators.relational import aggregate, skew_join
from meterfold.operators.rollup import (
    MERGE_AGGS,
    to_summaries,
    aggregate_by_series,
    join_tags,
)
from meterfold.operators.tag_quality import compare_tag_counts
from meterfold.operators.usage import (
    filter_finite_usage,
    compute_series_totals,
    filter_tags_by_key,
)
from meterfold.periods import Calendar, Period
from meterfold.schemas import ROLLUP_MEASURES, SERIES_KEY, TAG
from meterfold.scope import Scope, filter_by_channel
from meterfold.sources.scratch import materialize


def has_tag(key: str, *values: str) -> Column:
    """Check whether a series has ``key`` with one of ``values``, or with any value if none is given.

    Combine these predicates with ``&``, ``|`` and ``~`` into a condition for ``rollup_by_selector``.
    """
    value = F.col("tag_value")
    matches = (F.col("tag_key") == key) & (
        value.isin(*values) if values else value.isNotNull()
    )
    return F.count_if(matches) > 0


def rollup_by_selector(
    measurements: DataFrame, tags: DataFrame, condition: Column, calendar: Calendar
) -> DataFrame:
    """Roll up the series whose tags satisfy an aggregate condition, by channel and day.

    Measures are aggregated directly by day, and sources are counted from one day bitmap per series
    and month, so no task has to hold a group for every series and day.
    """
    selector_results = tags.groupBy(*SERIES_KEY).agg(condition.alias("chosen"))
    # A condition such as "not on the night tariff" also matches series with no tag rows.
    if tags.filter("false").agg(condition).first()[0]:
        filter_rows = selector_results.filter("chosen IS NOT TRUE")
        join_type = "left_anti"
    else:
        filter_rows = selector_results.filter("chosen")
        join_type = "left_semi"
    filter_keys = materialize(filter_rows.select(*SERIES_KEY))
    summaries = to_summaries(measurements).withColumn("usage_day", calendar.day_of())
    monthly_activity = reported_days(measurements.filter(is_complete()), calendar)
    daily_activity = (
        monthly_activity.join(filter_keys, list(SERIES_KEY), join_type)
        .selectExpr(
            "*",
            "explode_outer(filter(sequence(1, 31), d -> getbit(day_bits, d) = 1)) day",
        )
        .selectExpr(
            "channel", "date_add(month_start, day - 1) AS usage_day", "true AS reported"
        )
    )
    return aggregate(
        summaries.join(filter_keys, list(SERIES_KEY), join_type).unionByName(
            daily_activity, allowMissingColumns=True
        ),
        ["channel", "usage_day"],
        *MERGE_AGGS,
        "count(reported) AS source_count",
    )


def compute_pair_subtotals(
    measurements: DataFrame,
    tags: DataFrame,
    scope: Scope,
    first_key: str,
    second_key: str,
) -> DataFrame:
    """Compute a cube over two tag keys; ``level`` identifies the subtotals and the grand total.

    Each source is grouped under its minimum value for each key, or under '' if it has none, so
    every level sums to the same total.
    """
    key, value = F.col("tag_key"), F.col("tag_value")
    series_tag_values = (
        tags.filter(key.isin(first_key, second_key))
        .groupBy(*SERIES_KEY)
        .agg(
            F.min(F.when(key == first_key, value)).alias("first_value"),
            F.min(F.when(key == second_key, value)).alias("second_value"),
        )
    )
    cube = (
        aggregate_by_series(scope.select(measurements))
        .join(series_tag_values, list(SERIES_KEY), "left")
        .fillna("")
        .cube("first_value", "second_value")
        .agg(
            *map(
                F.expr,
                [
                    *MERGE_AGGS,
                    "count(*) AS source_count",
                    "int(grouping_id()) AS level_no",
                ],
            )
        )
    )
    level_names = F.lit(["both", first_key, second_key, "total"])
    return cube.fillna("").select(
        F.get(level_names, "level_no").alias("level"),
        F.col("first_value").alias(first_key),
        F.col("second_value").alias(second_key),
        *ROLLUP_MEASURES,
        "source_count",
    )


def rollup_by_distinct_tag(
    measurements: DataFrame, tags: DataFrame, scope: Scope
) -> DataFrame:
    """Roll up the period with tags deduplicated; ``inflated_sum`` is the sum including duplicates."""
    return aggregate(
        join_tags(aggregate_by_series(scope.select(measurements)), tags),
        TAG,
        *MERGE_AGGS,
        "count_if(copies > 1) AS repeated_sources",
        "sum(sum_value * copies) AS inflated_sum",
    )


def compute_publishable_totals(
    measurements: DataFrame,
    tags: DataFrame,
    scope: Scope,
    key: str,
    min_sources: int = 5,
) -> DataFrame:
    """Compute totals per value of a tag key, with at least ``min_sources`` sources in every row.

    Each source is counted only under its minimum value, to prevent differencing between rows.
    Values with too few sources are pooled under ''; the pool is suppressed if it is still too small.
    """
    series_tag_values = aggregate(
        filter_tags_by_key(tags, key).filter("tag_value != ''"),
        SERIES_KEY,
        "min(tag_value) AS tag_value",
    )
    totals_by_value = aggregate(
        compute_series_totals(scope.select(measurements)).join(
            series_tag_values, list(SERIES_KEY)
        ),
        ["tag_value"],
        "count(*) AS sources",
        "sum(total) AS total",
    )
    pooled_totals = totals_by_value.withColumn(
        "tag_value", F.expr(f"if(sources >= {min_sources:d}, tag_value, '')")
    )
    return aggregate(
        pooled_totals,
        ["tag_value"],
        "sum(sources) AS source_count",
        "sum(total) AS sum_value",
        "sum(total) / sum(sources) AS per_source",
    ).filter(f"source_count >= {min_sources:d}")


def compare_periods(
    measurements: DataFrame,
    tags: DataFrame,
    consolidations: DataFrame,
    scope: Scope,
    previous: Period,
    last_year: Period,
) -> DataFrame:
    """Compare each tag's usage with the previous period (by daily average) and last year's stored month."""
    usage_rows = (
        filter_finite_usage(filter_by_channel(measurements, scope.channel))
        .filter(scope.period.contains() | previous.contains())
        .withColumns(
            {"is_current": scope.period.contains(), "is_previous": previous.contains()}
        )
    )
    series_totals = aggregate(
        usage_rows,
        SERIES_KEY,
        "sum(sum_value) FILTER (WHERE is_current) AS current_sum",
        "sum(sum_value) FILTER (WHERE is_previous) AS previous_sum",
    )
    tag_totals = aggregate(
        join_tags(series_totals, tags),
        TAG,
        "sum(current_sum * copies) AS current_sum",
        "sum(previous_sum * copies) AS previous_sum",
    )
    start, end = last_year.labels
    last_year_totals = (
        filter_by_channel(consolidations, scope.channel)
        .filter(
            f"granularity = 'month' AND window_start = '{start}' AND window_end = '{end}'"
        )
        .filter(is_finite("sum_value"))
        .selectExpr(*TAG, "sum_value AS last_year_sum")
    )
    daily_avg_ratio = f"(current_sum / {len(scope.period.days)}) / (previous_sum / {len(previous.days)})"
    return tag_totals.join(last_year_totals, list(TAG), "left").selectExpr(
        "*",
        f"CASE WHEN previous_sum > 0 THEN {daily_avg_ratio} END AS month_ratio",
        "CASE WHEN last_year_sum > 0 THEN current_sum / last_year_sum END AS year_ratio",
    )


def compute_restatement(
    measurements: DataFrame, old_tags: DataFrame, new_tags: DataFrame, scope: Scope
) -> DataFrame:
    """Compute the old and new totals of each tag that changed between the two tag snapshots."""
    total_aggs = [
        f"sum({measure} * {version}_copies) FILTER (WHERE {version}_copies > 0) AS {version}_{suffix}"
        for measure, suffix in [("sum_value", "sum"), ("counter", "counter")]
        for version in ["old", "new"]
    ]
    summaries = aggregate_by_series(scope.select(measurements))
    return aggregate(
        skew_join(summaries, compare_tag_counts(old_tags, new_tags), SERIES_KEY),
        TAG,
        "count_if(old_copies != new_copies) AS changed_sources",
        *total_aggs,
    ).filter("changed_sources > 0")
