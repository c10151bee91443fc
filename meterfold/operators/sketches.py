"""Approximate aggregations using bounded-size sketches and sampling."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterfold.functions.fields import trimmed
from meterfold.operators.measurements import reported_days
from meterfold.operators.relational import aggregate
from meterfold.operators.rollup import join_tags
from meterfold.operators.usage import filter_finite_usage
from meterfold.periods import Calendar
from meterfold.schemas import MEASUREMENT_KEY, SERIES_KEY, TAG

# 2^14 registers give a 0.8% standard error in at most 16 KB, and far less at low cardinality.
_HLL_PRECISION = 14
# Gives a rank error of about 0.07%.
_KLL_SIZE = 4096
# A frequent-items sketch of this size has an error below 0.03% of the total line count.
_MAX_TRACKED_SOURCES = 10_000
_MERGE_GROUPS = 64


def build_daily_source_sketches(
    measurements: DataFrame, tags: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build a HyperLogLog sketch of the ``sources`` that sent any row, per tag, channel and day.

    Each series is joined to its tags as one row per month, which updates all its daily sketches.
    """
    # Hash the source ID because the sketch ignores empty strings.
    monthly_activity = reported_days(measurements, calendar).selectExpr(
        "*", "xxhash64(source_id) AS item"
    )
    sketch_aggs = ", ".join(
        f"hll_sketch_agg(if(getbit(day_bits, {day}) = 1, item, NULL), {_HLL_PRECISION})"
        for day in range(1, 32)
    )
    sketches_by_month = aggregate(
        join_tags(monthly_activity, tags),
        [*TAG, "channel", "month_start"],
        "bit_or(day_bits) AS day_bits",
        f"array({sketch_aggs}) AS sketches",
    )
    return (
        sketches_by_month.selectExpr("*", "posexplode(sketches) AS (days_in, sources)")
        .filter("getbit(day_bits, days_in + 1) = 1")
        .selectExpr(
            *TAG, "channel", "date_add(month_start, days_in) AS usage_day", "sources"
        )
    )


def estimate_active_sources(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct sources per tag and channel, for each month and overall (``all``)."""
    sketches_by_period = daily_sketches.selectExpr(
        "*",
        "explode(array(substring_index(string(usage_day), '-', 2), 'all')) AS period",
    )
    return aggregate(
        sketches_by_period,
        [*TAG, "channel", "period"],
        "hll_sketch_estimate(hll_union_agg(sources)) AS source_estimate",
    )


def estimate_usage_quantiles(measurements: DataFrame, tags: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of the reported sums per tag and channel.

    One KLL sketch is built per series and the sketches are merged per tag, so a hot source enters
    the join as one row of bounded size.
    """
    series_sketches = aggregate(
        filter_finite_usage(measurements),
        SERIES_KEY,
        "count(*) AS row_count",
        f"kll_sketch_agg_double(sum_value, {_KLL_SIZE}) AS sums",
    )
    tag_quantiles = aggregate(
        join_tags(series_sketches, tags),
        [*TAG, "channel"],
        "sum(row_count) AS row_count",
        f"""kll_sketch_get_quantile_double(
                kll_merge_agg_double(sums, {_KLL_SIZE}), array(0.5D, 0.9D, 0.99D)) AS found""",
    )
    return tag_quantiles.selectExpr(
        *TAG,
        "channel",
        "row_count",
        "found[0] AS p50",
        "found[1] AS p90",
        "found[2] AS p99",
    )


def find_heavy_hitter_sources(lines: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find sources whose estimated share of all lines, valid or not, is at least ``min_share``.

    Each task builds a frequent-items sketch. The sketches are merged in two stages so that no
    single task has to read all of them.
    """
    first_field = trimmed("substring_index(line_text, ',', 1)")
    source_ids = lines.filter("contains(line_text, ',')").selectExpr(
        f"{first_field} AS source_id"
    )
    partial_sketches = aggregate(
        source_ids.selectExpr(
            "*", f"pmod(spark_partition_id(), {_MERGE_GROUPS}) AS merge_group"
        ),
        ["merge_group"],
        f"approx_top_k_accumulate(source_id, {_MAX_TRACKED_SOURCES}) AS sketch",
        "count(*) AS lines",
    )
    # Group by a constant so that empty input yields no group; Spark cannot combine zero sketches.
    global_sketch = aggregate(
        partial_sketches,
        [F.lit("all")],
        f"approx_top_k_combine(sketch, {_MAX_TRACKED_SOURCES}) AS sketch",
        "sum(lines) AS total_lines",
    )
    # At most 1 / min_share sources can reach that share; double it to allow for estimation error.
    max_candidates = math.ceil(2 / min_share)
    return global_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_candidates})) AS (source_id, line_estimate)",
        "total_lines",
    ).filter(f"line_estimate >= {float(min_share)} * total_lines")


def estimate_totals_from_sample(
    measurements: DataFrame, tags: DataFrame, sampling_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate tag totals and their standard error by sampling one in ``sampling_factor`` rows.

    Rows are sampled by a hash of their key, so the sample does not depend on file layout or
    partitioning. Uses the Horvitz-Thompson estimator.
    """
    key_hash = F.xxhash64(*MEASUREMENT_KEY, F.lit(seed))
    sampled_rows = filter_finite_usage(measurements).filter(
        key_hash <= -(2**63) + (2**64 - 1) // sampling_factor
    )
    series_stats = aggregate(
        sampled_rows,
        SERIES_KEY,
        "count(*) AS drawn",
        "sum(sum_value) AS total",
        "sum(sum_value * sum_value) AS squares",
    )
    return aggregate(
        join_tags(series_stats, tags),
        [*TAG, "channel"],
        "sum(drawn) AS sample_rows",
        f"{sampling_factor:d} * sum(total) AS sum_estimate",
        f"sqrt({sampling_factor * (sampling_factor - 1):d} * sum(squares)) AS standard_error",
    )
