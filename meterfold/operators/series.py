"""Per-series analysis: gap filling and detection of stuck values, outliers and level shifts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterfold.functions.measures import is_finite
from meterfold.operators.ordered import UNSPLIT_BLOCK, OrderedGroups
from meterfold.operators.relational import aggregate
from meterfold.operators.rollup import join_tags
from meterfold.operators.usage import compute_day_totals
from meterfold.periods import Calendar
from meterfold.schemas import SERIES_KEY, TAG
from meterfold.sources.scratch import materialize

_PARTITION_BY_SERIES = f"PARTITION BY {', '.join(SERIES_KEY)}"

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826

# Relative tolerance within which the gains of two splits are treated as equal.
_GAIN_TOLERANCE = 1e-9


def fill_gaps(
    measurements: DataFrame, calendar: Calendar, max_gap_days: int = 7
) -> DataFrame:
    """Return daily totals with gaps up to ``max_gap_days`` linearly interpolated and flagged ``estimated``."""
    day_window = f"OVER ({_PARTITION_BY_SERIES} ORDER BY usage_day)"
    spans = compute_day_totals(measurements, calendar).selectExpr(
        "*",
        f"datediff(lead(usage_day) {day_window}, usage_day) AS distance",
        f"lead(total) {day_window} AS next_total",
    )
    day_offsets = f"sequence(0, if(distance <= {max_gap_days + 1:d}, distance - 1, 0))"
    interpolated_total = "total + (next_total - total) * step / distance"
    return spans.selectExpr("*", f"explode({day_offsets}) AS step").selectExpr(
        *SERIES_KEY,
        "date_add(usage_day, step) AS usage_day",
        f"round(if(step = 0, total, {interpolated_total}), 9) AS sum_value",
        "step > 0 AS estimated",
    )


def compute_gap_filled_months(
    measurements: DataFrame, tags: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute reported and gap-filled usage and day counts per tag, channel and month.

    Duplicate tag rows each count towards both the day counts and the usage.
    """
    monthly_totals = aggregate(
        fill_gaps(measurements, calendar),
        [*SERIES_KEY, F.trunc("usage_day", "month").alias("month_start")],
        "sum(if(estimated, 0, sum_value)) AS reported_sum",
        "sum(if(estimated, sum_value, 0)) AS estimated_sum",
        "count_if(NOT estimated) AS reported_days",
        "count_if(estimated) AS estimated_days",
    )
    metric_cols = ("reported_sum", "estimated_sum", "reported_days", "estimated_days")
    return aggregate(
        join_tags(monthly_totals, tags),
        [*TAG, "channel", "month_start"],
        *(f"sum({name} * copies) AS {name}" for name in metric_cols),
    )


def find_stuck_runs(measurements: DataFrame, min_rows: int = 5) -> DataFrame:
    """Find runs of at least ``min_rows`` consecutive measurements with the same finite sum.

    Hot series are processed in blocks, and runs that touch a block boundary are merged afterwards.
    """
    if min_rows < 2:
        raise ValueError("a run has at least two rows")
    series_values = measurements.select(
        *SERIES_KEY,
        "measured_at",
        F.when(is_finite("sum_value"), F.col("sum_value")).alias("value"),
    )
    groups = OrderedGroups.of(series_values, SERIES_KEY, "measured_at")
    has_min_rows = f"row_count >= {min_rows:d}"
    runs = _find_runs_in_blocks(groups.with_blocks(series_values)).filter(
        f"{has_min_rows} OR at_cut"
    )
    if groups.cuts:
        runs = materialize(runs)
        merged_runs = _merge_runs_across_blocks(runs.filter("at_cut"))
        runs = runs.filter("NOT at_cut").select(*merged_runs.columns).union(merged_runs)
    return runs.filter(f"value IS NOT NULL AND {has_min_rows}").selectExpr(
        *SERIES_KEY, "first_at", "last_at", "row_count", "value AS stuck_value"
    )


def _find_runs_in_blocks(block_rows: DataFrame) -> DataFrame:
    """Find runs of equal values in each block; ``at_cut`` flags those that may cross its boundary.

    Only the first and last row of a run are kept, and the first reads the last with ``lead``. Most
    runs have a single row, and these are filtered out early unless they are at a block boundary.
    """
    block_window = f"OVER ({_PARTITION_BY_SERIES}, block ORDER BY measured_at)"
    run_endpoints = block_rows.selectExpr(
        "*",
        f"bigint(row_number() {block_window}) AS row_no",
        f"(value = lag(value) {block_window}) IS NOT TRUE AS opens_run",
        f"(value = lead(value) {block_window}) IS NOT TRUE AS closes_run",
        f"lead(measured_at) {block_window} IS NULL AS closes_block",
    ).filter("opens_run != closes_run OR row_no = 1 OR closes_block")

    def value_at_run_end(column: str) -> str:
        return f"if(closes_run, {column}, lead({column}) {block_window})"

    return run_endpoints.selectExpr(
        *SERIES_KEY,
        "block",
        "value",
        "opens_run",
        "measured_at AS first_at",
        f"{value_at_run_end('measured_at')} AS last_at",
        f"{value_at_run_end('row_no')} - row_no + 1 AS row_count",
        f"block != {UNSPLIT_BLOCK} AND (row_no = 1 OR {value_at_run_end('closes_block')}) AS at_cut",
    ).filter("opens_run")


def _merge_runs_across_blocks(boundary_runs: DataFrame) -> DataFrame:
    """Merge the last run of each block with the first run of the next if their values are equal."""
    run_window = f"OVER ({_PARTITION_BY_SERIES} ORDER BY first_at)"
    continues_run = (
        f"value = lag(value) {run_window} AND block != lag(block) {run_window}"
    )
    numbered_runs = boundary_runs.selectExpr(
        "*", f"if({continues_run}, 0, 1) AS starts"
    ).selectExpr("*", f"sum(starts) {run_window} AS run_no")
    return aggregate(
        numbered_runs,
        [*SERIES_KEY, "run_no"],
        "min(first_at) AS first_at",
        "max(last_at) AS last_at",
        "sum(row_count) AS row_count",
        "min(value) AS value",
    ).drop("run_no")


def detect_daily_outliers(
    measurements: DataFrame,
    calendar: Calendar,
    min_days: int = 14,
    threshold: float = 5.0,
) -> DataFrame:
    """Find daily totals whose absolute robust z-score (series median and MAD) exceeds ``threshold``."""
    series_window = f"OVER ({_PARTITION_BY_SERIES})"
    return (
        compute_day_totals(measurements, calendar, decimals=6)
        .selectExpr(
            "*",
            f"median(total) {series_window} AS median_total",
            f"count(*) {series_window} AS days",
        )
        .filter(f"days >= {min_days:d}")
        .selectExpr("*", f"median(abs(total - median_total)) {series_window} AS spread")
        .selectExpr(
            *SERIES_KEY,
            "usage_day",
            "total AS day_total",
            "median_total",
            "spread",
            f"try_divide(total - median_total, {MAD_TO_SIGMA} * spread) AS score",
        )
        .filter(f"abs(score) > {float(threshold)}")
    )


def detect_level_shifts(
    measurements: DataFrame, calendar: Calendar, min_days: int = 7, factor: float = 2.5
) -> DataFrame:
    """Find series where the mean on one side of the best split exceeds ``factor`` times the other.

    The best split explains the most variance with at least ``min_days`` daily totals on each side.
    """
    before_window = f"OVER ({_PARTITION_BY_SERIES} ORDER BY usage_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    after_window = f"OVER ({_PARTITION_BY_SERIES} ORDER BY usage_day DESC)"
    candidate_splits = (
        compute_day_totals(measurements, calendar)
        .selectExpr(
            *SERIES_KEY,
            "usage_day",
            f"count(*) {before_window} AS days_before",
            f"avg(total) {before_window} AS mean_before",
            f"count(*) {after_window} AS days_after",
            f"avg(total) {after_window} AS mean_after",
        )
        .filter(f"least(days_before, days_after) >= {min_days:d}")
        .selectExpr(
            "*",
            """days_before * days_after / (days_before + days_after)
               * pow(mean_after - mean_before, 2) AS gain""",
        )
        .selectExpr("*", f"max(gain) OVER ({_PARTITION_BY_SERIES}) AS best_gain")
    )
    best_splits = aggregate(
        candidate_splits.filter(f"gain >= best_gain * (1 - {_GAIN_TOLERANCE})"),
        SERIES_KEY,
        "min(usage_day) AS shift_day",
        "min_by(mean_before, usage_day) AS mean_before",
        "min_by(mean_after, usage_day) AS mean_after",
    )
    lower_mean = "least(mean_before, mean_after)"
    higher_mean = "greatest(mean_before, mean_after)"
    return best_splits.filter(
        f"{lower_mean} > 0 AND {higher_mean} > {float(factor)} * {lower_mean}"
    )
