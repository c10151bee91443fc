"""Data quality checks and gap detection for the daily table, including the impact on rollups."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterfold.functions.measures import is_complete
from meterfold.operators.measurements import reported_days
from meterfold.operators.relational import aggregate, skew_join
from meterfold.operators.rollup import to_summaries, join_tags
from meterfold.operators.usage import get_distinct_tag_values
from meterfold.periods import Calendar
from meterfold.schemas import MEASUREMENTS, SERIES_KEY, TAG
from meterfold.scope import Scope

CHECKS = ("null", "nonfinite", "reversed", "bad_count", "bad_mean", "off_midnight")

# How far the mean may fall outside [min, max], since sources truncate their values.
_MEAN_TOLERANCE = 0.01


def with_checks(measurements: DataFrame, calendar: Calendar) -> DataFrame:
    """Add an ``is_<check>`` flag for each check. Plausibility checks apply only to finite rows."""
    max_abs = "greatest(abs(sum_value), abs(min_value), abs(max_value))"
    mean = "try_divide(sum_value, reading_count)"
    return (
        measurements.withColumns(
            {"is_null": ~is_complete(), "is_off_midnight": ~calendar.closes_day()}
        )
        .selectExpr("*", f"({max_abs} >= double('Infinity')) IS TRUE AS is_nonfinite")
        .selectExpr(
            "*",
            "NOT (is_null OR is_nonfinite) AND min_value > max_value AS is_reversed",
            "NOT (is_null OR is_nonfinite) AND reading_count < 1 AS is_bad_count",
        )
        .selectExpr(
            "*",
            f"""NOT (is_null OR is_nonfinite OR is_reversed OR is_bad_count)
                AND ({mean} < min_value - {_MEAN_TOLERANCE}
                     OR {mean} > max_value + {_MEAN_TOLERANCE}) AS is_bad_mean""",
        )
    )


def count_failed_checks(checked: DataFrame, calendar: Calendar) -> DataFrame:
    """Count total rows and failures of each check, per channel and month."""
    return aggregate(
        checked.withColumn("month_start", calendar.month_of()),
        ["channel", "month_start"],
        "count(*) AS row_count",
        *(f"count_if(is_{check}) AS {check}_rows" for check in CHECKS),
    )


def get_invalid_rows(checked: DataFrame) -> DataFrame:
    """Return the rows that fail any check, with the check names in ``failed_checks``."""
    check_exprs = ", ".join(f"if(is_{check}, '{check}', NULL)" for check in CHECKS)
    return checked.filter(" OR ".join(f"is_{check}" for check in CHECKS)).selectExpr(
        *MEASUREMENTS.names, f"array_compact(array({check_exprs})) AS failed_checks"
    )


def off_boundary_shares(
    measurements: DataFrame, tags: DataFrame, scope: Scope
) -> DataFrame:
    """Reconcile daily and monthly totals for tags with measurements off the day boundary."""
    summaries = to_summaries(scope.select(measurements)).withColumn(
        "exact", scope.calendar.closes_day()
    )
    series_totals = aggregate(
        summaries,
        SERIES_KEY,
        "sum(if(exact, sum_value, 0)) AS days_sum",
        "sum(if(exact, 0, sum_value)) AS off_sum",
        "count_if(NOT exact) AS off_rows",
    )
    return aggregate(
        join_tags(series_totals, tags),
        TAG,
        "sum((days_sum + off_sum) * copies) AS month_sum",
        "sum(days_sum * copies) AS days_sum",
        "sum(off_sum * copies) AS off_sum",
        "sum(off_rows * copies) AS off_rows",
        "count_if(off_rows > 0) AS off_sources",
    ).filter("off_rows > 0")


def reporting_gaps(
    measurements: DataFrame, calendar: Calendar, report_day: date
) -> DataFrame:
    """Find ranges of consecutive missing days, from each series' first report to ``report_day``."""
    report_date_sql = f"DATE '{report_day}'"
    within_cutoff = F.col("measured_at") <= calendar.opening_instant(
        f"date_add({report_date_sql}, 1)"
    )

    def build_boundary_expr(neighbour_bits: str) -> str:
        return f"filter(sequence(1, 31), day -> getbit(day_bits & ~{neighbour_bits}, day) = 1)"

    # Gaps and islands: an island starts after an unreported day and ends before the next one.
    starts = build_boundary_expr("shiftleft(day_bits, 1)")
    ends = build_boundary_expr("shiftright(day_bits, 1)")
    islands = reported_days(measurements.filter(within_cutoff), calendar).selectExpr(
        "*", f"inline(arrays_zip({starts}, {ends})) AS (start_day, end_day)"
    )
    window_spec = (
        f"PARTITION BY {', '.join(SERIES_KEY)} ORDER BY month_start, start_day"
    )
    gap_end = f"lead(date_add(month_start, start_day - 2)) OVER ({window_spec})"
    return (
        islands.selectExpr(
            *SERIES_KEY,
            "date_add(month_start, end_day) AS first_day",
            f"coalesce({gap_end}, {report_date_sql}) AS last_day",
        )
        .filter("first_day <= last_day")
        .selectExpr(
            "*",
            "datediff(last_day, first_day) + 1 AS day_count",
            f"last_day = {report_date_sql} AS ongoing",
        )
    )


def compute_completeness(
    measurements: DataFrame, tags: DataFrame, scope: Scope, tag_key: str
) -> DataFrame:
    """Compute the fraction of expected sources in the daily rollup, per tag value and day."""
    members = get_distinct_tag_values(
        tags.filter(F.col("channel") == scope.channel), tag_key, "tag_value"
    )
    expected = aggregate(
        members, ["tag_value"], "count(*) AS expected_sources"
    ).withColumn("usage_day", scope.period.each_day())
    daily_summaries = (
        to_summaries(scope.select(measurements))
        .filter(scope.calendar.closes_day())
        .withColumn("usage_day", scope.calendar.day_of())
    )
    group_keys = ["tag_value", "usage_day"]
    reported = aggregate(
        skew_join(daily_summaries, members, SERIES_KEY),
        group_keys,
        "count(*) AS reported_sources",
    )
    return (
        expected.join(reported, group_keys, "left")
        .fillna(0, ["reported_sources"])
        .selectExpr("*", "reported_sources / expected_sources AS completeness")
    )
