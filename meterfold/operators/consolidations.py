"""Operations on existing rollups, stored in the keyed table or in text file directories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterfold.functions.measures import is_min_max_swapped, is_complete, mean_reading
from meterfold.operators.parsing import ROLLUP_TEXT_FIELDS, split_rollup_lines
from meterfold.operators.relational import aggregate, skew_join
from meterfold.operators.rollup import MERGE_AGGS
from meterfold.periods import Calendar
from meterfold.schemas import CONSOLIDATION_KEY, ROLLUP_MEASURES, TAG, WINDOW_KEY
from meterfold.scope import Scope, filter_by_channel

_KEY = list(CONSOLIDATION_KEY)
_DAY_PATH_PREFIX = "consolidation/day/"
_WINDOW_FOLDER = r"(?s)\Aconsolidation/(day|month)/(.*)\z"


def lookup(consolidations: DataFrame, tag_key: str, scope: Scope) -> DataFrame:
    """Return a tag key's rows whose windows end at a day end within the scope, with their mean."""
    period = scope.period
    last_day_is_partial = scope.calendar.closing(period.days[-1]) > period.end
    window_ends = period.day_ends[:-1] if last_day_is_partial else period.day_ends
    return (
        filter_by_channel(consolidations, scope.channel)
        .filter((F.col("tag_key") == tag_key) & F.col("window_end").isin(window_ends))
        .select(
            "tag_value",
            *WINDOW_KEY,
            *ROLLUP_MEASURES,
            mean_reading().alias("mean_value"),
        )
    )


def in_scope_windows(scope: Scope) -> Column:
    """Build a predicate matching the scope's channel and its daily or full-period windows."""
    windows = [("day", *labels) for labels in scope.period.day_labels]
    windows.append(("month", *scope.period.labels))
    return (
        (F.col("channel") == scope.channel)
        & F.col("window_end").isin([end for _, _, end in windows])
        & F.concat_ws(" ", *WINDOW_KEY).isin([" ".join(window) for window in windows])
    )


def diff_windows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``action`` (insert, update or delete) per key that turns ``old`` into ``new``."""
    return (
        old.selectExpr(*_KEY, "sum_value AS old_sum", "true AS in_old")
        .join(new.selectExpr("*", "true AS in_new"), _KEY, "full")
        .selectExpr(
            *_KEY,
            """CASE WHEN in_old IS NULL THEN 'insert' WHEN in_new IS NULL THEN 'delete'
                    ELSE 'update' END AS action""",
            "old_sum",
            *ROLLUP_MEASURES,
        )
    )


def find_swapped_min_max_days(consolidations: DataFrame) -> DataFrame:
    """Return the daily rows whose minimum and maximum are swapped."""
    return consolidations.filter("granularity = 'day'").filter(is_min_max_swapped())


def fix_swapped_min_max(df: DataFrame) -> DataFrame:
    """Swap minimum and maximum where they are reversed."""
    is_swapped = is_min_max_swapped()
    min_value = F.col("min_value")
    max_value = F.col("max_value")
    return df.withColumns(
        {
            "min_value": F.when(is_swapped, max_value).otherwise(min_value),
            "max_value": F.when(is_swapped, min_value).otherwise(max_value),
        }
    )


def roll_up_days_to_months(consolidations: DataFrame, calendar: Calendar) -> DataFrame:
    """Aggregate valid daily rows by month; ``complete`` is true if no day is missing."""
    daily_rollups = (
        consolidations.filter("granularity = 'day'")
        .filter(is_complete(ROLLUP_MEASURES))
        .withColumn("usage_day", calendar.day_opened_by("window_start"))
        .filter(F.col("window_end") == calendar.closing_label("usage_day"))
        .selectExpr("*", "trunc(usage_day, 'month') AS month_start")
    )
    return aggregate(
        fix_swapped_min_max(daily_rollups),
        [*TAG, "channel", "month_start"],
        *MERGE_AGGS,
        "int(count(*)) AS day_count",
        "count(*) = day(last_day(month_start)) AS complete",
    )


def read_day_folder_lines(listing: DataFrame) -> DataFrame:
    """Split the lines of all day folders, including unfinished ones, into string fields."""
    day_lines = _visible(listing).filter(f"startswith(folder, '{_DAY_PATH_PREFIX}')")
    return split_rollup_lines(day_lines)


def filter_lines_by_tag_key(day_lines: DataFrame, tag_key: str) -> DataFrame:
    """Return the lines for a tag key, deriving ``window_end`` from the folder name."""
    return day_lines.filter(F.col("tag_key") == tag_key).selectExpr(
        f"substring(folder, {len(_DAY_PATH_PREFIX) + 1}) AS window_end",
        *ROLLUP_TEXT_FIELDS,
    )


def parse_folder_windows(listing: DataFrame, calendar: Calendar) -> DataFrame:
    """Parse each folder's window; ``problem`` flags an invalid ``name`` or ``unfinished`` write."""
    folders = aggregate(
        listing, ["folder"], "bool_or(file_name = '_SUCCESS') AS finished"
    )
    parsed = folders.selectExpr(
        "*",
        f"regexp_extract(folder, r'{_WINDOW_FOLDER}', 1) AS granularity",
        f"regexp_extract(folder, r'{_WINDOW_FOLDER}', 2) AS window_end",
    ).withColumn("next_day", calendar.day_opened_by("window_end"))
    first_day = (
        "if(granularity = 'day', date_sub(next_day, 1), add_months(next_day, -1))"
    )
    return parsed.withColumn(
        "window_start", calendar.opening_label(first_day)
    ).selectExpr(
        "folder",
        *WINDOW_KEY,
        "CASE WHEN next_day IS NULL THEN 'name' WHEN NOT finished THEN 'unfinished' END AS problem",
    )


def read_window_lines(
    listing: DataFrame, folders: DataFrame, channel: str
) -> DataFrame:
    """Return the given folders' lines, adding the window and channel that the text format omits."""
    return skew_join(_visible(listing), folders, ["folder"]).withColumn(
        "channel", F.lit(channel)
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate parsed lines by key, setting ``problem`` to ``conflict`` if measures differ."""
    measures_match = " AND ".join(
        f"min({name}) = max({name})" for name in ROLLUP_MEASURES
    )
    return aggregate(
        lines,
        _KEY,
        f"if({measures_match}, NULL, 'conflict') AS problem",
        *(f"min({name}) AS {name}" for name in ROLLUP_MEASURES),
    )


def find_rollup_mismatches(text_df: DataFrame, table_df: DataFrame) -> DataFrame:
    """Return the keys where one channel's text and table rollups differ, within shared windows."""
    shared_windows = (
        text_df.select(*WINDOW_KEY)
        .distinct()
        .intersect(table_df.select(*WINDOW_KEY).distinct())
    )

    def prepare_join_side(df: DataFrame, alias: str) -> DataFrame:
        return skew_join(df, shared_windows, WINDOW_KEY, "left_semi").selectExpr(
            *WINDOW_KEY, *TAG, f"struct({', '.join(ROLLUP_MEASURES)}) AS {alias}"
        )

    status = """CASE
        WHEN kept IS NULL THEN 'text_only'
        WHEN text IS NULL THEN 'table_only'
        WHEN NOT (text.sum_value <=> kept.sum_value AND text.counter <=> kept.counter) THEN 'totals'
        WHEN text.min_value <=> kept.min_value AND text.max_value <=> kept.max_value THEN NULL
        WHEN text.min_value <=> kept.max_value AND text.max_value <=> kept.min_value THEN 'swapped'
        ELSE 'extremes' END AS status"""
    return (
        prepare_join_side(text_df, "text")
        .join(prepare_join_side(table_df, "kept"), [*WINDOW_KEY, *TAG], "full")
        .selectExpr(
            *WINDOW_KEY,
            *TAG,
            status,
            "text.sum_value AS text_sum",
            "kept.sum_value AS table_sum",
        )
        .filter("status IS NOT NULL")
    )


def _visible(listing: DataFrame) -> DataFrame:
    return listing.filter("left(file_name, 1) NOT IN ('_', '.')")
