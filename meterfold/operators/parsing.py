"""Parsers for the four line formats: measurements, raw tags, stored tags and rollups.

Each parser preserves all input rows and columns. It adds ``problem``, which is null for a valid
line and an error code otherwise, and the parsed fields, which are null for invalid lines.
``filter_valid`` drops invalid lines, while a ``Quarantine`` stores them or fails on them.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from meterfold.functions.fields import (
    split_comma_fields,
    has_line_break,
    parse_double,
    parse_integer,
    trimmed,
    format_tuple_line,
    remove_parentheses,
)
from meterfold.functions.instants import from_epoch_millis
from meterfold.schemas import (
    MEASUREMENT_KEY,
    MEASURES,
    ROLLUP_MEASURES,
    SERIES_KEY,
    TAG,
)

# The fields of each format, in the order they appear in a line.
MEASUREMENT_FIELDS = (*MEASUREMENT_KEY, *MEASURES)
TAG_FIELDS = (*SERIES_KEY, *TAG)
ROLLUP_FIELDS = (*TAG, *ROLLUP_MEASURES)
ROLLUP_TEXT_FIELDS = (*TAG, "sum_text", "min_text", "max_text", "count_text")

_DOUBLE_PARSERS = dict.fromkeys(("sum_value", "min_value", "max_value"), parse_double)
_BAD_DOUBLE = " OR ".join(f"{name} IS NULL" for name in _DOUBLE_PARSERS)
_LINE_BREAK = " OR ".join(map(has_line_break, TAG_FIELDS))


def filter_valid(parsed: DataFrame) -> DataFrame:
    """Return the rows that passed validation, dropping the ``problem`` column."""
    return parsed.filter("problem IS NULL").drop("problem")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return parsed.filter("problem IS NOT NULL")


def parse_measurement_lines(lines: DataFrame) -> DataFrame:
    """Parse ``source,channel,epochMillis,sum,max,min,count``.

    ``problem`` is the first failed check among ``fields``, ``time``, ``number`` and ``count``.
    """
    parsed = _with_named_fields(
        _split_fields(lines),
        MEASUREMENT_FIELDS,
        measured_at=parse_integer,
        reading_count=partial(parse_integer, sql_type="INT"),
        **_DOUBLE_PARSERS,
    ).withColumn("measured_at", from_epoch_millis("measured_at"))
    checks = {
        "time": "measured_at IS NULL",
        "number": _BAD_DOUBLE,
        "count": "reading_count IS NULL",
    }
    return _apply_checks(parsed, lines.columns, MEASUREMENT_FIELDS, checks)


def parse_tag_lines(lines: DataFrame) -> DataFrame:
    """Parse ``source,channel,key,value`` from a registry export.

    Rejects lines with too few fields (``fields``) and tags that cannot round-trip through storage:
    empty or parentheses-only values (``value``) and fields containing CR or LF (``line_break``).
    """
    parsed = _with_named_fields(
        lines.selectExpr("*", "split(line_text, ',') AS fields"), TAG_FIELDS
    )
    checks = {
        "value": f"{remove_parentheses('tag_value')} = ''",
        "line_break": _LINE_BREAK,
    }
    return _apply_checks(parsed, lines.columns, TAG_FIELDS, checks)


def parse_stored_tag_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(source,channel,key,value)``; error codes: ``fields``, ``line_break``."""
    parsed = _with_named_fields(_split_tuples(lines), TAG_FIELDS)
    return _apply_checks(parsed, lines.columns, TAG_FIELDS, {"line_break": _LINE_BREAK})


def split_rollup_lines(lines: DataFrame) -> DataFrame:
    """Split ``(key,value,sum,min,max,count)``, keeping the numeric fields as strings."""
    parsed = _with_named_fields(_split_tuples(lines), ROLLUP_TEXT_FIELDS)
    return _apply_checks(parsed, lines.columns, ROLLUP_TEXT_FIELDS, {})


def parse_rollup_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(key,value,sum,min,max,count)``; error codes: ``fields``, ``number``, ``count``."""
    parsed = _with_named_fields(
        _split_tuples(lines), ROLLUP_FIELDS, counter=parse_integer, **_DOUBLE_PARSERS
    )
    checks = {"number": _BAD_DOUBLE, "count": "counter IS NULL"}
    return _apply_checks(parsed, lines.columns, ROLLUP_FIELDS, checks)


def stored_tag_lines(tags: DataFrame) -> DataFrame:
    """Serialize tags to the tuple line format used for storage."""
    return tags.selectExpr(f"{format_tuple_line(*TAG_FIELDS)} AS line_text")


def rollup_lines(rollup: DataFrame) -> DataFrame:
    """Serialize rollup rows to tuple lines, keeping ``window_end`` to name the output directory."""
    return rollup.selectExpr(
        "window_end", f"{format_tuple_line(*ROLLUP_FIELDS)} AS line_text"
    )


def extract_stored_tags(lines: DataFrame) -> DataFrame:
    """Parse stored tag lines and return the valid tags."""
    return filter_valid(parse_stored_tag_lines(lines)).select(*TAG_FIELDS)


def round_trip_tags(export_lines: DataFrame) -> DataFrame:
    """Return a registry export's tags as rollups will read them after the export is loaded."""
    return extract_stored_tags(
        stored_tag_lines(filter_valid(parse_tag_lines(export_lines)))
    )


def _split_fields(lines: DataFrame, text_col: str = "line_text") -> DataFrame:
    return lines.selectExpr("*", f"{split_comma_fields(text_col)} AS fields")


def _split_tuples(lines: DataFrame) -> DataFrame:
    return _split_fields(
        lines.selectExpr("*", f"{remove_parentheses('line_text')} AS bare"), "bare"
    )


def _with_named_fields(
    df: DataFrame, field_names: Sequence[str], **parsers: Callable[[str], str]
) -> DataFrame:
    """Extract the leading ``fields`` elements as columns, trimming those that have no parser."""
    field_exprs = (
        f"{parsers.get(name, trimmed)(f'get(fields, {index})')} AS {name}"
        for index, name in enumerate(field_names)
    )
    return df.selectExpr("*", *field_exprs)


def _apply_checks(
    parsed: DataFrame,
    passthrough_cols: Sequence[str],
    field_names: Sequence[str],
    checks: Mapping[str, str],
) -> DataFrame:
    """Set ``problem`` to the first failed check and null out the fields of invalid lines."""
    all_checks = {
        "fields": f"line_text IS NULL OR size(fields) < {len(field_names)}",
        **checks,
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in all_checks.items()
    )
    field_exprs = ", ".join(
        f"CASE WHEN problem IS NULL THEN {name} END AS {name}" for name in field_names
    )
    # The generator blocks predicate pushdown, so each line is split and validated once rather
    # than once for every predicate on its fields.
    return parsed.selectExpr("*", f"CASE {when_clauses} END AS problem").selectExpr(
        *(f"`{name}`" for name in passthrough_cols),
        f"inline(array(struct(problem, {field_exprs})))",
    )
