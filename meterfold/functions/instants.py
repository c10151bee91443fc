"""Convert timestamps to and from strings and epoch time.

Spark's formatting functions use the session time zone, in which some local times do not exist.
These expressions use only time-zone-independent arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MICROS = 1_000_000
HOUR_MICROS = 3600 * SECOND_MICROS
DAY_MICROS = 24 * HOUR_MICROS

# Epoch milliseconds of 1900-01-01 and 2200-01-01; timestamps outside this range are invalid.
_EARLIEST_MILLIS = -2_208_988_800_000
_LATEST_MILLIS = 7_258_118_400_000

_LOCAL_TIME = r"\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{3})?"
_OFFSET = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_TIMESTAMP_PATTERN = rf"\A({_LOCAL_TIME})({_OFFSET})\z"


def from_epoch_millis(millis: str) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1900 to 2199."""
    return F.expr(
        f"CASE WHEN {millis} >= {_EARLIEST_MILLIS} AND {millis} < {_LATEST_MILLIS} "
        f"THEN TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MILLISECOND * {millis} END"
    )


def micros_between(start: str, end: str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.expr(f"({end} - {start}) DIV INTERVAL 1 MICROSECOND")


def epoch_micros(timestamp: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between("TIMESTAMP_NTZ '1970-01-01'", timestamp)


def micros_to_seconds(micros: str) -> Column:
    """Convert microseconds to seconds, rounding down."""
    return F.expr(f"({micros} - pmod({micros}, {SECOND_MICROS})) DIV {SECOND_MICROS}")


def parse_offset_minutes(text: str) -> Column:
    """The offset of text like ``2016-04-01T00:00:00+02:00``; null if it has another form."""
    sign = f"CASE WHEN substring({text}, -6, 1) = '-' THEN -1 ELSE 1 END"
    minutes = f"int(substring({text}, -5, 2)) * 60 + int(substring({text}, -2))"
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}' THEN "
        f"CASE WHEN endswith({text}, 'Z') THEN 0 ELSE {sign} * ({minutes}) END END"
    )


def parse_timestamp(text: str) -> Column:
    """Text like ``2016-04-01T00:00:00+02:00`` in UTC; null unless it names a real time."""
    local = F.expr(
        f"try_cast(regexp_extract({text}, r'{_TIMESTAMP_PATTERN}', 1) AS TIMESTAMP_NTZ)"
    )
    return local - F.expr("INTERVAL 1 MINUTE") * parse_offset_minutes(text)


def format_timestamp(timestamp: str, offset_minutes: str | int) -> Column:
    """An instant as ``2016-04-02T00:00:00.000+02:00``, cut to milliseconds."""
    minutes = f"({offset_minutes})"
    local = f"CAST({timestamp} + INTERVAL 1 MINUTE * {minutes} AS STRING)"
    offset = (
        f"CASE WHEN {minutes} = 0 THEN 'Z' ELSE format_string('%s%02d:%02d', "
        f"if({minutes} < 0, '-', '+'), abs({minutes}) DIV 60, mod(abs({minutes}), 60)) END"
    )
    return F.expr(
        f"concat(replace(substring_index({local}, '.', 1), ' ', 'T'), '.', "
        f"rpad(split_part({local}, '.', 2), 3, '0'), {offset})"
    )
