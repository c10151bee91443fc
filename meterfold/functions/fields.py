"""Parse and format unquoted comma-separated fields and ``(a,b,c)`` tuple lines.

Each function takes and returns SQL expressions, so calls can be nested. A regex match costs more
than splitting and casting a whole line, so regexes only run on values that fail a cheap precheck.
"""

_PADDING = r"\A[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++\z"

# Spark parses special double values case-insensitively; the text formats allow only NaN and Infinity.
_INVALID_DOUBLE_PATTERN = r"\A[\x00-\x20]*+[+-]?(?!NaN|Infinity)[IiNn]"


def split_comma_fields(text: str) -> str:
    """Split on commas, dropping trailing empty fields."""
    return (
        f"split(if(endswith({text}, ','), trim(TRAILING ',' FROM {text}), {text}), ',')"
    )


def remove_parentheses(text: str) -> str:
    """Remove all parentheses, including those inside values."""
    return f"replace(replace({text}, '('), ')')"


def trimmed(text: str) -> str:
    """Strip leading and trailing spaces and control characters (up to U+0020)."""
    is_trimmed = f"{text} >= '!' AND substring({text}, -1) >= '!'"
    return f"if({is_trimmed}, {text}, regexp_replace({text}, r'{_PADDING}', ''))"


def has_line_break(text: str) -> str:
    """Check whether the text contains CR or LF."""
    return rf"(contains({text}, '\r') OR contains({text}, '\n'))"


def parse_integer(text: str, sql_type: str = "BIGINT") -> str:
    """Parse optionally signed ASCII digits as a bigint; null if they overflow ``sql_type``."""
    # Reject the control character U+007F, which Spark's cast would strip along with normal padding.
    return (
        rf"if(contains({text}, '\u007f'), NULL, bigint(try_cast({text} AS {sql_type})))"
    )


def parse_double(text: str) -> str:
    """Parse a double in Java syntax; null for anything else, including variants such as ``inf``."""
    starts_with_digit = f"{text} >= '0' AND {text} < ':'"
    is_invalid = (
        f"NOT ({starts_with_digit}) AND {text} RLIKE r'{_INVALID_DOUBLE_PATTERN}'"
    )
    return f"if({is_invalid}, NULL, try_cast({text} AS DOUBLE))"


def format_tuple_line(*columns: str) -> str:
    """Format columns as ``(a,b,c)``. Doubles round-trip without loss of precision."""
    fields = ", ".join(f"CAST({column} AS STRING)" for column in columns)
    return f"concat('(', concat_ws(',', {fields}), ')')"
