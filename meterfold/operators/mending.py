"""Repairs for common formatting errors in incoming measurement lines."""

from pyspark.sql import DataFrame

from meterfold.operators.parsing import parse_measurement_lines

# Maps each repair name to its (regex pattern, replacement). Repairs are applied in this order.
# No repair adds or removes a comma, so field positions are preserved.
_REPAIRS = {
    "quotes": (r'(?<![^,])\s*+"([^",]*+)"\s*+(?![^,])', "$1"),
    "invisible_characters": (r"[\x7f\xa0\x{200b}\x{feff}]", ""),
    "stamp_in_seconds": (r"\A((?:[^,]*+,){2}\s*+\d{10})(?=\s*+,)", r"$1\000"),
    "decimal_stamp": (r"\A((?:[^,]*+,){2}\s*+\d{13})\.0++(?=\s*+,)", "$1"),
    "decimal_count": (r"\A((?:[^,]*+,){6}\s*+\d++)\.0++(?=\s*+(?:,|\z))", "$1"),
}


def repair_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines, either fixed with their ``repairs`` or unchanged with a ``problem``.

    This includes lines the parser accepts: a quoted source ID loads but matches no tags, and a
    timestamp in seconds loads as a date in 1970. A quote that does not enclose exactly one field
    may indicate an embedded comma, so its line is left unchanged and flagged as ``quoting``.
    """
    malformed_pattern = "|".join(
        ['"', *(f"(?:{pattern})" for pattern, _ in _REPAIRS.values())]
    )
    repaired = (
        parse_measurement_lines(lines)
        .filter(f"problem IS NOT NULL OR line_text RLIKE r'{malformed_pattern}'")
        .selectExpr(*lines.columns, "line_text AS delivered_text")
    )
    passthrough_cols = [name for name in repaired.columns if name != "line_text"]
    for name, (pattern, replacement) in _REPAIRS.items():
        repaired = repaired.selectExpr(
            "* EXCEPT (line_text)",
            f"if(line_text RLIKE r'{pattern}', '{name}', NULL) AS {name}",
            f"regexp_replace(line_text, r'{pattern}', r'{replacement}') AS line_text",
        )
    revalidated = parse_measurement_lines(repaired).selectExpr(
        "* EXCEPT (problem)",
        """if(contains(line_text, '"'), 'quoting', problem) AS problem""",
    )
    return revalidated.selectExpr(
        *passthrough_cols,
        "if(problem IS NULL, line_text, delivered_text) AS line_text",
        f"if(problem IS NULL, array_compact(array({', '.join(_REPAIRS)})), array()) AS repairs",
        "problem",
    )
