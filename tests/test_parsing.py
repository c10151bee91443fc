"""Tests for parsing and formatting text lines. Malformed lines are synthetic."""

import random
import re
from datetime import datetime

from meterfold import schemas
from meterfold.operators import parsing
from tests.builders import INF, NAN, day_end, make_df
from tests.comparison import assert_same_rows

TIMESTAMP_MS = "1459461600000"


def assert_parse_results(spark, parser, fields, cases):
    """Assert that each line in `cases` parses to its expected field values or error code."""
    parsed_df = parser(make_df(spark, [(line,) for line in cases], schemas.LINES))
    null_fields = [None] * len(fields)
    expected = [
        (
            (line, outcome, *null_fields)
            if isinstance(outcome, str)
            else (line, None, *outcome)
        )
        for line, outcome in cases.items()
    ]
    assert_same_rows(parsed_df.select("line_text", "problem", *fields), expected)


def test_parses_measurement_lines(spark):
    key = ("s", "GDT", day_end(0))
    cases = {
        f"s,GDT,{TIMESTAMP_MS},10.5,4.0,1.5,24": (*key, 10.5, 4.0, 1.5, 24),
        f"\x00 s\t, GDT ,+{TIMESTAMP_MS} ,7,.5,1E3, -1 ,extra,,": (
            *key,
            7.0,
            0.5,
            1000.0,
            -1,
        ),
        f"s,GDT,{TIMESTAMP_MS},NaN,Infinity,-Infinity,2147483647": (
            *key,
            NAN,
            INF,
            -INF,
            2**31 - 1,
        ),
        f"s,GDT,{TIMESTAMP_MS},1.5d,0x1.8p1,5.F,007": (*key, 1.5, 3.0, 5.0, 7),
        f'\xa0s,"GDT",{TIMESTAMP_MS},1,1,1e999,1': (
            "\xa0s",
            '"GDT"',
            day_end(0),
            1.0,
            1.0,
            INF,
            1,
        ),
        ",,-2208988800000,1,1,1,1": ("", "", datetime(1900, 1, 1), 1.0, 1.0, 1.0, 1),
        None: "fields",
        "": "fields",
        f"s,GDT,{TIMESTAMP_MS},1,1,1,": "fields",
        f"s,GDT,{TIMESTAMP_MS}.0,x,1,1,x": "time",
        "s,GDT,-2208988800001,1,1,1,1": "time",
        "s,GDT,7258118400000,1,1,1,1": "time",
        f"s,GDT,{'9' * 19},1,1,1,1": "time",
        f"s,GDT,{TIMESTAMP_MS},,1,1,x": "number",
        f"s,GDT,{TIMESTAMP_MS},1,nan,1,1": "number",
        f"s,GDT,{TIMESTAMP_MS},1,1,inf,1": "number",
        f"s,GDT,{TIMESTAMP_MS},1,1,0x10,1": "number",
        f"s,GDT,{TIMESTAMP_MS},1,1,{'1' * 100_000}x,1": "number",
        f"s,GDT,{TIMESTAMP_MS},1,1,1, ": "count",
        f"s,GDT,{TIMESTAMP_MS},1,1,1,2147483648": "count",
        f"s,GDT,{TIMESTAMP_MS},1,1,1,٣": "count",
    }
    assert_parse_results(
        spark, parsing.parse_measurement_lines, parsing.MEASUREMENT_FIELDS, cases
    )


def test_numeric_validation_matches_grammar_on_fuzzed_input(spark):
    integer_pattern = r"[+-]?[0-9]+"
    decimal_pattern = r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    hex_pattern = r"0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
    double_pattern = rf"[+-]?(({decimal_pattern}|{hex_pattern})[fFdD]?|NaN|Infinity)"
    tokens = [
        *"0117.+-eEdfLp_ \t\n\x00\x7f\x85\xa0٣",
        "0x",
        "NaN",
        "nan",
        "Infinity",
        "INF",
        "inf",
    ]
    rng = random.Random(2)
    samples = {"".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(20_000)}

    def get_expected_error(text, pattern, error_code):
        return (
            None
            if re.fullmatch(rf"[\x00-\x20]*{pattern}[\x00-\x20]*", text)
            else error_code
        )

    expected = [
        (
            f"s,c,{TIMESTAMP_MS},1,{text},1,1",
            get_expected_error(text, double_pattern, "number"),
        )
        for text in samples
    ]
    expected += [
        (
            f"s,c,{TIMESTAMP_MS},1,1,1,{text}",
            get_expected_error(text, integer_pattern, "count"),
        )
        for text in samples
    ]
    lines_df = make_df(spark, [(line,) for line, _ in expected], schemas.LINES)
    parsed_df = parsing.parse_measurement_lines(lines_df)
    assert_same_rows(parsed_df.select("line_text", "problem"), expected)


def test_parses_raw_tag_lines(spark):
    cases = {
        "12345, GDT ,zipCode,3452": ("12345", "GDT", "zipCode", "3452"),
        "s,c,k,Hall (east),extra": ("s", "c", "k", "Hall (east)"),
        ",,,v\r\n": ("", "", "", "v"),
        None: "fields",
        "s,c,k": "fields",
        "s,c,k,": "value",
        "s,c,k, )( ": "value",
        "s,c,k\nk,v": "line_break",
    }
    assert_parse_results(spark, parsing.parse_tag_lines, parsing.TAG_FIELDS, cases)


def test_parses_stored_tag_lines(spark):
    cases = {
        "(s,c,k,Hall (east))": ("s", "c", "k", "Hall east"),
        "(s,c,k, )": ("s", "c", "k", ""),
        "s,c,k,,more": ("s", "c", "k", ""),
        "(s,c,k,)": "fields",
        "(s,c,k,(),())": "fields",
        "(s,c,k,a\rb)": "line_break",
    }
    assert_parse_results(
        spark, parsing.parse_stored_tag_lines, parsing.TAG_FIELDS, cases
    )


def test_rollup_lines_round_trip_losslessly(spark):
    rows = [
        ("end", "k", "", 0.1 + 0.2, 5e-324, 1.7976931348623157e308, 2**63 - 1),
        ("end", "", "v", 123456789.125, -INF, INF, -1),
    ]
    schema = schemas.build_schema(
        window_end=schemas.STRING, **schemas.TAG_COLUMNS, **schemas.ROLLUP_COLUMNS
    )
    lines_df = parsing.rollup_lines(make_df(spark, rows, schema))
    parsed_df = parsing.filter_valid(parsing.parse_rollup_lines(lines_df)).drop(
        "line_text"
    )
    assert sorted(map(tuple, parsed_df.collect())) == sorted(rows)
