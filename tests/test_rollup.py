"""Tests for rollup aggregation rules and the relationship between daily and monthly rollups."""

import pytest

from meterfold import TagFilter, schemas
from meterfold.operators import rollup, tag_rollups, time_rollups
from meterfold.operators.relational import aggregate
from meterfold.operators.tag_quality import compute_tag_coverage
from meterfold.operators.tag_rollups import has_tag
from meterfold.plans.snapshot import Snapshot
from tests.builders import (
    APRIL_GAS,
    CALENDAR,
    HOUR,
    MICROSECOND,
    NAN,
    make_april_row,
    day_end,
    make_day_row,
    make_df,
    make_measurement,
)
from tests.comparison import assert_same_rows


def create_postal_code_tags(spark, *pairs):
    return make_df(
        spark,
        [(source, "GDT", "zipCode", code) for source, code in pairs],
        schemas.TAGS,
    )


def test_daily_rollup_uses_only_midnight_rows_and_monthly_rollup_uses_all(spark):
    rows = [
        make_measurement("a", 0, 1000.0),
        make_measurement("a", 1, 1.0, high=5.0),
        make_measurement("b", 1, 2.0, low=0.5),
        make_measurement("a", day_end(1) + 1000 * MICROSECOND, 4.0),
        make_measurement("a", 30, 8.0),
        make_measurement("a", 2, 1000.0, count=None),
        make_measurement("a", 1, 1000.0, channel="gdt"),
        make_measurement("untagged", 1, 1000.0),
    ]
    inputs = make_df(spark, rows, schemas.MEASUREMENTS), create_postal_code_tags(
        spark, ("a", "1"), ("b", "1")
    )
    expected_daily = [
        make_day_row("1", 1, 3.0, 0.5, 5.0, 8),
        make_day_row("1", 30, 8.0),
    ]
    expected_monthly = [make_april_row("1", 15.0, 0.5, 5.0, 16)]
    assert_same_rows(
        rollup.build_day_consolidations(*inputs, APRIL_GAS), expected_daily
    )
    assert_same_rows(
        rollup.build_month_consolidations(*inputs, APRIL_GAS), expected_monthly
    )
    assert_same_rows(
        rollup.build_scope_consolidations(*inputs, APRIL_GAS),
        expected_daily + expected_monthly,
    )


def test_rollup_counts_duplicate_tags_ranks_nan_highest_and_avoids_count_overflow(
    spark,
):
    rows = [
        make_measurement("a", 1, count=2**31 - 1),
        make_measurement("b", 1, NAN, high=NAN, low=NAN),
    ]
    tags = create_postal_code_tags(
        spark, ("a", "1"), ("a", "1"), ("a", "2"), ("b", "2")
    )
    assert_same_rows(
        rollup.build_month_consolidations(
            make_df(spark, rows, schemas.MEASUREMENTS), tags, APRIL_GAS
        ),
        [
            make_april_row("1", 20.0, 1.0, 2.0, 2**32 - 2),
            make_april_row("2", NAN, 1.0, NAN, 2**31 + 3),
        ],
    )


def test_daily_interval_rollups_aggregate_to_monthly_rollup(spark, snapshots):
    snapshot = Snapshot(spark, snapshots["sample"])
    inputs = snapshot.measurements(), snapshot.usable_tags(), APRIL_GAS
    daily_df = rollup.build_day_consolidations(*inputs, exact=False)
    monthly_df = rollup.build_month_consolidations(*inputs).select(
        *schemas.TAG, *schemas.ROLLUP_MEASURES
    )
    assert_same_rows(aggregate(daily_df, schemas.TAG, *rollup.MERGE_AGGS), monthly_df)


@pytest.mark.parametrize(
    ("tag_filter", "kept_keys"),
    [
        (TagFilter(), ["Asset", "channel"]),
        (TagFilter("channel", None), ["Asset", "asset", "kind"]),
        (TagFilter(None, "x"), ["kind"]),
    ],
)
def test_tag_filter_drops_excluded_key_and_value(spark, tag_filter, kept_keys):
    pairs = [
        ("asset", "x"),
        ("Asset", "x"),
        ("channel", "x"),
        ("kind", "channel"),
        ("note", None),
    ]
    tags = make_df(spark, [("s", "GDT", *pair) for pair in pairs], schemas.TAGS)
    assert sorted(row.tag_key for row in tag_filter.select(tags).collect()) == kept_keys


def test_negated_condition_includes_untagged_series(spark):
    rows = [
        make_measurement(source, 1, total)
        for source, total in zip("abc", [1.0, 2.0, 4.0])
    ]
    inputs = make_df(spark, rows, schemas.MEASUREMENTS), create_postal_code_tags(
        spark, ("a", "1"), ("b", "2")
    )

    def compute_total(condition):
        return (
            tag_rollups.rollup_by_selector(*inputs, condition, CALENDAR)
            .first()
            .sum_value
        )

    assert compute_total(~has_tag("zipCode", "1")) == 6.0
    assert compute_total(has_tag("zipCode", "1") | has_tag("zipCode", "2")) == 3.0


def test_local_day_has_25_hours_when_dst_ends(spark):
    day_start = day_end(219) + 6 * HOUR
    rows = [make_measurement("a", day_start + hours * HOUR) for hours in (0, 1, 25, 26)]
    inputs = make_df(spark, rows, schemas.MEASUREMENTS), create_postal_code_tags(
        spark, ("a", "1")
    )
    daily_df = time_rollups.rollup_by_local_day(*inputs, "America/New_York")
    assert_same_rows(
        daily_df.selectExpr("string(local_day)", "day_hours", "sum_value"),
        [("2016-11-05", 24, 10.0), ("2016-11-06", 25, 20.0), ("2016-11-07", 24, 10.0)],
    )


def test_small_uncovered_sum_keeps_precision_with_large_covered_sum(spark):
    rows = [make_measurement("a", 1, 1e15), make_measurement("b", 1, 0.01)]
    df = make_df(spark, rows, schemas.MEASUREMENTS)
    assert (
        compute_tag_coverage(df, create_postal_code_tags(spark, ("a", "1")))
        .first()
        .uncovered_sum
        == 0.01
    )
