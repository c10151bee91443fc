"""Tests for reports, using small snapshots with hand-calculated expected values."""

from datetime import date

import pytest

from meterfold.plans import learning, quality, reports, rollups, tags
from tests.builders import make_measurement, write_snapshot
from tests.comparison import assert_same_rows

APRIL_START = date(2016, 4, 1)
# Source a has the postal code tag twice; source b has it once.
ZIP_TAGS = [(source, "GDT", "zipCode", "1") for source in "aab"]


def test_spelling_normalization_preserves_duplicate_tags(spark, tmp_path):
    spellings = [("a", "north"), ("a", "North "), ("b", "north")]
    folder = write_snapshot(
        tmp_path,
        daily_measurements=[
            make_measurement("a", 1, 10.0),
            make_measurement("b", 1, 1.0),
        ],
        source_tags=ZIP_TAGS
        + [(source, "GDT", "region", value) for source, value in spellings],
    )
    assert_same_rows(
        tags.respelled_month_rollup(spark, folder),
        [("zipCode", "1", 21.0, 1.0, 2.0, 12), ("region", "north", 21.0, 1.0, 2.0, 12)],
    )


def test_spelling_normalization_leaves_tags_without_variants_unchanged(
    spark, snapshots
):
    folder = snapshots["sample"]
    join_keys = ["tag_key", "tag_value"]
    normalized_df = tags.respelled_month_rollup(spark, folder)
    original_df = rollups.month_rollup(spark, folder).select(*normalized_df.columns)
    variants_df = tags.tag_spelling_variants(spark, folder)
    assert_same_rows(
        *(
            df.join(variants_df, join_keys, "left_anti")
            for df in (normalized_df, original_df)
        )
    )


def test_net_usage_counts_duplicate_tags(spark, tmp_path):
    folder = write_snapshot(
        tmp_path,
        daily_measurements=[
            make_measurement("a", 1, 10.0),
            make_measurement("b", 1, 3.0),
        ],
        source_tags=[*ZIP_TAGS, ("b", "GDT", "parent", "a")],
    )
    assert_same_rows(
        tags.net_month_rollup(spark, folder),
        [("zipCode", "1", 2, 23.0, 6.0, 17.0), ("parent", "a", 1, 3.0, 0.0, 3.0)],
    )


def test_gap_filled_months_count_duplicate_tags(spark, tmp_path):
    rows = [
        make_measurement("a", 1, 10.0),
        make_measurement("a", 3, 20.0),
        make_measurement("b", 1, 1.0),
    ]
    folder = write_snapshot(tmp_path, daily_measurements=rows, source_tags=ZIP_TAGS)
    assert_same_rows(
        quality.gap_filled_months(spark, folder),
        [("zipCode", "1", APRIL_START, 61.0, 30.0, 5, 2)],
    )


def test_weather_adjustment_counts_duplicate_tags(spark, tmp_path):
    """Use a March week at 0 degrees and an April week at 10; source a uses 2 more per degree colder."""
    rows = []
    for day in range(-6, 8):
        temperature = 10.0 * (day > 0)
        rows.append(
            make_measurement("outside", day, temperature, count=1, channel="TMP")
        )
        rows += [
            make_measurement("a", day, 25 - 2 * temperature),
            make_measurement("b", day, 1.0),
        ]
    folder = write_snapshot(tmp_path, daily_measurements=rows, source_tags=ZIP_TAGS)
    assert_same_rows(
        learning.weather_adjusted_months(spark, folder),
        [
            ("1", date(2016, 3, 1), 2, 7 * 51.0, 7 * 31.0),
            ("1", APRIL_START, 2, 7 * 11.0, 7 * 31.0),
        ],
    )


def test_sample_of_constant_values_has_expected_standard_error(spark, tmp_path):
    sources = [f"s{i}" for i in range(20)]
    folder = write_snapshot(
        tmp_path,
        daily_measurements=[
            make_measurement(source, day, 3.0)
            for source in sources
            for day in range(1, 31)
        ],
        source_tags=[(source, "GDT", "zipCode", "1") for source in sources * 2],
    )
    (result,) = reports.sampled_month_estimate(spark, folder).collect()
    assert 30 <= result.sample_rows <= 90
    assert result.sum_estimate == pytest.approx(30 * result.sample_rows)
    assert result.standard_error == pytest.approx((90 * 9 * result.sample_rows) ** 0.5)


def test_weekend_share_covers_saturday_and_sunday(spark, tmp_path):
    usage_by_source = {"home": [1, 1, 1, 1, 1, 2, 3], "office": [4, 4, 4, 3, 3, 1, 1]}
    rows = [
        make_measurement(source, day, float(total))
        for source, daily_totals in usage_by_source.items()
        for day, total in enumerate(daily_totals, start=4)
    ]
    folder = write_snapshot(tmp_path, daily_measurements=rows)
    clusters_df = learning.usage_profile_clusters(spark, folder)
    assert_same_rows(
        clusters_df.select("source_id", "weekend_share"),
        [("home", 0.5), ("office", 0.1)],
    )


def test_known_segment_requires_fourteen_rows_and_one_distinct_label(spark, tmp_path):
    labels = {
        "short": ["shop"],
        "one": ["shop", "shop", None],
        "two": ["shop", "office"],
        "no": [],
    }
    rows = [make_measurement(source, day) for source in labels for day in range(1, 14)]
    rows += [
        make_measurement(source, 14, None if source == "short" else 1.0)
        for source in labels
    ]
    folder = write_snapshot(
        tmp_path,
        daily_measurements=rows,
        source_tags=[
            (source, "GDT", "segment", label)
            for source in labels
            for label in labels[source]
        ],
    )
    assert_same_rows(
        learning.segment_prediction(spark, folder).select("source_id", "known_segment"),
        [("one", "shop"), ("two", None), ("no", None)],
    )
