"""Tests that approximate aggregates stay within their error bounds."""

import math

import pytest

from meterfold import schemas
from meterfold.operators import sketches
from meterfold.plans import loading, reports
from meterfold.plans.snapshot import Snapshot
from tests.builders import APRIL_GAS, CALENDAR, make_df
from tests.comparison import assert_same_rows, run_sql

TAGGED_MEASUREMENTS_SQL = """(
    SELECT *, strftime(measured_at + INTERVAL 2 HOUR - INTERVAL 1 MICROSECOND, '%Y-%m') AS month
    FROM daily_measurements
    JOIN (SELECT DISTINCT * FROM source_tags WHERE tag_key <> 'asset' AND tag_value <> 'channel')
        USING (source_id, channel))"""


@pytest.fixture(params=["sample", "awkward"])
def folder(request, snapshots):
    return snapshots[request.param]


def query_exact_values(folder: str, query: str) -> dict:
    """Run a SQL query and return its last column, keyed by a tuple of the preceding columns."""
    rows = [tuple(row.values()) for row in run_sql(folder, query).to_pylist()]
    return {row[:-1]: row[-1] for row in rows}


def test_active_source_estimates_are_within_error_bounds(spark, folder):
    exact_counts = query_exact_values(
        folder,
        f"""SELECT tag_key, tag_value, channel, period, count(DISTINCT source_id)
            FROM (SELECT *, unnest([month, 'all']) AS period FROM {TAGGED_MEASUREMENTS_SQL}) GROUP BY ALL""",
    )
    estimates = {
        row[:4]: row[4]
        for row in reports.approx_active_sources(spark, folder).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= 0.05 * count
        for key, count in exact_counts.items()
    )


def assert_quantiles(row, sorted_values):
    count = len(sorted_values)
    assert row.row_count == count
    for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        min_rank = max(math.floor((quantile - 0.005) * count), 1)
        max_rank = min(math.ceil((quantile + 0.005) * count + 1), count)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_usage_quantiles_are_within_error_bounds(spark, folder):
    exact_values = query_exact_values(
        folder,
        f"""SELECT tag_key, tag_value, channel, list(sum_value ORDER BY sum_value)
            FROM {TAGGED_MEASUREMENTS_SQL} WHERE isfinite(sum_value) GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row for row in reports.approx_usage_quantiles(spark, folder).collect()
    }
    assert estimates.keys() == exact_values.keys()
    for key, values in exact_values.items():
        assert_quantiles(estimates[key], values)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    df = spark.range(150_000).selectExpr(
        "string(if(id % 3 = 0, 0, id DIV 3)) AS source_id",
        "'GDT' AS channel",
        "TIMESTAMP_NTZ '2016-04-02' + INTERVAL 1 MICROSECOND * id AS measured_at",
        "double(id) AS sum_value",
    )
    tags_df = df.selectExpr(
        "source_id", "channel", "'k' AS tag_key", "'v' AS tag_value"
    )
    sketch_df = sketches.build_daily_source_sketches(df, tags_df, CALENDAR)
    assert len(sketch_df.first().sources) < 17_000
    assert sketches.estimate_active_sources(
        sketch_df
    ).first().source_estimate == pytest.approx(50_000, rel=0.05)
    assert_quantiles(
        sketches.estimate_usage_quantiles(df, tags_df).first(), range(150_000)
    )


def test_heavy_hitter_estimates_are_within_error_bounds(spark, folder):
    exact_counts = query_exact_values(
        folder,
        r"""SELECT regexp_replace(split_part(line_text, ',', 1), '^[\x00- ]+|[\x00- ]+$', '', 'g'),
                   count(*)
            FROM measurement_lines WHERE contains(line_text, ',') GROUP BY ALL""",
    )
    total = sum(exact_counts.values())
    estimates = {
        row[:1]: row for row in loading.approx_chatty_sources(spark, folder).collect()
    }
    assert estimates.keys() >= {
        source for source, count in exact_counts.items() if count > 0.005 * total
    }
    for source, row in estimates.items():
        assert row.total_lines == total and exact_counts[source] >= 0.004 * total
        assert abs(row.line_estimate - exact_counts[source]) <= 0.001 * total


def test_finds_heavy_hitters_when_sources_exceed_sketch_capacity(spark):
    source_expr = "CASE WHEN id % 190 = 0 THEN 'loud' WHEN id % 260 = 1 THEN 'busy' ELSE string(id) END"
    lines_df = spark.range(400_000).selectExpr(
        f"concat({source_expr}, ',') AS line_text"
    )
    null_line_df = make_df(spark, [(None,)], schemas.LINES)
    (heavy_hitter,) = sketches.find_heavy_hitter_sources(
        lines_df.union(null_line_df)
    ).collect()
    assert (heavy_hitter.source_id, heavy_hitter.total_lines) == ("loud", 400_000)
    assert heavy_hitter.line_estimate == pytest.approx(400_000 / 190, abs=400)


def test_sampled_totals_are_within_error_bounds_and_independent_of_partitioning(
    spark, folder
):
    exact_values = query_exact_values(
        folder,
        f"""SELECT tag_key, tag_value, list(sum_value) FROM {TAGGED_MEASUREMENTS_SQL}
            WHERE isfinite(sum_value) AND channel = 'GDT' AND month = '2016-04'
            GROUP BY ALL HAVING count(*) >= 100""",
    )
    estimates = {
        row[:2]: row for row in reports.sampled_month_estimate(spark, folder).collect()
    }
    assert exact_values
    for tag, values in exact_values.items():
        assert abs(estimates[tag].sample_rows - len(values) / 10) <= 2 * math.sqrt(
            len(values)
        )
        assert abs(estimates[tag].sum_estimate - sum(values)) <= 20 * math.hypot(
            *values
        )

    snapshot = Snapshot(spark, folder)
    repartitioned_df = APRIL_GAS.select(snapshot.measurements()).repartition(5)
    rerun_df = sketches.estimate_totals_from_sample(
        repartitioned_df, snapshot.usable_tags()
    ).drop("channel")
    assert_same_rows(rerun_df, estimates.values())
