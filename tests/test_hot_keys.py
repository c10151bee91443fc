"""Tests that skewed keys are split across tasks without changing results."""

import pytest
from pyspark.sql import functions as F

from meterfold.operators import ordered, rollup
from meterfold.operators.measurements import join_tags
from meterfold.operators.ordered import UNSPLIT_BLOCK, OrderedGroups
from meterfold.operators.relational import aggregate, skew_join
from meterfold.plans import get_named_queries, sql
from meterfold.sources.scratch import materialize
from tests.builders import CALENDAR
from tests.comparison import assert_matches_sql, assert_same_rows, get_physical_plan

FORBIDDEN_PLAN_NODES = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
    "EvalPython",
]


@pytest.fixture
def everything_is_hot(monkeypatch, settings):
    monkeypatch.setattr(ordered, "MIN_HOT_ROWS", 2)
    settings({"spark.sql.shuffle.partitions": "100"})


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which key 0 has a third of the rows."""
    return spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS name", "id * id AS moment"
    )


def test_only_hot_groups_are_split_into_balanced_blocks(lopsided, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_HOT_ROWS", 10)
    blocks_df = OrderedGroups.of(lopsided, ["name"], "moment").with_blocks(lopsided)
    block_sizes = blocks_df.groupBy("name", "block").count().collect()
    assert max(row["count"] for row in block_sizes) < 3000 / 16
    assert sum(row.block == UNSPLIT_BLOCK for row in block_sizes) > 450


@pytest.mark.parametrize("cuts", [[50_000.0], [9.0, 10.0, 36.0, 400.0, 1e6, 1e12]])
def test_split_windows_match_unsplit_windows(lopsided, cuts):
    def build_window_columns(window):
        return {
            "before": F.lag("moment", 3).over(window),
            "nearby": F.sum("moment").over(window.rowsBetween(-2, 3)),
        }

    def apply_windows(groups):
        return groups.with_running_total(
            groups.with_neighbours(lopsided, build_window_columns, 3), "total", "2"
        )

    split_groups = OrderedGroups(
        ["name"], "moment", bucket_count=1, hot_buckets=[0], cuts=cuts
    )
    assert_same_rows(
        apply_windows(split_groups), apply_windows(OrderedGroups(["name"], "moment"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "stuck_source_runs",
        "measurement_revisions",
        "peer_benchmark",
        "tag_validity_audit",
        "stream_silence_alerts",
        "stream_spike_alerts",
    ],
)
def test_splitting_hot_groups_preserves_query_results(
    spark, snapshots, everything_is_hot, monkeypatch, name
):
    original_of = OrderedGroups.of
    recorded_groups = []

    def record_groups(*args):
        recorded_groups.append(original_of(*args))
        return recorded_groups[-1]

    monkeypatch.setattr(OrderedGroups, "of", record_groups)
    result = get_named_queries()[name](spark, snapshots["awkward"]).toArrow()
    assert all(groups.cuts for groups in recorded_groups) and recorded_groups
    assert_matches_sql(result, snapshots["awkward"], sql.load_query_sql(name))


@pytest.fixture
def everything_is_large(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


@pytest.fixture
def flooded(spark):
    """Return 30 end-of-day rows for each of 2,000 meters, plus a gateway with a third of all rows."""
    seconds_expr = "if(id % 3 = 0, id * 20, (id DIV 3000) * 86400)"
    return spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 'gateway', string(id % 3000)) AS source_id",
        "'GDT' AS channel",
        f"TIMESTAMP_NTZ '2016-04-01 22:00:00' + INTERVAL 1 SECOND * {seconds_expr} AS measured_at",
        *(f"double(id) AS {name}" for name in ["sum_value", "max_value", "min_value"]),
        "1L AS reading_count",
    )


def build_single_postal_code_series(measurements):
    series = measurements.select("source_id", "channel").distinct()
    return materialize(
        series.selectExpr("*", "'zipCode' AS tag_key", "'1' AS tag_value")
    )


def test_hot_source_is_preaggregated_before_tag_join(flooded):
    partial_summaries = rollup.compute_partial_day_summaries(flooded, CALENDAR.day_of())
    assert (
        partial_summaries.groupBy("source_id", "usage_day")
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 25
    )
    daily_summaries = rollup.aggregate_by_series(flooded, usage_day=CALENDAR.day_of())
    tags = build_single_postal_code_series(flooded)
    assert_same_rows(
        rollup.aggregate_by_tag(partial_summaries, tags, "usage_day"),
        rollup.aggregate_by_tag(daily_summaries, tags, "usage_day"),
    )


def test_unaggregated_hot_source_uses_skew_join(flooded, everything_is_large):
    joined_df = join_tags(flooded, build_single_postal_code_series(flooded))
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_hot_key_joined_to_its_own_aggregate_uses_skew_join(spark, everything_is_large):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS name", "md5(string(id)) AS text"
    )
    joined_df = skew_join(df, aggregate(df, ["name"], "count(*) AS size"), ["name"])
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "name",
    [
        "day_rollup",
        "day_rollup_interval",
        "month_rollup",
        "week_rollup",
        "tag_coverage",
        "delivery_lateness",
        "day_windows",
        "reporting_gaps",
        "submeter_balance",
    ],
)
def test_plans_stay_parallel_and_in_the_jvm(spark, snapshots, settings, name):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(get_named_queries()[name](spark, snapshots["sample"]))
    assert [
        node for node in [*FORBIDDEN_PLAN_NODES, "BroadcastExchange"] if node in plan
    ] == []


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, snapshots):
    plan = get_physical_plan(
        get_named_queries()["top_sources_per_zip"](spark, snapshots["sample"])
    )
    assert "EqualTo(channel,GDT)" in plan and "GreaterThan(measured_at," in plan
    assert "EqualTo(tag_key,zipCode)" in plan
    assert "reading_count" not in plan
    assert "5, Partial" in plan
