"""Tests that restating daily rollups shuffles stored rows once and recomputes only affected groups."""

import re

from meterfold import schemas
from meterfold.operators.rollup import day_rollup
from meterfold.sources.tables import open_daily_table
from tests.builders import CALENDAR, day_end, make_df, make_measurement
from tests.comparison import assert_same_rows, get_physical_plan

DATES = [day_end(day).date() for day in (1, 2, 65)]


def create_table_with_late_data(spark, path):
    table = open_daily_table(spark, path, by_day=True)
    initial_rows = [
        make_measurement(source, day) for source in "abc" for day in (1, 2, 65)
    ]
    table.upsert(make_df(spark, initial_rows, schemas.MEASUREMENTS))
    late_df = make_df(
        spark,
        [make_measurement("a", 1, 1.0), make_measurement("c", 65, 2.0)],
        schemas.MEASUREMENTS,
    )
    table.upsert(late_df)
    return table, late_df


def test_grouped_read_returns_current_rows(spark, at):
    table, late_df = create_table_with_late_data(spark, at("daily"))
    table.apply(late_df.filter("source_id = 'c'").selectExpr("*", "true AS deleted"))
    assert_same_rows(table.read_grouped(DATES, schemas.SERIES_KEY), table.read(DATES))


def test_recomputes_only_affected_tag_days_with_one_shuffle(spark, at, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table, late_df = create_table_with_late_data(spark, at("daily"))
    tag_rows = [
        (source, "GDT", "zipCode", code) for source, code in ["a1", "b1", "b1", "c2"]
    ]
    current_df = table.read_grouped(DATES, schemas.SERIES_KEY)
    tags_df = make_df(spark, tag_rows, schemas.TAGS)
    daily_df = day_rollup(current_df, tags_df, CALENDAR, touched_by=late_df)
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*source_id.*sum_value",
                get_physical_plan(daily_df),
            )
        )
        == 1
    )
    assert {
        (row.tag_value, str(row.usage_day)): row.sum_value for row in daily_df.collect()
    } == {
        ("1", "2016-04-01"): 21.0,
        ("2", "2016-06-04"): 2.0,
    }
