"""Tests that tag selector rollups avoid grouping by series and day."""

import re

import pytest

from meterfold import schemas
from meterfold.operators.tag_rollups import has_tag, rollup_by_selector
from tests.builders import CALENDAR, HOUR, day_end, make_df, make_measurement
from tests.comparison import get_physical_plan


@pytest.mark.parametrize("negated", [False, True])
def test_counts_distinct_daily_sources_without_grouping_by_source_and_day(
    spark, negated
):
    condition = ~has_tag("tariff", "night") if negated else has_tag("segment")
    rows = [
        make_measurement("a", measured_at) for measured_at in (0, 1, day_end(1) - HOUR)
    ]
    rows += [
        make_measurement("b", 1),
        make_measurement("b", 0, None),
        make_measurement("c", 1),
    ]
    tags = [(source_id, "GDT", "segment", "shop") for source_id in "aab"]
    tags += [("c", "GDT", "tariff", "night")]
    input_dfs = make_df(spark, rows, schemas.MEASUREMENTS), make_df(
        spark, tags, schemas.TAGS
    )
    daily_df = rollup_by_selector(*input_dfs, condition, CALENDAR)
    assert not re.search(
        r"Keys \[\d+\]: .*source_id.*usage_day", get_physical_plan(daily_df)
    )
    assert {
        str(row.usage_day): (row.sum_value, row.source_count)
        for row in daily_df.collect()
    } == {
        "2016-03-31": (10.0, 1),
        "2016-04-01": (30.0, 2),
    }
