"""Tests that every reference SQL statement has a matching named query."""

import pytest

from meterfold.plans import get_named_queries, sql

CASES = [
    (name, snapshot_name)
    for snapshot_name in ["sample", "awkward", "empty"]
    for name in get_named_queries()
]


def test_every_sql_statement_has_a_named_query():
    assert set(sql.list_sql_queries()) <= set(get_named_queries())
