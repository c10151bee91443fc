"""Maintain running totals in a keyed table, with no cutoff for late-arriving data."""

from pyspark.sql import DataFrame

from meterfold.operators.relational import aggregate
from meterfold.sources.keyed_table import KeyedTable
from meterfold.sources.scratch import materialize


def merge_increments(
    table: KeyedTable, increments: DataFrame, batch_label: str, *merge_aggs: str
) -> None:
    """Merge increments into the stored totals by key using SQL aggregates, once per batch label."""
    key_columns = list(table.layout.key)
    increments = increments.select(*table.layout.schema.names)
    if table.exists():
        increments = materialize(increments)
        stored = table.read_near(increments).join(increments, key_columns, "left_semi")
        increments = aggregate(stored.unionByName(increments), key_columns, *merge_aggs)
    table.upsert(increments, batch_label)
