"""Helpers for document tables with an integer ``doc_id``, a ``text`` and optional extra columns.

All operators follow these rules:

- Null text is treated as empty, and text is never truncated. Character-level operators read invalid
  UTF-8 bytes as the replacement character; other operators preserve them.
- A document is keyed by its id and its *version*, a hash of its text. Rows that match on both are
  *duplicates* of one document; rows that share only the id are different documents.
- A row with a null id never matches the join key of a result, so it is never removed or modified
  because of another document.
- Extra columns pass through, unless an output column of the same name replaces them.
- Empty input produces an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["doc_id", "version"]


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def readable(text: Column | str) -> Column:
    """Like ``or_empty``, but also substitute the replacement character for invalid UTF-8 bytes."""
    return F.make_valid_utf8(or_empty(text))


def select_keyed_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``version``, ``text`` and any ``extra_cols``."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(or_empty("text")).alias("version"),
        F.col("text").cast("string").alias("text"),
        *extra_cols,
    )


def join_results(
    documents: DataFrame, results: DataFrame, **output_cols: Column
) -> DataFrame:
    """Left join ``results`` (at most one row per ``KEY``) to the documents and add ``output_cols``.

    Output expressions may reference the columns of ``select_keyed_text``, the columns of
    ``results`` (null for unmatched documents) and ``is_first``, which deterministically flags one
    row among each document's duplicates.
    """
    input_cols = {name: F.col("row").getField(name) for name in documents.columns}
    non_text_cols = [
        value.alias(name)
        for name, value in input_cols.items()
        if name.lower() != "text"
    ]
    dedup_window = Window.partitionBy(*KEY).orderBy(
        F.xxhash64(F.to_json(F.struct(*non_text_cols)))
    )
    joined_df = (
        select_keyed_text(documents, F.struct("*").alias("row"))
        .withColumn("is_first", F.row_number().over(dedup_window) == 1)
        .join(results, KEY, "left")
    )
    base_cols = {
        name.lower() if name.lower() in output_cols else name: input_cols[name]
        for name in input_cols
    }
    return joined_df.select(
        *(value.alias(name) for name, value in (base_cols | output_cols).items())
    )


def filter_by_results(
    documents: DataFrame, results: DataFrame, condition: Column
) -> DataFrame:
    """Return the unmodified rows that match ``condition``, evaluated as in ``join_results``."""
    flag_col = "_" + max(documents.columns, key=len).lower().replace(".", "_").replace(
        "`", "_"
    )
    return (
        join_results(documents, results, **{flag_col: condition})
        .filter(F.col(flag_col))
        .drop(flag_col)
    )
