import duckdb
import pytest
from pyspark.sql import functions as F

from meterfold.llm import queries
from meterfold.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from meterfold.llm.tasks import with_group_aggregates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    with_conflicting_columns,
)

LONG_TEXT = "x" * 2_000_000
SIMILAR_TEXTS = ["same", "Same", "same ", "same", "é", "e\u0301", "same"]
TEXTS = [*EDGE_CASE_TEXTS, *SIMILAR_TEXTS, LONG_TEXT + "a", LONG_TEXT + "b"]


def collect_dedup_flags(df) -> list[tuple]:
    rows = df.select("doc_id", "keep_id", "group_size", "kept").collect()
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize(
    ("keep", "content_hash"),
    [("smallest", F.md5), ("largest", lambda _: F.lit("every text collides"))],
)
def test_groups_only_byte_identical_texts(spark, keep, content_hash):
    expected = []
    for doc_id, text in enumerate(TEXTS):
        group = [
            other_id
            for other_id, other_text in enumerate(TEXTS)
            if (other_text or "") == (text or "")
        ]
        keep_id = group[0] if keep == "smallest" else group[-1]
        expected.append((doc_id, keep_id, len(group), doc_id == keep_id))
    result_df = mark_exact_duplicates(make_documents(spark, TEXTS), keep, content_hash)
    assert collect_dedup_flags(result_df) == sorted(expected, key=str)


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    df = table(spark, [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "a")])
    assert collect_dedup_flags(mark_exact_duplicates(with_conflicting_columns(df))) == [
        (1, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (2, 2, 1, True),
        (None, None, 1, True),
    ]


def test_deduplication_preserves_all_columns(spark):
    df = with_conflicting_columns(
        table(spark, [(1, None), (2, ""), (3, "a"), (3, "a")])
    )
    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert sorted(deduplicated_df.collect()) == sorted(
        df.filter("doc_id != 2").distinct().collect()
    )


def test_handles_empty_input(spark):
    assert collect_dedup_flags(mark_exact_duplicates(table(spark, []))) == []


def test_skewed_key_is_distributed_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = spark.range(40_000).selectExpr("id", "0 AS hot", "1 AS size")
    totals = with_group_aggregates(df, ["hot"], "id", size=F.sum)
    partition_counts = totals.groupBy(F.spark_partition_id(), "size").count().collect()
    assert {row.size for row in partition_counts} == {40_000}
    assert max(row["count"] for row in partition_counts) < 20_000


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, corpus):
    result_df = queries.exact_duplicates(spark, corpus)
    documents = duckdb.read_parquet(f"{corpus}/documents.parquet")
    expected = documents.query("documents", queries.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
