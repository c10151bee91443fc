import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterfold.errors import MeterfoldError
from meterfold.sources.paths import StoragePath
from meterfold.sources.scratch import materialize
from tests.llm.corpora import generate_text, table, with_conflicting_columns

# The toxic word and all texts are synthetic test data.
TOXIC_WORD = "blorf"
PASSAGE = generate_text(1000, 60)
LONG_TEXT = generate_text(1001, 50_000)
INJECTED_DOCUMENTS = [
    (200, f"{generate_text(200, 40)} {TOXIC_WORD}"),
    (201, generate_text(201, 40)),
    (202, generate_text(201, 40)),
    (202, generate_text(201, 40)),
    (203, LONG_TEXT),
    (204, LONG_TEXT + " more"),
    (205, f"first {PASSAGE} {generate_text(205, 300)}"),
    (206, f"second\n{PASSAGE}\n{generate_text(206, 300)}"),
    (207, PASSAGE),
    (208, ""),
    (209, None),
    (None, generate_text(210, 40)),
]


@pytest.fixture
def folder(spark, tmp_path):
    def write_corpus(rows, labels) -> str:
        documents_df = with_conflicting_columns(table(spark, rows)).withColumn(
            "n_chars", F.length("text")
        )
        documents_df.write.parquet(str(tmp_path / "documents.parquet"))
        labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
        labels_df.write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_only_expected_documents(spark, folder, plain_encoding):
    labeled_rows = [
        (seed, generate_text(seed, 40) + f" {TOXIC_WORD}" * (seed < 30))
        for seed in range(150)
    ]
    corpus_path = folder(
        labeled_rows + INJECTED_DOCUMENTS,
        [(doc_id, int(doc_id < 30)) for doc_id in range(150)],
    )
    removed_by_stage = [{*range(30), 200}, {201, 208}, {204}, {207}]
    expected = dict(labeled_rows + INJECTED_DOCUMENTS)
    df = original_df = spark.read.parquet(f"{corpus_path}/documents.parquet")
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_by_stage):
        df = materialize(stage(spark, df, corpus_path))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in removed_ids
        }
        assert df.dtypes == original_df.dtypes
        assert {row.doc_id for row in df.collect()} == set(expected)

    expected[206] = f"second\n{generate_text(206, 300)}"
    rows = df.collect()
    assert len(rows) == len(expected)
    assert {row.doc_id: row.text for row in rows} == expected
    assert all(row.n_chars == (row.text and len(row.text)) for row in rows)
    assert {row.n_removed for row in rows} == {"n_removed"}
    token_counts = (
        corpus_pipeline.pack(spark, df, corpus_path)
        .groupBy("doc_id")
        .sum("length")
        .collect()
    )
    assert dict(token_counts) == {
        doc_id: len(plain_encoding(text)) + 1 for doc_id, text in expected.items()
    }


def test_empty_corpus_produces_no_sequences(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [])).collect() == []


def test_run_keeps_input_and_deletes_intermediate_results(spark, folder, monkeypatch):
    files = []

    def copy_documents(spark, df, corpus_path):
        materialized_df = materialize(df)
        files.extend([df.inputFiles()[0], materialized_df.inputFiles()[0]])
        return materialized_df

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", copy_documents), ("second", copy_documents)],
    )
    assert corpus_pipeline.run(spark, folder([(1, "a")], [])).count() == 1
    assert [StoragePath(spark, file).exists() for file in files] == [
        True,
        False,
        False,
        False,
    ]


def test_failed_run_resumes_from_last_checkpoint(spark, folder, at, monkeypatch):
    def make_append_stage(suffix):
        return lambda spark, df, corpus_path: df.withColumn(
            "text", F.concat("text", suffix)
        )

    def run_pipeline(first_suffix, second_suffix):
        stages = [
            ("first", make_append_stage(first_suffix)),
            ("second", make_append_stage(second_suffix)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_with_checkpoints(spark, corpus_path, at("output"))

    corpus_path = folder([(1, "a")], [])
    error_expr = F.raise_error("stopped").cast("string")
    with pytest.raises(Exception, match="stopped"):
        run_pipeline(F.lit("b"), error_expr)
    assert [row.text for row in run_pipeline(error_expr, F.lit("c")).collect()] == [
        "abc"
    ]
    with pytest.raises(MeterfoldError, match="holds results for"):
        corpus_pipeline.run_with_checkpoints(spark, at("other"), at("output"))


def test_all_stages_tolerate_invalid_utf8(spark, folder, plain_encoding):
    corpus_path = folder([], [(1, 0)])
    # Deliberately invalid UTF-8: a lone continuation byte between two letters.
    df = spark.sql("SELECT 1 AS doc_id, CAST(X'618062' AS string) AS text")
    for _, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, corpus_path))
    assert [row.length for row in df.collect()] == [len(plain_encoding("a\ufffdb")) + 1]
