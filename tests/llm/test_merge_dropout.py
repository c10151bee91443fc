import random

import pytest
from sentencepiece import SentencePieceProcessor

from meterfold.llm import merge_dropout, queries
from meterfold.llm.byte_bpe import resolve_tokenizer_path
from meterfold.llm.merge_dropout import PieceModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.PIECE_MODEL))
    )


@pytest.fixture(scope="module")
def texts(corpus_texts) -> list[str | None]:
    long_word = "".join(random.Random(1).choices(["the", "in", "er", "an"], k=5000))
    return [
        *EDGE_CASE_TEXTS,
        "a" * 999,
        " " * 300,
        long_word,
        " ".join(list(corpus_texts.values())[:250]),
    ]


def collect_token_ids(documents, model, **options) -> list[list[int]]:
    rows = documents.select(
        "doc_id", model.encode("text", "doc_id", **options)
    ).collect()
    return [ids for _, ids in sorted(rows)]


def test_token_ids_match_sentencepiece_without_dropout(spark, model, library, texts):
    marker_free_texts = [text for text in texts if "▁" not in (text or "")]
    assert collect_token_ids(make_documents(spark, marker_free_texts), model) == [
        library.encode(text or "") for text in marker_free_texts
    ]


@pytest.mark.parametrize("dropout", [0.1, 1.0])
def test_encoding_with_dropout_round_trips(spark, model, library, texts, dropout):
    encoded_df = make_documents(spark, texts).withColumn(
        "ids", model.encode("text", "doc_id", dropout)
    )
    for row in encoded_df.withColumn("decoded", model.decode("ids")).collect():
        assert row.decoded == library.decode(row.ids) == (row.text or "")


def test_dropout_varies_with_seed_and_key_but_not_with_partitioning(
    spark, model, library, texts
):
    text = texts[-1][:20_000]
    documents = make_documents(spark, [text] * 4)
    baseline_ids = collect_token_ids(documents, model, dropout=0.1)
    assert (
        collect_token_ids(documents.repartition(3), model, dropout=0.1) == baseline_ids
    )
    combined_ids = baseline_ids + collect_token_ids(
        documents, model, dropout=0.1, seed=1
    )
    assert len(set(map(tuple, combined_ids))) == 8
    reference_ids = library.encode([text] * 8, enable_sampling=True, alpha=0.1)
    assert sum(map(len, combined_ids)) == pytest.approx(
        sum(map(len, reference_ids)), rel=0.01
    )


def test_batched_merging_matches_per_run_merging(spark, model, texts, monkeypatch):
    documents = make_documents(spark, [*EDGE_CASE_TEXTS, texts[-1][:5000]])
    batched_ids = collect_token_ids(documents, model, dropout=0.3)
    monkeypatch.setattr(merge_dropout, "_RUN_WIDTHS", [1])
    assert collect_token_ids(documents, model, dropout=0.3) == batched_ids


def test_decodes_null_empty_special_and_invalid_ids(spark, model, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xE2>")
    rows = [
        (None,),
        ([],),
        ([1, word_id, 2],),
        ([word_id, None, 99_999],),
        ([lead_byte_id],),
    ]
    decoded = (
        spark.createDataFrame(rows, "ids array<int>")
        .coalesce(1)
        .select(model.decode("ids"))
    )
    assert [text for (text,) in decoded.collect()] == [
        "",
        "",
        "the",
        "the ⁇  ⁇ ",
        "\ufffd",
    ]


def test_handles_duplicate_rows_null_keys_extra_columns_and_empty_input(spark, model):
    documents = with_conflicting_columns(
        table(spark, [(None, "some internationalization")] * 2)
    )
    first, second = documents.withColumn(
        "ids", model.encode("text", "doc_id", 0.5)
    ).collect()
    assert first.ids == second.ids != []
    assert collect_token_ids(table(spark, []), model) == []
    assert collect_token_ids(make_documents(spark, [None, ""]), model) == [[], []]


def test_query_is_lossless(spark, corpus, corpus_texts, library):
    rows_by_id = collect_by_id(queries.dropout_segmentations(spark, corpus))
    assert {
        doc_id: library.decode(row.ids) for doc_id, row in rows_by_id.items()
    } == corpus_texts
    assert all(row.lossless for row in rows_by_id.values())
