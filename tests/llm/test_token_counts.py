import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterfold.llm import arrays, byte_bpe, queries
from meterfold.llm.byte_bpe import ByteLevelBpe, resolve_tokenizer_path
from meterfold.llm.token_counts import (
    count_field_tokens,
    count_section_tokens,
    count_span_tokens,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

SPANS_SCHEMA = "doc_id long, text string, spans array<struct<start: int, end: int>>"


def test_cached_word_encoding_matches_full_text_encoding(plain_encoding, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_REMEMBERED_BYTES", 20_000)
    encoder = ByteLevelBpe(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    rng = random.Random(1)
    fragments = [
        *"    \n\t\xa0\x85\x1f\u2003\u3000\u1680a1.'é語«",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    for _ in range(30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(200)
        ]
        token_ids = arrays.to_list_array(
            *encoder.encode(*arrays.to_utf8(pa.array(texts)))
        )
        assert token_ids.to_pylist() == [plain_encoding(text).ids for text in texts]


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelBpe(resolve_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("rule", ["first", "middle", "last"])
def test_counts_match_reference_tokenizer_offsets(
    spark, tokenizer, plain_encoding, rule
):
    rng, rows = random.Random(1), []
    for doc_id, text in enumerate([*EDGE_CASE_TEXTS * 5, generate_text(1, 30_000)]):
        spans = [sorted(rng.choices(range(len(text or "") + 1), k=2)) for _ in range(3)]
        rows.append((doc_id, text, spans))
    documents_df = spark.createDataFrame(rows, SPANS_SCHEMA).coalesce(2)
    rows_by_id = collect_by_id(
        count_span_tokens(documents_df, tokenizer, F.col("spans"), rule)
    )
    for doc_id, text, spans in rows:
        offsets = plain_encoding(text).offsets
        positions = [
            {"first": a, "middle": (a + b - 1) // 2, "last": b - 1}[rule]
            for a, b in offsets
        ]
        assert rows_by_id[doc_id].n_tokens == len(offsets)
        assert rows_by_id[doc_id].n_unassigned == sum(
            not any(start <= position < end for start, end in spans)
            for position in positions
        )
        for (start, end), part in zip(spans, rows_by_id[doc_id].parts, strict=True):
            assert part.n_tokens == sum(
                start <= position < end for position in positions
            )
            partial_overlaps = (
                0 < min(b, end) - max(a, start) < b - a for a, b in offsets
            )
            assert part.n_crossing == sum(partial_overlaps)


def test_handles_null_reversed_and_out_of_bounds_spans(spark, tokenizer):
    rows = [(0, "a b c", [(None, None), None, (4, 2), (-5, 99)]), (1, "a b c", None)]
    documents_df = spark.createDataFrame(rows, SPANS_SCHEMA)
    rows_by_id = collect_by_id(
        count_span_tokens(documents_df, tokenizer, F.col("spans"))
    )
    assert [part[:3] for part in rows_by_id[0].parts] == [
        (0, 5, 3),
        (0, 5, 3),
        (4, 4, 0),
        (0, 5, 3),
    ]
    assert (rows_by_id[1].parts, rows_by_id[1].n_unassigned) == ([], 3)


@pytest.mark.parametrize(
    ("rule", "counts", "lost"), [("first", [1, 1, 0], 2), ("last", [1, 2, 0], 1)]
)
def test_rule_controls_assignment_of_tokens_overlapping_separator(
    spark, tokenizer, rule, counts, lost
):
    rows = [("Hello", "world again", None)]
    records_df = spark.createDataFrame(rows, "a string, b string, c string")
    [row] = count_field_tokens(
        records_df, tokenizer, ["a", "b", "c"], " ", rule
    ).collect()
    assert ([part.n_tokens for part in row.parts], row.n_unassigned) == (counts, lost)


def test_section_counts_handle_duplicates_nulls_and_empty_input(spark, tokenizer):
    documents_df = with_conflicting_columns(
        table(spark, [(1, "a\n\nb c"), (1, "a\n\nb c"), (None, None)])
    )
    rows = count_section_tokens(
        documents_df.withColumn("parts", F.lit(0)), tokenizer
    ).collect()
    sections = [(0, 3, 3, 0), (3, 6, 2, 0)]
    assert [list(map(tuple, row.parts)) for row in rows] == [sections, sections, []]
    assert count_section_tokens(make_documents(spark, []), tokenizer).collect() == []


def test_query_accounts_for_every_token(spark, corpus, corpus_texts, plain_encoding):
    rows_by_id = collect_by_id(queries.paragraph_token_counts(spark, corpus))
    for doc_id, text in corpus_texts.items():
        parts = rows_by_id[doc_id].parts
        assert (
            rows_by_id[doc_id].n_tokens
            == len(plain_encoding(text))
            == sum(p.n_tokens for p in parts)
        )
