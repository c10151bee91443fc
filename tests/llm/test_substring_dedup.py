import random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterfold.llm import queries
from meterfold.llm.arrays import sizes_to_bounds
from meterfold.llm.fm_index import FMIndex
from meterfold.llm.substring_dedup import SubstringDedupConfig, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

SYMBOLS = st.lists(st.integers(1, 3), min_size=1, max_size=40)


def reference_dedup_words(texts: list[str | None], window: int) -> list[list[bytes]]:
    seen, deduplicated = set(), []
    for text in texts:
        words, duplicate_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
    return deduplicated


@settings(deadline=None, database=None)
@given(st.lists(SYMBOLS, max_size=6), SYMBOLS, st.integers(0, 7))
def test_matching_statistics_return_longest_matches_in_earlier_passages(
    passages, pattern, cutoff
):
    passages = [*passages, [1, 2, 3]]
    index = FMIndex(
        np.concatenate(passages), sizes_to_bounds(np.array(list(map(len, passages))))
    )
    ends = np.arange(1, len(pattern) + 1)
    match_lengths = index.matching_statistics(
        np.array(pattern), ends * 0, ends, ends * 0 + cutoff
    )
    earlier_text = b"\0".join(map(bytes, passages[:cutoff]))
    assert match_lengths.tolist() == [
        max(
            size
            for size in range(end + 1)
            if bytes(pattern[end - size : end]) in earlier_text
        )
        for end in ends
    ]


@pytest.mark.parametrize(
    "search",
    [
        SubstringDedupConfig(20),
        SubstringDedupConfig(5, shard_passages=300, crowd=8),
        SubstringDedupConfig(1),
    ],
    ids=["plain", "crowded", "single words"],
)
def test_deduplication_matches_brute_force(spark, search):
    rng = random.Random(1)
    shared_words = generate_text(0, 60).split()
    texts = [*EDGE_CASE_TEXTS, "la " * 200, "a b c " * 50]
    for seed in range(1, 60):
        start = rng.randrange(40)
        words = [
            *generate_text(seed, 30, vocabulary=4).split(),
            *shared_words[start : start + 15 + seed % 12],
        ]
        texts.append("".join(word + rng.choice([" ", "\n", " \t "]) for word in words))
    texts += texts[-5:]
    rows_by_id = collect_by_id(
        remove_repeated_passages(make_documents(spark, texts), search)
    )
    for doc_id, expected_words in enumerate(
        reference_dedup_words(texts, search.window_words)
    ):
        row, words = rows_by_id[doc_id], (texts[doc_id] or "").encode().split()
        assert (row.text or "").encode().split() == expected_words
        assert (row.n_words, row.n_removed) == (
            len(words),
            len(words) - len(expected_words),
        )
        assert row.n_removed or row.text == texts[doc_id]


def test_removes_duplicate_of_long_text_suffix_and_preserves_whitespace(spark):
    passage = generate_text(1, 20)
    texts = [
        f"{generate_text(2, 250_000)} {passage}",
        f"Title\n\n{passage}\nLast  line\n",
        passage[3:],
    ]
    rows_by_id = collect_by_id(remove_repeated_passages(make_documents(spark, texts)))
    assert [rows_by_id[i].text for i in range(3)] == [
        texts[0],
        "Title\n\nLast  line\n",
        texts[2],
    ]
    assert list(map(tuple, rows_by_id[1].removed)) == [(1, 21)]


def test_handles_duplicate_rows_shared_ids_null_ids_and_extra_columns(spark):
    text = generate_text(1, 30)
    other_text = generate_text(2, 30)
    rows = [(1, text), (1, text), (2, text), (2, text), (2, other_text), (None, text)]
    actual = remove_repeated_passages(
        with_conflicting_columns(table(spark, rows))
    ).collect()
    removed_counts = sorted(((row.doc_id, row.n_removed) for row in actual), key=str)
    assert removed_counts == [(1, 0), (1, 0), (2, 0), (2, 30), (2, 30), (None, 0)]
    assert {(row.spans, row["with.dot"]) for row in actual} == {("spans", "with.dot")}


def test_handles_empty_input(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, corpus):
    documents = duckdb.read_parquet(f"{corpus}/documents.parquet")
    expected = documents.query("documents", queries.REPEATED_PASSAGES_SQL).fetchall()
    actual = queries.repeated_passages(spark, corpus).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
