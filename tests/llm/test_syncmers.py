import numpy as np
import pytest
from pyspark.sql import functions as F

from meterfold.llm.arrays import mix64
from meterfold.llm.syncmers import (
    jaccard_similarity,
    matching_regions,
    with_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def reference_syncmer_positions(text: str | None, k: int, s: int) -> list[int]:
    data = (text or "").encode()
    smers = [
        int.from_bytes(data[i : i + s], "little") << 64 - 8 * s
        for i in range(len(data))
    ]
    smer_hashes = (mix64(np.array(smers, np.uint64)) >> 32).tolist()
    windows = ((i, smer_hashes[i : i + k - s + 1]) for i in range(len(data) - k + 1))
    return [i for i, hashes in windows if min(hashes) in (hashes[0], hashes[-1])] or [0]


def compare_pairs(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints_df = with_fingerprints(pairs_df, {"left": "one", "right": "other"})
    columns = F.col("left"), F.col("right")
    return fingerprints_df.select(
        jaccard_similarity(*columns).alias("like"),
        matching_regions(*columns).alias("regions"),
    )


@pytest.mark.parametrize(("k", "s"), [(24, 8), (5, 2)])
def test_fingerprints_match_closed_syncmers_of_full_text(spark, k, s):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 100,
        generate_text(1, 40_000),
        generate_text(2, 30),
    ]
    rows_by_id = collect_by_id(
        with_fingerprints(make_documents(spark, texts), k=k, s=s)
    )
    kmer_hashes = {}
    for doc_id, text in enumerate(texts):
        fingerprint = rows_by_id[doc_id].fingerprint
        assert fingerprint.positions == reference_syncmer_positions(text, k, s)
        if len(fingerprint.positions) > 1:
            data = text.encode()
            for offset, kmer_hash in zip(fingerprint.positions, fingerprint.hashes):
                assert (
                    kmer_hashes.setdefault(data[offset : offset + k], kmer_hash)
                    == kmer_hash
                )
    assert len(set(kmer_hashes.values())) == len(kmer_hashes)


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 600)
    other_text = generate_text(2, 600)
    edited_text = text[: len(text) * 2 // 3] + other_text[: len(text) // 3]
    pairs = [
        (text, text),
        (None, ""),
        ("ab", "ac"),
        (text, other_text),
        (text, edited_text),
    ]
    similarities = [row.like for row in compare_pairs(spark, pairs).collect()]
    assert similarities == [1, 1, 0, 0, pytest.approx(0.5, abs=0.05)]


def test_locates_shifted_passage_regardless_of_context(spark):
    passage = generate_text(1, 100)
    left_prefix = "x" * 300
    right_prefix = "y" * 77
    pairs = [
        (left_prefix + passage + "!" * 50, right_prefix + passage),
        (generate_text(2, 50), generate_text(3, 50)),
    ]
    shifted, unrelated = compare_pairs(spark, pairs).collect()
    [region] = shifted.regions
    assert region.shift == 77 - 300
    assert 300 <= region.first <= 300 + 16
    assert region.last >= 300 + len(passage) - 24 - 16
    assert unrelated.regions == []


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    text = generate_text(1, 50)
    fingerprints_df = with_fingerprints(
        with_conflicting_columns(table(spark, [(1, text), (1, text), (None, text)]))
    )
    first_row, *other_rows = fingerprints_df.collect()
    assert [row.fingerprint for row in other_rows] == [first_row.fingerprint] * 2
    assert first_row["version"] == "version"
    assert with_fingerprints(table(spark, [])).collect() == []
