import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from meterfold.llm import queries
from meterfold.llm.simhash import (
    _build_band_masks,
    find_near_duplicate_edges,
    drop_near_duplicates,
    mark_near_duplicates,
    simhash,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_pairs_within_radius(fingerprints: dict, radius: int) -> list[tuple]:
    keys = list(fingerprints)
    bits = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    within_radius = np.bitwise_count(bits[:, None] ^ bits) <= radius
    return [(keys[a], keys[b]) for a, b in np.argwhere(within_radius)]


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One TWO",
        "É é",
        "a b c a b c a b",
        generate_text(1, 70_000),
    ]
    rows_by_id = collect_by_id(
        make_documents(spark, texts).withColumn("bits", simhash("text"))
    )
    assert [rows_by_id[i].bits % 2**64 for i in range(len(texts))] == list(
        map(plain_simhash, texts)
    )


@pytest.mark.parametrize(
    ("radius", "cell_size", "tile_size"), [(3, 50, 8), (6, 4096, 64), (0, 9, 9)]
)
def test_tiled_search_matches_all_pairs_components(spark, radius, cell_size, tile_size):
    rng, fingerprints = random.Random(radius), {0, -1}
    for cluster_size in [*[8] * 100, 400]:
        center = current = rng.getrandbits(63) - 2**62
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(63), rng.randint(1, radius + 1))
            )
            current = (center if cluster_size > 8 else current) ^ flip_mask
            fingerprints.add(current)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, radius, cell_size, tile_size
    ).collect()
    expected = reference_pairs_within_radius(
        {value: value for value in fingerprints}, radius
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected)


@pytest.mark.parametrize(("cells", "lane_count"), [(1, 4), (10**7, 10), (10**9, 20)])
def test_bands_scale_with_corpus_size_without_false_negatives(cells, lane_count):
    band_masks = _build_band_masks(3, cells)
    assert len(band_masks) == lane_count
    for flipped_bits in combinations(range(64), 3):
        assert any(
            all(not mask >> bit & 1 for bit in flipped_bits) for mask in band_masks
        )


def test_query_matches_brute_force(spark, corpus, corpus_texts):
    fingerprints = {
        doc_id: plain_simhash(text) for doc_id, text in corpus_texts.items()
    }
    components = reference_connected_components(
        fingerprints, reference_pairs_within_radius(fingerprints, 3)
    )
    expected = [
        (doc_id, f"{bits:016x}", components[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert sorted(
        map(tuple, queries.near_duplicates(spark, corpus).collect())
    ) == sorted(expected)


def test_handles_nulls_blank_text_duplicate_ids_and_extra_columns(spark):
    text = generate_text(1, 3000)
    near_duplicate = text.upper() + " more"
    rows = [
        (1, None),
        (2, " "),
        (3, text),
        (3, text),
        (4, near_duplicate),
        (4, "other"),
        (None, text),
    ]
    documents_df = with_conflicting_columns(table(spark, rows))
    marked_rows = (
        mark_near_duplicates(documents_df).select("doc_id", "component_id").collect()
    )
    expected = [(1, 1), (2, 1), (3, 3), (3, 3), (4, 3), (4, 4), (None, None)]
    assert sorted(map(tuple, marked_rows), key=str) == expected
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    deduplicated_rows = sorted((row[:2] for row in deduplicated_df.collect()), key=str)
    assert deduplicated_rows == [(1, None), (3, text), (4, "other"), (None, text)]


def test_handles_empty_input(spark):
    assert mark_near_duplicates(table(spark, [])).collect() == []
