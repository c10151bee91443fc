import zlib
from collections import defaultdict

import numpy as np
import pytest

from meterfold.llm import queries
from meterfold.llm.bin_evolution import Island
from meterfold.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def check_sequence_lengths(pieces, capacity: int) -> list[int]:
    """Assert that sequences are contiguous and within capacity; return their sorted lengths."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert all(length <= capacity for length in sequence_lengths.values())
    return sorted(sequence_lengths.values())


def make_pieces_df(spark, lengths):
    rows = [(doc_id, 0, int(length)) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id long, piece int, length long")


def generate_triplet_lengths(num_bins: int) -> np.ndarray:
    """Generate triplets of lengths that sum to 1000, an optimum that greedy packing misses."""
    pairs = np.random.default_rng(1).integers(251, 375, (2, num_bins))
    return np.concatenate([*pairs, 1000 - pairs.sum(axis=0)])


def test_sequences_preserve_all_token_ids(spark, tokenizer, plain_encoding):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * count for count in (62, 63, 64, 127, 128)),
        generate_text(1, 20_000),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(make_documents(spark, texts), tokenizer, 2, 64), 64
    ).cache()
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.piece)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert check_sequence_lengths(pieces, 64) == sorted(
        row.length for row in sequences.values()
    )
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        assert piece.piece == 0 or piece.length == 64
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        tokens_by_doc[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert tokens_by_doc == {
        doc_id: [*plain_encoding(text).ids, 2] for doc_id, text in enumerate(texts)
    }
    packed_df.unpersist()


def test_crossover_assigns_each_item_once_and_inherits_donor_bins():
    lengths = generate_triplet_lengths(60)
    island = Island(lengths, 1000, np.random.default_rng(0))
    optimal_assignment = np.tile(np.arange(60), 3)
    child = island.cross(island.founders(1)[0], optimal_assignment)
    bin_loads = np.bincount(child, lengths)
    assert 0 < bin_loads.min() and bin_loads.max() <= 1000
    assert (child.reshape(3, 60) == child[:60]).all(axis=0).sum() >= 4
    assert island.lower_bound() == 60


def test_evolution_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    lengths = generate_triplet_lengths(80)
    config = EvolutionConfig(generations=300)
    greedy_bin_count = (
        Island(lengths, 1000, np.random.default_rng(0)).founders(1)[0].max() + 1
    )
    pieces_df = make_pieces_df(spark, lengths)
    sequence_lengths = check_sequence_lengths(
        pack_pieces(pieces_df, 1000, config).collect(), 1000
    )
    assert 80 <= len(sequence_lengths) < greedy_bin_count
    repartitioned_rows = pack_pieces(pieces_df.repartition(5), 1000, config).collect()
    assert check_sequence_lengths(repartitioned_rows, 1000) == sequence_lengths


def test_small_pools_add_about_one_extra_sequence_each(spark):
    lengths = [*range(1, 100), *range(1, 100)] * 10 + [100] * 500
    packed_df = pack_pieces(
        make_pieces_df(spark, lengths), 100, EvolutionConfig(pool_size=300, epochs=1)
    )
    rows = packed_df.collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(lengths)))
    assert len(check_sequence_lengths(rows, 100)) <= sum(lengths) / 100 + 7


def test_handles_duplicate_rows_null_ids_extra_columns_and_empty_input(
    spark, tokenizer
):
    documents_df = with_conflicting_columns(
        table(spark, [(1, "a b"), (1, "a b"), (None, None)])
    )
    pieces_df = with_conflicting_columns(
        tokenize_and_split(documents_df, tokenizer, 2).drop("ids")
    )
    rows = pack_pieces(pieces_df).collect()
    assert check_sequence_lengths(rows, 1024) == [7]
    assert [row["rank"] for row in rows] == ["rank"] * 3
    assert (
        pack_pieces(tokenize_and_split(table(spark, []), tokenizer, 2)).collect() == []
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_pieces(make_pieces_df(spark, [5, 11]), 10)


def test_query_packs_corpus_with_high_utilization(
    spark, corpus, corpus_texts, plain_encoding
):
    pieces = queries.packed_sequences(spark, corpus).collect()
    tokens_by_doc = {
        doc_id: [*plain_encoding(text).ids, 2] for doc_id, text in corpus_texts.items()
    }
    for piece in pieces:
        expected_ids = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4"))
    lengths = check_sequence_lengths(pieces, 1024)
    assert sum(lengths) == sum(map(len, tokens_by_doc.values()))
    assert sum(lengths) > 0.99 * 1024 * len(lengths)
