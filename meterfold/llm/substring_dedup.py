"""Word-level exact substring deduplication, using one FM-index per shard.

Querying every shard's index with every document would be quadratic in the corpus size, so the data
is sharded by content. Each window of words has an *anchor*, its n-gram with the smallest hash (a
minimizer), and adjacent windows that share an anchor form a *passage*. Identical windows have the
same anchor, so passages are partitioned by anchor, and those with a unique anchor are not shuffled.

Each shard indexes its passages and queries the index with those same passages. Backward search
finds the longest match with earlier text, and matches at least one window long are reported. Hashes
are used only for partitioning; removal is based on comparing the words themselves.

Skewed anchors are salted across multiple shards. The first occurrence of each window in a shard is
then repartitioned by the window's own hash for another round, until every window has been
deduplicated within a single shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterfold.llm import arrays
from meterfold.llm.documents import KEY, select_keyed_text, join_results
from meterfold.llm.fm_index import FMIndex
from meterfold.llm.tasks import (
    apply_in_slices,
    release_memory,
    iter_with_memory_release,
    materialize_and_cleanup,
    get_shuffle_partitions,
    iter_slices,
)
from meterfold.operators.relational import aggregate, skew_join
from meterfold.sources.scratch import materialize

# A word span [start, end) of a document. Rows with a non-null passage are still to be searched;
# rows with a null passage are confirmed duplicates.
_PASSAGE_SCHEMA = "doc_id long, version long, start long, end long, anchor long, salts long, passage binary"
_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Minimum match length and sharding settings for substring deduplication.

    Only ``window_words`` affects the result. A shard holds about ``shard_passages`` passages, of
    which at most about ``crowd`` share the same anchor.
    """

    window_words: int = 20
    shard_passages: int = 16_384
    crowd: int = 4096

    def __post_init__(self) -> None:
        if self.window_words < 1 or self.shard_passages < 1 or self.crowd < 2:
            raise ValueError(
                "a window needs a word, a shard a passage and a crowd two passages"
            )


def remove_repeated_passages(
    documents: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove from each ``text`` every window of words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Earlier means a smaller
    ``doc_id``, or an earlier start in the same document; matching uses the original input. Each
    word is removed with its trailing whitespace. Adds ``n_words``, ``n_removed`` and ``removed``,
    the removed word spans as ``[start, end)``.

    Null and empty texts and those shorter than a window are unchanged; long texts are searched in
    full. Duplicate rows count as one document and get the same result; different texts with the
    same id are ordered by hash. Rows with a null id are excluded from matching. Other columns pass
    through unless they share a name with an output column. Empty input produces no rows.
    """
    deduplicated = apply_in_slices(_remove_spans, _DEDUP_RESULT_SCHEMA, "text", "spans")
    output_columns = {
        name: deduplicated[name] for name in ("text", "n_words", "n_removed", "removed")
    }
    return join_results(documents, _find_repeats(documents, config), **output_columns)


def _find_repeats(documents: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Return the word ``spans`` that cover the duplicate windows of each affected document."""
    texts = select_keyed_text(documents).filter("doc_id IS NOT NULL")

    def compute() -> DataFrame:
        pending, num_pending = _find_candidate_passages(texts, config)
        rounds = [documents.sparkSession.createDataFrame([], _PASSAGE_SCHEMA).limit(0)]
        while num_pending:
            rounds.append(materialize(_search_passages(pending, num_pending, config)))
            pending = rounds[-1].filter("passage IS NOT NULL")
            num_pending = pending.count()
        duplicates = reduce(DataFrame.union, rounds).filter("passage IS NULL")
        return aggregate(duplicates, KEY, "collect_set(struct(start, end)) AS spans")

    return materialize_and_cleanup(documents.sparkSession, compute)


def _find_candidate_passages(
    texts: DataFrame, config: SubstringDedupConfig
) -> tuple[DataFrame, int]:
    """Return the passages whose anchor occurs more than once, and their count."""
    anchors = materialize(
        texts.select("doc_id", "text").mapInArrow(
            partial(_extract_anchors, window=config.window_words),
            "doc_id long, anchor long",
        )
    )
    duplicate_anchors = materialize(
        anchors.groupBy("anchor").count().filter("count > 1")
    )
    candidate_anchors = aggregate(
        skew_join(anchors, duplicate_anchors, ["anchor"]),
        ["doc_id"],
        f"collect_set(struct(anchor, ceil(count / {config.crowd:d}) AS salts)) AS wanted",
    )
    passages = texts.join(materialize(candidate_anchors), "doc_id").mapInArrow(
        partial(_extract_passages, window=config.window_words), _PASSAGE_SCHEMA
    )
    return passages, duplicate_anchors.agg(F.sum("count")).first()[0] or 0


def _search_passages(
    passages: DataFrame, num_passages: int, config: SubstringDedupConfig
) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        result = _search_shard(shard, config)
        release_memory()
        return result

    num_shards = math.ceil(num_passages / config.shard_passages)
    salt = "pmod(xxhash64(doc_id, start), salts)"
    return (
        passages.withColumn(
            "shard", F.expr(f"pmod(xxhash64(anchor, {salt}), {num_shards:d})")
        )
        .repartition(get_shuffle_partitions(passages), "shard")
        .groupBy("shard")
        .applyInArrow(search_shard, _PASSAGE_SCHEMA)
    )


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        passages = _passages(*arrays.to_utf8(batch["text"]), window)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].take(passages.rows), "anchor": passages.anchors}
        )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        data, bounds = arrays.to_utf8(batch["text"])
        passages = _passages(data, bounds, window)
        anchors, salt_counts = (
            field.to_numpy() for field in batch["wanted"].flatten().flatten()
        )
        order = np.argsort(anchors)
        anchor_indices = order.take(
            np.searchsorted(anchors[order], passages.anchors), mode="clip"
        )
        is_candidate = anchors[anchor_indices] == passages.anchors
        passages = _Passages(*(field[is_candidate] for field in passages))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(passages.rows),
                "version": batch["version"].take(passages.rows),
                "start": passages.starts,
                "end": passages.ends,
                "anchor": passages.anchors,
                "salts": salt_counts[anchor_indices[is_candidate]],
                "passage": arrays.substrings(
                    data, passages.first_bytes, passages.end_bytes
                ),
            }
        )


def _search_shard(shard: pa.Table, config: SubstringDedupConfig) -> pa.Table:
    """Return a shard's duplicate spans and the windows that still need a cross-shard comparison."""
    shard = shard.sort_by(
        [(name, "ascending") for name in (*KEY, "start")]
    ).combine_chunks()
    encoded = shard["passage"].chunk(0).dictionary_encode()
    data, bounds = arrays.to_utf8(encoded.dictionary)
    words = arrays.find_word_spans(data, bounds)

    # Identical passages are indexed once, with ids assigned in order of first occurrence.
    passage_ids = encoded.indices.to_numpy().astype(np.int64)
    locations = np.stack([shard[name].to_numpy() for name in (*KEY, "start")])
    first_rows = np.unique(passage_ids, return_index=True)[1]
    is_later_copy = (locations != locations[:, first_rows[passage_ids]]).any(axis=0)
    queries, row_to_query = np.unique(
        2 * passage_ids + is_later_copy, return_inverse=True
    )
    is_duplicate, window_bounds = _find_repeated_windows(
        data, words, queries // 2, queries // 2 + queries % 2, config.window_words
    )
    counts = np.diff(window_bounds)[row_to_query]
    is_duplicate = is_duplicate[
        arrays.expand_ranges(window_bounds[row_to_query], counts)
    ]
    window_bounds = arrays.sizes_to_bounds(counts)
    rows = arrays.group_indices(window_bounds)
    offsets = np.arange(len(rows)) - window_bounds[rows]
    starts = shard["start"].to_numpy()[rows] + offsets

    def build_spans(
        first: np.ndarray, last: np.ndarray, **extra_columns: pa.Array
    ) -> pa.Table:
        key = {name: shard[name].take(rows[first]) for name in KEY}
        span = {"start": starts[first], "end": starts[last] + config.window_words}
        return pa.table(key | span | extra_columns)

    matches = arrays.find_runs(is_duplicate, window_bounds)
    salt_counts = shard["salts"].to_numpy()[rows]
    pending = np.flatnonzero(~is_duplicate & (salt_counts > 1))
    first_words = words.bounds[passage_ids[rows[pending]]] + offsets[pending]
    hashes, windows = _extract_windows(data, words, first_words, config.window_words)
    next_salt_counts = -(-salt_counts[pending] // config.crowd)
    return pa.concat_tables(
        [
            build_spans(
                pending, pending, anchor=hashes, salts=next_salt_counts, passage=windows
            ),
            build_spans(matches.starts, matches.ends - 1),
        ],
        promote_options="default",
    )


class _Passages(NamedTuple):
    rows: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_bytes: np.ndarray
    end_bytes: np.ndarray


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[part]
        for batch in iter_with_memory_release(batches)
        for part in iter_slices(batch["text"])
    )


def _passages(data: np.ndarray, bounds: np.ndarray, window: int) -> _Passages:
    """Group consecutive windows that share the same anchor occurrence into passages."""
    words = arrays.find_word_spans(data, bounds)
    # Longer n-grams match less often by chance, while shorter ones produce fewer passages.
    ngram_size = max(1, 2 * window // 5)
    word_hashes = arrays.span_hashes(data, words.starts, words.ends)
    num_ngrams = max(0, len(word_hashes) - ngram_size + 1)
    ngram_hashes = _sequence_hashes(
        [word_hashes[i : i + num_ngrams] for i in range(ngram_size)]
    )
    # Store the position in the low 32 bits so that ties resolve to the leftmost n-gram.
    sort_keys = (ngram_hashes >> 32 << 32) | np.arange(num_ngrams, dtype=np.uint64)
    anchor_positions = arrays.sliding_minimum(
        sort_keys, window - ngram_size + 1
    ).astype(np.uint32)
    windows = arrays.expand_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - window + 1, 0)
    )
    run_starts = np.flatnonzero(
        np.diff(anchor_positions[windows].astype(np.int64), prepend=-1)
    )
    starts = windows[run_starts]
    ends = starts + np.diff(run_starts, append=len(windows)) + window - 1
    rows = np.searchsorted(words.bounds, starts, side="right") - 1
    return _Passages(
        rows=rows,
        anchors=ngram_hashes[anchor_positions[starts]].view(np.int64),
        starts=starts - words.bounds[rows],
        ends=ends - words.bounds[rows],
        first_bytes=words.starts[starts],
        end_bytes=words.ends[ends - 1],
    )


def _sequence_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Combine columns of word hashes into one hash per row."""
    return arrays.mix64(
        reduce(lambda acc, column: acc * np.uint64(1_000_003) + column, columns)
    )


def _extract_windows(
    data: np.ndarray, words: arrays.Spans, starts: np.ndarray, window: int
) -> tuple[np.ndarray, pa.Array]:
    """Return a whitespace-insensitive hash and the original text of each given window."""
    word_indices = (starts + offset for offset in range(window))
    hashes = [
        arrays.span_hashes(data, words.starts[idx], words.ends[idx])
        for idx in word_indices
    ]
    texts = arrays.substrings(
        data, words.starts[starts], words.ends[starts + window - 1]
    )
    return _sequence_hashes(hashes).view(np.int64), texts


def _find_repeated_windows(
    data: np.ndarray,
    words: arrays.Spans,
    passage_ids: np.ndarray,
    id_limits: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Flag the windows of ``passage_ids`` that occur in a passage with an id below ``id_limits``.

    Also returns the window bounds of each queried passage. One search from the last word resolves
    a fully duplicated passage; further searches start only at windows that remain unresolved.
    """
    words_and_gaps = arrays.from_utf8(
        data, np.stack([words.starts, words.ends], axis=1).ravel()
    )
    word_texts = words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
    symbols = word_texts.dictionary_encode().indices.to_numpy() + 1
    index = FMIndex(symbols, words.bounds)

    starts = words.bounds[passage_ids]
    counts = words.bounds[passage_ids + 1] - starts - window + 1
    bounds = arrays.sizes_to_bounds(counts)
    window_to_query = arrays.group_indices(bounds)
    ends = arrays.expand_ranges(starts + window, counts)

    def search_backward(windows: np.ndarray) -> np.ndarray:
        queries = window_to_query[windows]
        lengths = index.matching_statistics(
            symbols, starts[queries], ends[windows], id_limits[queries]
        )
        num_matched = np.maximum(lengths - window + 1, 0)
        return arrays.range_mask(len(ends), windows + 1 - num_matched, windows + 1)

    is_duplicate = search_backward(bounds[1:] - 1)
    is_unresolved = ~is_duplicate
    is_unresolved[bounds[1:] - 1] = False
    return is_duplicate | search_backward(np.flatnonzero(is_unresolved)), bounds


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, bounds = arrays.to_utf8(texts)
    words = arrays.find_word_spans(data, bounds)
    word_offsets = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        field.to_numpy() + word_offsets for field in spans.flatten().flatten()
    )
    merged = arrays.find_runs(
        arrays.range_mask(len(words.starts), starts, ends), words.bounds
    )
    rows = arrays.group_indices(merged.bounds)
    byte_starts = words.starts[merged.starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(data))[merged.ends], bounds[rows + 1]
    )
    split_points = np.stack([byte_starts, byte_ends], axis=1).ravel()
    output_data = np.concatenate(np.split(data, split_points)[::2])
    output_bounds = (
        bounds - arrays.sizes_to_bounds(byte_ends - byte_starts)[merged.bounds]
    )
    output_texts = (
        arrays.from_utf8(output_data, output_bounds).cast(pa.binary()).view(pa.string())
    )
    first_words = words.bounds[rows]
    removed = arrays.to_struct_array(
        start=merged.starts - first_words, end=merged.ends - first_words
    )
    return arrays.to_struct_array(
        text=pc.if_else(texts.is_null(), None, output_texts),
        n_words=np.diff(words.bounds),
        n_removed=np.diff(
            arrays.sizes_to_bounds(merged.ends - merged.starts)[merged.bounds]
        ),
        removed=arrays.to_list_array(removed, merged.bounds),
    )
