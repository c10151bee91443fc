"""Near-duplicate detection using SimHash and an exact, tiled Hamming distance search.

If two fingerprints are within Hamming distance ``radius``, their popcounts differ by at most
``radius`` and they match exactly on at least one of a few fixed *bands* (the ``lane`` column). For
each band, the distinct fingerprints are hashed into buckets (``cell``) by that band's bits, and
each bucket is split into tiles of equal popcount (``ones``). Spark joins only those tiles in a
bucket whose popcounts are within the radius, and tasks compare each pair using XOR and popcount.
No pair within the radius is missed.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterfold.llm.documents import (
    KEY,
    select_keyed_text,
    filter_by_results,
    join_results,
)
from meterfold.llm.tasks import (
    apply_in_slices,
    materialize_and_cleanup,
    get_shuffle_partitions,
)
from meterfold.operators.graph import find_connected_components
from meterfold.operators.relational import aggregate, skew_join
from meterfold.sources.scratch import materialize

_SEED = 42
_VOTE_BATCH_SIZE = 65_535


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, including duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle, and a null text or one with no words hashes to zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [_compute_fingerprint(content, shingle_words) for content in contents],
            pa.int64(),
        )

    return apply_in_slices(fingerprint_batch, "long", text)


def mark_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the smallest id in the row's connected component.

    Null and empty texts have fingerprint zero and are matched like any other; long texts are not
    truncated. Duplicate rows get the same result. Rows with a null id get nulls and add no edges.
    Other columns pass through unless they share a name with an output column. Empty input produces
    no rows.
    """
    return join_results(
        documents,
        _assign_components(documents, shingle_words, radius),
        fingerprint=F.col("fingerprint"),
        component_id=F.col("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep one row with the smallest id per component, plus all rows with a null id."""
    duplicates = _assign_components(documents, shingle_words, radius).filter(
        "doc_id != component_id"
    )
    return filter_by_results(
        documents, duplicates, F.expr("is_first AND component_id IS NULL")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int = 3,
    bucket_size: int = 4096,
    tile_size: int = 512,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` must be unique on ``fingerprint``. ``bucket_size`` is the target size of a
    bucket and ``tile_size`` the approximate maximum size of a tile; neither affects connectivity. A
    skewed bucket just has more tiles, whose pairs are spread across tasks. Each tile pair emits a
    spanning forest rather than all of its edges.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    num_buckets = max(1, math.ceil(fingerprints.count() / bucket_size))
    band = F.explode(F.lit(_build_band_masks(radius, num_buckets))).alias("lane")
    bucketed = fingerprints.select("fingerprint", band).selectExpr(
        "*",
        f"pmod(xxhash64(fingerprint & lane), {num_buckets:d}) AS cell",
        "bit_count(fingerprint) AS ones",
    )
    group_keys = ["lane", "cell", "ones"]
    tile_counts = aggregate(
        bucketed, group_keys, f"ceil(count(*) / {tile_size:d}) AS tiles"
    )
    tiled = skew_join(bucketed, tile_counts, group_keys).withColumn(
        "tile", F.expr("pmod(xxhash64(lane, fingerprint), tiles)")
    )
    tiles = materialize(
        aggregate(tiled, [*group_keys, "tile"], "collect_list(fingerprint) AS members")
    )
    probes = tiles.selectExpr(
        "lane",
        "cell",
        f"explode(sequence(ones - {radius:d}, ones)) AS ones",
        "ones AS other_ones",
        "tile AS other_tile",
        "members AS others",
    )
    # Replicate each probe per target tile so a skewed bucket's pairs don't all share one join key.
    candidates = skew_join(
        probes, tiles.select(*group_keys, "tile"), group_keys
    ).filter("ones < other_ones OR tile <= other_tile")
    join_keys = [*group_keys, "tile"]
    num_partitions = get_shuffle_partitions(fingerprints)
    pairs = tiles.repartition(num_partitions, *join_keys).join(
        candidates.repartition(num_partitions, *join_keys), join_keys
    )
    return pairs.select("members", "others").mapInArrow(
        partial(_compare_tiles, radius=radius), "a long, b long"
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Compute ``fingerprint`` and ``component_id`` per document, comparing only distinct fingerprints."""

    def compute() -> DataFrame:
        valid_docs = select_keyed_text(documents).filter("doc_id IS NOT NULL")
        hashed = materialize(
            valid_docs.select(*KEY, simhash("text", shingle_words).alias("fingerprint"))
        )
        distinct = materialize(
            aggregate(hashed, ["fingerprint"], "min(doc_id) AS least_id")
        )
        roots = find_connected_components(
            materialize(find_near_duplicate_edges(distinct, radius).distinct())
        )
        members = distinct.join(
            roots, F.col("fingerprint") == F.col("node"), "left"
        ).selectExpr("fingerprint", "least_id", "coalesce(root, fingerprint) AS root")
        component_ids = aggregate(members, ["root"], "min(least_id) AS component_id")
        labeled = skew_join(members, component_ids, ["root"]).select(
            "fingerprint", "component_id"
        )
        return skew_join(hashed, labeled, ["fingerprint"]).distinct()

    return materialize_and_cleanup(documents.sparkSession, compute)


def _compute_fingerprint(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    hashes = np.fromiter(digests, "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).view("<i8").item()


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [np.empty((2, 0), np.int64)]
        for pair in zip(batch["members"], batch["others"]):
            left, right = (tile.values.to_numpy() for tile in pair)
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            if len(rows):
                forests.append(_build_star_forest(left[rows], right[columns]))
        yield pa.record_batch(list(np.hstack(forests)), ["a", "b"])


def _build_star_forest(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Reduce the edges to one per non-root node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _build_band_masks(radius: int, num_buckets: int) -> list[int]:
    """Build signed band masks such that flipping any ``radius`` bits leaves some band unchanged.

    With the bits split into ``radius + blocks_per_band`` blocks, at least ``blocks_per_band`` are
    unchanged, so each combination of that many blocks forms a band. More blocks per band give more
    bands, but wider ones, which can fill more buckets.
    """

    def estimate_cost(blocks_per_band: int) -> float:
        total_blocks = radius + blocks_per_band
        return math.comb(total_blocks, blocks_per_band) * max(
            1, num_buckets / 2 ** (64 * blocks_per_band / total_blocks)
        )

    blocks_per_band = min(range(1, 65 - radius), key=estimate_cost)
    num_blocks = radius + blocks_per_band
    blocks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = np.array(
        [sum(band) for band in combinations(blocks, blocks_per_band)], np.uint64
    )
    return masks.view(np.int64).tolist()
