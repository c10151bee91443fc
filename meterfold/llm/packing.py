"""Pack documents into training sequences with as little padding as possible.

``tokenize_and_split`` splits tokenized documents into pieces, ``pack_pieces`` assigns the pieces to
sequences and ``assemble_sequences`` concatenates their token ids. Only documents longer than a
sequence are split.

Pieces are ranked by length and distributed round-robin to *pools* of bounded size, so every pool
has the corpus's length distribution and can be packed independently with little loss. Each pool is
packed by an island-model genetic algorithm, with one Spark group per island. After each epoch, a
shuffle migrates every island's best packing to the next island. The search uses only lengths and
bin indices.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterfold.llm import arrays
from meterfold.llm.bin_evolution import Island
from meterfold.llm.byte_bpe import SLICE_BYTES, ByteLevelBpe
from meterfold.llm.documents import readable
from meterfold.llm.tasks import apply_in_slices, get_shuffle_partitions
from meterfold.operators.relational import aggregate
from meterfold.sources.scratch import materialize

_PIECES_TYPE = "array<struct<piece: int, start: long, length: long, ids: binary>>"
_PACKINGS_SCHEMA = "pool long, island int, bins long, slack long, lengths array<int>, packing array<int>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings for each pool of at most ``pool_size`` pieces.

    Each of the ``islands`` keeps ``population`` packings and produces ``generations`` offspring in
    each of the ``epochs``. The same pieces and ``seed`` give the same sequence lengths.
    """

    pool_size: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 40
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.pool_size, self.islands, self.population, self.epochs) < 1:
            raise ValueError(
                "pools, islands, populations and epochs need a size of at least 1"
            )


def tokenize_and_split(
    documents: DataFrame, tokenizer: ByteLevelBpe, eos_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` as little-endian uint32 values. Only a document's first piece can be shorter than
    ``capacity``.

    A null or empty text yields one piece containing the EOS token, and long texts are not
    truncated. Rows are processed independently, including duplicates and rows with a null id. Other
    columns are ignored. Empty input produces no rows.
    """

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        ids, bounds = tokenizer.encode(*arrays.to_utf8(texts))
        ids = np.insert(ids, bounds[1:], eos_id).astype("<u4")
        num_full, remainders = np.divmod(np.diff(bounds), capacity)
        piece_bounds = arrays.sizes_to_bounds(num_full + 1)
        piece_indices = arrays.expand_ranges(np.zeros_like(num_full), num_full + 1)
        first_lengths = np.repeat(remainders + 1, num_full + 1)
        lengths = np.where(piece_indices == 0, first_lengths, capacity)
        token_bytes = arrays.from_utf8(
            ids.view(np.uint8), ids.itemsize * arrays.sizes_to_bounds(lengths)
        )
        pieces = arrays.to_struct_array(
            piece=piece_indices.astype(np.int32),
            start=first_lengths + piece_indices * capacity - lengths,
            length=lengths,
            ids=token_bytes.cast(pa.binary()),
        )
        return arrays.to_list_array(pieces, piece_bounds)

    return documents.select(
        "doc_id",
        F.inline_outer(
            apply_in_slices(
                tokenize_batch, _PIECES_TYPE, readable("text"), size=SLICE_BYTES
            )
        ),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokenize_and_split``.

    Pieces in a sequence are contiguous from offset 0. No sequence exceeds ``capacity``, and no pool
    needs more sequences than best-fit decreasing. Every row, including duplicates, is assigned
    exactly once; pieces of equal length are interchangeable. Other columns pass through unless they
    share a name with an output column. Empty input produces no rows.
    """
    materialized = materialize(
        pieces.drop("sequence_id", "offset").selectExpr(
            "struct(*) AS row",
            "doc_id",
            "piece",
            "CAST(length AS int) AS length",
            "monotonically_increasing_id() AS row_no",
        )
    )
    is_full = F.col("length").eqNullSafe(capacity)
    ranked, num_partial = _rank_by_length(
        materialized.filter(~is_full).drop("row"), capacity
    )
    num_pools = max(1, math.ceil(num_partial / config.pool_size))
    pooled = ranked.withColumn("pool", F.col("rank") % num_pools)
    pool_lengths = aggregate(
        pooled, ["pool"], "sort_array(collect_list(length)) AS lengths"
    )
    assignments = (
        _find_best_packings(pool_lengths, capacity, config)
        .selectExpr("pool", "posexplode(arrays_zip(lengths, packing)) AS (slot, item)")
        .selectExpr(
            f"slot * {num_pools:d}L + pool AS rank",
            f"item.packing * {num_pools:d}L + pool AS sequence_id",
            "sum(item.lengths) OVER (PARTITION BY pool, item.packing ORDER BY slot DESC)"
            " - item.lengths AS offset",
        )
        .join(ranked.select("rank", "row_no"), "rank")
    )
    packed = (
        materialized.filter(~is_full)
        .join(assignments, "row_no")
        .select("row.*", "sequence_id", "offset")
    )
    # A full piece gets its own sequence, with an id above the packed ones, and is never shuffled.
    return packed.union(
        materialized.filter(is_full).selectExpr(
            "row.*", f"{num_partial:d} + row_no", "0L"
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, ``ids`` and document offsets."""
    sorted_pieces_expr = (
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return aggregate(
        packed, ["sequence_id"], "sum(length) AS length", sorted_pieces_expr
    ).selectExpr(
        "sequence_id",
        "length",
        "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _find_best_packings(
    pools: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Add the best ``packing`` across all islands to each row of ``pool`` and ``lengths``."""
    packings = pools.selectExpr(
        "*",
        f"explode(sequence(0, {config.islands - 1:d})) AS island",
        "CAST(NULL AS array<int>) AS packing",
    )
    for epoch in range(config.epochs):
        packings = _run_epoch(packings, capacity, config, epoch)
    best = aggregate(
        packings, ["pool"], "min(struct(bins, slack, packing, lengths)) AS best"
    )
    return best.select("pool", "best.lengths", "best.packing")


def _run_epoch(
    packings: DataFrame, capacity: int, config: EvolutionConfig, epoch: int
) -> DataFrame:
    def evolve_island(group: pa.Table) -> pa.Table:
        pool_id = group["pool"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"][0].values.to_numpy()
        rng = np.random.default_rng([config.seed, pool_id, island_id, epoch])
        island = Island(lengths, capacity, rng)
        # Row order is nondeterministic, so sort the parents to keep task retries reproducible.
        incoming = (
            packing.values.to_numpy() for packing in group["packing"].drop_null()
        )
        parents = sorted(incoming, key=np.ndarray.tobytes) or island.founders(
            config.population
        )
        survivors = island.evolve(parents, config.population, config.generations)
        outgoing = [*survivors, survivors[0]]
        target_islands = [island_id] * len(survivors) + [
            (island_id + 1) % config.islands
        ]
        bins, slack = zip(*map(island.cost, outgoing))
        return pa.table(
            {
                "pool": [pool_id] * len(outgoing),
                "island": pa.array(target_islands, pa.int32()),
                "bins": bins,
                "slack": slack,
                "lengths": [lengths] * len(outgoing),
                "packing": [packing.astype(np.int32) for packing in outgoing],
            }
        )

    # Islands are small but CPU-heavy, so set the partition count to stop AQE from coalescing them.
    repartitioned = packings.repartition(
        get_shuffle_partitions(packings), "pool", "island"
    )
    return repartitioned.groupBy("pool", "island").applyInArrow(
        evolve_island, _PACKINGS_SCHEMA
    )


def _rank_by_length(pieces: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Return the partial pieces with a zero-based ``rank`` by length, and their total count.

    Window partitions are salted to avoid skew, as most pieces may have the same length. Only one
    count per possible length is collected to the driver.
    """
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(get_shuffle_partitions(pieces)))
    salted = pieces.withColumn("salt", salt)
    partition_counts = materialize(salted.groupBy("length", "salt").count())
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(partition_counts.groupBy(valid_length).sum("count").collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    cumulative_counts = list(
        accumulate(counts.get(length, 0) for length in range(capacity))
    )
    first_ranks = partition_counts.selectExpr(
        "length",
        "salt",
        f"array({', '.join(f'{count}L' for count in cumulative_counts)})[length - 1] - count"
        " + sum(count) OVER (PARTITION BY length ORDER BY salt) AS first_rank",
    )
    window_spec = Window.partitionBy("length", "salt").orderBy(
        "doc_id", "piece", "row_no"
    )
    ranked = salted.join(first_ranks, ["length", "salt"]).select(
        "row_no",
        "length",
        (F.col("first_rank") + F.row_number().over(window_spec) - 1).alias("rank"),
    )
    return materialize(ranked), cumulative_counts[-1]
