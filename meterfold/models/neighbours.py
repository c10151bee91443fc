"""Approximate nearest-neighbour search for sources with correlated daily usage.

The correlation of two sources is the dot product of their centred, normalized daily totals. Sorting
by the signs of random projections (Charikar, 2002) places correlated sources close together. Each
ordering is split into equal-sized blocks, regardless of skew in the patterns, and each block emits
only the top k matches per source. These are refined using neighbours of neighbours (Dong et al.,
"Efficient K-Nearest Neighbor Graph Construction", 2011). Passes repeat with new orderings until the
matches are within tolerance of an exact search for a sample of the sources.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterfold.errors import MeterfoldError
from meterfold.operators.ordered import OrderedGroups
from meterfold.operators.relational import aggregate, get_top_n_per_group
from meterfold.operators.usage import compute_day_totals
from meterfold.scope import Scope
from meterfold.sources.scratch import materialize

_MATCHES_SCHEMA = "source_id string, similar_id string, correlation double"

_ORDERINGS_PER_PASS = 4
# A sort key is the projections' sign bits, then hash bits that break ties between equal patterns.
_SIGN_BITS = 32
_HASH_BITS = 20


def build_daily_patterns(measurements: DataFrame, scope: Scope) -> DataFrame:
    """Build a unit-length ``pattern`` per source, skipping incomplete or constant series."""
    day_count = len(scope.period.days)
    sources = aggregate(
        compute_day_totals(scope.select(measurements), scope.calendar, decimals=6),
        ["source_id"],
        "sort_array(collect_list(struct(usage_day, total))).total AS totals",
        "avg(total) AS mean",
        "sqrt(var_pop(total) * count(*)) AS length",
    )
    return sources.filter(
        f"size(totals) = {day_count} AND array_min(totals) < array_max(totals)"
    ).selectExpr(
        "source_id", "transform(totals, total -> (total - mean) / length) AS pattern"
    )


def find_nearest_neighbours(
    patterns: DataFrame,
    k: int = 5,
    tolerance: float = 0.03,
    block_size: int = 2048,
    sample_size: int = 400,
    min_fraction: float = 0.96,
) -> DataFrame:
    """Return ``k`` neighbours per source by descending correlation. Correlations are exact.

    The search is validated on ``sample_size`` sources sampled by hash. It stops when, for at least
    ``min_fraction`` of them, the neighbours' mean correlation is within ``tolerance`` of the exact
    top-k mean. Raises ``MeterfoldError`` if a pass makes no improvement before then. The block size
    grows with the square root of the number of sources, up to ``block_size``.
    """
    if block_size < 2 * (k + 1):
        raise ValueError(
            "a block must hold at least twice the sources that are asked for"
        )
    patterns = materialize(patterns)
    n_sources = patterns.count()
    n_blocks = math.ceil(
        n_sources / np.clip(8 * math.sqrt(n_sources), 2 * (k + 1), block_size)
    )
    neighbours = _top_k_matches(
        patterns.sparkSession.createDataFrame([], _MATCHES_SCHEMA).limit(0), k
    )
    if n_sources < 2:
        return neighbours
    exact_means = materialize(_exact_top_k_means(patterns, k, sample_size))
    seed, total = 0, -math.inf
    while True:
        ranked = _rank_by_orderings(patterns, seed, _ORDERINGS_PER_PASS).join(
            patterns, "source_id"
        )
        blocked = ranked.selectExpr(
            "*", f"(rank - 1) * {n_blocks} DIV {n_sources} AS block"
        )
        matches = neighbours.drop("place").unionByName(_top_k_in_blocks(blocked, k))
        neighbours = materialize(_top_k_matches(matches, k))
        neighbours = materialize(
            _top_k_matches(_with_two_hop_neighbours(neighbours, patterns), k)
        )
        if (
            fraction := _fraction_within_tolerance(neighbours, exact_means, tolerance)
        ) >= min_fraction:
            return neighbours
        exact_sum = "sum(CAST(nanvl(correlation, 0) AS decimal(10, 9)))"
        seed = seed + 1
        previous_total = total
        total = neighbours.selectExpr(exact_sum).first()[0]
        if total <= previous_total:
            raise MeterfoldError(
                f"pass {seed} found no better matches, and only {fraction:.0%} of the audited sources "
                "are within the tolerance; allow larger blocks or a larger tolerance"
            )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    pairs = aggregate(
        matches, ["source_id", "similar_id"], "max(correlation) AS correlation"
    )
    return get_top_n_per_group(
        pairs, ["source_id"], "correlation DESC, similar_id", k
    ).select("source_id", "place", "similar_id", "correlation")


def _with_two_hop_neighbours(neighbours: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the current matches plus each source's neighbours of neighbours."""
    candidates = (
        neighbours.selectExpr("source_id", "similar_id AS via")
        .join(neighbours.selectExpr("source_id AS via", "similar_id"), "via")
        .filter("source_id != similar_id")
        .select("source_id", "similar_id")
        .distinct()
        .join(patterns, "source_id")
        .join(
            patterns.selectExpr("source_id AS similar_id", "pattern AS other"),
            "similar_id",
        )
    )
    dot_product = "aggregate(zip_with(pattern, other, (a, b) -> a * b), 0D, (sum, part) -> sum + part)"
    return neighbours.drop("place").union(
        candidates.selectExpr(
            "source_id", "similar_id", f"greatest(least({dot_product}, 1), -1)"
        )
    )


def _rank_by_orderings(patterns: DataFrame, seed: int, n_orderings: int) -> DataFrame:
    """Return the ``rank`` of each ``source_id`` in each random-projection ``ordering``."""

    @F.arrow_udf("array<bigint>")
    def compute_simhashes(column: pa.Array) -> pa.Array:
        vectors = column.flatten().to_numpy().reshape(len(column), -1)
        shape = (vectors.shape[1], n_orderings * _SIGN_BITS)
        signs = vectors @ np.random.default_rng(seed).standard_normal(shape) > 0
        simhashes = signs.reshape(-1, _SIGN_BITS) @ (1 << np.arange(_SIGN_BITS))
        return pa.ListArray.from_arrays(
            np.arange(len(column) + 1) * n_orderings, simhashes
        )

    keyed = patterns.select("*", F.posexplode(compute_simhashes("pattern"))).selectExpr(
        "source_id",
        "pos AS ordering",
        f"shiftleft(col, {_HASH_BITS}) + pmod(xxhash64(source_id, pos, {seed}), {1 << _HASH_BITS})"
        " AS sort_key",
    )
    keyed = materialize(keyed)
    return OrderedGroups.of(keyed, ["ordering"], "sort_key").with_running_total(
        keyed, "rank", "1"
    )


def _top_k_in_blocks(blocked: DataFrame, k: int) -> DataFrame:
    def find_top_matches(block: pa.Table) -> pa.Table:
        ids, size = block["source_id"], block.num_rows
        vectors = (
            block["pattern"].combine_chunks().flatten().to_numpy().reshape(size, -1)
        )
        correlations = vectors @ vectors.T
        np.fill_diagonal(correlations, -np.inf)
        top_n = min(k, size - 1)
        source_indices = np.repeat(np.arange(size), top_n)
        neighbour_indices = np.argpartition(correlations, -top_n, axis=1)[
            :, size - top_n :
        ].ravel()
        return pa.table(
            {
                "source_id": ids.take(source_indices),
                "similar_id": ids.take(neighbour_indices),
                "correlation": correlations[source_indices, neighbour_indices].clip(
                    -1, 1
                ),
            }
        )

    return blocked.groupBy("ordering", "block").applyInArrow(
        find_top_matches, _MATCHES_SCHEMA
    )


def _exact_top_k_means(patterns: DataFrame, k: int, sample_size: int) -> DataFrame:
    """Compute the mean correlation of the exact top ``k`` neighbours for a fixed-size sample."""
    sample = patterns.orderBy(F.xxhash64("source_id")).take(sample_size)
    query_ids = [row.source_id for row in sample]
    queries = np.array([row.pattern for row in sample])
    # Keep one extra match, because each sampled source matches itself at rank 1.
    top_n = k + 1

    def find_top_correlations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        best = np.full((len(queries), top_n), -np.inf)
        for batch in batches:
            vectors = (
                batch["pattern"].flatten().to_numpy().reshape(-1, queries.shape[1])
            )
            best = np.partition(np.hstack([best, queries @ vectors.T]), -top_n, axis=1)[
                :, -top_n:
            ]
        yield pa.record_batch({"source_id": query_ids, "correlations": best.tolist()})

    partials = patterns.mapInArrow(
        find_top_correlations, "source_id string, correlations array<double>"
    ).selectExpr("source_id", "explode(correlations) AS correlation")
    neighbours = get_top_n_per_group(
        partials, ["source_id"], "correlation DESC", top_n
    ).filter("place > 1")
    return aggregate(neighbours, ["source_id"], "avg(correlation) AS ideal")


def _fraction_within_tolerance(
    neighbours: DataFrame, exact_means: DataFrame, tolerance: float
) -> float:
    gaps = aggregate(
        neighbours.join(exact_means, "source_id"),
        ["source_id"],
        "avg(ideal - correlation) AS gap",
    )
    # Floating-point error and NaNs from overflowing totals must not prevent convergence.
    return gaps.selectExpr(
        f"avg(int(nanvl(gap, 0) <= {float(tolerance)} + 1e-9))"
    ).first()[0]
