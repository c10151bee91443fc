"""Graph traversals over links between meters, supporting arbitrary depth and cycles.

Chains of single-parent nodes are traversed by pointer jumping (binary lifting). Frontier search is
used only for *forks*, the nodes with multiple parents, over edges that contract those chains.
Each iteration is checkpointed to shared storage, so losing an executor recomputes only one step.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterfold.operators.relational import aggregate, skew_join
from meterfold.sources.scratch import iterate_until_converged, materialize

_SUBTREE_AGGS = ("sum(size) AS size", "max(depth) AS depth", "sum(total) AS total")
_MIN_DEPTH_AGG = "min(depth) AS depth"
_SHORTCUT_ROWS_PER_LINK = 32


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given undirected edges (two columns).

    Returns ``node`` and ``root``, omitting rows where the two are equal. Implements the
    alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never exceeds that of the input, and the
    neighbours of a high-degree node are only combined through aggregations.
    """
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )

    def contract(edges: DataFrame) -> DataFrame:
        return _small_star(_large_star(edges))

    return iterate_until_converged(contract(edges), contract, "moved").selectExpr(
        "high AS node", "low AS root"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    min_neighbours = aggregate(edges, ["high"], "min(low) AS least").withColumnRenamed(
        "high", "low"
    )
    return skew_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its smallest lower neighbour."""
    min_neighbours = aggregate(edges, ["high"], "min(low) AS least")
    rewired_edges = skew_join(edges, min_neighbours, ["high"]).selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )
    return aggregate(rewired_edges, ["high", "low"], "bool_or(moved) AS moved")


def aggregate_descendants(edges: DataFrame, totals: DataFrame) -> DataFrame:
    """Aggregate each non-leaf node's descendants, given distinct ``node`` to ``parent`` edges.

    ``size`` is the descendant count, ``depth`` the maximum shortest-path distance from a descendant
    and ``total`` the sum of their ``totals``. Cycles and multiple parents are supported.

    A full transitive closure would be quadratic in chain length. Only a *junction*, a node that
    has multiple parents or lies on a cycle, introduces multiple paths to an ancestor. The subtrees
    between junctions are therefore pre-aggregated to one row per node, and only junctions are
    paired with their ancestors, each representing its whole subtree.
    """
    chain_edges, fork_edges = _split_by_parent_count(edges)
    jump_tables, chain_cycle_nodes = _build_jump_tables(chain_edges)
    chain_ends = _find_chain_ends(jump_tables)
    contracted = _contract_chains(fork_edges, chain_ends)
    forks = fork_edges.select("node").distinct()
    fork_paths = _find_shortest_paths(
        forks,
        contracted.join(forks.toDF("target"), "target", "left_semi"),
        ["origin", "node"],
    )

    def propagate_upward(df: DataFrame, keys: list[str], *agg_exprs: str) -> DataFrame:
        """Copy each row to every node up its chain, keeping the original, and aggregate by keys."""
        for level, jumps in enumerate(jump_tables):
            df = aggregate(_expand_by_jumps(df, jumps, 2**level), keys, *agg_exprs)
        return materialize(df)

    def init_subtree_stats(nodes: DataFrame) -> DataFrame:
        node_totals = nodes.join(totals, "node", "left")
        return node_totals.selectExpr("node", "1L AS size", "0 AS depth", "total")

    return_paths = fork_paths.selectExpr("origin AS target", "node")
    cycle_edges = contracted.join(return_paths, ["target", "node"], "left_semi")
    fork_cycle_nodes = propagate_upward(
        cycle_edges.selectExpr("parent AS node", "0 AS depth"), ["node"], _MIN_DEPTH_AGG
    )
    junctions = materialize(
        forks.union(chain_cycle_nodes).union(fork_cycle_nodes.select("node")).distinct()
    )
    tree_edges = chain_edges.join(junctions, "node", "left_anti")

    # A junction's ancestors lie on its own chain and on the chains above its reachable forks.
    first_forks = junctions.join(chain_ends, "node", "left").selectExpr(
        "node AS junction",
        "coalesce(target, node) AS origin",
        "coalesce(hops, 0) AS approach",
    )
    chain_entry_points = (
        first_forks.join(fork_paths, "origin")
        .join(fork_edges, "node")
        .selectExpr("junction", "target AS node", "approach + hops + 1 AS depth")
        .union(junctions.selectExpr("node", "node", "0"))
    )
    junction_ancestors = propagate_upward(
        chain_entry_points, ["junction", "node"], _MIN_DEPTH_AGG
    )
    # Sums propagated into a cycle are overcounted, but the results for cycle nodes are never read.
    subtree_stats = propagate_upward(
        init_subtree_stats(tree_edges), ["node"], *_SUBTREE_AGGS
    )

    child_stats = subtree_stats.join(tree_edges, "node").selectExpr(
        "target AS node", "size", "depth + 1 AS depth", "total"
    )
    local_stats = materialize(aggregate(child_stats, ["node"], *_SUBTREE_AGGS))
    junction_stats = (
        junction_ancestors.filter("node != junction")
        .selectExpr("junction AS node", "node AS ancestor", "depth AS hops")
        .join(init_subtree_stats(junctions).union(local_stats), "node")
        .selectExpr("ancestor AS node", "size", "depth + hops AS depth", "total")
    )
    return aggregate(local_stats.union(junction_stats), ["node"], *_SUBTREE_AGGS)


def find_nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the nearest ``target`` for each ``node`` that can reach one of ``targets`` (one column).

    Also returns the distance in ``hops``; ties go to the smallest target. Target nodes themselves
    are omitted. The best match propagates down from the targets, so each step has one row per node.
    """
    targets = targets.toDF("node")
    chain_edges, fork_edges = _split_by_parent_count(
        edges.join(targets, "node", "left_anti")
    )
    chain_ends = _find_chain_ends(_build_jump_tables(chain_edges)[0])
    contracted = _contract_chains(fork_edges, chain_ends)
    reversed_edges = contracted.selectExpr("target AS node", "node AS target", "hops")
    paths = _find_shortest_paths(targets, reversed_edges, ["node"])
    chain_end_paths = paths.selectExpr("node AS target", "origin", "hops AS beyond")
    chain_paths = chain_ends.join(chain_end_paths, "target").selectExpr(
        "node", "origin", "hops + beyond"
    )
    return (
        paths.filter("hops > 0")
        .selectExpr("node", "origin AS target", "hops")
        .union(chain_paths)
    )


def _split_by_parent_count(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``node`` to ``target`` edges of single-parent nodes and of forks, separately."""
    edges = edges.filter("node != parent").selectExpr("node", "parent AS target")
    fork_flags = aggregate(edges, ["node"], "count(*) > 1 AS forked")
    flagged_edges = materialize(skew_join(edges, fork_flags, ["node"]))
    return flagged_edges.filter("NOT forked").drop("forked"), flagged_edges.filter(
        "forked"
    ).drop("forked")


def _build_jump_tables(chain_edges: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Build jump tables for 1, 2, 4, ... single-parent hops, enough to span the longest chain.

    Also returns the nodes on cycles, which both start and end jumps of every length.
    """
    tables = [chain_edges]
    path_length_bound = math.inf
    previous_count = None
    while True:
        jumps, max_hops = tables[-1], 2 ** len(tables) - 1
        interior_nodes = jumps.select("node").intersect(jumps.select("target"))
        count = interior_nodes.count()
        # A path contributes one interior node for each edge by which it exceeds max_hops.
        path_length_bound = min(path_length_bound, max_hops + count)
        if count in (0, previous_count) and max_hops >= path_length_bound:
            return tables, interior_nodes
        next_jumps = jumps.selectExpr("node AS target", "target AS beyond")
        doubled_jumps = jumps.join(next_jumps, "target").selectExpr(
            "node", "beyond AS target"
        )
        tables.append(materialize(doubled_jumps))
        previous_count = count


def _find_chain_ends(jump_tables: list[DataFrame]) -> DataFrame:
    """Find the chain end (``target``) and its distance in ``hops`` per single-parent ``node``.

    A chain that enters a cycle ends at an arbitrary node on that cycle.
    """
    paths = jump_tables[0].selectExpr("node", "node AS target", "0 AS hops")
    for level, jumps in reversed(list(enumerate(jump_tables))):
        next_jumps = jumps.selectExpr("node AS target", "target AS beyond")
        paths = paths.join(next_jumps, "target", "left").selectExpr(
            "node",
            "coalesce(beyond, target) AS target",
            f"hops + if(beyond IS NULL, 0, {2**level:d}) AS hops",
        )
    return materialize(paths)


def _contract_chains(fork_edges: DataFrame, chain_ends: DataFrame) -> DataFrame:
    """Extend each edge from a fork to a ``parent`` to the end (``target``) of the parent's chain."""
    parent_chain_ends = chain_ends.withColumnRenamed("node", "parent")
    return (
        fork_edges.withColumnRenamed("target", "parent")
        .join(parent_chain_ends, "parent", "left")
        .selectExpr(
            "node",
            "parent",
            "coalesce(target, parent) AS target",
            "1 + coalesce(hops, 0) AS hops",
        )
    )


def _find_shortest_paths(
    origins: DataFrame, edges: DataFrame, keys: list[str]
) -> DataFrame:
    """Find one shortest path from the origins per ``keys``, as ``origin``, ``node`` and ``hops``.

    Each iteration only extends the paths that the previous iteration discovered or shortened.
    """
    edges = _with_shortcuts(edges).withColumnRenamed("hops", "length")

    def relax_edges(paths: DataFrame) -> DataFrame:
        frontier = paths.filter("fresh").join(edges, "node")
        candidate_paths = paths.withColumn("fresh", F.lit(False)).union(
            frontier.selectExpr("origin", "target", "hops + length", "true")
        )
        shortest_paths = aggregate(
            candidate_paths, keys, "min(struct(hops, origin, fresh)) AS best"
        )
        return shortest_paths.select("best.origin", "node", "best.hops", "best.fresh")

    initial_paths = origins.selectExpr(
        "node AS origin", "node", "0 AS hops", "true AS fresh"
    )
    return iterate_until_converged(initial_paths, relax_edges, "fresh").drop("fresh")


def _with_shortcuts(edges: DataFrame) -> DataFrame:
    """Add multi-hop shortcut edges so that frontier search converges in fewer iterations.

    Each self-join's row count is computed first; the join runs only if it stays linear in the input.
    """
    edges = materialize(edges.select("node", "target", "hops"))
    count, previous_count = edges.count(), 0
    max_join_size = _SHORTCUT_ROWS_PER_LINK * count
    while count > previous_count:
        out_degrees = aggregate(edges, ["node"], "count(*) AS exits").withColumnRenamed(
            "node", "target"
        )
        join_size = (
            edges.join(out_degrees, "target").selectExpr("sum(exits)").first()[0]
        )
        if join_size is None or join_size > max_join_size:
            break
        next_edges = edges.selectExpr(
            "node AS target", "target AS beyond", "hops AS further"
        )
        shortcuts = edges.join(next_edges, "target").selectExpr(
            "node", "beyond", "hops + further"
        )
        edges = materialize(
            aggregate(edges.union(shortcuts), ["node", "target"], "min(hops) AS hops")
        )
        count, previous_count = edges.count(), count
    return edges


def _expand_by_jumps(df: DataFrame, jumps: DataFrame, jump_length: int) -> DataFrame:
    """Return each row plus a copy at each ``target`` of its node, ``jump_length`` hops deeper."""
    exploded = df.selectExpr("*", "explode(array(false, true)) AS moves")
    return (
        exploded.join(
            jumps.selectExpr("node", "target", "true AS moves"),
            ["node", "moves"],
            "left",
        )
        .filter("NOT moves OR target IS NOT NULL")
        .withColumns(
            {
                "node": F.coalesce("target", "node"),
                "depth": F.expr(f"depth + if(moves, {jump_length:d}, 0)"),
            }
        )
    )
