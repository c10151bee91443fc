"""Operators for meter hierarchies and groups of sources that share assets."""

from pyspark.sql import DataFrame

from meterfold.operators.graph import (
    find_connected_components,
    aggregate_descendants,
    find_nearest_targets,
)
from meterfold.operators.relational import aggregate, skew_join
from meterfold.operators.rollup import join_tags
from meterfold.operators.usage import (
    compute_day_totals,
    compute_series_totals,
    filter_tags_by_key,
)
from meterfold.periods import Calendar
from meterfold.schemas import TAG
from meterfold.scope import Scope, filter_by_channel
from meterfold.sources.scratch import materialize

PARENT_KEY = "parent"
ASSET_KEY = "asset"


def parent_links(tags: DataFrame, channel: str) -> DataFrame:
    """Return the distinct edges from a meter (``node``) to its upstream meter (``parent``)."""
    parent_tags = filter_tags_by_key(filter_by_channel(tags, channel), PARENT_KEY)
    return parent_tags.selectExpr("source_id AS node", "tag_value AS parent").distinct()


def find_submeter_excess(
    measurements: DataFrame, tags: DataFrame, channel: str, calendar: Calendar
) -> DataFrame:
    """Find the days on which the total of a meter's direct submeters exceeds its own total."""
    links = (
        parent_links(tags, channel)
        .filter("node != parent")
        .toDF("source_id", "parent_id")
    )
    parents = aggregate(links, ["parent_id"], "count(*) AS child_count")
    # Add each parent to its children's group. Only the parent row has a non-null ``child_count``.
    group_members = links.unionByName(
        parents.selectExpr("*", "parent_id AS source_id"), allowMissingColumns=True
    )
    totals = compute_day_totals(filter_by_channel(measurements, channel), calendar)
    return aggregate(
        skew_join(totals, group_members, ["source_id"]),
        ["parent_id", "usage_day"],
        "sum(total) FILTER (WHERE child_count IS NOT NULL) AS parent_sum",
        "sum(total) FILTER (WHERE child_count IS NULL) AS children_sum",
        "max(child_count) AS child_count",
        "count_if(child_count IS NULL) AS reporting_children",
    ).filter("round(children_sum, 4) > round(parent_sum, 4)")


def net_rollup(
    measurements: DataFrame, tags: DataFrame, links: DataFrame, scope: Scope
) -> DataFrame:
    """Compute each tag's gross usage and its net usage after subtracting submeters.

    A plain rollup double-counts usage when a meter and its submeter share a tag; ``net_sum`` does
    not. A submeter's usage is split equally among its parents. Duplicate tags contribute to the
    sums once per occurrence, but each meter is counted only once in ``source_count``.
    """
    totals = materialize(compute_series_totals(scope.select(measurements)))
    links = links.filter("node != parent").withColumnRenamed("node", "source_id")
    submeters = totals.join(
        aggregate(links, ["source_id"], "count(*) AS parents"), "source_id"
    )
    downstream_usage = aggregate(
        skew_join(links, submeters, ["source_id"]), ["parent"], "sum(total / parents)"
    ).toDF("source_id", "passed_on")
    meters = totals.join(downstream_usage, "source_id", "left").fillna(0, ["passed_on"])
    return aggregate(
        join_tags(meters, tags),
        TAG,
        "count(*) AS source_count",
        "sum(total * copies) AS gross_sum",
        "sum(passed_on * copies) AS passed_on_sum",
        "sum((total - passed_on) * copies) AS net_sum",
    )


def tree_rollup(measurements: DataFrame, tags: DataFrame, scope: Scope) -> DataFrame:
    """Compute each parent meter's own usage and the total usage of its distinct descendants."""
    totals = materialize(
        compute_series_totals(scope.select(measurements)).selectExpr(
            "source_id AS node", "total"
        )
    )
    descendants = aggregate_descendants(parent_links(tags, scope.channel), totals)
    return descendants.join(
        totals.withColumnRenamed("total", "own_sum"), "node", "left"
    ).selectExpr(
        "node AS parent_id",
        "size AS descendant_count",
        "depth",
        "own_sum",
        "total AS below_sum",
    )


def resolve_inherited_values(tags: DataFrame, channel: str, tag_key: str) -> DataFrame:
    """Resolve missing submeter tag values from the nearest ancestor with a value for ``tag_key``.

    ``donor_id``, ``hops`` and ``tag_value`` are null if no such ancestor is reachable.
    """
    links = parent_links(tags, channel)
    direct_values = aggregate(
        filter_tags_by_key(filter_by_channel(tags, channel), tag_key).filter(
            "tag_value != ''"
        ),
        ["source_id"],
        "min(tag_value) AS tag_value",
    ).withColumnRenamed("source_id", "target")
    inherited = skew_join(
        find_nearest_targets(links, direct_values.select("target")),
        direct_values,
        ["target"],
    )
    return (
        links.select("node")
        .subtract(direct_values.select("target"))
        .join(inherited, "node", "left")
        .selectExpr("node AS source_id", "tag_value", "target AS donor_id", "hops")
    )


def asset_groups(tags: DataFrame) -> DataFrame:
    """Group sources connected by shared assets, using the minimum source ID as the group ID.

    Sources are linked to each asset's minimum source ID rather than pairwise, so the edge count
    grows linearly with the number of sources that share an asset.
    """
    source_assets = (
        filter_tags_by_key(tags, ASSET_KEY)
        .filter("tag_value != ''")
        .selectExpr("source_id AS node", "tag_value AS asset")
        .distinct()
    )
    anchors = aggregate(source_assets, ["asset"], "min(node) AS anchor")
    edges = materialize(
        skew_join(source_assets, anchors, ["asset"]).select("node", "anchor")
    )
    members = (
        aggregate(edges, ["node"], "count_if(node = anchor) AS anchored_assets")
        .join(find_connected_components(edges), "node", "left")
        .selectExpr(
            "node AS source_id", "coalesce(root, node) AS group_id", "anchored_assets"
        )
    )
    group_sizes = aggregate(
        members,
        ["group_id"],
        "count(*) AS source_count",
        "sum(anchored_assets) AS asset_count",
    )
    return skew_join(members, group_sizes, ["group_id"]).select(
        "source_id", "group_id", "source_count", "asset_count"
    )
