"""Tag registry data quality: coverage, conflicts, spelling variants, diffs and a pivoted view."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterfold.functions.fields import trimmed, remove_parentheses
from meterfold.functions.spelling import normalize_text
from meterfold.operators.parsing import TAG_FIELDS, parse_tag_lines
from meterfold.operators.relational import aggregate, skew_join
from meterfold.operators.usage import compute_series_totals
from meterfold.periods import Period
from meterfold.schemas import SERIES_KEY, TAG
from meterfold.sources.scratch import materialize

_TEXT_AFTER_FOURTH_FIELD = r"\A(?:[^,]*+,){4}[\x00-\x20,]*+[^\x00-\x20,]"


def find_lossy_tag_lines(export_lines: DataFrame) -> DataFrame:
    """Find lines that the tuple text format would reject, truncate (``cut``) or strip of ``parentheses``."""
    loss_type = f"""CASE WHEN problem IS NOT NULL THEN 'rejected'
                    WHEN line_text RLIKE r'{_TEXT_AFTER_FOURTH_FIELD}' THEN 'cut'
                    WHEN concat({", ".join(TAG_FIELDS)}) RLIKE '[()]' THEN 'parentheses' END"""
    parsed_value = trimmed(remove_parentheses("tag_value"))
    return (
        parse_tag_lines(export_lines)
        .selectExpr("line_id", f"{loss_type} AS loss", f"{parsed_value} AS value_read")
        .filter("loss IS NOT NULL")
    )


def compare_tag_counts(old_tags: DataFrame, new_tags: DataFrame) -> DataFrame:
    """Count each distinct tag row in both snapshots, as ``old_copies`` and ``new_copies``."""
    all_tags = old_tags.selectExpr(*TAG_FIELDS, "false AS is_new").union(
        new_tags.selectExpr(*TAG_FIELDS, "true")
    )
    return aggregate(
        all_tags,
        TAG_FIELDS,
        "count_if(NOT is_new) AS old_copies",
        "count_if(is_new) AS new_copies",
    )


def diff_tags(old_tags: DataFrame, new_tags: DataFrame) -> DataFrame:
    """Return the ``added`` and ``removed`` tags; ``key_on_both_sides`` flags a changed value."""
    tag_counts = compare_tag_counts(old_tags, new_tags)
    join_keys = [*SERIES_KEY, "tag_key"]
    key_presence = aggregate(
        tag_counts,
        join_keys,
        "max(old_copies) > 0 AND max(new_copies) > 0 AS key_on_both_sides",
    )
    changed_tags = tag_counts.filter("old_copies = 0 OR new_copies = 0")
    return skew_join(changed_tags, key_presence, join_keys).selectExpr(
        *TAG_FIELDS,
        "if(old_copies = 0, 'added', 'removed') AS change",
        "key_on_both_sides",
    )


def compute_tag_coverage(measurements: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute covered and uncovered source counts and usage per channel and tag key.

    Uncovered usage is the channel total minus covered usage. To avoid losing precision when
    subtracting large sums, totals are summed as decimals, with the remainder kept as a double.
    """
    series_totals = materialize(
        compute_series_totals(measurements)
        .selectExpr("*", "coalesce(try_cast(total AS DECIMAL(26, 9)), 0) AS exact")
        .selectExpr("*", "total - double(exact) AS rest")
    )
    agg_templates = (
        "count(*) AS {}_sources",
        "sum(exact) AS {}_exact",
        "sum(rest) AS {}_rest",
    )
    channel_totals = aggregate(
        series_totals,
        ["channel"],
        *(template.format("all") for template in agg_templates),
    )
    tagged_totals = skew_join(
        tags.filter("tag_value IS NOT NULL").distinct(), series_totals, SERIES_KEY
    )
    group_keys = ["channel", "tag_key"]
    value_counts = aggregate(
        tagged_totals, group_keys, "count(DISTINCT tag_value) AS value_count"
    )
    covered_totals = aggregate(
        tagged_totals.drop("tag_value").dropDuplicates([*group_keys, "source_id"]),
        group_keys,
        "sum(total) AS covered_sum",
        *(template.format("covered") for template in agg_templates),
    )
    uncovered_sum = "double(all_exact - covered_exact) + (all_rest - covered_rest)"
    return skew_join(
        covered_totals.join(value_counts, group_keys), channel_totals, ["channel"]
    ).selectExpr(
        *group_keys,
        "value_count",
        "covered_sources",
        "all_sources - covered_sources AS uncovered_sources",
        "covered_sum",
        f"if(all_sources = covered_sources, 0, {uncovered_sum}) AS uncovered_sum",
    )


def find_unmatched_series(
    measurements: DataFrame, tags: DataFrame, period: Period
) -> DataFrame:
    """Find series dropped from a period's rollup: ``untagged``, ``silent`` or ``never_reported``."""
    series_activity = aggregate(
        measurements.withColumn("in_period", period.contains()),
        SERIES_KEY,
        "count_if(in_period) AS period_rows",
        "max(measured_at) AS last_measured_at",
    )
    return (
        series_activity.join(
            aggregate(tags, SERIES_KEY, "count(*) AS kept_tags"),
            list(SERIES_KEY),
            "full",
        )
        .fillna(0, ["period_rows", "kept_tags"])
        .filter("(period_rows = 0) != (kept_tags = 0)")
        .selectExpr(
            *SERIES_KEY,
            """CASE WHEN kept_tags = 0 THEN 'untagged'
                    WHEN last_measured_at IS NULL THEN 'never_reported'
                    ELSE 'silent' END AS status""",
            "period_rows",
            "kept_tags",
            "last_measured_at",
        )
    )


def find_tag_conflicts(tags: DataFrame) -> DataFrame:
    """Find series with multiple values for a tag key, and pick the value used by the most sources."""
    series_tag_cols = [*SERIES_KEY, "tag_key"]
    channel_tag_cols = ["channel", *TAG]
    distinct_tags = materialize(tags.distinct())
    conflicts = aggregate(
        distinct_tags, series_tag_cols, "count(*) AS value_count"
    ).filter("value_count > 1")
    source_counts = aggregate(distinct_tags, channel_tag_cols, "count(*) AS sources")
    return aggregate(
        skew_join(
            skew_join(distinct_tags, conflicts, series_tag_cols),
            source_counts,
            channel_tag_cols,
        ),
        [*series_tag_cols, "value_count"],
        "sort_array(collect_list(tag_value)) AS tag_values",
        "min(struct(-sources, tag_value)).tag_value AS likely_value",
    )


def find_spelling_variants(tags: DataFrame) -> DataFrame:
    """Map tags that differ only in case, whitespace or Unicode form to their most common spelling."""
    normalized_cols = ["folded_key", "folded_value"]
    source_counts = aggregate(
        tags.filter("tag_value IS NOT NULL"),
        TAG,
        "count(DISTINCT source_id) AS source_count",
    )
    # Materialize so that normalization runs once per distinct spelling, not once per tag row.
    spellings = materialize(
        source_counts.withColumns(
            {
                "folded_key": normalize_text("tag_key"),
                "folded_value": normalize_text("tag_value"),
            }
        )
    )
    variant_groups = aggregate(
        spellings,
        normalized_cols,
        "count(*) AS spellings",
        "min(struct(-source_count, tag_key, tag_value)) AS best",
    ).filter("spellings > 1")
    return skew_join(spellings, variant_groups, normalized_cols).selectExpr(
        *TAG, "source_count", "best.tag_key AS best_key", "best.tag_value AS best_value"
    )


def normalize_tag_spelling(tags: DataFrame) -> DataFrame:
    """Rewrite tags to their most common spelling. A series with two spellings gets a duplicate tag."""
    return skew_join(tags, find_spelling_variants(tags), TAG, "left").selectExpr(
        *SERIES_KEY,
        "coalesce(best_key, tag_key) AS tag_key",
        "coalesce(best_value, tag_value) AS tag_value",
    )


def build_series_profiles(tags: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot tags to one row per series; ``columns`` maps each key to the column for its minimum value.

    All other tags are listed in ``other_tags`` as ``key=value``.
    """
    key, value = F.col("tag_key"), F.col("tag_value")
    pivot_aggs = [
        F.min(F.when(key == name, value)).alias(alias)
        for name, alias in columns.items()
    ]
    other_tag = F.when(
        ~key.isin(list(columns)), F.expr("concat(tag_key, '=', tag_value)")
    )
    return (
        tags.distinct()
        .groupBy(*SERIES_KEY)
        .agg(
            *pivot_aggs,
            F.sort_array(F.collect_set(other_tag)).alias("other_tags"),
            F.expr("count(tag_value) AS tag_count"),
        )
    )
