"""Association rule mining over series tags."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame

from meterfold.operators.relational import aggregate, skew_join
from meterfold.schemas import SERIES_KEY
from meterfold.sources.scratch import materialize


def mine_association_rules(
    tags: DataFrame,
    min_support: float = 0.01,
    min_baskets: int = 5,
    min_confidence: float = 0.75,
) -> DataFrame:
    """Mine association rules with FP-Growth, using one basket of ``key=value`` items per series.

    An itemset is frequent if it meets ``min_support`` and occurs in at least ``min_baskets``
    baskets. Infrequent tags are filtered out before baskets are built, to keep each basket small.
    """
    items = tags.selectExpr(
        *SERIES_KEY, "concat(tag_key, '=', tag_value) AS item"
    ).distinct()
    basket_count = tags.select(*SERIES_KEY).distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * basket_count))
    frequent_items = aggregate(items, ["item"], "count(*) AS holders").filter(
        f"holders >= {min_count}"
    )
    baskets = aggregate(
        skew_join(items, frequent_items, ["item"], "left"),
        SERIES_KEY,
        "collect_list(item) FILTER (WHERE holders IS NOT NULL) AS items",
    )
    # Subtract 0.5 from the count so that floating-point error cannot shift the threshold.
    support_threshold = min((min_count - 0.5) / max(basket_count, 1), 1.0)
    itemsets = materialize(
        FPGrowth(minSupport=support_threshold)
        .fit(baskets)
        .freqItemsets.selectExpr("sort_array(items) AS members", "freq AS basket_count")
    )
    candidate_rules = (
        itemsets.filter("size(members) > 1")
        .selectExpr("*", "explode(members) AS then_tag")
        .selectExpr(
            "array_remove(members, then_tag) AS others", "then_tag", "basket_count"
        )
    )
    consequent_counts = itemsets.filter("size(members) = 1").selectExpr(
        "members[0] AS then_tag", "basket_count AS with_tag"
    )
    return (
        candidate_rules.join(itemsets.toDF("others", "with_others"), "others")
        .join(consequent_counts, "then_tag")
        .selectExpr(
            "array_join(others, ' & ') AS if_tags",
            "then_tag",
            "basket_count",
            "basket_count / with_others AS confidence",
            f"basket_count / with_others / (with_tag / {basket_count}) AS lift",
        )
        .filter(f"confidence >= {float(min_confidence)}D")
    )
