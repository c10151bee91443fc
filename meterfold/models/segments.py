"""Predict a source's segment from its usage with Gaussian naive Bayes.

The model is a small table of means and variances, fitted in one aggregation. Sources are split into
cross-validation folds by id, and each fold is scored by a model trained only on the other folds.
"""

from pyspark.sql import DataFrame

from meterfold.operators.relational import aggregate
from meterfold.operators.usage import (
    SEGMENT_KEY,
    filter_finite_usage,
    filter_tags_by_key,
)
from meterfold.periods import Calendar

FOLDS = 5
# Fold id of the model trained on all labels, which is used to score new sources.
ALL_FOLDS = FOLDS

# Variance smoothing: prevents zero variance in a class with only a few similar sources.
_PRIOR_SQUARES = 0.05


def build_usage_features(
    measurements: DataFrame, calendar: Calendar, min_rows: int = 14
) -> DataFrame:
    """Build ``features`` per source: its overall usage level and each weekday's offset from it.

    Features are means of log totals, so spikes have little effect. Only days with a positive,
    finite total contribute to the means.
    """
    daily_totals = aggregate(
        filter_finite_usage(measurements).withColumn("usage_day", calendar.day_of()),
        ["source_id", "usage_day"],
        "count(*) AS row_count",
        "ln(nullif(nanvl(round(sum(sum_value), 6), 0), double('Infinity'))) AS log_total",
    )
    offsets = (
        f"avg(if(weekday(usage_day) = {day}, log_total, NULL)) - avg(log_total)"
        for day in range(7)
    )
    features = ", ".join(
        f"round(coalesce({expr}, 0), 9)" for expr in ["avg(log_total)", *offsets]
    )
    sources = aggregate(
        daily_totals,
        ["source_id"],
        "sum(row_count) AS row_count",
        f"array({features}) AS features",
    )
    return sources.filter(f"row_count >= {min_rows:d}").drop("row_count")


def with_known_segments(sources: DataFrame, tags: DataFrame) -> DataFrame:
    """Add each source's ``fold``, and its ``known_segment`` if it is tagged with exactly one."""
    labels = aggregate(
        filter_tags_by_key(tags, SEGMENT_KEY),
        ["source_id"],
        "if(min(tag_value) = max(tag_value), min(tag_value), NULL) AS known_segment",
    )
    return sources.join(labels, "source_id", "left").selectExpr(
        "*", f"int(pmod(xxhash64(source_id), {FOLDS})) AS fold"
    )


def fit(sources: DataFrame) -> DataFrame:
    """Fit one model per ``fold`` with that fold held out, plus one on all labelled sources.

    Every label becomes a class, regardless of how few sources have it.
    """
    train_df = (
        sources.filter("known_segment IS NOT NULL")
        .selectExpr(
            "known_segment AS segment",
            "features",
            f"explode(array_remove(sequence(0, {ALL_FOLDS}), fold)) AS fold",
        )
        .selectExpr("fold", "segment", "posexplode(features) AS (feature_no, value)")
    )
    moments = aggregate(
        train_df,
        ["fold", "segment", "feature_no"],
        "count(*) AS sources",
        "round(avg(value), 9) AS mean",
        f"round(var_pop(value) + {_PRIOR_SQUARES} / count(*) + 1e-6, 9) AS variance",
    )
    return aggregate(
        moments,
        ["fold", "segment", "sources"],
        "sort_array(collect_list(struct(feature_no, mean, variance))) AS moments",
    )


def score(sources: DataFrame, model: DataFrame) -> DataFrame:
    """Add the most likely segment and its probability; both are null without training data.

    Sources without a ``fold`` column are treated as new and scored by the model trained on all
    labels.
    """
    if "fold" not in sources.columns:
        sources = sources.selectExpr("*", f"{ALL_FOLDS} AS fold")
    neg_log_posterior = """aggregate(
        zip_with(features, moments, (x, m) -> pow(x - m.mean, 2) / m.variance + ln(m.variance)),
        -ln(sources), (total, part) -> total + part / 2)"""
    ranked = aggregate(
        sources.join(model, "fold", "left"),
        sources.columns,
        f"sort_array(collect_list(struct({neg_log_posterior} AS misfit, segment))) AS ranked",
    )
    normalizer = "aggregate(ranked, 0D, (total, one) -> total + exp(ranked[0].misfit - one.misfit))"
    return ranked.selectExpr(
        *sources.columns,
        "ranked[0].segment AS predicted_segment",
        f"round(1 / {normalizer}, 9) AS confidence",
    ).drop("features", "fold")


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute accuracy on labelled sources, along with the majority-class baseline."""
    per_label = aggregate(
        predictions.filter("known_segment IS NOT NULL"),
        ["known_segment"],
        "count(*) AS sources",
        "count_if(predicted_segment = known_segment) AS correct",
    )
    return per_label.selectExpr(
        "coalesce(sum(sources), 0) AS labelled_sources",
        "sum(correct) / sum(sources) AS accuracy",
        "max(sources) / sum(sources) AS commonest_share",
    )
