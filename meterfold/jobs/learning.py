"""Train models and write their results together with evaluation metrics.

Each job atomically writes a new ``output`` directory with one subdirectory per artifact.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterfold.models import clusters, estimates, forecast, segments
from meterfold.models.evaluation import absolute_errors
from meterfold.operators.usage import POSTAL_CODE_KEY
from meterfold.periods import Calendar
from meterfold.scope import Scope, filter_by_channel
from meterfold.sources.outputs import drafting, publish
from meterfold.sources.quarantine import Quarantine
from meterfold.sources.scratch import materialize
from meterfold.sources.tables import read_measurements, read_tags


def forecast_use(
    spark: SparkSession,
    *,
    measurements: str,
    tags: str,
    output: str,
    channel: str,
    learn_until: date,
    calendar: Calendar,
    quarantine: Quarantine,
    tag_key: str = POSTAL_CODE_KEY,
) -> DataFrame:
    """Forecast one week of usage per value of a tag key; writes ``forecasts`` and ``errors``."""
    df = filter_by_channel(read_measurements(spark, measurements), channel)
    totals = forecast.compute_daily_tag_totals(
        df, read_tags(spark, tags, quarantine), tag_key, calendar
    )
    with drafting(spark, output) as staging_dir:
        forecasts_df = forecast.forecast_days(materialize(totals), learn_until)
        saved_df = publish(forecasts_df, f"{staging_dir}/forecasts")
        publish(
            absolute_errors(saved_df, "actual", "forecast", "baseline"),
            f"{staging_dir}/errors",
        )
    return spark.read.parquet(f"{output}/forecasts")


def estimate_missing_days(
    spark: SparkSession,
    *,
    measurements: str,
    tags: str,
    output: str,
    scope: Scope,
    quarantine: Quarantine,
) -> DataFrame:
    """Estimate each source-day from the other observations; writes ``estimates`` and ``errors``."""
    df = read_measurements(spark, measurements, scope.period)
    with drafting(spark, output) as staging_dir:
        estimates_df = estimates.estimate_days(
            df, read_tags(spark, tags, quarantine), scope
        )
        saved_df = publish(estimates_df, f"{staging_dir}/estimates")
        publish(
            absolute_errors(saved_df, "observed", "estimate", "baseline"),
            f"{staging_dir}/errors",
        )
    return spark.read.parquet(f"{output}/estimates")


def cluster_profiles(
    spark: SparkSession,
    *,
    measurements: str,
    output: str,
    channel: str,
    calendar: Calendar,
    cluster_count: int = 5,
) -> DataFrame:
    """Cluster sources by weekly usage profile; writes ``mean_profiles`` and ``members``."""
    df = filter_by_channel(read_measurements(spark, measurements), channel)
    with drafting(spark, output) as staging_dir:
        assignments = clusters.assign_clusters(
            clusters.build_weekly_profiles(df, calendar), cluster_count
        )
        centroids = publish(
            clusters.mean_profiles(assignments), f"{staging_dir}/mean_profiles"
        )
        publish(
            clusters.cluster_members(assignments, centroids), f"{staging_dir}/members"
        )
    return spark.read.parquet(f"{output}/members")


def learn_segments(
    spark: SparkSession,
    *,
    measurements: str,
    tags: str,
    output: str,
    channel: str,
    calendar: Calendar,
    quarantine: Quarantine,
) -> DataFrame:
    """Train a segment classifier on usage; writes ``model``, ``predictions`` and ``accuracy``."""
    df = filter_by_channel(read_measurements(spark, measurements), channel)
    labels = filter_by_channel(read_tags(spark, tags, quarantine), channel)
    labeled_df = segments.with_known_segments(
        segments.build_usage_features(df, calendar), labels
    )
    with drafting(spark, output) as staging_dir:
        features_df = materialize(labeled_df)
        model = publish(segments.fit(features_df), f"{staging_dir}/model")
        predictions = publish(
            segments.score(features_df, model), f"{staging_dir}/predictions"
        )
        publish(segments.accuracy(predictions), f"{staging_dir}/accuracy")
    return spark.read.parquet(f"{output}/predictions")


def score_segments(
    spark: SparkSession,
    *,
    measurements: str,
    model: str,
    channel: str,
    calendar: Calendar,
) -> DataFrame:
    """Predict segments for new sources using a model saved by ``learn_segments``."""
    df = filter_by_channel(read_measurements(spark, measurements), channel)
    return segments.score(
        segments.build_usage_features(df, calendar), spark.read.parquet(model)
    )
