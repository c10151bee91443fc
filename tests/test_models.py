"""Tests that models outperform their baselines on held-out data without data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterfold import MeterfoldError, schemas
from meterfold.jobs import learning
from meterfold.models import (
    clusters,
    estimates,
    forecast,
    neighbours,
    segments,
    suspects,
)
from meterfold.plans.snapshot import Snapshot
from meterfold.scope import filter_by_channel
from tests.builders import (
    APRIL_GAS,
    CALENDAR,
    NAN,
    STRICT_QUARANTINE,
    day_end,
    read_files_recursively,
    make_df,
    make_measurement,
    stopped_at,
)
from tests.comparison import assert_same_rows, run_sql

TRAINING_END_DATE = date(2016, 5, 8)
DAILY_GAS_SQL = """(
    SELECT source_id,
           CAST(measured_at + INTERVAL 2 HOUR - INTERVAL 1 MICROSECOND AS DATE) AS usage_day,
           sum(sum_value) AS total
    FROM daily_measurements WHERE channel = 'GDT' AND isfinite(sum_value) GROUP BY ALL)"""
APRIL_DAILY_GAS_SQL = (
    f"(FROM {DAILY_GAS_SQL} WHERE usage_day BETWEEN '2016-04-01' AND '2016-04-30')"
)


@pytest.fixture
def folder(snapshots):
    return snapshots["sample"]


@pytest.fixture
def data(spark, folder):
    return Snapshot(spark, folder)


@pytest.fixture
def inputs(data, at):
    return {
        "measurements": data.location("daily_measurements"),
        "tags": data.location("source_tags"),
        "output": at("out"),
        "quarantine": STRICT_QUARANTINE,
    }


def fetch_sql_rows(folder, query):
    return [tuple(row.values()) for row in run_sql(folder, query).to_pylist()]


def read_total_errors(spark, at) -> dict[str, float]:
    return dict(
        spark.read.parquet(at("out/errors"))
        .select("prediction", "total_error")
        .collect()
    )


def test_forecast_outperforms_mean_baseline(spark, at, folder, inputs):
    forecast_df = learning.forecast_use(
        spark, **inputs, channel="GDT", learn_until=TRAINING_END_DATE, calendar=CALENDAR
    )
    errors = read_total_errors(spark, at)
    assert errors["forecast"] < 0.7 * errors["baseline"]
    query = f"""
        WITH totals AS (
            SELECT tag_value, usage_day, sum(total) AS total FROM {DAILY_GAS_SQL}
            JOIN (SELECT DISTINCT * FROM source_tags) USING (source_id)
            WHERE channel = 'GDT' AND tag_key = 'zipCode' AND tag_value IS NOT NULL GROUP BY ALL
        ), learned AS (
            SELECT tag_value, avg(total) AS baseline,
                   DATE '{TRAINING_END_DATE}' + unnest([1, 2, 3, 4, 5, 6, 7]) AS usage_day
            FROM totals WHERE totals.usage_day <= '{TRAINING_END_DATE}'
            GROUP BY tag_value HAVING count(*) >= 28)
        SELECT tag_value, usage_day, baseline, total
        FROM learned LEFT JOIN totals USING (tag_value, usage_day)"""
    assert_same_rows(forecast_df.drop("forecast"), fetch_sql_rows(folder, query))


def test_job_interrupted_between_outputs_can_be_rerun(spark, at, inputs):
    kwargs = {
        **inputs,
        "channel": "GDT",
        "learn_until": TRAINING_END_DATE,
        "calendar": CALENDAR,
    }
    with stopped_at(learning, "absolute_errors"):
        learning.forecast_use(spark, **kwargs)
    assert read_files_recursively(at(".")) == {}
    learning.forecast_use(spark, **kwargs)
    assert set(read_total_errors(spark, at)) == {"forecast", "baseline"}


def test_future_data_does_not_leak_into_forecast(data):
    gas_df = filter_by_channel(data.measurements(), "GDT")
    totals = forecast.compute_daily_tag_totals(gas_df, data.tags(), "zipCode", CALENDAR)
    assert_same_rows(
        forecast.forecast_days(totals, TRAINING_END_DATE).drop("actual"),
        forecast.forecast_days(
            totals.where(totals.usage_day <= TRAINING_END_DATE), TRAINING_END_DATE
        ).drop("actual"),
    )


def test_estimates_outperform_leave_one_out_mean(spark, at, folder, inputs):
    estimates_df = learning.estimate_missing_days(spark, **inputs, scope=APRIL_GAS)
    errors = read_total_errors(spark, at)
    assert errors["estimate"] < 0.8 * errors["baseline"]
    query = f"""
        SELECT source_id, CAST(wanted AS DATE), max(total) FILTER (usage_day = wanted),
               avg(total) FILTER (usage_day <> wanted)
        FROM (SELECT *, unnest(range(DATE '2016-04-01', DATE '2016-05-01', INTERVAL 1 DAY))
                        AS wanted
              FROM {APRIL_DAILY_GAS_SQL})
        GROUP BY ALL HAVING count(*) >= 10"""
    assert_same_rows(estimates_df.drop("estimate"), fetch_sql_rows(folder, query))


def test_daily_value_does_not_leak_into_its_own_estimate(data):
    df = data.measurements()
    source_id = (
        APRIL_GAS.select(df)
        .groupBy("source_id")
        .count()
        .orderBy(F.desc("count"))
        .first()[0]
    )
    is_target = (df.source_id == source_id) & (CALENDAR.day_of() == date(2016, 4, 12))

    def estimate_target_day(measurements):
        estimates_df = estimates.estimate_days(measurements, data.tags(), APRIL_GAS)
        return (
            estimates_df.where(
                f"source_id = '{source_id}' AND usage_day = '2016-04-12'"
            )
            .first()
            .estimate
        )

    inflated_df = df.withColumn(
        "sum_value", F.when(is_target, 1e12).otherwise(df.sum_value)
    )
    assert (
        estimate_target_day(df)
        == estimate_target_day(inflated_df)
        == estimate_target_day(df.where(~is_target))
    )


def test_clusters_are_compact_stable_and_deterministic(spark, at, data):
    assignments_df = learning.cluster_profiles(
        spark,
        measurements=data.location("daily_measurements"),
        output=at("out"),
        channel="GDT",
        calendar=CALENDAR,
    )
    gas_df = filter_by_channel(data.measurements(), "GDT")
    profiles = clusters.build_weekly_profiles(gas_df.repartition(3), CALENDAR)
    pdf = assignments_df.join(profiles, "source_id").toPandas()
    points = np.stack(pdf.profile)
    labels = pdf.cluster.to_numpy()
    centroids = np.stack(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(pdf.distance, distances[np.arange(len(pdf)), labels])
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert np.sum(pdf.distance**2) <= 0.5 * np.sum((points - points.mean(axis=0)) ** 2)
    assert spark.read.parquet(at("out/mean_profiles")).count() == 5
    assert_same_rows(
        clusters.assign_clusters(profiles).select("source_id", "cluster"),
        assignments_df.select("source_id", "cluster"),
    )


def test_weekly_profile_requires_positive_usage_on_every_day_of_week(spark):
    rows = [
        make_measurement("whole", day, 3.0 if day in (9, 10) else 1.0)
        for day in range(4, 12)
    ]
    rows += [make_measurement("whole", 12, NAN), make_measurement("whole", 13, -5.0)]
    rows += [make_measurement("short", day, float(day - 4)) for day in range(4, 11)]
    (result,) = clusters.build_weekly_profiles(
        make_df(spark, rows, schemas.MEASUREMENTS), CALENDAR
    ).collect()
    assert result.profile == pytest.approx(np.array([1, 1, 1, 1, 1, 3, 3]) / 11)


def test_segment_model_outperforms_baseline_and_scores_after_reload(spark, at, inputs):
    gas_kwargs = {"channel": "GDT", "calendar": CALENDAR}
    predictions = learning.learn_segments(spark, **inputs, **gas_kwargs)
    metrics = spark.read.parquet(at("out/accuracy")).first()
    assert metrics.accuracy > metrics.commonest_share + 0.2
    assert (
        predictions.where("confidence BETWEEN 0 AND 1").count() == predictions.count()
    )

    scored_df = learning.score_segments(
        spark, measurements=inputs["measurements"], model=at("out/model"), **gas_kwargs
    )
    matching_df = scored_df.join(predictions, ["source_id", "predicted_segment"])
    assert matching_df.count() > 0.8 * predictions.count()


def test_label_does_not_leak_into_its_own_prediction(data):
    features = segments.build_usage_features(
        filter_by_channel(data.measurements(), "GDT"), CALENDAR
    )
    sources = segments.with_known_segments(
        features, filter_by_channel(data.tags(), "GDT")
    ).cache()
    is_target = (
        F.col("source_id")
        == sources.where("known_segment = 'office'").first().source_id
    )

    def predict_target(labelled_df):
        scored_df = segments.score(labelled_df, segments.fit(labelled_df))
        return (
            scored_df.where(is_target).select("predicted_segment", "confidence").first()
        )

    modified_label = F.when(is_target, "shop").otherwise(F.col("known_segment"))
    assert predict_target(sources) == predict_target(
        sources.withColumn("known_segment", modified_label)
    )


def test_segment_model_learns_class_with_under_a_thousandth_of_sources(spark):
    sources = spark.range(30_000).selectExpr(
        "string(id) AS source_id", "array(if(id < 25, 9, 2) + id % 7 / 100) AS features"
    )
    tags = sources.selectExpr(
        "source_id",
        "'segment' AS tag_key",
        "if(features[0] > 5, 'greenhouse', 'office') AS tag_value",
    )
    labelled_df = segments.with_known_segments(sources, tags)
    scored_df = segments.score(labelled_df, segments.fit(labelled_df))
    assert scored_df.where("predicted_segment = known_segment").count() == 30_000


def test_clustering_converges_on_all_profiles_from_small_initial_sample(spark):
    shares = np.random.default_rng(2).dirichlet([8] * 7, 600).round(12)
    rows = [(f"s{i}", profile) for i, profile in enumerate(shares.tolist())]
    profiles = make_df(spark, rows, "source_id string, profile array<double>")
    pdf = clusters.assign_clusters(
        profiles, seed_sources=10, settled_share=0.97
    ).toPandas()
    points = np.stack(pdf.profile)
    labels = pdf.cluster.to_numpy()
    centroids = np.stack(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest_clusters = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert np.mean(nearest_clusters == labels) >= 0.97


def assert_near_optimal_matches(matches_df, source_ids, series):
    """Assert that correlations are exact, ranked descending and near-optimal for most sources."""
    corr_matrix = np.corrcoef(series)
    np.fill_diagonal(corr_matrix, -np.inf)
    index_by_source = {source: i for i, source in enumerate(source_ids)}
    neighbour_indices = np.full((len(source_ids), 5), -1)
    for row in matches_df.collect():
        source_idx = index_by_source[row.source_id]
        neighbour_idx = index_by_source[row.similar_id]
        assert row.correlation == pytest.approx(
            corr_matrix[source_idx, neighbour_idx], abs=1e-9
        )
        neighbour_indices[source_idx, row.place - 1] = neighbour_idx
    assert all(len(set(indices) - {-1}) == 5 for indices in neighbour_indices)
    neighbour_corrs = np.take_along_axis(corr_matrix, neighbour_indices, axis=1)
    assert np.all(np.diff(neighbour_corrs) <= 1e-9)
    assert (
        np.mean(
            np.sort(corr_matrix)[:, -5:].mean(axis=1) - neighbour_corrs.mean(axis=1)
            <= 0.03
        )
        >= 0.9
    )


@pytest.mark.parametrize("block_size", [2048, 64])
def test_nearest_neighbours_approximate_brute_force_search(folder, data, block_size):
    query = f"""
        SELECT source_id, list(round(total, 6) ORDER BY usage_day) FROM {APRIL_DAILY_GAS_SQL}
        GROUP BY ALL HAVING count(*) = 30 AND count(DISTINCT round(total, 6)) > 1"""
    patterns = neighbours.build_daily_patterns(data.measurements(), APRIL_GAS)
    matches_df = neighbours.find_nearest_neighbours(patterns, block_size=block_size)
    assert_near_optimal_matches(
        matches_df, *zip(*fetch_sql_rows(folder, query), strict=True)
    )


def test_nearest_neighbours_when_a_third_of_sources_are_identical(spark):
    series = np.random.default_rng(3).integers(1, 50, (240, 30)).astype(float)
    series[:80] = series[0]
    source_ids = [f"s{i}" for i in range(240)]
    rows = [
        make_measurement(source_ids[i], day + 1, total)
        for (i, day), total in np.ndenumerate(series)
    ]
    rows += [make_measurement("constant", day) for day in range(1, 31)]
    patterns = neighbours.build_daily_patterns(
        make_df(spark, rows, schemas.MEASUREMENTS), APRIL_GAS
    )
    assert_near_optimal_matches(
        neighbours.find_nearest_neighbours(patterns, block_size=48), source_ids, series
    )


def test_neighbour_search_raises_when_tolerance_is_unreachable(data):
    patterns = neighbours.build_daily_patterns(data.measurements(), APRIL_GAS).limit(20)
    with pytest.raises(MeterfoldError, match="pass 2 found no better matches"):
        neighbours.find_nearest_neighbours(patterns, tolerance=-1)


def test_sources_with_injected_faults_rank_as_top_suspects(spark):
    fault_injectors = {
        "level": lambda day, total: 500 * total,
        "pattern": lambda day, total: total * (0.2, 2.5)[day % 2],
        "gaps": lambda day, total: total if day < 13 else NAN,
        "stuck": lambda day, total: total if day < 10 else 20.0,
    }
    sources = [*fault_injectors, *(f"sound{i}" for i in range(40))]
    rng = np.random.default_rng(5)
    rows = []
    for source in sources:
        for day in range(1, 31):
            total = float(20 * rng.uniform(0.9, 1.1))
            total = (
                fault_injectors[source](day, total)
                if source in fault_injectors
                else total
            )
            rows.append(make_measurement(source, day_end(day), total))
    tags = make_df(
        spark, [(source, "GDT", "segment", "shop") for source in sources], schemas.TAGS
    )
    ranking_df = suspects.rank_suspects(
        make_df(spark, rows, schemas.MEASUREMENTS), tags, CALENDAR
    )
    ranked_rows = ranking_df.orderBy("place").collect()
    assert {row.source_id: row.main_sign for row in ranked_rows[:4]} == {
        fault: fault for fault in fault_injectors
    }
    scores = [row.suspicion for row in ranked_rows]
    assert scores == sorted(scores, reverse=True) and len(ranked_rows) == len(sources)
    assert all(row.place == scores.index(row.suspicion) + 1 for row in ranked_rows)
