"""Rank series for inspection by anomaly score relative to their peer group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterfold.functions.measures import is_finite
from meterfold.operators.ordered import OrderedGroups
from meterfold.operators.relational import aggregate, skew_join
from meterfold.operators.usage import SEGMENT_KEY, filter_tags_by_key
from meterfold.periods import Calendar
from meterfold.schemas import SERIES_KEY
from meterfold.sources.scratch import materialize

# Maps each fault signal to its minimum standard deviation within a peer group. Without this floor,
# one missing day would produce an infinite z-score when all peers report every day.
_SIGNALS = {"level": 0.25, "pattern": 0.05, "gaps": 0.05, "stuck": 0.03}

_PEER_GROUP_KEY = ["channel", "peer_group"]

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def rank_suspects(
    measurements: DataFrame,
    tags: DataFrame,
    calendar: Calendar,
    peer_key: str = SEGMENT_KEY,
    min_peers: int = 5,
    max_ratio: float = 5,
    max_deviation: float | None = None,
) -> DataFrame:
    """Assign every series with measurements a rank (``place``) by descending ``suspicion``.

    Four signals are converted to robust z-scores within the peer group: ``level`` (unusually high
    or low usage), ``pattern`` (deviation from the peers' daily profile), ``gaps`` (fraction of days
    missing since the series' first day) and ``stuck`` (fraction of days repeating the previous
    total). ``suspicion`` is their Euclidean norm and ``main_sign`` names the largest. Ties share
    a rank.

    Peers share a channel and a ``peer_key`` value. Series with no value, or with a value shared by
    fewer than ``min_peers`` series, fall back to the default ``peer_group`` ''.

    Daily totals are capped at ``max_ratio`` times the series median so that one spike cannot
    dominate the pattern. If set, ``max_deviation`` caps each z-score so several faults outrank one.
    """
    peer_groups = _peer_groups(tags, peer_key, min_peers)
    signals = materialize(
        _compute_signals(measurements, peer_groups, calendar, max_ratio)
    )
    quartiles = aggregate(
        signals,
        _PEER_GROUP_KEY,
        *(
            f"percentile_approx({signal}, array(0.25, 0.5, 0.75)) AS usual_{signal}"
            for signal in _SIGNALS
        ),
    )
    score_columns = [f"{signal}_score" for signal in _SIGNALS]
    score_structs = ", ".join(
        f"struct({signal}_score AS score, '{signal}' AS sign)" for signal in _SIGNALS
    )
    scored = materialize(
        skew_join(signals, quartiles, _PEER_GROUP_KEY)
        .selectExpr(
            *SERIES_KEY,
            "peer_group",
            *(_robust_z_score(signal, max_deviation) for signal in _SIGNALS),
        )
        .selectExpr(
            "*",
            f"round(sqrt({' + '.join(f'pow({column}, 2)' for column in score_columns)}), 4) AS suspicion",
            f"greatest({score_structs}).sign AS main_sign",
        )
    )
    return skew_join(scored, _rank_scores(scored), ["suspicion"]).select(
        "place", *SERIES_KEY, "peer_group", "suspicion", "main_sign", *score_columns
    )


def _peer_groups(tags: DataFrame, peer_key: str, min_peers: int) -> DataFrame:
    members = aggregate(
        filter_tags_by_key(tags, peer_key), SERIES_KEY, "min(tag_value) AS peer_group"
    )
    eligible_groups = aggregate(members, _PEER_GROUP_KEY, "count(*) AS peers").filter(
        f"peers >= {min_peers:d}"
    )
    return skew_join(members, eligible_groups, _PEER_GROUP_KEY, "left_semi")


def _compute_signals(
    measurements: DataFrame,
    peer_groups: DataFrame,
    calendar: Calendar,
    max_ratio: float,
) -> DataFrame:
    """Compute the four fault signals per series. A day with no finite sum counts as a gap."""
    finite_usage = F.when(is_finite("sum_value"), F.col("sum_value"))
    daily_totals = aggregate(
        measurements.withColumns(
            {"usage_day": calendar.day_of(), "sum_value": finite_usage}
        ),
        [*SERIES_KEY, "usage_day"],
        "round(sum(sum_value), 6) AS total",
    )
    series_partition = f"PARTITION BY {', '.join(SERIES_KEY)}"
    ratio = f"least(greatest(coalesce(try_divide(total, usual), 1), 0), {float(max_ratio)}D)"
    daily_features = materialize(
        daily_totals.join(peer_groups, list(SERIES_KEY), "left")
        .selectExpr("*", f"median(total) OVER ({series_partition}) AS usual")
        .selectExpr(
            *SERIES_KEY,
            "coalesce(peer_group, '') AS peer_group",
            "usage_day",
            "usual",
            f"total = lag(total) OVER ({series_partition} ORDER BY usage_day) AS repeats",
            f"if(total IS NULL, NULL, {ratio}) AS ratio",
        )
    )
    peer_profiles = aggregate(
        daily_features, [*_PEER_GROUP_KEY, "usage_day"], "avg(ratio) AS peer_ratio"
    ).selectExpr(
        "*",
        f"rank() OVER (PARTITION BY {', '.join(_PEER_GROUP_KEY)} ORDER BY usage_day DESC) AS days_left",
    )
    return aggregate(
        skew_join(
            daily_features, materialize(peer_profiles), [*_PEER_GROUP_KEY, "usage_day"]
        ),
        [*SERIES_KEY, "peer_group"],
        "asinh(max(usual)) AS level",
        "sqrt(avg(pow(ratio - peer_ratio, 2))) AS pattern",
        "1 - count(ratio) / max(days_left) AS gaps",
        "count_if(repeats) / count(*) AS stuck",
    )


def _robust_z_score(signal: str, max_deviation: float | None) -> str:
    robust_stddev = f"greatest((usual_{signal}[2] - usual_{signal}[0]) / {_NORMAL_IQR}, {_SIGNALS[signal]})"
    z_score = f"coalesce(({signal} - usual_{signal}[1]) / {robust_stddev}, 0)"
    magnitude = f"abs({z_score})" if signal == "level" else f"greatest({z_score}, 0)"
    capped = (
        magnitude
        if max_deviation is None
        else f"least({magnitude}, {float(max_deviation)}D)"
    )
    return f"round({capped}, 4) AS {signal}_score"


def _rank_scores(scored: DataFrame) -> DataFrame:
    """Compute the rank (``place``) of each suspicion score without a single-partition sort."""
    score_counts = aggregate(
        scored,
        ["suspicion"],
        "'all' AS ranking",
        "-suspicion AS trust",
        "count(*) AS ties",
    )
    return (
        OrderedGroups.of(score_counts, ["ranking"], "trust")
        .with_running_total(score_counts, "through", "ties")
        .selectExpr("suspicion", "through - ties + 1 AS place")
    )
