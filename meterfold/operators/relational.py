"""Aggregation, ranking and join helpers that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate(
    df: DataFrame, keys: Sequence[str | Column], *agg_exprs: str
) -> DataFrame:
    """Group by ``keys`` and compute SQL aggregates such as ``"sum(x) AS total"``."""
    return df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the maximum ``order_col`` per key and the ``value_cols`` from that row.

    ``order_col`` must be unique per key. Partial aggregation deduplicates keys within each task
    before the shuffle.
    """
    latest_exprs = (f"max_by({name}, {order_col}) AS {name}" for name in value_cols)
    return aggregate(df, keys, f"max({order_col}) AS {order_col}", *latest_exprs)


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group by a SQL ordering, ranked in ``place``.

    Spark applies the limit within each task first, so a skewed group is never shuffled in full.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS place"
    return df.selectExpr("*", rank_expr).filter(f"place <= {top_n:d}")


def skew_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can always split skewed keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A side that
    was just grouped by the join keys does not, so its hot key would stay in one task. Adding a hash
    of the keys to the join forces a shuffle on that side, and integers sort faster than strings.
    Small inputs are still broadcast once Spark has checked their size.
    """
    key_hash = f"hash({', '.join(join_keys)}) AS key_hash"
    return (
        left.selectExpr("*", key_hash)
        .join(right.selectExpr("*", key_hash), ["key_hash", *join_keys], how)
        .drop("key_hash")
    )
