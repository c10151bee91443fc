"""Window functions over skewed groups that may be too large for one task.

A standard window processes each group in one task. This module splits hot groups into blocks of
consecutive rows and evaluates the window per block. A small second pass then corrects the results
affected by block boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterfold.functions.instants import epoch_micros
from meterfold.operators.relational import aggregate

# Block number for rows in groups that are not split.
UNSPLIT_BLOCK = -1

# Smaller groups are never split: sorting them in one task is faster than starting a second pass.
MIN_HOT_ROWS = 250_000
_BUCKETS_PER_PARTITION = 8
_BLOCKS_PER_PARTITION = 2

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


@dataclass(frozen=True)
class OrderedGroups:
    """Groups defined by ``keys`` and ordered by a number or timestamp unique within each group.

    Groups that hash into ``hot_buckets`` are split at ``cuts``. Neither setting affects the
    results; ``of`` chooses them so that no block exceeds the target number of rows per task.
    """

    keys: Sequence[str]
    order: str
    bucket_count: int = 1
    hot_buckets: Sequence[int] = ()
    cuts: Sequence[float] = ()

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order_col: str) -> OrderedGroups:
        """Count rows per key hash bucket and compute split points for the skewed buckets.

        The data collected to the driver is bounded by the shuffle partition count, not input size.
        """
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bucket_count = num_partitions * _BUCKETS_PER_PARTITION
        bucket = _hash_bucket(keys, bucket_count)
        bucket_sizes = dict(rows.groupBy(bucket).count().collect())
        skew_threshold = max(sum(bucket_sizes.values()) / num_partitions, MIN_HOT_ROWS)
        hot_buckets = sorted(
            index for index, size in bucket_sizes.items() if size > skew_threshold
        )
        if not hot_buckets:
            return cls(keys, order_col)
        num_blocks = num_partitions * _BLOCKS_PER_PARTITION
        splits = (
            rows.filter(bucket.isin(hot_buckets))
            .select(_sort_key(rows, order_col))
            .approxQuantile(
                "position",
                [i / num_blocks for i in range(1, num_blocks)],
                0.2 / num_blocks,
            )
        )
        return cls(
            keys,
            order_col,
            bucket_count,
            hot_buckets,
            sorted(set(filter(math.isfinite, splits))),
        )

    def with_blocks(self, rows: DataFrame) -> DataFrame:
        """Add ``block``: an index that follows the sort order, or ``UNSPLIT_BLOCK`` if unsplit."""
        if not self.cuts:
            return rows.withColumn("block", F.lit(UNSPLIT_BLOCK))
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol="position",
            outputCol="block",
        )
        is_hot = _hash_bucket(self.keys, self.bucket_count).isin(list(self.hot_buckets))
        return (
            bucketizer.transform(rows.select("*", _sort_key(rows, self.order)))
            .withColumn(
                "block", F.when(is_hot, F.expr("int(block)")).otherwise(UNSPLIT_BLOCK)
            )
            .drop("position")
        )

    def with_neighbours(
        self, rows: DataFrame, build_columns: WindowColumns, reach: int = 1
    ) -> DataFrame:
        """Add window columns that look at most ``reach`` rows back or ahead.

        Only rows within ``reach`` of a block boundary are recomputed, using the rows within
        ``2 * reach`` of the boundary as context.
        """
        group_window = Window.partitionBy(*self.keys).orderBy(self.order)
        if not self.cuts:
            return rows.withColumns(build_columns(group_window))
        block_window = Window.partitionBy(*self.keys, "block").orderBy(self.order)

        def is_near_boundary(distance: int) -> Column:
            near_start = F.lag("block", distance).over(block_window).isNull()
            near_end = F.lead("block", distance).over(block_window).isNull()
            return F.expr(f"block != {UNSPLIT_BLOCK}") & (near_start | near_end)

        flagged = self.with_blocks(rows).withColumns(
            {
                "unsettled": is_near_boundary(reach),
                "needed": is_near_boundary(2 * reach),
            }
        )
        interior_rows = flagged.withColumns(build_columns(block_window)).filter(
            "NOT unsettled"
        )
        boundary_rows = (
            flagged.filter("needed")
            .withColumns(build_columns(group_window))
            .filter("unsettled")
        )
        return interior_rows.unionByName(boundary_rows).drop(
            "block", "unsettled", "needed"
        )

    def with_running_total(self, rows: DataFrame, name: str, amount: str) -> DataFrame:
        """Add the running total of the SQL expression ``amount``, including the current row."""
        sum_expr = F.expr(f"sum({amount})")
        if not self.cuts:
            group_window = Window.partitionBy(*self.keys).orderBy(self.order)
            return rows.withColumn(name, sum_expr.over(group_window))
        block_keys = [*self.keys, "block"]
        block_rows = self.with_blocks(rows)
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        block_offsets = aggregate(
            block_rows.filter(f"block != {UNSPLIT_BLOCK}"),
            block_keys,
            f"sum({amount}) AS block_total",
        ).select(
            *block_keys, F.sum("block_total").over(preceding_window).alias("carried")
        )
        block_window = Window.partitionBy(*block_keys).orderBy(self.order)
        return (
            block_rows.withColumn(name, sum_expr.over(block_window))
            .join(block_offsets, block_keys, "left")
            .withColumn(name, F.expr(f"{name} + coalesce(carried, 0)"))
            .select(*rows.columns, name)
        )


def _hash_bucket(keys: Sequence[str], count: int) -> Column:
    return F.expr(f"pmod(hash({', '.join(keys)}), {count})")


def _sort_key(rows: DataFrame, order_col: str) -> Column:
    """Map ``order_col`` to a non-decreasing double, with nulls first and NaN last."""
    numeric = (
        epoch_micros(order_col)
        if dict(rows.dtypes)[order_col] == "timestamp_ntz"
        else F.col(order_col)
    )
    nan_filled = F.nanvl(numeric.cast("double"), F.lit(math.inf))
    return F.coalesce(nan_filled, F.lit(-math.inf)).alias("position")
