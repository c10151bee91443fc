"""Spark execution helpers: bounded UDF batches, salted aggregation and scratch cleanup."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterfold.sources.scratch import create_scratch_folder, scratch_scope

SLICE_SIZE = 1 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a string or list array into slices of at most ``size`` bytes or items plus one row."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    cumulative_sizes = np.cumsum(length_fn(values).fill_null(0).to_numpy() + 1)
    starts = np.flatnonzero(np.diff(cumulative_sizes // size, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def release_memory() -> None:
    """Return this process's freed memory to the operating system.

    The Arrow and libc allocators each cache freed pages separately, and Spark reuses its Python
    workers. Without this, a worker would retain the combined peak memory of its earlier tasks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def iter_with_memory_release[Item](items: Iterable[Item]) -> Iterator[Item]:
    """Yield the items, releasing freed memory before each one and after the last."""
    for item in items:
        release_memory()
        yield item
    release_memory()


def apply_in_slices(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str,
    size: int = SLICE_SIZE,
) -> Column:
    """Apply ``func`` as an Arrow UDF, splitting each batch into slices sized by the first column.

    A task's working memory then scales with ``size`` rather than with Spark's batch size.
    """

    @F.arrow_udf(return_type)
    def sliced_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_with_memory_release(batches):
            args = batch.flatten()
            for row_slice in iter_slices(args[0], size):
                yield func(*(arg[row_slice] for arg in args))

    input_cols = (
        F.col(column) if isinstance(column, str) else column for column in columns
    )
    return sliced_udf(
        F.struct(*(col.alias(f"_{i}") for i, col in enumerate(input_cols)))
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggs: Callable[[str], Column]
) -> DataFrame:
    """Replace each named column with its ``sum``, ``min`` or ``max`` over the row's group.

    Groups are salted by ``salt_by``, so the window sees only one row per salt, even for hot keys.
    """
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df)))
    )
    partials = salted.groupBy(*keys, "salt").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggs.items())
    )
    window = Window.partitionBy(*keys)
    merged = partials.withColumns(
        {name: agg_fn(name).over(window) for name, agg_fn in aggs.items()}
    )
    return salted.drop(*aggs).join(merged, [*keys, "salt"]).drop("salt")


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of ``compute`` to shared storage and delete its intermediate data.

    Shuffle files are deleted as soon as the step that produced them is written. Scratch tables are
    deleted at the end.
    """
    path = str(create_scratch_folder(spark))
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with scratch_scope(spark):
            result = compute()
            result.write.mode("append").parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(result.schema).parquet(path)
