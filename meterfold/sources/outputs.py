"""Atomic, write-once output directories."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterfold.errors import OutputExists
from meterfold.sources.paths import StoragePath

_log = logging.getLogger(__name__)

_BUCKET_COLUMN = "key_bucket"
_BUCKET_COUNT = 32


def require_absent(spark: SparkSession, *locations: str) -> None:
    """Raise ``OutputExists`` if any of the locations already exists."""
    for location in locations:
        if StoragePath(spark, location).exists():
            raise OutputExists(f"{location} already exists")


@contextmanager
def drafting(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to the new directory ``location`` on success.

    An interrupted run therefore leaves no partial output that would block a retry.
    """
    require_absent(spark, location)
    target = StoragePath(spark, location)
    with target.parent.borrowed_child("_staging") as staging_dir:
        staged_path = staging_dir / "draft"
        yield str(staged_path)
        staged_path.move_to(target)
    _log.info("wrote %s", target)


def publish(
    df: DataFrame,
    location: str,
    *,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Atomically write a DataFrame to a new directory and read it back."""
    spark = df.sparkSession
    with drafting(spark, location) as staged_path:
        df.write.format(file_format).partitionBy(*partition_by).save(staged_path)
    written_df = spark.read.format(file_format).schema(df.schema).load(location)
    return written_df.select(*df.columns)


def publish_by_key(df: DataFrame, location: str, key: str) -> DataFrame:
    """Like ``publish``, but partition for ``read_by_key`` lookups on a string column.

    Free text is unsuitable for directory names and has unbounded cardinality, so the key is
    hashed into a fixed number of buckets.
    """
    bucketed_df = df.withColumn(_BUCKET_COLUMN, _hash_bucket(F.col(key)))
    return publish(bucketed_df, location, partition_by=[_BUCKET_COLUMN]).drop(
        _BUCKET_COLUMN
    )


def read_by_key(spark: SparkSession, location: str, key: str, value: str) -> DataFrame:
    """Read the rows where ``key`` equals ``value``, scanning only the matching hash bucket."""
    predicate = (F.col(_BUCKET_COLUMN) == _hash_bucket(F.lit(value))) & (
        F.col(key) == value
    )
    return spark.read.parquet(location).filter(predicate).drop(_BUCKET_COLUMN)


def _hash_bucket(key: Column) -> Column:
    return F.pmod(F.hash(key), F.lit(_BUCKET_COUNT))
