"""Limit the input split size per task."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPLIT_BYTES = 16 << 20
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SIZE_UNITS = ("", "k", "m", "g", "t", "p")


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's input splits at ``SPLIT_BYTES``, or one row group if larger.

    Use this for steps that sort or group their entire input. Rows are about 15 times larger in
    memory than in Parquet, so a split of Spark's default size would need gigabytes.
    """
    size, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(_MAX_PARTITION_BYTES_KEY).lower()
    ).groups()
    if int(size) * 1024 ** _SIZE_UNITS.index(unit) <= SPLIT_BYTES:
        yield
        return
    previous_value = spark.conf.get(_MAX_PARTITION_BYTES_KEY, None)
    spark.conf.set(_MAX_PARTITION_BYTES_KEY, SPLIT_BYTES)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_MAX_PARTITION_BYTES_KEY)
        else:
            spark.conf.set(_MAX_PARTITION_BYTES_KEY, previous_value)
