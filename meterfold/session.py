"""Spark session configuration tuned for these jobs.

The settings never affect results; any session with adaptive query execution will work.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed join key pays off even when it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a hash join to avoid sorting the large side if all build-side partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Micro-batches and iterative jobs reuse more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    # Without Hadoop's native library, every local file write spawns a chmod process.
    "-Djdk.lang.Process.launchMechanism=VFORK",
)

_LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": " ".join(_LOCAL_JVM_OPTIONS),
    # Skip local checksum files and use a memory page size suited to small tasks.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.buffer.pageSize": "4m",
    # A shared class loader lets tasks reuse code compiled during planning.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local session (Linux) if ``local_cores`` is set, else use the spark-submit master."""
    builder = SparkSession.builder.appName("meterfold").config(map=_SETTINGS)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config(map=_LOCAL_SETTINGS)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
