"""Readers for raw lines in headerless text files or tables with one row per line."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from meterfold.errors import MeterfoldError
from meterfold.operators.relational import aggregate
from meterfold.schemas import AS_UTC_SQL, DELIVERIES, LINES, conform_to_schema
from meterfold.sources.batches import BatchFolder
from meterfold.sources.catalog import is_catalog_location, read_table
from meterfold.sources.paths import StoragePath
from meterfold.sources.scratch import materialize

# A row's decoded source file path. Spark URL-encodes the path but leaves '+' unescaped.
FILE_PATH_SQL = """if(contains(_metadata.file_path, '%'),
    url_decode(replace(_metadata.file_path, '+', '%2B')), _metadata.file_path)"""

_PIECE_PATH_PATTERN = r"\Afile_name=([^/]+)/piece=(-?\d+)/[^/]+\z"
# Spark's partition name for null values and empty strings.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def is_table_location(spark: SparkSession, location: str) -> bool:
    """Return whether a location is in the catalog, or it or its first file is ``*.parquet``."""
    if is_catalog_location(location):
        return True
    path = StoragePath(spark, location)
    while not path.name.endswith(".parquet"):
        path = path.first_child()
        if path is None:
            return False
    return True


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read ``line_text`` and its provenance columns, in no guaranteed order.

    For folders that a stream appends to, only committed batches are read.
    """
    if is_table_location(spark, location):
        table = read_table(spark, location)
        conform_to_schema(table, LINES, location)
        return table
    batches = BatchFolder(spark, location)
    paths = (
        [batch.folder for batch in batches.finished()]
        if batches.is_begun()
        else [location]
    )
    return read_text_files(spark, *paths).selectExpr(
        f"{FILE_PATH_SQL} AS file_name", "value AS line_text"
    )


def read_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Read lines with their file name, arrival time and a ``line_id`` increasing in delivery order.

    Text files use their modification time as the arrival time, with ties broken by file name.
    """
    if is_table_location(spark, location):
        return conform_to_schema(read_table(spark, location), DELIVERIES, location)
    return conform_to_schema(
        assign_line_ids(with_file_metadata(read_text_files(spark, location))),
        DELIVERIES,
        location,
    )


def read_text_files(spark: SparkSession, *locations: str | StoragePath) -> DataFrame:
    """Recursively read the lines of all non-hidden files at the given locations."""
    return spark.read.option("recursiveFileLookup", True).text(
        list(map(str, locations))
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return the lines of a text scan with their file path, arrival time and split offset."""
    return text_df.selectExpr(
        f"{AS_UTC_SQL.format('_metadata.file_modification_time')} AS received_at",
        f"{FILE_PATH_SQL} AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def assign_line_ids(
    lines: DataFrame, id_offset: int = 0, max_lines: int | None = None
) -> DataFrame:
    """Assign sequential line IDs, starting at ``id_offset + 1``, to ``with_file_metadata`` output.

    The lines are not sorted, so large files can be read in parallel. Each task numbers the lines
    of its file splits, and only a summary with one row per split is sorted to compute the offsets.
    The lines are materialized first because both steps must see the same splits and numbers.
    Raises ``MeterfoldError`` if the line count exceeds ``max_lines``.
    """
    staged_df = _materialize_with_read_order(lines)
    if max_lines is not None and (count := staged_df.count()) > max_lines:
        raise MeterfoldError(
            f"{count} lines do not fit the {max_lines} ids of one batch; load such a backlog with a "
            "batch job, or start the stream anew with fewer files per batch"
        )
    window = Window.orderBy("received_at", "file_name", "split_start")
    return _add_line_numbers(staged_df, window).selectExpr(
        "*", f"{id_offset:d} + line_no AS line_id"
    )


def read_lines_with_provenance(spark: SparkSession, location: str) -> DataFrame:
    """Read ``line_text`` with its ``file_name`` relative to the location and a 1-based ``line_no``.

    A file may be split into ``file_name=<name>/piece=<number>/`` folders of one file each, as Spark
    writes text partitioned by these columns. Line numbering is continuous across the pieces.
    """
    root = StoragePath(spark, location)
    depth = str(root.parent if root.is_file() else root).rstrip("/").count("/") + 1
    lines = read_text_files(spark, root).selectExpr(
        f"{FILE_PATH_SQL} AS path",
        "_metadata.file_block_start AS start",
        "value AS line_text",
    )
    relative_path = f"substring(path, length(substring_index(path, '/', {depth})) + 2)"
    encoded_name, piece = (
        f"regexp_extract({relative_path}, r'{_PIECE_PATH_PATTERN}', {group})"
        for group in (1, 2)
    )
    decoded_name = (
        f"url_decode(replace(replace({encoded_name}, '{_NULL_PARTITION}'), '+', '%2B'))"
    )
    return _add_line_numbers(
        _materialize_with_read_order(lines),
        Window.partitionBy("file_name").orderBy("piece", "path", "start"),
        f"if({piece} = '', {relative_path}, {decoded_name}) AS file_name",
        f"try_cast({piece} AS BIGINT) AS piece",
    ).select("file_name", "line_no", "line_text")


def _materialize_with_read_order(lines: DataFrame) -> DataFrame:
    return materialize(
        lines.selectExpr("*", "monotonically_increasing_id() AS read_no")
    )


def _add_line_numbers(
    staged_df: DataFrame, window: WindowSpec, *split_exprs: str
) -> DataFrame:
    """Add ``line_no`` by ordering the splits, plus ``split_exprs`` evaluated once per split."""
    split_key = [
        name for name in staged_df.columns if name not in ("line_text", "read_no")
    ]
    split_stats = aggregate(
        staged_df, split_key, "count(*) AS lines", "max(read_no) AS last_read_no"
    )
    offsets = split_stats.selectExpr("*", *split_exprs).withColumn(
        "shift", F.sum("lines").over(window) - F.col("last_read_no")
    )
    return staged_df.join(materialize(offsets), split_key).selectExpr(
        "*", "read_no + shift AS line_no"
    )
