"""Read and write the text tree: tuple lines under ``consolidation/<day or month>/<window end>/``.

A directory is complete once it contains a ``_SUCCESS`` marker. The tree is read as a *listing*: a
table with the ``folder``, ``file_name`` and ``line_text`` of each line, plus one row per marker.
"""

import json
import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterfold.errors import OutputExists
from meterfold.operators.parsing import (
    ROLLUP_FIELDS,
    filter_valid,
    parse_rollup_lines,
    rollup_lines,
)
from meterfold.schemas import TREE_LISTING, conform_to_schema
from meterfold.sources.batches import create_empty_df
from meterfold.sources.catalog import read_table
from meterfold.sources.lines import FILE_PATH_SQL, is_table_location, read_text_files
from meterfold.sources.paths import SUCCESS_MARKER, StoragePath, generate_unique_name

_log = logging.getLogger(__name__)

GRANULARITIES = ("day", "month")

# These file systems do not allow colons in names, so colons are encoded as %3A.
_SCHEMES_WITHOUT_COLONS = ("hdfs", "viewfs", "webhdfs", "swebhdfs")

# Directory names are percent-encoded if they could be invalid, hidden or resolve outside the tree.
# Two extra escape sequences represent an empty name and continue a long name in a subdirectory.
_EMPTY_NAME, _CONTINUED = "%_", "%-/"
_MAX_NAME_LENGTH = 200
_UNESCAPED_FOLDER_SQL = f"""CASE WHEN contains(folder, '%') THEN coalesce(
    try_url_decode(replace(replace(replace(folder, '{_CONTINUED}'), '{_EMPTY_NAME}'), '+', '%2B')),
    folder) ELSE folder END"""


def read_listing(
    spark: SparkSession, location: str, granularities: Iterable[str] = GRANULARITIES
) -> DataFrame:
    """Read a listing from the text tree or saved listing table at ``location``."""
    if is_table_location(spark, location):
        return conform_to_schema(read_table(spark, location), TREE_LISTING, location)
    tree = TextTree(spark, location)
    if not tree.root.exists():
        raise FileNotFoundError(f"there is no text tree at {location}")
    return tree.listing(granularities)


class TextTree:
    """Reader and writer for the text tree under a root directory."""

    def __init__(self, spark: SparkSession, location: str | StoragePath) -> None:
        self.spark = spark
        self.root = StoragePath(spark, location)
        self._colon = "%3A" if self.root.scheme in _SCHEMES_WITHOUT_COLONS else ":"

    def folder(self, granularity: str, window_end: str) -> StoragePath:
        """Return the directory for a window."""
        return self._path_of(f"consolidation/{granularity}/{window_end}")

    def require_absent(self, granularity: str, window_ends: Iterable[str]) -> None:
        """Raise ``OutputExists`` if any of the windows has a directory, even an incomplete one."""
        for window_end in window_ends:
            if (folder := self.folder(granularity, window_end)).exists():
                raise OutputExists(f"{folder} already exists")

    def unfinished(self, granularity: str, window_ends: Iterable[str]) -> list[str]:
        """Return the window ends whose directory is missing or has no ``_SUCCESS`` marker."""
        return [
            end
            for end in window_ends
            if not self.folder(granularity, end).is_finished()
        ]

    def write(self, granularity: str, rollup_df: DataFrame) -> list[str]:
        """Write a new directory for each ``window_end`` in a rollup and return those window ends.

        A single Spark job writes all windows to a hidden staging directory. Each directory is then
        moved to its final path, and its ``_SUCCESS`` marker is written last.
        """
        lines = rollup_lines(rollup_df).withColumnRenamed("window_end", "destination")
        with self._staged(lines) as staged_dirs:
            for window_end, staged_dir in staged_dirs.items():
                folder = self.folder(granularity, window_end)
                staged_dir.move_to(folder)
                folder.mark_finished()
        _log.info(
            "wrote %d %s folders under %s", len(staged_dirs), granularity, self.root
        )
        return list(staged_dirs)

    def complete(
        self, granularity: str, window_ends: Iterable[str], rollup_df: DataFrame
    ) -> list[str]:
        """Like ``write``, but only for the given windows that are missing or incomplete.

        Incomplete directories are first moved out of the tree and backed up under ``_unfinished``.
        """
        pending_ends = self.unfinished(granularity, window_ends)
        if not pending_ends:
            return []
        backup_dir = self.root / "_unfinished" / generate_unique_name() / granularity
        for window_end in pending_ends:
            if (folder := self.folder(granularity, window_end)).exists():
                folder.move_to(backup_dir / folder.name)
        return self.write(
            granularity, rollup_df.filter(F.col("window_end").isin(pending_ends))
        )

    def read(self, granularity: str, window_ends: Iterable[str]) -> DataFrame:
        """Read the given windows as typed rollup rows, skipping malformed lines."""
        lines = self._lines([self.folder(granularity, end) for end in window_ends])
        return filter_valid(parse_rollup_lines(lines)).selectExpr(
            "split_part(folder, '/', 3) AS window_end", *ROLLUP_FIELDS
        )

    def restore(self, listing_df: DataFrame) -> None:
        """Recreate a tree from its listing, writing each directory's lines to new files.

        Every directory is preserved. Names are escaped where necessary and decoded again by
        ``listing``. Lines from a hidden file stay hidden, in a subdirectory named after the file.
        """
        if self.root.exists():
            raise OutputExists(f"{self.root} already exists")
        routed_df = listing_df.selectExpr(
            "*", "if(left(file_name, 1) IN ('_', '.'), file_name, '') AS hidden"
        ).selectExpr("*", "sha2(to_json(struct(folder, hidden)), 256) AS destination")
        destinations = (
            routed_df.select("folder", "hidden", "destination").distinct().collect()
        )
        lines = routed_df.filter("line_text IS NOT NULL").select(
            "destination", "line_text"
        )
        with self._staged(lines) as staged_dirs:
            # Sort so that parent directories are restored before their children.
            for folder, hidden_name, destination in sorted(destinations):
                target = self._path_of(folder)
                if staged_dir := staged_dirs.get(destination):
                    name = hidden_name and hidden_name[0] + self._escaped(
                        hidden_name[1:]
                    )
                    staged_dir.move_to(target / name if name else target)
                if hidden_name == SUCCESS_MARKER:
                    target.mark_finished()
                elif not staged_dir:
                    target.make_folder()

    def listing(self, granularities: Iterable[str] = GRANULARITIES) -> DataFrame:
        """Return all lines and ``_SUCCESS`` markers for the given granularities."""
        base_dirs = (
            self.root / "consolidation" / granularity for granularity in granularities
        )
        existing_dirs = [base_dir for base_dir in base_dirs if base_dir.exists()]
        return self._lines(existing_dirs).union(self._markers(existing_dirs))

    def _path_of(self, folder: str) -> StoragePath:
        return self.root / "/".join(map(self._escaped, folder.split("/")))

    def _escaped(self, name: str) -> str:
        encoded = quote(name, safe=":+").replace(":", self._colon) or _EMPTY_NAME
        if encoded.startswith(("_", ".")):
            encoded = f"%{ord(encoded[0]):02X}{encoded[1:]}"
        return _CONTINUED.join(map("".join, batched(encoded, _MAX_NAME_LENGTH)))

    @contextmanager
    def _staged(self, lines: DataFrame) -> Iterator[dict[str, StoragePath]]:
        """Stage ``line_text`` and yield the partition paths, keyed and sorted by destination."""
        with self.root.borrowed_child("_staging") as staging:
            # Rebalancing writes a small window as one file and splits a large one across tasks.
            rebalanced_df = lines.hint("rebalance", "destination")
            rebalanced_df.write.mode("append").partitionBy("destination").text(
                str(staging)
            )
            folders = {
                unquote(path.name.partition("=")[2]): path
                for path in staging.children()
            }
            yield dict(sorted(folders.items()))

    def _lines(self, folders: Sequence[StoragePath]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, TREE_LISTING)
        root_depth = str(self.root).rstrip("/").count("/") + 1
        rel_path_sql = (
            f"substring(path, length(substring_index(path, '/', {root_depth})) + 2)"
        )
        folder_sql = "left(below_root, length(below_root) - length(file_name) - 1)"
        return (
            read_text_files(self.spark, *folders)
            .selectExpr(f"{FILE_PATH_SQL} AS path", "value")
            .selectExpr(
                f"{rel_path_sql} AS below_root",
                "substring_index(path, '/', -1) AS file_name",
                "value",
            )
            .selectExpr(f"{folder_sql} AS folder", "file_name", "value AS line_text")
            .withColumn("folder", F.expr(_UNESCAPED_FOLDER_SQL))
        )

    def _markers(self, base_dirs: Sequence[StoragePath]) -> DataFrame:
        completed_folders = [
            f"consolidation/{base_dir.name}/{folder.name}"
            for base_dir in base_dirs
            for folder in base_dir.children()
            if folder.is_finished()
        ]
        return self.spark.sql(
            f"SELECT {_UNESCAPED_FOLDER_SQL}, :marker, string(NULL) "
            "FROM explode(from_json(:folders, 'array<string>')) AS finished (folder)",
            args={"folders": json.dumps(completed_folders), "marker": SUCCESS_MARKER},
        )
