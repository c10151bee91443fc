"""Merge-on-read Parquet tables with one row per key and atomic upserts.

Plain Parquet has no ``MERGE``, and an interrupted in-place partition overwrite loses data. Each
table is therefore a ``BatchFolder`` whose batches are partitioned by month or day. An upsert writes
only its input rows, and reads keep the latest row per key. Only partitions that have been written
more than once need a join for this deduplication, and they are the only ones that compaction
rewrites.

Existing files are never overwritten or deleted.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterfold.operators.relational import get_latest_per_key
from meterfold.sources.batches import Batch, BatchFolder
from meterfold.sources.paths import StoragePath
from meterfold.sources.splits import small_splits

# A full batch supersedes all earlier batches in the partitions it contains.
_FULL = "full"
_CHANGES = "changes"
_MONTH, _DAY = "stored_month", "stored_day"
# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Compact a partition once it has this many change batches and their total size exceeds its base
# batch, so compaction never writes more than twice as much data as the upserts did.
_CHANGES_BEFORE_COMPACTION = 8


@dataclass(frozen=True)
class TableLayout:
    """The schema, primary key, partitioning and sort order of a keyed table.

    ``day`` is a SQL expression that derives a row's partition date from its key. Rows are sorted
    by ``sort`` within each file, so filters on these columns can skip whole Parquet pages.
    """

    schema: StructType
    key: Sequence[str]
    day: str | None = None
    sort: Sequence[str] = ()


class KeyedTable:
    """A Parquet table with a primary key. Keys must be non-null and unique within each write.

    Writes with a ``label`` are idempotent: each label is applied only once.

    New tables are partitioned by month to limit the file count, or by day (``by_day``) so that
    small changes scan less data. Tables that already have rows keep their partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | StoragePath,
        layout: TableLayout,
        by_day: bool = False,
    ) -> None:
        self.layout = layout
        self._new_by_day = by_day
        self._batches = BatchFolder(spark, location)
        self._stored = StructType([*layout.schema]).add("deleted", "boolean")
        self._known_parts: dict[str, dict[str, Batch]] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._batches.finished())

    def has_applied(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._batches.find(label) is not None

    def dates(self) -> list[date]:
        """Return the start date of each written partition, in ascending order."""
        values = (name.partition("=")[2] for name in self._histories())
        return sorted(
            date.fromisoformat(value) for value in values if value != _NULL_PARTITION
        )

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read a snapshot of the dates' partitions (default: all); later writes are not visible."""
        return self._current_rows(self._histories_of(dates))

    def read_grouped(self, dates: Iterable[date], columns: Sequence[str]) -> DataFrame:
        """Like ``read``, but repartition the rows by a subset of the key columns.

        Deduplication and a later join on these columns then share one shuffle. Key filters are
        pushed below the shuffle and should not leave the data heavily skewed on these columns.
        """
        batches = [batch for history in self._histories_of(dates) for batch in history]
        stored_df = self._batches.read(self._stored, batches).repartition(*columns)
        latest_batch_expr = (
            f"max(batch_no) OVER (PARTITION BY {', '.join(self.layout.key)}) AS newest"
        )
        return self._visible(
            stored_df.selectExpr("*", latest_batch_expr).filter("batch_no = newest")
        )

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read only the partitions that could contain any of the given keys."""
        if self.layout.day is None:
            return self.read()
        [(name, expr)] = self._partitioning().items()
        folders = keys.selectExpr(
            f"'{name}=' || coalesce(string({expr}), '{_NULL_PARTITION}')"
        )
        selected_folders = {folder for (folder,) in folders.distinct().collect()}
        histories = self._histories()
        return self._current_rows(
            [histories[folder] for folder in histories if folder in selected_folders]
        )

    def versions(self, dates: Iterable[date]) -> DataFrame:
        """Like ``read``, but scan without a join and include superseded rows not yet compacted."""
        batches = [batch for history in self._histories_of(dates) for batch in history]
        return self._visible(self._batches.read(self._stored, batches))

    def written_by(self, batch: Batch) -> DataFrame:
        """Read the rows upserted by the given batch."""
        return self._visible(self._batches.read(self._stored, [batch]))

    def upsert(self, df: DataFrame, label: str | None = None) -> Batch:
        """Insert rows, replacing existing rows with matching keys."""
        return self.apply(df.drop("deleted"), label)

    def apply(self, changes: DataFrame, label: str | None = None) -> Batch:
        """Atomically delete the keys flagged as ``deleted`` and upsert the remaining rows."""
        batch = self._write(changes, _CHANGES, label)
        self._compact(
            {
                name: history
                for name, history in self._histories().items()
                if _is_compaction_due(history)
            }
        )
        return batch

    def replace_where(self, condition: Column, df: DataFrame) -> None:
        """Replace all rows matching ``condition`` with ``df``."""
        stale_df = (
            self.read().filter(condition).join(df, list(self.layout.key), "left_anti")
        )
        tombstones = stale_df.selectExpr("*", "true AS deleted")
        self.apply(df.unionByName(tombstones, allowMissingColumns=True))

    def replace_partitions(self, dates: Iterable[date], df: DataFrame) -> None:
        """Replace the partitions for ``dates``, and any others present in ``df``, with its rows."""
        self._write(df, _FULL, emptied=self._folder_names(dates))

    def replace_all(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the entire contents of the table with ``df``."""
        self._write(df, _FULL, label, emptied=self._histories())

    def compact(self) -> None:
        """Rewrite the partitions that have changes, so that all reads are plain scans again."""
        self._compact(
            {
                name: history
                for name, history in self._histories().items()
                if len(history) > 1
            }
        )

    def superseded(self) -> list[str]:
        """List the folders that new reads no longer use, for external cleanup."""
        active_folders = {
            str(partition.folder)
            for history in self._histories().values()
            for partition in history
        }
        unused_folders = []
        for batch in self._batches.finished()[:-1]:
            folders = {
                str(partition.folder) for partition in self._parts(batch).values()
            }
            unused_folders += (
                sorted(folders - active_folders)
                if folders & active_folders
                else [str(batch.folder)]
            )
        return unused_folders

    def _histories(self) -> dict[str, list[Batch]]:
        """Map each partition's folder name to its active batches, oldest first."""
        histories: dict[str, list[Batch]] = {}
        for batch in self._batches.finished():
            for name, partition in self._parts(batch).items():
                previous_batches = (
                    [] if batch.kind == _FULL else histories.get(name, [])
                )
                histories[name] = [*previous_batches, partition]
        return histories

    def _parts(self, batch: Batch) -> dict[str, Batch]:
        """Split a committed batch by partition name; unpartitioned tables use one empty name."""
        if self.layout.day is None:
            return {"": batch}
        if batch.folder.name not in self._known_parts:
            self._known_parts[batch.folder.name] = {
                folder.name: replace(batch, folder=folder)
                for folder in batch.folder.children()
            }
        return self._known_parts[batch.folder.name]

    def _histories_of(self, dates: Iterable[date] | None) -> list[list[Batch]]:
        histories = self._histories()
        selected_folders = histories if dates is None else self._folder_names(dates)
        return [
            history for name, history in histories.items() if name in selected_folders
        ]

    def _partitioning(self) -> dict[str, str]:
        """Return the partition column's name and SQL expression, if the table is partitioned."""
        if self.layout.day is None:
            return {}
        names = (
            name for batch in self._batches.finished() for name in self._parts(batch)
        )
        by_day = next((name.startswith(_DAY) for name in names), self._new_by_day)
        return (
            {_DAY: self.layout.day}
            if by_day
            else {_MONTH: f"trunc({self.layout.day}, 'month')"}
        )

    def _folder_names(self, dates: Iterable[date]) -> set[str]:
        if _DAY in self._partitioning():
            return {f"{_DAY}={day}" for day in dates}
        return {f"{_MONTH}={day.replace(day=1)}" for day in dates}

    def _current_rows(self, histories: Collection[list[Batch]]) -> DataFrame:
        unchanged = [history[0] for history in histories if len(history) == 1]
        changed = sorted(
            (history for history in histories if len(history) > 1), key=_change_bytes
        )
        # Join the most-changed partition separately so Spark can broadcast the others' changes.
        merged_dfs = (
            self._merged(group) for group in (changed[:-1], changed[-1:]) if group
        )
        dfs = [self._batches.read(self._stored, unchanged), *merged_dfs]
        return self._visible(reduce(DataFrame.unionByName, dfs))

    def _merged(self, histories: Sequence[list[Batch]]) -> DataFrame:
        key = list(self.layout.key)
        base_df = self._batches.read(
            self._stored, [history[0] for history in histories]
        )
        change_batches = [batch for history in histories for batch in history[1:]]
        changes = self._batches.read(self._stored, change_batches)
        if len(change_batches) > len(histories):
            value_cols = [name for name in self._stored.names if name not in key]
            changes = get_latest_per_key(changes, key, "batch_no", value_cols)
        return base_df.join(changes, key, "left_anti").unionByName(changes)

    def _visible(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.filter("NOT coalesce(deleted, false)").select(
            *self.layout.schema.names
        )

    def _compact(self, histories: dict[str, list[Batch]]) -> None:
        if histories:
            self._write(
                self._current_rows(histories.values()), _FULL, emptied=histories
            )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str | None = None,
        emptied: Iterable[str] = (),
    ) -> Batch:
        """Write a batch in the table's types and sort order. Missing value columns become null."""
        input_cols = {*df.columns, *self.layout.key}
        columns = [
            f"CAST({field.name if field.name in input_cols else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {field.name}"
            for field in (
                self._stored if "deleted" in input_cols else self.layout.schema
            )
        ]
        partition_cols = self._partitioning()
        columns += [f"{expr} AS {name}" for name, expr in partition_cols.items()]
        typed_df = df.selectExpr(*columns)
        if _DAY in partition_cols:
            # Rebalance to avoid every task writing a small file to every daily partition.
            typed_df = typed_df.hint("rebalance", _DAY)
        if sort_cols := [*partition_cols, *self.layout.sort]:
            typed_df = typed_df.sortWithinPartitions(*sort_cols)
        writer = typed_df.write.format("parquet").partitionBy(*partition_cols)
        with small_splits(df.sparkSession):
            return self._batches.save(
                writer, label, kind, subfolders=filter(None, emptied)
            )


def _change_bytes(history: Sequence[Batch]) -> int:
    return sum(batch.size for batch in history[1:])


def _is_compaction_due(history: Sequence[Batch]) -> bool:
    return (
        len(history) > _CHANGES_BEFORE_COMPACTION
        and _change_bytes(history) > history[0].size
    )
