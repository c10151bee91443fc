"""An append-only folder of atomically committed batches.

Each batch is a single Spark write to its own subfolder and is committed by a success marker.
Interrupted writes are therefore never read, and existing data is never modified. A labelled
batch is committed at most once, which makes replays idempotent.

Concurrent writers to the same folder are not supported.
"""

import logging
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from meterfold.sources.paths import StoragePath, generate_unique_name

_log = logging.getLogger(__name__)

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]+")
_FOLDER_PATTERN = re.compile(
    rf"batch=(?P<number>\d+)\.(?P<kind>[a-z]+)\.(?P<label>{_LABEL_PATTERN.pattern})"
)


@dataclass(frozen=True)
class Batch:
    """Metadata for a single write: its sequence number, kind, label and folder."""

    number: int
    kind: str
    label: str
    folder: StoragePath

    @cached_property
    def size(self) -> int:
        """The size of the committed batch in bytes."""
        return self.folder.size()


class BatchFolder:
    """Reader and writer for the batches stored under one location."""

    def __init__(self, spark: SparkSession, location: str | StoragePath) -> None:
        self.spark = spark
        self.root = StoragePath(spark, location)
        self._seen_finished: set[str] = set()

    def is_begun(self) -> bool:
        """Return whether any write has been started, committed or not."""
        return bool(self._attempts())

    def finished(self) -> list[Batch]:
        """Return the committed batches, oldest first."""
        return list(filter(self._is_finished, self._attempts()))

    def last(self) -> Batch | None:
        """Return the latest committed batch, if any."""
        return next(filter(self._is_finished, reversed(self._attempts())), None)

    def find(self, label: str) -> Batch | None:
        """Return the committed batch with this label, if any."""
        matching_batches = (batch for batch in self._attempts() if batch.label == label)
        return next(filter(self._is_finished, matching_batches), None)

    def append(self, df: DataFrame, label: str | None = None) -> Batch:
        """Append a DataFrame as a batch of Parquet files."""
        return self.save(df.write.format("parquet"), label)

    def save(
        self,
        writer: DataFrameWriter,
        label: str | None = None,
        kind: str = "rows",
        subfolders: Iterable[str] = (),
    ) -> Batch:
        """Write the next batch using ``writer``, unless its label is already committed.

        The given ``subfolders`` are created even if no rows are written to them.
        """
        if label is None:
            label = generate_unique_name()
        elif not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a batch label holds letters, digits, '-' and '_', not {label!r}"
            )
        elif existing_batch := self.find(label):
            _log.info("skipped a write that %s has done before", existing_batch.folder)
            return existing_batch
        number = max((batch.number for batch in self._attempts()), default=0) + 1
        batch = Batch(
            number, kind, label, self.root / f"batch={number:08d}.{kind}.{label}"
        )
        for name in subfolders:
            (batch.folder / name).make_folder()
        writer.mode("append").save(str(batch.folder))
        batch.folder.mark_finished()
        _log.info("wrote %s", batch.folder)
        return batch

    def read(
        self, schema: StructType, batches: Sequence[Batch] | None = None
    ) -> DataFrame:
        """Read the given Parquet batches (default: all committed), adding a ``batch_no`` column."""
        folders = [
            str(batch.folder)
            for batch in (self.finished() if batches is None else batches)
        ]
        if not folders:
            return create_empty_df(self.spark, schema).selectExpr("*", "0 AS batch_no")
        read_schema = StructType([*schema]).add("batch", "string")
        reader = self.spark.read.schema(read_schema).option("basePath", str(self.root))
        return reader.parquet(*folders).selectExpr(
            *schema.names, "int(substring_index(batch, '.', 1)) AS batch_no"
        )

    def _is_finished(self, batch: Batch) -> bool:
        name = batch.folder.name
        if name not in self._seen_finished and batch.folder.is_finished():
            self._seen_finished.add(name)
        return name in self._seen_finished

    def _attempts(self) -> list[Batch]:
        return [
            Batch(int(match["number"]), match["kind"], match["label"], folder)
            for folder in self.root.children()
            if (match := _FOLDER_PATTERN.fullmatch(folder.name))
        ]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")
