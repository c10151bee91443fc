"""Quarantine storage for rejected rows."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterfold.errors import RejectedInput
from meterfold.operators.parsing import filter_valid, filter_rejected
from meterfold.sources.batches import BatchFolder
from meterfold.sources.scratch import materialize

_log = logging.getLogger(__name__)

_MAX_EXAMPLE_CHARS = 300


@dataclass(frozen=True)
class Quarantine:
    """Stores rejected rows and their ``problem`` under ``location``, one directory per dataset.

    In ``strict`` mode nothing is stored and the first rejected row raises an error. Jobs validate
    their input before writing, so a failed strict run leaves the outputs unchanged.
    """

    location: str | None = None
    strict: bool = False

    def __post_init__(self) -> None:
        if self.location is None and not self.strict:
            raise ValueError("a quarantine needs a location unless it is strict")

    def screen(
        self, parsed_df: DataFrame, dataset: str, label: str | None = None
    ) -> DataFrame:
        """Quarantine rows that have a ``problem`` and return the valid rows."""
        self.hold(filter_rejected(parsed_df), dataset, label)
        return filter_valid(parsed_df)

    def hold(
        self, rejected_df: DataFrame, dataset: str, label: str | None = None
    ) -> None:
        """Store rejected rows once per ``label``; without a label, skip rows already quarantined.

        This makes reruns on the same input idempotent.
        """
        if self.strict:
            if example := rejected_df.first():
                details = {"problem": example["problem"], **example.asDict()}
                raise RejectedInput(
                    f"bad {dataset}, such as {str(details):.{_MAX_EXAMPLE_CHARS}}"
                )
            return
        folder = self._folder(rejected_df.sparkSession, dataset)
        if label is None and folder.last():
            existing_df = folder.read(rejected_df.schema).drop("batch_no")
            rejected_df = materialize(rejected_df.exceptAll(existing_df))
            if rejected_df.isEmpty():
                return
        # Without rebalancing, every task of a large scan would write a tiny file.
        batch = folder.append(rejected_df.hint("rebalance"), label)
        if _log.isEnabledFor(logging.INFO):
            counts_df = (
                folder.read(rejected_df.schema, [batch]).groupBy("problem").count()
            )
            _log.info(
                "quarantined %s: %s", dataset, dict(counts_df.collect()) or "none"
            )

    def read(
        self, spark: SparkSession, dataset: str, label: str | None = None
    ) -> DataFrame:
        """Read a dataset's quarantined rows from all runs, or only those with the given label."""
        batches = self._folder(spark, dataset).finished()
        folders = [
            str(batch.folder) for batch in batches if label in (None, batch.label)
        ]
        if not folders:
            raise FileNotFoundError(
                f"no {dataset} have been screened into {self.location}"
            )
        return spark.read.option("mergeSchema", True).parquet(*folders)

    def _folder(self, spark: SparkSession, dataset: str) -> BatchFolder:
        return BatchFolder(spark, f"{self.location}/{dataset}")
