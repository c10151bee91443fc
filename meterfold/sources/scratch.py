"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from meterfold.errors import MeterfoldError
from meterfold.sources.paths import StoragePath, generate_unique_name

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SCRATCH_PREFIX = "meterfold"

_active_scope: ContextVar[StoragePath | None] = ContextVar("open_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> StoragePath:
    """Return a new scratch directory accessible to all executors.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise at application exit.
    """
    if scope := _active_scope.get():
        return scope / generate_unique_name()
    return _get_shared_root(spark).new_temporary_child(_SCRATCH_PREFIX).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the context's scratch data on exit, so long-running streams do not leak storage."""
    with _get_shared_root(spark).borrowed_child(_SCRATCH_PREFIX) as folder:
        token = _active_scope.set(folder)
        try:
            yield
        finally:
            _active_scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    return _stored(rows, create_scratch_folder(rows.sparkSession))


def iterate_until_converged(
    rows: DataFrame, step: Callable[[DataFrame], DataFrame], unsettled: str
) -> DataFrame:
    """Apply ``step`` repeatedly until no row matches the SQL predicate ``unsettled``.

    Each iteration is stored as in ``materialize`` and deleted once the next one has been written.
    """
    scratch_dir = create_scratch_folder(rows.sparkSession)
    previous_dir = None
    while True:
        current_dir = scratch_dir.new_temporary_child("state")
        rows = _stored(rows, current_dir.path)
        if previous_dir:
            previous_dir.remove()
        if rows.filter(unsettled).isEmpty():
            return rows
        rows, previous_dir = step(rows), current_dir


def _stored(rows: DataFrame, folder: StoragePath) -> DataFrame:
    rows.write.mode("append").parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))


def _get_shared_root(spark: SparkSession) -> StoragePath:
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise MeterfoldError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix=f"{_SCRATCH_PREFIX}-"))
        root = sc.getCheckpointDir()
    return StoragePath(spark, root)
