"""End-to-end pipeline from raw text to stored rollups; a restart skips completed stages."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterfold.errors import MeterfoldError
from meterfold.jobs import loading
from meterfold.jobs.rollups import read_inputs
from meterfold.operators.rollup import build_scope_consolidations
from meterfold.schemas import CONSOLIDATIONS
from meterfold.scope import Scope, TagFilter
from meterfold.sources.catalog import build_table_location
from meterfold.sources.lines import read_text_files
from meterfold.sources.outputs import publish, require_absent
from meterfold.sources.paths import StoragePath
from meterfold.sources.quarantine import Quarantine
from meterfold.sources.tables import (
    open_consolidation_target,
    open_daily_table,
    open_measurement_target,
)
from meterfold.sources.text_tree import TextTree

_log = logging.getLogger(__name__)


def raw_to_consolidations(
    spark: SparkSession,
    *,
    export: str,
    lines: str,
    tags: str,
    measurements: str,
    consolidations: str,
    tree: str,
    run_folder: str,
    scope: Scope,
    quarantine: Quarantine,
    tag_filter: TagFilter = TagFilter(),
) -> DataFrame:
    """Load tags and measurements, then write the period's daily and monthly rollups to both sinks.

    ``run_folder`` holds the state of a single run. It records each completed stage and its row
    count, so a restart with the same directory resumes after the last completed stage. A new run
    fails without side effects if the tag directory or a text output directory for the period
    already exists. Returns the consolidation table.
    """
    run_dir = StoragePath(spark, run_folder)
    text_tree = TextTree(spark, tree)
    table = open_consolidation_target(spark, consolidations)
    window_ends = {"day": scope.period.day_ends, "month": scope.period.labels[1:]}
    rollup_dir = run_dir / "rollups"

    parameters = [
        export,
        lines,
        tags,
        measurements,
        consolidations,
        tree,
        scope,
        tag_filter,
    ]
    if not _is_restart(run_dir, parameters):
        require_absent(spark, tags)
        for granularity, ends in window_ends.items():
            text_tree.require_absent(granularity, ends)
        (run_dir / "parameters.txt").write_text(repr(parameters))

    def read_rollups() -> DataFrame:
        return spark.read.schema(CONSOLIDATIONS).parquet(str(rollup_dir))

    def write_tags() -> DataFrame:
        if not StoragePath(spark, tags).exists():
            loading.load_tags(spark, export=export, tags=tags, quarantine=quarantine)
        return read_text_files(spark, tags)

    def upsert_measurements() -> DataFrame:
        daily = open_daily_table(spark, measurements)
        return daily.written_by(
            daily.upsert(loading.read_latest_lines(spark, lines, quarantine))
        )

    def compute_rollups() -> DataFrame:
        if not rollup_dir.exists():
            inputs = read_inputs(
                spark, measurements, tags, scope, quarantine, tag_filter
            )
            publish(build_scope_consolidations(*inputs, scope), str(rollup_dir))
        return read_rollups()

    def upsert_rollups() -> DataFrame:
        table.upsert(read_rollups())
        return read_rollups()

    def write_text_rollups(granularity: str) -> DataFrame:
        rollups_df = read_rollups().filter(f"granularity = '{granularity}'")
        text_tree.complete(granularity, window_ends[granularity], rollups_df)
        return rollups_df

    _run_stage(run_dir, "1-tags", write_tags)
    _run_stage(run_dir, "2-measurements", upsert_measurements)
    _run_stage(run_dir, "3-rollups", compute_rollups)
    _run_stage(run_dir, "4-table", upsert_rollups)
    _run_stage(run_dir, "5-day-text", lambda: write_text_rollups("day"))
    _run_stage(run_dir, "6-month-text", lambda: write_text_rollups("month"))
    return table.read()


def load_into_catalog(
    spark: SparkSession,
    *,
    lines: str,
    tags: str,
    daily_name: str,
    rollup_name: str,
    scope: Scope,
    quarantine: Quarantine,
    daily_columns: dict | None = None,
    rollup_columns: dict | None = None,
    tag_filter: TagFilter = TagFilter(),
) -> DataFrame:
    """Upsert measurements, then the period's daily and monthly rollups, into two catalog tables.

    Column mappings map library column names to target column names, e.g. ``measured_at=date``.
    Both tables are validated before any write. The job is idempotent, even after an interrupted
    run. Returns the rollup table with its own column names.
    """
    measurements = build_table_location(daily_name, daily_columns)
    daily_table = open_measurement_target(spark, measurements)
    rollup_table = open_consolidation_target(
        spark, build_table_location(rollup_name, rollup_columns)
    )
    daily_table.upsert(loading.read_latest_lines(spark, lines, quarantine))
    inputs = read_inputs(spark, measurements, tags, scope, quarantine, tag_filter)
    rollup_table.upsert(build_scope_consolidations(*inputs, scope))
    return spark.table(rollup_name)


def stage_counts(spark: SparkSession, run_folder: str) -> dict[str, int]:
    """Return the output row count of each completed stage in a run."""
    markers = (StoragePath(spark, run_folder) / "stages").children()
    return {marker.name: json.loads(marker.read_text())["rows"] for marker in markers}


def _is_restart(run_dir: StoragePath, parameters: list) -> bool:
    parameters_file = run_dir / "parameters.txt"
    if parameters_file.exists() and parameters_file.read_text() != repr(parameters):
        raise MeterfoldError(f"{run_dir} belongs to a run with other parameters")
    return parameters_file.exists()


def _run_stage(
    run_dir: StoragePath, name: str, stage_fn: Callable[[], DataFrame]
) -> None:
    """Run a stage unless its completion marker exists. It reruns if interrupted before marking."""
    marker = run_dir / "stages" / name
    if marker.exists():
        _log.info("stage %s has finished before", name)
        return
    row_count = stage_fn().count()
    marker.write_text(json.dumps({"rows": row_count}))
    _log.info("stage %s has finished with %d rows", name, row_count)
