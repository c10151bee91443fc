"""Rollups, loads and audits of effective-dated tags."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from meterfold.jobs import loading, rollups, upkeep
from meterfold.operators.dated_tags import find_gaps_and_overlaps
from meterfold.plans.snapshot import APRIL_GAS, Snapshot
from meterfold.scope import Scope, TagFilter

EXPORT_TIME = datetime(2016, 6, 6, 22, tzinfo=UTC)


def dated_tag_rollup(
    spark: SparkSession, folder: str, scope: Scope = APRIL_GAS
) -> DataFrame:
    """Roll up the scope by day, joining each measurement to the tags valid on that day."""
    snapshot = Snapshot(spark, folder)
    return rollups.dated_days(
        spark,
        measurements=snapshot.location("daily_measurements"),
        history=snapshot.location("tag_history"),
        scope=scope,
    )


def tag_history_update(
    spark: SparkSession, folder: str, taken_at: datetime = EXPORT_TIME
) -> DataFrame:
    """Merge the tag export into the tag history, expiring removed tags and inserting new ones."""
    snapshot = Snapshot(spark, folder)
    history_path = snapshot.output("history")
    upkeep.copy_tag_history(
        spark, source=snapshot.location("tag_history"), target=history_path
    )
    return loading.update_tag_history(
        spark,
        export=snapshot.location("tag_lines"),
        history=history_path,
        taken_at=taken_at,
        quarantine=snapshot.quarantine(),
    )


def tag_validity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps and overlaps in each series' tag validity ranges, with the affected usage."""
    snapshot = Snapshot(spark, folder)
    return find_gaps_and_overlaps(
        TagFilter().select(snapshot.dated_tags()), snapshot.measurements()
    )
