"""Raw text ingestion queries and delivery reports."""

from pyspark.sql import DataFrame, SparkSession

from meterfold.jobs import loading
from meterfold.operators import deliveries, sketches
from meterfold.operators.parsing import (
    TAG_FIELDS,
    filter_valid,
    parse_measurement_lines,
    parse_tag_lines,
)
from meterfold.plans.snapshot import Snapshot
from meterfold.scope import TagFilter
from meterfold.sources.tables import read_tags


def tag_lines_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each line of the tag export, returning its fields or its rejection reason."""
    lines_df = Snapshot(spark, folder).lines("tag_lines")
    return parse_tag_lines(lines_df).select("line_id", "problem", *TAG_FIELDS)


def load_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Load the tag export and return the tuple-formatted lines written."""
    snapshot = Snapshot(spark, folder)
    return loading.load_tags(
        spark,
        export=snapshot.location("tag_lines"),
        tags=snapshot.output("tags"),
        quarantine=snapshot.quarantine(),
    )


def stored_tags_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tags used by rollups from the stored tuple-formatted lines."""
    snapshot = Snapshot(spark, folder)
    tags_df = read_tags(
        spark, snapshot.location("stored_tag_lines"), snapshot.quarantine()
    )
    return TagFilter().select(tags_df)


def tag_lines_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tag export to text files and read back the tags used by rollups."""
    snapshot = Snapshot(spark, folder)
    tags_path = snapshot.output("tags")
    quarantine = snapshot.quarantine()
    loading.load_tags(
        spark,
        export=snapshot.location("tag_lines"),
        tags=tags_path,
        quarantine=quarantine,
    )
    return TagFilter().select(read_tags(spark, tags_path, quarantine))


def measurement_lines_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw measurement line, returning its typed fields or its rejection reason."""
    snapshot = Snapshot(spark, folder)
    return loading.validate_measurements(
        spark,
        lines=snapshot.location("measurement_lines"),
        quarantine=snapshot.quarantine(),
    )


def mended_measurement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each invalid line with its repaired text or the reason it could not be repaired."""
    snapshot = Snapshot(spark, folder)
    return loading.mend_lines(
        spark,
        lines=snapshot.location("measurement_lines"),
        output=snapshot.output("mended"),
        quarantine=snapshot.quarantine(),
    )


def load_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the raw measurement lines and return the updated daily table."""
    snapshot = Snapshot(spark, folder)
    return loading.load_measurements(
        spark,
        lines=snapshot.location("measurement_lines"),
        measurements=snapshot.copy_of_measurements(),
        quarantine=snapshot.quarantine(),
    )


def delivery_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Load or reject each delivered file in its entirety and return the load ledger."""
    snapshot = Snapshot(spark, folder)
    return loading.gate_deliveries(
        spark,
        lines=snapshot.location("measurement_lines"),
        measurements=snapshot.copy_of_measurements(),
        ledger=snapshot.output("ledger"),
        quarantine=snapshot.quarantine(),
    )


def measurement_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the version history of each measurement corrected by the incoming lines."""
    snapshot = Snapshot(spark, folder)
    return loading.record_revisions(
        spark,
        lines=snapshot.location("measurement_lines"),
        measurements=snapshot.location("daily_measurements"),
        history=snapshot.output("history"),
    )


def delivery_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute measurement arrival delays per channel and arrival date."""
    lines_df = Snapshot(spark, folder).lines("measurement_lines")
    return deliveries.compute_arrival_delays(
        filter_valid(parse_measurement_lines(lines_df))
    )


def approx_chatty_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: sources that account for roughly 0.5% or more of all lines."""
    return sketches.find_heavy_hitter_sources(
        Snapshot(spark, folder).lines("measurement_lines")
    )
