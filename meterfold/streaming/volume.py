"""Monitor ingestion volume and the number of invalid lines."""

from pyspark.sql import DataFrame, SparkSession

from meterfold import schemas
from meterfold.operators.parsing import parse_measurement_lines
from meterfold.operators.relational import aggregate
from meterfold.sources.keyed_table import KeyedTable, TableLayout
from meterfold.streaming.feed import Feed
from meterfold.streaming.totals import merge_increments

VOLUME_LAYOUT = TableLayout(
    schemas.build_schema(
        hour_start=schemas.TIMESTAMP_NTZ,
        outcome=schemas.STRING,
        line_count=schemas.LONG,
        byte_count=schemas.LONG,
    ),
    key=("hour_start", "outcome"),
    day="date(hour_start)",
)
_VOLUME_AGGS = ("sum(line_count) AS line_count", "sum(byte_count) AS byte_count")


def stream_volume(spark: SparkSession, *, feed: Feed, volume: str) -> DataFrame:
    """Count lines by UTC arrival hour and ``outcome`` (``accepted`` or the rejection reason).

    Each batch's counts are added to the stored totals, so late files are always counted.
    """
    table = KeyedTable(spark, volume, VOLUME_LAYOUT)
    hour_start = "timestampadd(HOUR, hour(received_at), CAST(date(received_at) AS TIMESTAMP_NTZ))"

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        line_metrics = parse_measurement_lines(batch_df).selectExpr(
            f"{hour_start} AS hour_start",
            "coalesce(problem, 'accepted') AS outcome",
            "1 AS line_count",
            "coalesce(octet_length(line_text), 0) AS byte_count",
        )
        merge_increments(
            table,
            aggregate(line_metrics, VOLUME_LAYOUT.key, *_VOLUME_AGGS),
            batch_label,
            *_VOLUME_AGGS,
        )

    feed.each_batch(spark, schemas.DELIVERIES, process_batch)
    return table.read()
