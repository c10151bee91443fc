"""Streaming alerts on delivered lines: inactive series and sudden spikes."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from meterfold import schemas
from meterfold.functions.instants import HOUR_MICROS, micros_between, micros_to_seconds
from meterfold.functions.measures import is_finite
from meterfold.operators.ordered import OrderedGroups
from meterfold.operators.parsing import filter_valid, parse_measurement_lines
from meterfold.operators.relational import aggregate, get_top_n_per_group
from meterfold.schemas import SERIES_KEY
from meterfold.sources.batches import BatchFolder
from meterfold.sources.keyed_table import KeyedTable, TableLayout
from meterfold.sources.scratch import materialize
from meterfold.streaming.feed import Feed

SILENCE_LAYOUT = TableLayout(
    schemas.build_schema(
        **schemas.SERIES_COLUMNS,
        silent_since=schemas.TIMESTAMP_NTZ,
        resumed_at=schemas.TIMESTAMP_NTZ,
        silent_seconds=schemas.LONG,
    ),
    key=(*SERIES_KEY, "silent_since"),
)
SPIKE_SCHEMA = schemas.build_schema(
    line_id=schemas.LONG,
    **schemas.SERIES_COLUMNS,
    measured_at=schemas.TIMESTAMP_NTZ,
    max_value=schemas.DOUBLE,
    recent_max=schemas.DOUBLE,
)

_LAST_ARRIVAL_LAYOUT = TableLayout(
    schemas.build_schema(**schemas.SERIES_COLUMNS, received_at=schemas.TIMESTAMP_NTZ),
    key=SERIES_KEY,
)
_RECENT_LINES_LAYOUT = TableLayout(
    schemas.build_schema(
        **schemas.SERIES_COLUMNS,
        place=schemas.LONG,
        line_id=schemas.LONG,
        max_value=schemas.DOUBLE,
    ),
    key=(*SERIES_KEY, "place"),
)


def stream_silences(
    spark: SparkSession, *, feed: Feed, alerts: str, state: str, silent_hours: int = 72
) -> DataFrame:
    """Alert when a series has sent no valid line for more than ``silent_hours``.

    Event time is ``received_at``, and files must arrive in that order. An alert is written once
    event time passes the threshold, its duration is updated as the stream advances, and
    ``resumed_at`` is set when the series resumes. ``state`` stores each series' last arrival time.
    """
    alert_table = KeyedTable(spark, alerts, SILENCE_LAYOUT)
    state_table = KeyedTable(spark, state, _LAST_ARRIVAL_LAYOUT)

    def get_next_arrival(window: WindowSpec) -> dict[str, Column]:
        return {"resumed_at": F.lead("received_at").over(window)}

    def process_batch(batch_df: DataFrame, label: str) -> None:
        stream_time = batch_df.selectExpr("string(max(received_at))").first()[0]
        if stream_time is None:
            return
        valid_df = filter_valid(parse_measurement_lines(batch_df))
        new_df = materialize(valid_df.select(*SERIES_KEY, "received_at").distinct())
        arrivals_df = OrderedGroups.of(
            new_df, SERIES_KEY, "received_at"
        ).with_neighbours(new_df.union(state_table.read()).distinct(), get_next_arrival)
        gap = micros_between(
            "received_at", f"coalesce(resumed_at, TIMESTAMP_NTZ '{stream_time}')"
        )
        silences_df = (
            arrivals_df.withColumn("length", gap)
            .filter(f"length > {silent_hours * HOUR_MICROS:d}")
            .withColumn("silent_seconds", micros_to_seconds("length"))
            .withColumnRenamed("received_at", "silent_since")
        )
        alert_table.upsert(silences_df, label)
        state_table.upsert(
            aggregate(new_df, SERIES_KEY, "max(received_at) AS received_at"), label
        )

    feed.each_batch(spark, schemas.DELIVERIES, process_batch)
    return alert_table.read()


def stream_spikes(
    spark: SparkSession,
    *,
    feed: Feed,
    alerts: str,
    state: str,
    recent_lines: int = 7,
    factor: float = 2.0,
) -> DataFrame:
    """Alert on lines whose maximum exceeds ``factor`` times the series' trailing maximum.

    Files must arrive in ``line_id`` order. A series needs ``recent_lines`` earlier lines with a
    finite maximum before it can trigger an alert; ``state`` retains only that many per series.
    """
    alert_sink = BatchFolder(spark, alerts)
    state_table = KeyedTable(spark, state, _RECENT_LINES_LAYOUT)

    def get_recent_max(window: WindowSpec) -> dict[str, Column]:
        has_full_window = F.lag("line_id", recent_lines).over(window).isNotNull()
        trailing_max = F.max("max_value").over(window.rowsBetween(-recent_lines, -1))
        return {"recent_max": F.when(has_full_window, trailing_max)}

    def process_batch(batch_df: DataFrame, label: str) -> None:
        valid_df = filter_valid(parse_measurement_lines(batch_df)).filter(
            is_finite("max_value")
        )
        new_df = materialize(
            valid_df.select(*SERIES_KEY, "line_id", "measured_at", "max_value")
        )
        history_df = state_table.read().join(
            new_df.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi"
        )
        combined_df = new_df.unionByName(
            history_df.drop("place"), allowMissingColumns=True
        )
        spikes_df = (
            OrderedGroups.of(new_df, SERIES_KEY, "line_id")
            .with_neighbours(combined_df, get_recent_max, reach=recent_lines)
            .filter("measured_at IS NOT NULL")
            .filter(f"recent_max > 0 AND max_value > {float(factor)} * recent_max")
        )
        alert_sink.append(spikes_df.select(*SPIKE_SCHEMA.names), label)
        state_table.upsert(
            get_top_n_per_group(combined_df, SERIES_KEY, "line_id DESC", recent_lines),
            label,
        )

    feed.each_batch(spark, schemas.DELIVERIES, process_batch)
    return alert_sink.read(SPIKE_SCHEMA).drop("batch_no")
