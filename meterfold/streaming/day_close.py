"""Publish each day's rollup once, after its grace period expires."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterfold import schemas
from meterfold.operators.parsing import parse_measurement_lines
from meterfold.operators.rollup import day_rollup
from meterfold.operators.usage import POSTAL_CODE_KEY, filter_tags_by_key
from meterfold.periods import Calendar
from meterfold.sources.batches import BatchFolder
from meterfold.sources.keyed_table import KeyedTable
from meterfold.sources.quarantine import Quarantine
from meterfold.sources.tables import open_daily_table, read_tags
from meterfold.sources.text_tree import TextTree
from meterfold.streaming.feed import Feed
from meterfold.streaming.loading import upsert_latest

_CLOSED_DAY_SCHEMA = schemas.build_schema(
    window_end=schemas.STRING, **schemas.TAG_COLUMNS, **schemas.ROLLUP_COLUMNS
)


def stream_day_close(
    spark: SparkSession,
    *,
    feed: Feed,
    tags: str,
    tree: str,
    state: str,
    channel: str,
    calendar: Calendar,
    quarantine: Quarantine,
    tag_key: str = POSTAL_CODE_KEY,
    grace_hours: int = 48,
    close_all: bool = False,
) -> DataFrame:
    """Buffer each day's lines and write its rollup to the text tree after ``grace_hours``.

    Event time is ``received_at``, and files must arrive in that order. Lines received before their
    day ends (``early``) or after it closes (``late``) are quarantined and do not affect the rollup.
    ``close_all`` closes any remaining open days once the source is exhausted, such as at the end of
    a replay. Returns the rollups of all closed days. Rollups whose tag value contains a comma or
    line break cannot be serialized as a text line and are quarantined under ``rollups`` instead.
    """
    day_state = _DayCloseState(
        on_time=open_daily_table(spark, f"{state}/on_time", by_day=True),
        closed=BatchFolder(spark, f"{state}/closed"),
        tree=TextTree(spark, tree),
        tags=filter_tags_by_key(read_tags(spark, tags, quarantine), tag_key),
        calendar=calendar,
        quarantine=quarantine,
    )
    grace_sql = f"INTERVAL {grace_hours:d} HOURS"

    def process_batch(batch_df: DataFrame, label: str) -> None:
        is_eligible = (F.col("channel") == channel) & calendar.closes_day()
        is_late = (
            F.expr(f"received_at > measured_at + {grace_sql}") | ~day_state.is_open()
        )
        timing_problem = F.when(F.expr("received_at < measured_at"), "early").when(
            is_late, "late"
        )
        flagged_df = parse_measurement_lines(batch_df).withColumn(
            "problem", F.coalesce("problem", F.when(is_eligible, timing_problem))
        )
        on_time_df = quarantine.screen(flagged_df, "measurement_lines", label).filter(
            is_eligible
        )
        upsert_latest(day_state.on_time, on_time_df, label)
        last_due_day = F.date_sub(calendar.day_of(f"max(received_at) - {grace_sql}"), 1)
        day_state.close_through(batch_df.select(last_due_day).first()[0])

    day_state.publish_last()
    feed.each_batch(spark, schemas.DELIVERIES, process_batch)
    if close_all:
        day_state.close_through(
            day_state.open_rows().select(calendar.day_of("max(measured_at)")).first()[0]
        )
    return day_state.closed.read(_CLOSED_DAY_SCHEMA).drop("batch_no")


@dataclass(frozen=True)
class _DayCloseState:
    """Persistent job state: on-time rows and the rollups of closed days.

    Days are closed in order, and each batch in ``closed`` is labelled with the last date it closes.
    The text output is derived from these batches, so it can be completed after a restart.
    """

    on_time: KeyedTable
    closed: BatchFolder
    tree: TextTree
    tags: DataFrame
    calendar: Calendar
    quarantine: Quarantine

    def last_closed(self) -> date:
        """Return the latest closed date, or ``date.min`` if no day has been closed."""
        last_batch = self.closed.last()
        return date.fromisoformat(last_batch.label) if last_batch else date.min

    def is_open(self) -> Column:
        """Return a predicate matching rows whose day has not been closed."""
        return self.calendar.day_of() > F.expr(f"DATE '{self.last_closed()}'")

    def open_rows(self) -> DataFrame:
        """Read the rows of open days, pruning partitions that cannot contain any."""
        last_closed_day = self.last_closed()
        dates = [
            last_closed_day,
            *(day for day in self.on_time.dates() if day > last_closed_day),
        ]
        return self.on_time.read(dates).filter(self.is_open())

    def close_through(self, day: date | None) -> None:
        """Close all open days up to and including ``day``."""
        if day is None or day <= self.last_closed():
            return
        due_df = self.open_rows().filter(
            self.calendar.day_of() <= F.expr(f"DATE '{day}'")
        )
        rollup_df = day_rollup(due_df, self.tags, self.calendar).withColumn(
            "window_end", self.calendar.closing_label("usage_day")
        )
        self.closed.append(rollup_df.select(*_CLOSED_DAY_SCHEMA.names), day.isoformat())
        self.publish_last()

    def publish_last(self) -> None:
        """Write any missing or incomplete text directories for the latest closed batch."""
        if batch := self.closed.last():
            rollup_df = self.closed.read(_CLOSED_DAY_SCHEMA, [batch])
            window_ends = [
                end for (end,) in rollup_df.select("window_end").distinct().collect()
            ]
            flagged_df = rollup_df.selectExpr(
                "*", r"if(tag_value RLIKE r'[,\r\n]', 'unwritable', NULL) AS problem"
            )
            writable_df = self.quarantine.screen(flagged_df, "rollups", batch.label)
            self.tree.complete("day", window_ends, writable_df)
