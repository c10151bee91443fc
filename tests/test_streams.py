"""Tests that streaming jobs match their SQL equivalents regardless of batching or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from meterfold import schemas
from meterfold.jobs.loading import record_revisions
from meterfold.plans import sql, streams
from meterfold.sources.batches import BatchFolder
from meterfold.sources.scratch import create_scratch_folder
from meterfold.sources.text_tree import TextTree
from meterfold.streaming.alerts import stream_silences
from meterfold.streaming.day_close import stream_day_close
from meterfold.streaming.feed import Feed
from meterfold.streaming.loading import stream_measurements
from meterfold.streaming.rollups import stream_day_rollups, stream_month_rollups
from meterfold.streaming.volume import stream_volume
from tests.builders import (
    CALENDAR,
    HOUR,
    day_end,
    read_files_recursively,
    label,
    make_measurement_line,
    read_sorted_lines,
    make_measurement,
    stopped_at,
    write_table,
    write_text,
)
from tests.comparison import assert_same_rows


def get_line_id(row):
    return row[0]


def test_streams_text_files_in_arrival_order(spark, at, quarantine):
    # The "junk" line is deliberately malformed.
    write_text(
        at("drop/z.csv"),
        make_measurement_line("a", 1, 1.0),
        make_measurement_line("b", 1, 2.0),
        "junk",
        arrival=1,
    )
    write_text(
        at("drop/may/a.csv"),
        make_measurement_line("a", 1, 3.0),
        make_measurement_line("a", 1, 4.0),
        arrival=2,
    )
    feed = Feed(at("drop"), at("checkpoint"), files_per_batch=1, text=True)
    kwargs = {"feed": feed, "measurements": at("daily"), "quarantine": quarantine}
    with stopped_at(BatchFolder, "save", call=3, after=True):
        stream_measurements(spark, **kwargs)
    loaded_df = stream_measurements(spark, **kwargs).drop("line_id")
    assert_same_rows(
        loaded_df, [make_measurement("a", 1, 4.0), make_measurement("b", 1, 2.0)]
    )
    assert_same_rows(
        quarantine.read(spark, "measurement_lines").select("line_text"), [("junk",)]
    )

    counts_df = stream_volume(
        spark, feed=Feed(at("drop"), at("other"), text=True), volume=at("hours")
    )
    assert_same_rows(
        counts_df.select("outcome", "line_count"), [("accepted", 4), ("fields", 1)]
    )


def test_running_stream_compacts_table_and_cleans_up_scratch_files(
    spark, at, quarantine
):
    def write_input_file(day):
        rows = [make_measurement("a", day)]
        write_table(at("next.parquet"), rows, schemas.MEASUREMENTS, arrival=day)
        Path(at("next.parquet")).rename(at(f"feed/{day}.parquet"))

    Path(at("feed")).mkdir()
    scratch_root = create_scratch_folder(spark).parent
    initial_folder_count = len(scratch_root.children())
    kwargs = {
        "feed": Feed(
            at("feed"), at("checkpoint"), files_per_batch=1, interval="100 milliseconds"
        ),
        "tags": write_text(at("tags.txt"), "(a,GDT,zipCode,1)"),
        "rollups": at("months"),
        "calendar": CALENDAR,
        "quarantine": quarantine,
    }
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream_month_rollups, spark, **kwargs)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            for day in range(1, 11):
                write_input_file(day)
            query.processAllAvailable()
            query.stop()
    assert_same_rows(
        future.result().select("sum_value", "latest_at"), [(100.0, day_end(10))]
    )
    assert list(Path(at("months")).glob("batch=*.full.*"))
    assert len(scratch_root.children()) == initial_folder_count


@pytest.fixture
def deliver(at):
    """Return a helper that writes a file of lines arriving a given number of hours after 1 April ends."""
    written_lines = []

    def write_input_file(offset_hours, *lines):
        first_line_id = len(written_lines)
        written_lines.extend(lines)
        arrival_time = day_end(1) + offset_hours * HOUR
        rows = [
            (line_id, "f", arrival_time, line)
            for line_id, line in enumerate(lines, first_line_id)
        ]
        write_table(
            at(f"feed/{first_line_id}.parquet"),
            rows,
            schemas.DELIVERIES,
            arrival=first_line_id,
        )
        return Feed(at("feed"), at("checkpoint"))

    return write_input_file


def test_day_is_published_exactly_once_after_grace_period(
    spark, at, deliver, quarantine
):
    kwargs = {
        "tags": write_text(at("tags.txt"), "(a,GDT,zipCode,1)"),
        "tree": at("tree"),
        "state": at("state"),
        "channel": "GDT",
        "calendar": CALENDAR,
        "quarantine": quarantine,
    }
    feed = deliver(
        48,
        make_measurement_line("a", 1, 1.0),
        make_measurement_line("a", 2),
        make_measurement_line("a", 4),
    )
    assert stream_day_close(spark, feed=feed, **kwargs).count() == 0

    deliver(48, make_measurement_line("a", 1, 2.0))
    deliver(49, make_measurement_line("a", 1, 3.0))
    with stopped_at(TextTree, "complete"):
        stream_day_close(spark, feed=feed, **kwargs)
    stream_day_close(spark, feed=feed, **kwargs)
    (folder,) = Path(at("tree/consolidation/day")).iterdir()
    assert (folder.name, read_sorted_lines(folder)) == (
        label(1),
        ["(zipCode,1,2.0,1.0,2.0,4)"],
    )

    files_before = read_files_recursively(folder)
    deliver(1, make_measurement_line("a", 1, 4.0))
    closed_df = stream_day_close(spark, feed=feed, **kwargs, close_all=True)
    assert_same_rows(
        closed_df.select("window_end", "sum_value"), [(label(1), 2.0), (label(2), 10.0)]
    )
    assert read_files_recursively(folder) == files_before
    quarantined_df = quarantine.read(spark, "measurement_lines").select(
        "problem", "sum_value"
    )
    assert_same_rows(quarantined_df, [("early", 10.0), ("late", 3.0), ("late", 4.0)])


def test_inactivity_alert_is_emitted_before_series_resumes(spark, at, deliver):
    def run_alert_stream(feed):
        alerts_df = stream_silences(
            spark, feed=feed, alerts=at("alerts"), state=at("state")
        )
        return alerts_df.selectExpr("resumed_at", "silent_seconds DIV 3600")

    deliver(0, make_measurement_line("a", 1))
    assert_same_rows(run_alert_stream(deliver(72, "")), [])
    assert_same_rows(run_alert_stream(deliver(73, "")), [(None, 73)])
    assert_same_rows(
        run_alert_stream(deliver(80, make_measurement_line("a", 2))),
        [(day_end(1) + 80 * HOUR, 80)],
    )


def test_volume_includes_file_arriving_days_out_of_order(spark, at, deliver):
    for hours in (0, 96, 0.5):
        counts_df = stream_volume(
            spark,
            feed=deliver(hours, make_measurement_line("a", 1)),
            volume=at("hours"),
        )
    assert_same_rows(
        counts_df.select("hour_start", "line_count"), [(day_end(1), 2), (day_end(5), 1)]
    )


def test_batch_exceeding_line_id_range_fails_without_loading(
    spark, at, quarantine, monkeypatch
):
    monkeypatch.setattr("meterfold.streaming.feed._IDS_PER_BATCH", 2)
    write_text(
        at("drop/a.csv"), *(make_measurement_line("a", day) for day in (1, 2, 3))
    )
    feed = Feed(at("drop"), at("checkpoint"), text=True)
    with pytest.raises(Exception, match="3 lines do not fit the 2 ids"):
        stream_measurements(
            spark, feed=feed, measurements=at("daily"), quarantine=quarantine
        )
    assert not Path(at("daily")).exists()


def test_late_data_update_reads_only_affected_day_partition(
    spark, at, deliver, quarantine
):
    kwargs = {
        "feed": deliver(
            99,
            *(
                make_measurement_line(source, day)
                for source in "ab"
                for day in (1, 2, 3)
            ),
        ),
        "measurements": at("daily"),
        "tags": write_text(at("tags.txt"), "(a,GDT,zipCode,1)", "(b,GDT,zipCode,1)"),
        "rollups": at("days"),
        "channel": "GDT",
        "calendar": CALENDAR,
        "quarantine": quarantine,
    }
    stream_day_rollups(spark, **kwargs)
    other_day_files = list(
        Path(at("daily")).glob("*/stored_day=2016-04-0[13]/*.parquet")
    )
    assert len(other_day_files) == 2
    for file in other_day_files:
        # Corrupt the file so the test fails if it is opened.
        file.write_text("not Parquet")

    deliver(100, make_measurement_line("a", 2, 5.0))
    daily_df = stream_day_rollups(spark, **kwargs).select("window_end", "sum_value")
    assert_same_rows(daily_df, [(label(1), 20.0), (label(2), 15.0), (label(3), 20.0)])
    late_path = write_text(at("late.csv"), make_measurement_line("b", 2, 6.0))
    history_df = record_revisions(
        spark, lines=late_path, measurements=at("daily"), history=at("history")
    )
    assert_same_rows(
        history_df.select("version_no", "sum_value"), [(1, 10.0), (2, 6.0)]
    )
