"""Compute the changes that delivered measurement lines make to the daily table.

``lines`` holds accepted lines with their ``line_id``; ``stored`` holds the table's existing rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from meterfold.functions.instants import DAY_MICROS, micros_between, micros_to_seconds
from meterfold.operators.ordered import OrderedGroups
from meterfold.operators.relational import aggregate, get_latest_per_key
from meterfold.schemas import MEASUREMENT_KEY, MEASURES
from meterfold.sources.scratch import materialize

_KEY = list(MEASUREMENT_KEY)
_WEEK_MICROS = 7 * DAY_MICROS


def get_latest_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the ``line_id``, measures and extra columns of the last line delivered per key."""
    return get_latest_per_key(lines, _KEY, "line_id", [*MEASURES, *extra_columns])


def utc_dates(df: DataFrame) -> list[date]:
    """Collect the distinct UTC measurement dates, which the parser limits to three centuries."""
    return [day for (day,) in df.selectExpr("date(measured_at)").distinct().collect()]


def lookup_stored_rows(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the stored rows whose key matches an incoming line.

    Most lines are for days that are not in the table yet, so only late-arriving lines are looked
    up. As long as these are few, Spark broadcasts them and avoids shuffling the table.
    """
    day_expr = "unix_date(date(measured_at))"
    stored_days = [
        str(epoch_day)
        for (epoch_day,) in stored.selectExpr(day_expr).distinct().collect()
    ]
    late_lines = lines.filter(f"{day_expr} IN ({', '.join(stored_days) or 'NULL'})")
    return stored.join(
        materialize(late_lines.select(*_KEY).distinct()), _KEY, "left_semi"
    )


def preview_upsert(stored: DataFrame, latest_lines: DataFrame) -> DataFrame:
    """Return the rows an upsert would produce; ``changed`` flags new keys and updated measures."""
    exact_matches = stored.join(latest_lines, [*_KEY, *MEASURES], "left_semi")
    changes = materialize(latest_lines.join(exact_matches, _KEY, "left_anti"))
    unchanged = stored.join(changes, _KEY, "left_anti").selectExpr(
        "*", "false AS changed"
    )
    return unchanged.unionByName(changes.selectExpr("*", "true AS changed"))


def validate_files(parsed: DataFrame) -> DataFrame:
    """Count total and invalid lines per file. Only fully valid files may be ``loaded``.

    ``file_no`` is a surrogate key that avoids carrying the file name on millions of rows, and
    ``checksum`` detects whether a file has changed.
    """
    return aggregate(
        parsed,
        ["file_name"],
        "min(line_id) AS file_no",
        "count(*) AS line_count",
        "count(problem) AS bad_lines",
        "min(line_id) FILTER (WHERE problem IS NOT NULL) AS first_bad_line_id",
        "count(problem) = 0 AS loaded",
        "sum(hash(received_at, line_text)) AS checksum",
    )


def build_delivery_ledger(
    validation_results: DataFrame, latest_lines: DataFrame, stored: DataFrame
) -> DataFrame:
    """Add to each file's validation result the number of keys it inserts and replaces."""
    existing_keys = lookup_stored_rows(stored, latest_lines).selectExpr(
        *_KEY, "true AS known"
    )
    upsert_counts = aggregate(
        latest_lines.join(existing_keys, _KEY, "left"),
        ["file_no"],
        "count_if(known IS NULL) AS inserted",
        "count(known) AS replaced",
    )
    return (
        validation_results.join(upsert_counts, "file_no", "left")
        .fillna(0, ["inserted", "replaced"])
        .drop("file_no")
    )


def build_revision_history(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Build a numbered version history for every key whose measures have changed.

    Each key's stored row is ordered first, followed by its incoming lines. Consecutive duplicates
    do not create a new version. ``replaced_at`` is the arrival time of the next version.
    """
    lines = lines.select(*_KEY, "line_id", "received_at", *MEASURES)
    groups = OrderedGroups.of(lines, _KEY, "line_id")
    records = lines.unionByName(
        lookup_stored_rows(stored, lines), allowMissingColumns=True
    )

    def flag_duplicates(window: WindowSpec) -> dict[str, Column]:
        measures = F.struct(*MEASURES)
        return {"repeats": measures.eqNullSafe(F.lag(measures).over(window))}

    def link_versions(window: WindowSpec) -> dict[str, Column]:
        return {
            "replaced_at": F.lead("received_at").over(window),
            "replaces": F.lag("measured_at").over(window).isNotNull(),
        }

    versions = groups.with_neighbours(records, flag_duplicates).filter("NOT repeats")
    revisions = groups.with_neighbours(versions, link_versions).filter(
        "replaces OR replaced_at IS NOT NULL"
    )
    if groups.cuts:
        # Truncate the lineage, since each operation on split groups reads its input twice.
        revisions = materialize(revisions)
    return groups.with_running_total(revisions, "version_no", "1").selectExpr(
        *_KEY, "int(version_no) AS version_no", "line_id", *MEASURES, "replaced_at"
    )


def compute_arrival_delays(lines: DataFrame) -> DataFrame:
    """Summarize the delay from measurement to first arrival, per channel and UTC arrival date."""
    first_arrivals = aggregate(
        lines, _KEY, "min(received_at) AS received_at", "count(*) AS lines"
    ).withColumns(
        {
            "received_day": F.expr("date(received_at)"),
            "delay": micros_between("measured_at", "received_at"),
        }
    )
    daily_stats = aggregate(
        first_arrivals,
        ["channel", "received_day"],
        "count(*) AS key_count",
        "count_if(delay < 0) AS early",
        f"count_if(delay >= 0 AND delay <= {DAY_MICROS}) AS within_day",
        f"count_if(delay > {DAY_MICROS} AND delay <= {_WEEK_MICROS}) AS within_week",
        f"count_if(delay > {_WEEK_MICROS}) AS later",
        "count_if(lines > 1) AS resent",
        "max(delay) AS max_delay",
    )
    return daily_stats.withColumn(
        "max_delay_seconds", micros_to_seconds("max_delay")
    ).drop("max_delay")
