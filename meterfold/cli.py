"""Command-line interface with one subcommand per job, plus ``query`` for named queries.

Options are generated from each function's keyword arguments, so the two always stay in sync.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from meterfold.errors import MeterfoldError
from meterfold.jobs import chain, exports, intake, learning, loading, rollups, upkeep
from meterfold.periods import Calendar, Period
from meterfold.plans import get_named_queries
from meterfold.scope import Scope, TagFilter
from meterfold.session import build_session
from meterfold.sources.outputs import publish
from meterfold.sources.quarantine import Quarantine
from meterfold.streaming import alerts, day_close, volume
from meterfold.streaming import loading as stream_loading
from meterfold.streaming import rollups as stream_rollups
from meterfold.streaming.feed import Feed

JOBS = (
    intake.take_in_text,
    loading.load_tags,
    loading.update_tag_history,
    loading.load_measurements,
    loading.validate_measurements,
    loading.mend_lines,
    loading.gate_deliveries,
    loading.read_ledger,
    loading.record_revisions,
    rollups.days_to_text,
    rollups.month_to_text,
    rollups.days_to_table,
    rollups.month_to_table,
    rollups.resume_days_to_text,
    rollups.read_day_rollups,
    rollups.look_up_consolidations,
    rollups.run_requests,
    rollups.backfill,
    rollups.local_days,
    rollups.dated_days,
    rollups.selected_days,
    chain.raw_to_consolidations,
    chain.load_into_catalog,
    upkeep.copy_measurements,
    upkeep.copy_consolidations,
    upkeep.copy_tag_history,
    upkeep.compact_tables,
    upkeep.refresh_late_data,
    upkeep.replace_windows,
    upkeep.import_text_tree,
    upkeep.reconcile_sinks,
    upkeep.repair_extremes,
    upkeep.apply_retention,
    exports.export_consolidations,
    exports.export_tagged_measurements,
    exports.export_postal_totals,
    exports.export_tag_profiles,
    exports.audit_measurements,
    exports.sketch_active_sources,
    learning.forecast_use,
    learning.estimate_missing_days,
    learning.cluster_profiles,
    learning.learn_segments,
    learning.score_segments,
    stream_loading.stream_measurements,
    stream_rollups.stream_day_rollups,
    stream_rollups.stream_month_rollups,
    stream_rollups.stream_tags,
    day_close.stream_day_close,
    alerts.stream_silences,
    alerts.stream_spikes,
    volume.stream_volume,
)


def _scope(channel: str, start: datetime, end: datetime) -> Scope:
    """One channel over (start, end], with bounds like 2016-04-01T00:00:00+02:00."""
    return Scope(channel, Period(start, end))


def _calendar(offset: str) -> Calendar:
    """Set day boundaries to midnight at the given UTC offset, e.g. +02:00."""
    return Calendar.at(offset)


def _condition(condition: str) -> Column:
    """A SQL aggregate predicate over a series' tag rows, e.g. any(tag_key = 'zipCode')."""
    return F.expr(condition)


def _mapping(text: str) -> dict[str, str]:
    return dict(pair.strip().split("=") for pair in text.split(","))


# Arguments of these types expand into one CLI option per parameter of their builder.
_BUILDERS: dict[type, Callable] = {
    Scope: _scope,
    Period: Period,
    Calendar: _calendar,
    Column: _condition,
    TagFilter: TagFilter,
    Quarantine: Quarantine,
    Feed: Feed,
}
_TYPE_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    dict: _mapping,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("meterfold").setLevel(logging.INFO)
    spark = spark or build_session(options["local_cores"])
    try:
        kwargs = _build_kwargs(options["function"], options)
    except ValueError as error:
        parser.error(str(error))
    try:
        result = options["function"](spark, **kwargs)
        if result is not None and options["save"]:
            result = publish(result, options["save"])
    except (MeterfoldError, FileNotFoundError) as error:
        print(f"meterfold: {error}", file=sys.stderr)
        return 1
    if result is not None and options["show"]:
        result.show(options["show"], truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "meterfold", description="Roll measurements up by tag."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        _add_command(subparsers, job.__name__.replace("_", "-"), job)
    query = subparsers.add_parser(
        "query", help="Run a named query on a folder of Parquet tables."
    )
    query_subparsers = query.add_subparsers(required=True, metavar="NAME")
    for name, func in get_named_queries().items():
        _add_command(query_subparsers, name, func)
    return parser


def _add_command(subparsers: Any, name: str, func: Callable) -> None:
    docstring = inspect.getdoc(func).replace("``", "")
    command = subparsers.add_parser(
        name, help=docstring.splitlines()[0], description=docstring
    )
    command.set_defaults(function=func)
    for param in _get_cli_parameters(func):
        is_required = param.default is param.empty
        if builder := _BUILDERS.get(param.annotation):
            description = inspect.getdoc(builder).replace("``", "")
            group = command.add_argument_group(param.name, description)
            for field in _get_cli_parameters(builder):
                is_field_required = is_required and field.default is field.empty
                _add_option(
                    group,
                    _option_name(param, field),
                    field.annotation,
                    is_field_required,
                )
        else:
            _add_option(command, param.name, param.annotation, is_required)
    run_group = command.add_argument_group("running")
    run_group.add_argument(
        "--local-cores", type=int, help="run on this machine, not as submitted"
    )
    run_group.add_argument(
        "--show", type=int, default=20, help="result rows to print (default 20)"
    )
    run_group.add_argument("--save", help="new folder for the whole result, as Parquet")


def _add_option(group: Any, name: str, type_: Any, required: bool) -> None:
    if isinstance(type_, UnionType):
        type_ = get_args(type_)[0]
    kwargs = (
        {"action": "store_true"}
        if type_ is bool
        else {"type": _TYPE_PARSERS.get(type_, type_)}
    )
    flag = f"--{name.replace('_', '-')}"
    group.add_argument(flag, required=required, default=argparse.SUPPRESS, **kwargs)


def _build_kwargs(func: Callable, options: dict[str, Any]) -> dict[str, Any]:
    """Build the function's keyword arguments from the supplied CLI options."""
    kwargs = {}
    for param in _get_cli_parameters(func):
        if builder := _BUILDERS.get(param.annotation):
            names = {
                field.name: _option_name(param, field)
                for field in _get_cli_parameters(builder)
            }
            builder_kwargs = {
                key: options[name] for key, name in names.items() if name in options
            }
            if builder_kwargs or param.default is param.empty:
                try:
                    inspect.signature(builder).bind(**builder_kwargs)
                except TypeError as error:
                    raise ValueError(f"{param.name}: {error}") from error
                kwargs[param.name] = builder(**builder_kwargs)
        elif param.name in options:
            kwargs[param.name] = options[param.name]
    return kwargs


def _get_cli_parameters(func: Callable) -> list[inspect.Parameter]:
    params = inspect.signature(func, eval_str=True).parameters.values()
    return [param for param in params if param.annotation is not SparkSession]


def _option_name(param: inspect.Parameter, field: inspect.Parameter) -> str:
    """Return a builder field's option name; ``location`` uses the parent parameter's name."""
    return param.name if field.name == "location" else field.name
