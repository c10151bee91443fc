"""Aggregate meter measurements by tag with Apache Spark."""

from meterfold.errors import MeterfoldError, OutputExists, RejectedInput, SchemaMismatch
from meterfold.periods import Calendar, Period
from meterfold.scope import Scope, TagFilter
from meterfold.session import build_session
from meterfold.sources.quarantine import Quarantine

__all__ = [
    "Calendar",
    "MeterfoldError",
    "OutputExists",
    "Period",
    "Quarantine",
    "RejectedInput",
    "SchemaMismatch",
    "Scope",
    "TagFilter",
    "build_session",
]
