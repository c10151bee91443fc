"""Expected errors that a job raises before modifying any output."""


class MeterfoldError(Exception):
    """Base class for all meterfold errors."""


class SchemaMismatch(MeterfoldError):
    """A table is missing a column or has a column with an incompatible type."""


class RejectedInput(MeterfoldError):
    """Strict mode found invalid rows that lenient mode would have quarantined."""


class OutputExists(MeterfoldError):
    """A write-once output directory already exists."""
