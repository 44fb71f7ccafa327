"""Exceptions that abort a job before it modifies any data."""


class LedgerError(Exception):
    """The input or environment prevents the job from running."""


class MissingTableError(LedgerError):
    """A required table does not exist."""


class SchemaError(LedgerError):
    """A required column is missing or has the wrong data type."""


class ConcurrentWriteError(LedgerError):
    """Another job committed to the same store first."""


class LedgerInUseError(LedgerError):
    """Overwriting the ledger would lose rows appended since it was written."""
