"""Exceptions that callers can handle."""


class SceneLedgerError(Exception):
    """Base class for all errors raised by this library."""


class InputError(SceneLedgerError):
    """An input is missing, unreadable or does not match the declared schema."""


class ConstraintError(SceneLedgerError):
    """Rows violate a key, not-null or allowed-values constraint."""


class UnknownNameError(SceneLedgerError):
    """The requested product, tile, listing, model or version does not exist."""


class ConcurrentCommitError(SceneLedgerError):
    """Another writer committed to the store first."""
