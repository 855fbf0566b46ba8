"""Custom exceptions raised by barwright jobs."""


class BarwrightError(Exception):
    """Base class for all barwright exceptions."""


class MissingDataError(BarwrightError):
    """Raised when a required source, stored table or saved model does not exist."""


class DuplicateKeyError(BarwrightError):
    """Raised when a table has duplicate values for a unique key."""
