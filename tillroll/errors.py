"""Exceptions that abort a job."""


class DataQualityError(ValueError):
    """Raised when a data quality check fails, aborting the job before the data is published."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modifies a table during a write."""
