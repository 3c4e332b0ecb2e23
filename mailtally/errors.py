"""Exceptions raised to abort a job."""


class MailtallyError(Exception):
    """Base class for this package's exceptions."""


class DataQualityError(MailtallyError):
    """Raised when the input has a data quality problem that must fail the job."""


class StorageError(MailtallyError):
    """Raised when a stored table or streaming state cannot be used as requested."""
