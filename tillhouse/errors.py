"""Exceptions that abort a job."""


class DataCheckError(RuntimeError):
    """Raised when data fails a check that must pass before downstream use."""
