"""Custom exceptions raised by jobs."""


class DataError(ValueError):
    """Raised when data fails validation, so the job stops instead of producing a wrong result."""
