"""Custom exceptions raised by cardmart jobs."""


class IntegrityError(ValueError):
    """Raised when data violates an integrity constraint required for publishing."""


class UnknownColumnError(ValueError):
    """Raised when an operation references a column that is missing from the table."""


class UnknownTableError(LookupError):
    """Raised when an operation references a table that is missing from the warehouse."""
