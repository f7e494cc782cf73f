"""Exceptions raised explicitly by jobs."""


class TableMissingError(RuntimeError):
    """A required table does not exist."""


class LoadError(ValueError):
    """Rows were rejected, or a load could not be verified."""


def require_equal_counts(label: str, expected: int, actual: int) -> None:
    """Raise ``LoadError``, prefixed with ``label``, if the row counts differ."""
    if expected != actual:
        raise LoadError(f"{label}: expected {expected} rows, found {actual}")
