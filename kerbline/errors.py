"""User-facing exceptions for missing or invalid job inputs."""

from collections.abc import Iterable


class MissingInputError(FileNotFoundError):
    """Raised when an input file, directory or table does not exist."""


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError``, naming ``source`` and each missing column, if any required column is absent."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the needed columns: {', '.join(missing)}"
        )
