"""Input validation errors, which fail a job before it writes any output."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class InputError(ValueError):
    """Raised when a job input is missing, unreadable or invalid."""


@contextmanager
def opening(path: str) -> Iterator[None]:
    """Re-raise Spark errors from opening `path` as `InputError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        raise InputError(f"{path} is missing or unreadable") from error


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise an `InputError` listing any required columns missing from `source`."""
    columns = set(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise InputError(f"{source} lacks required columns: {', '.join(missing)}")
