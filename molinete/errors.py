"""Exceptions that callers can handle. None of these failures leaves a table modified."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException


class MolineteError(Exception):
    """Base class for this library's exceptions."""


class InvalidInputError(MolineteError):
    """An input is missing or has an unsupported format or schema."""


class LoadRejectedError(MolineteError):
    """A load was rejected and the table is unchanged."""


class EmptyLoadError(LoadRejectedError):
    """A load would have written no rows."""


class MissingTableError(MolineteError):
    """A table required by a job has not been loaded."""


class ConvergenceError(MolineteError):
    """An iterative fit did not converge within the iteration limit."""


class MissingSharedFolderError(MolineteError):
    """A cluster session has no shared folder configured that all executors can access."""


@contextmanager
def opening(path: str) -> Iterator[None]:
    """Re-raise an `AnalysisException` from opening an input as `InvalidInputError`."""
    try:
        yield
    except AnalysisException as error:
        raise InvalidInputError(
            f"cannot read {path}: {error.getCondition()}"
        ) from error
