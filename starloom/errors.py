"""Errors that the library raises on purpose."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import SparkRuntimeException


class StarloomError(Exception):
    """Base class, so that callers can catch every deliberate failure at once."""


class SchemaError(StarloomError):
    """A table or column is absent, ambiguous or not expected."""


class DataError(StarloomError):
    """The rows break a rule that the job depends on, such as a unique key."""


class StorageError(StarloomError):
    """A folder or database cannot be used as asked."""


@contextmanager
def data_errors() -> Iterator[None]:
    """Turn the failure of a row-level check, which is raised inside a task, into a ``DataError``."""
    try:
        yield
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise DataError(error.getMessageParameters()["errorMessage"]) from error
