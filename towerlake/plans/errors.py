"""Exceptions for loads that fail because of their data rather than the infrastructure."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

logger = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """Base class for load failures caused by the input."""


class SourceRejectedError(LoadError):
    """The file is missing, misnamed or empty, or has the wrong header."""


class UnknownRunError(LoadError):
    """A stage was submitted with a run id that has no usable data in Bronze."""


class GateFailed(LoadError):
    """The run has too many invalid rows to pass the quality gate; Silver is unchanged."""


class ReconciliationFailed(LoadError):
    """The published Gold aggregates do not match Silver."""


@contextmanager
def reporting_refusals() -> Iterator[None]:
    """Log and suppress ``LoadError`` so that callers can inspect the store after a failed load."""
    try:
        yield
    except LoadError as error:
        logger.error("%s: %s", type(error).__name__, error)
