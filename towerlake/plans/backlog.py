"""Load a backlog of daily files.

Whether a file is skipped, and what its rebuild reads, depends on the outcome of earlier files. Each
therefore runs as a regular daily load and logs its own timings, counts and status.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from towerlake.operators.health import STAGES
from towerlake.plans.errors import (
    GateFailed,
    LoadError,
    ReconciliationFailed,
    UnknownRunError,
)
from towerlake.plans.load import DailyLoad
from towerlake.runtime import run_concurrently
from towerlake.settings import FeedPolicy
from towerlake.sources.deliveries import Delivery, inspect
from towerlake.sources.store import TableStore

logger = logging.getLogger(__name__)

_ERROR_OUTCOMES = {
    UnknownRunError: "NO_ROWS",
    GateFailed: "GATE_FAILED",
    ReconciliationFailed: "RECONCILIATION_FAILED",
}


@dataclass(frozen=True)
class LoadResult:
    """The result of loading one delivery. ``error`` is set if the run failed."""

    load: DailyLoad
    error: LoadError | None = None

    @property
    def outcome(self) -> str:
        """The status code: a landing contract violation, a failure reason, SKIPPED or SUCCESS."""
        if self.error:
            return self.load.source.problem or _ERROR_OUTCOMES[type(self.error)]
        return "SUCCESS" if self.load.results else "SKIPPED"

    def count(self, name: str) -> int | None:
        """Return the named row count from the run summary, or None if the file wasn't read."""
        if summary := self.load.stages.summary:
            return summary[name]
        return 0 if self.load.results else None


def try_load(load: DailyLoad, stages: Sequence[str] = STAGES) -> LoadResult:
    """Run a load and capture any ``LoadError`` in the result. Infrastructure errors propagate."""
    try:
        load.run(stages)
    except LoadError as error:
        logger.error("%s: %s", type(error).__name__, error)
        return LoadResult(load, error)
    return LoadResult(load)


def prepare_loads(
    store: TableStore, deliveries: Sequence[Delivery], policy: FeedPolicy = FeedPolicy()
) -> list[DailyLoad]:
    """Create the loads, inspecting files concurrently as hashing one file can't be parallelised."""
    jobs = (partial(inspect, store.spark, delivery, policy) for delivery in deliveries)
    return [
        DailyLoad(store, source, policy)
        for source in run_concurrently(store.spark, *jobs)
    ]


def load_backlog(
    store: TableStore,
    deliveries: Sequence[Delivery],
    policy: FeedPolicy = FeedPolicy(),
    stages: Sequence[str] = STAGES,
) -> list[LoadResult]:
    """Load files in the given order. A rejected file doesn't block the others."""
    return [try_load(load, stages) for load in prepare_loads(store, deliveries, policy)]


def get_last_run_by_date(results: Sequence[LoadResult]) -> dict[date, str]:
    """Map each rebuilt date to the last run that rebuilt it."""
    return {
        day: result.load.source.run_id
        for result in results
        for day in result.load.results.get("silver", {}).get("affected_dates", ())
    }
