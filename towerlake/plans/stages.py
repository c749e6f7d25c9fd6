"""The five stages of a run. Stages share only the stored tables and the run id."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Row

from towerlake.feeds import tower_feed
from towerlake.layers import BRONZE, SILVER
from towerlake.operators.versions import DateDistribution
from towerlake.plans.bronze import publish_bronze, get_run_distribution
from towerlake.plans.errors import GateFailed, SourceRejectedError, UnknownRunError
from towerlake.plans.journal import Record
from towerlake.plans.monitor import monitor_store, require_reconciled
from towerlake.plans.publish import (
    SUMMARY_COUNTS,
    publish_gold,
    publish_silver,
    validate_and_quarantine_run,
)
from towerlake.settings import FeedPolicy
from towerlake.sources.deliveries import SourceFile
from towerlake.sources.store import TableStore, Table


def enforce_landing_contract(source: SourceFile) -> Record:
    """Raise if the file violates the landing contract; otherwise return its metadata."""
    if source.problem:
        raise SourceRejectedError(f"{source.problem}: {source.path}")
    return {
        "source_path": source.path,
        "filename": source.name,
        "size_bytes": source.size_bytes,
        "modified_at": source.modified_at,
        "source_sha256": source.sha256,
    }


class Run:
    """The stages of one run. Each publishes its own layer and returns results for the run log.

    ``summary`` holds the quality gate summary once the Silver stage has computed it.
    """

    def __init__(
        self, store: TableStore, run_id: str, policy: FeedPolicy = FeedPolicy()
    ):
        self.store = store
        self.run_id = run_id
        self.policy = policy
        self.feed = tower_feed(policy)
        self.summary: Row | None = None
        self._census: DateDistribution | None = None
        self._received: int | None = None

    def census(self) -> DateDistribution:
        self._census = self._census or get_run_distribution(
            self.store, self.run_id, self.feed
        )
        return self._census

    def dates(self) -> list[date]:
        """Return the event dates affected by the run."""
        if dates := self.census().dates:
            return dates
        raise self._unknown("event dates")

    def bronze(self, source: SourceFile) -> Record:
        file_metadata, self._census = enforce_landing_contract(source), None
        self._received = publish_bronze(self.store, [source], self.policy)
        return {"rows": self._received} | file_metadata

    def silver(self) -> Record:
        """Validate the run and publish Silver unless it fails the quality gate.

        The quarantine and the summary are written first so that a failed run can be investigated.
        """
        if self._received == 0 or self.run_id not in self.store.partitions(
            BRONZE, "run_id"
        ):
            raise self._unknown("rows")
        summary = self.summary = validate_and_quarantine_run(
            self.store, self.run_id, self.census(), self.policy
        )
        if summary.status == "FAIL":
            raise GateFailed(
                f"{summary.invalid_rows} of {summary.input_rows} rows are invalid;"
                f" the gate closes at {self.policy.gate.failure:.2%}"
            )
        published_count = publish_silver(self.store, self.feed, self.dates()).totals[
            "rows"
        ]
        counts = {name: summary[name] for name in SUMMARY_COUNTS}
        return {
            "published_rows": published_count,
            **counts,
            "affected_dates": self.dates(),
        }

    def gold(self, table: Table) -> Record:
        dates = self.dates()
        write_result = publish_gold(
            self.store, table, self.store.read(SILVER, event_date=dates), dates
        )
        return write_result.totals | {"affected_dates": dates}

    def monitoring(self) -> Record:
        checks_df = monitor_store(self.store, self.run_id, self.dates(), self.policy)
        return require_reconciled(checks_df) | {"affected_dates": self.dates()}

    def _unknown(self, missing: str) -> UnknownRunError:
        return UnknownRunError(
            f"Bronze has no {missing} of run {self.run_id!r}; all stages need the same run id"
        )
