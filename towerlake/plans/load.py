"""Load a daily file through all five stages, or run a single stage on its own."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import SparkSession

from towerlake.functions.times import utc_now
from towerlake.layers import GOLD_DAILY, GOLD_HOURLY, MANIFEST, RUN_LOG
from towerlake.operators.health import STAGES
from towerlake.operators.incidents import LANDING_STAGE
from towerlake.plans.journal import (
    Journal,
    Record,
    manifest_entry,
    build_skip_entry,
    stage_entry,
)
from towerlake.plans.stages import Run, enforce_landing_contract
from towerlake.settings import FeedPolicy, LoadSettings
from towerlake.sources import csv_format
from towerlake.sources.deliveries import Delivery, SourceFile, inspect
from towerlake.sources.store import TableStore

logger = logging.getLogger(__name__)


def new_run_id() -> str:
    """Generate a unique run id that sorts chronologically."""
    return f"manual-{utc_now():%Y%m%dT%H%M%S}Z-{uuid.uuid4().hex[:8]}"


def locate_delivery(
    settings: LoadSettings,
    run_id: str,
    processed_at: datetime,
    file_date: date | None = None,
) -> Delivery:
    """Resolve the landing file for ``file_date``, which defaults to the processing date."""
    file_date = file_date or settings.processing_date
    filename = csv_format.file_name(file_date, settings.policy.file_prefix)
    return Delivery(
        f"{settings.input_path.rstrip('/')}/{filename}", file_date, run_id, processed_at
    )


class DailyLoad:
    """Orchestrate the load of one daily file. ``results`` holds each successful stage's result.

    Resubmitting with the same run id is always safe: every stage overwrites the output of the
    run's previous attempt.
    """

    def __init__(
        self, store: TableStore, delivery: Delivery, policy: FeedPolicy = FeedPolicy()
    ):
        self.store = store
        self.delivery = delivery
        self.journal = Journal(store, policy.feed_id)
        self.stages = Run(store, delivery.run_id, policy)
        self.results: dict[str, Record] = {}
        self.original_run_id: str | None = None

    @classmethod
    def from_settings(
        cls,
        spark: SparkSession,
        settings: LoadSettings,
        run_id: str | None = None,
        processed_at: datetime | None = None,
    ) -> DailyLoad:
        """Create a load for the file dated ``settings.processing_date``."""
        run_id = new_run_id() if run_id is None else run_id
        delivery = locate_delivery(settings, run_id, processed_at or utc_now())
        return cls(TableStore(spark, settings.output_root), delivery, settings.policy)

    @cached_property
    def source(self) -> SourceFile:
        if isinstance(self.delivery, SourceFile):
            return self.delivery
        return inspect(self.store.spark, self.delivery, self.stages.policy)

    def check_landing(self) -> Record:
        """Return the file's metadata, or log a failure and raise if it is missing or rejected."""
        build_entry = partial(stage_entry, self.delivery, LANDING_STAGE, utc_now())
        with self.journal.on_failure(RUN_LOG, build_entry):
            return enforce_landing_contract(self.source)

    def run_stage(self, stage: str) -> Record:
        """Run one stage and log its outcome. The manifest is neither read nor written."""
        stage_fns = {
            "bronze": lambda: self.stages.bronze(self.source),
            "silver": self.stages.silver,
            "gold-hourly": partial(self.stages.gold, GOLD_HOURLY),
            "gold-daily": partial(self.stages.gold, GOLD_DAILY),
            "monitoring": self.stages.monitoring,
        }
        self.results[stage] = self.journal.attempt(
            self.delivery, stage, stage_fns[stage]
        )
        return self.results[stage]

    def begin(self) -> bool:
        """Validate the file, then mark it RUNNING or return False if its content is already loaded."""
        self.check_landing()
        original_run_id = self.original_run_id = self.journal.earlier_load(self.source)
        if original_run_id is None:
            self.journal.record(MANIFEST, manifest_entry(self.source))
        else:
            logger.info(
                "Skipping %s: run %s loaded the same bytes",
                self.source.path,
                original_run_id,
            )
            self.journal.record(RUN_LOG, build_skip_entry(self.source, original_run_id))
        return original_run_id is None

    def run(self, stages: Sequence[str] = STAGES) -> dict[str, Record]:
        """Run the stages and return their results by stage name; empty if the file is skipped."""
        if self.begin():
            with self.journal.on_failure(
                MANIFEST, partial(manifest_entry, self.source)
            ):
                for stage in stages:
                    self.run_stage(stage)
            self.journal.record(MANIFEST, manifest_entry(self.source, self.results))
        return self.results
