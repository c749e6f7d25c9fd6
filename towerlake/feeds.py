"""Feed definitions for keyed measurements, including the built-in tower and event feeds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlake.functions.times import event_times
from towerlake.settings import FeedPolicy

DUPLICATE_RULE = "duplicate_business_key"
DATE_MISMATCH_RULE = "event_date_differs_from_filename_date"

TOWER_KEY = ("region", "tower_id")
READING_KEY = (*TOWER_KEY, "epoch_seconds")
READING_MEASURES = ("signal_strength", "data_volume_mb")


@dataclass(frozen=True)
class Rule:
    """A named row-level validation rule.

    A row fails when the SQL predicate ``broken_when`` is true. A null result passes.
    """

    name: str
    broken_when: str


@dataclass(frozen=True)
class Feed:
    """A feed's business key, row-level rules and the columns derived before validation.

    The key consists of the ``sender`` columns and the ``time`` column. ``seconds`` is a SQL
    expression for that time in Unix seconds. ``derive`` takes the feed's time zone and returns
    cleaned or derived columns, including ``event_date``. ``errors`` must reject rows with a missing
    key column or date. In addition, all rows that share a key within a run fail as duplicates.
    """

    sender: tuple[str, ...]
    time: str
    seconds: str
    derive: Callable[[str], dict[str, Column]]
    errors: tuple[Rule, ...]
    warnings: tuple[Rule, ...] = ()
    timezone: str = "UTC"

    def standardise(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.derive(self.timezone))

    @property
    def key(self) -> tuple[str, ...]:
        return (*self.sender, self.time)

    @property
    def event_date(self) -> Column:
        return self.derive(self.timezone)["event_date"]

    @property
    def error_names(self) -> list[str]:
        return [*(rule.name for rule in self.errors), DUPLICATE_RULE]


def _reading_columns(timezone: str) -> dict[str, Column]:
    return {"region": F.trim("region"), **event_times("epoch_seconds", timezone)}


def tower_feed(policy: FeedPolicy = FeedPolicy()) -> Feed:
    """Build the cell-tower feed definition. Rules are listed in reporting order."""
    min_signal = policy.signal_range.low
    max_signal = policy.signal_range.high
    errors = [
        Rule("invalid_file_name", "NOT file_name_valid"),
        Rule("corrupt_csv_record", "corrupt_record IS NOT NULL"),
        Rule("tower_id_null", "tower_id IS NULL"),
        Rule("tower_id_non_positive", "tower_id <= 0"),
        Rule("region_null_or_blank", "region IS NULL OR region = ''"),
        Rule("timestamp_null", "epoch_seconds IS NULL"),
        Rule("timestamp_unparseable", "event_date IS NULL"),
        Rule("signal_strength_null", "signal_strength IS NULL"),
        Rule(
            "signal_strength_out_of_range",
            f"signal_strength NOT BETWEEN double('{min_signal}') AND double('{max_signal}')",
        ),
        Rule("data_volume_mb_null", "data_volume_mb IS NULL"),
        Rule("data_volume_mb_negative", "data_volume_mb < 0"),
    ]
    if policy.require_finite_volume:
        errors.append(
            Rule("data_volume_mb_not_finite", "abs(data_volume_mb) >= double('inf')")
        )
    return Feed(
        sender=TOWER_KEY,
        time="epoch_seconds",
        seconds="epoch_seconds",
        derive=_reading_columns,
        errors=tuple(errors),
        warnings=(Rule(DATE_MISMATCH_RULE, "event_date <> file_date"),),
        timezone=policy.timezone,
    )


def _event_columns(timezone: str) -> dict[str, Column]:
    local_time = F.convert_timezone(F.lit("UTC"), F.lit(timezone), "ts")
    return {"event_type": F.trim("event_type"), "event_date": F.to_date(local_time)}


TOWER_FEED = tower_feed()

EVENT_FEED = Feed(
    sender=("event_type", "user_id"),
    time="ts",
    seconds="floor(CAST(ts - TIMESTAMP_NTZ '1970-01-01' AS decimal(18, 6)))::bigint",
    derive=_event_columns,
    errors=(
        Rule("event_type_null_or_blank", "event_type IS NULL OR event_type = ''"),
        Rule("user_id_null", "user_id IS NULL"),
        Rule("ts_null", "ts IS NULL"),
        Rule("value_null", "value IS NULL"),
        Rule("value_negative", "value < 0"),
    ),
)
