"""Settings validated on construction, so invalid values are rejected before any job runs."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import date
from typing import Any
from zoneinfo import available_timezones

from towerlake.sources import blobs


@dataclass(frozen=True)
class SignalRange:
    """Inclusive range of valid signal strengths in dBm."""

    low: float = -140.0
    high: float = -20.0

    def __post_init__(self) -> None:
        if not self.low < self.high:
            raise ValueError(
                f"The signal range needs a minimum below its maximum: {self}"
            )

    def covers(self, other: SignalRange) -> bool:
        return self.low <= other.low and other.high <= self.high


@dataclass(frozen=True)
class QualityGate:
    """Invalid row rate thresholds at or above which a run warns or fails."""

    warning: float = 0.001
    failure: float = 0.01

    def __post_init__(self) -> None:
        if not 0 <= self.warning <= self.failure <= 1:
            raise ValueError(f"The gate needs 0 <= warning <= failure <= 1: {self}")


@dataclass(frozen=True)
class DetectorConfig:
    """Anomaly detection settings: baseline lookback window, minimum history and score threshold."""

    lookback_days: int = 28
    min_history: int = 7
    threshold: float = 6.0

    def __post_init__(self) -> None:
        if not 1 <= self.min_history <= self.lookback_days:
            raise ValueError(
                f"The detector needs 1 <= min_history <= lookback_days: {self}"
            )
        if not self.threshold > 0:
            raise ValueError(f"The detector needs a positive threshold: {self}")


@dataclass(frozen=True)
class FeedPolicy:
    """Feed-level settings shared by all loads.

    ``timezone`` determines event date boundaries; timestamps remain in UTC.
    """

    signal_range: SignalRange = SignalRange()
    gate: QualityGate = QualityGate()
    detector: DetectorConfig = DetectorConfig()
    timezone: str = "UTC"
    require_finite_volume: bool = False
    reconcile_non_finite: bool = False
    file_prefix: str = "readings"
    job_name: str = "tower_feed"
    feed_id: int = 0

    def __post_init__(self) -> None:
        if self.timezone != "UTC" and self.timezone not in available_timezones():
            raise ValueError(f"Unknown time zone: {self.timezone!r}")


# For each nested config: its class and the mapping from settings file keys to its fields.
_GROUPED_KEYS = {
    "signal_range": (
        SignalRange,
        {"signal_strength_min": "low", "signal_strength_max": "high"},
    ),
    "gate": (
        QualityGate,
        {
            "invalid_rate_warning_threshold": "warning",
            "invalid_rate_failure_threshold": "failure",
        },
    ),
    "detector": (
        DetectorConfig,
        {
            "anomaly_lookback_days": "lookback_days",
            "anomaly_min_history": "min_history",
            "anomaly_mad_threshold": "threshold",
        },
    ),
}


@dataclass(frozen=True)
class LoadSettings:
    """Settings for a single load: input path, output root, processing date and feed policy."""

    input_path: str
    output_root: str
    processing_date: date
    policy: FeedPolicy = FeedPolicy()

    def __post_init__(self) -> None:
        for name in ("input_path", "output_root"):
            if not (getattr(self, name) or "").strip():
                raise ValueError(f"The setting {name} is missing or blank")

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> LoadSettings:
        """Build settings from flat keys; an unknown key is an error, since it is usually a typo."""
        remaining = dict(values)
        paths = remaining.pop("input_path", ""), remaining.pop("output_root", "")
        raw_date = remaining.pop("processing_date", None)
        try:
            processing_date = date.fromisoformat(str(raw_date))
        except ValueError:
            raise ValueError(
                f"processing_date is not a date like 2024-11-04: {raw_date!r}"
            ) from None
        nested_configs = {
            name: config_cls(
                **{
                    field: remaining.pop(key)
                    for key, field in key_map.items()
                    if key in remaining
                }
            )
            for name, (config_cls, key_map) in _GROUPED_KEYS.items()
        }
        known_keys = {
            field.name for field in fields(FeedPolicy)
        } - nested_configs.keys()
        if unknown_keys := sorted(remaining.keys() - known_keys):
            raise ValueError(f"Unknown settings: {', '.join(unknown_keys)}")
        return cls(*paths, processing_date, FeedPolicy(**nested_configs, **remaining))

    @classmethod
    def from_file(cls, path: str, **overrides: Any) -> LoadSettings:
        """Read a JSON settings file; overrides that are not None take precedence."""
        explicit_overrides = {
            key: value for key, value in overrides.items() if value is not None
        }
        return cls.from_mapping(json.loads(blobs.read_text(path)) | explicit_overrides)
