from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest

from towerlake.settings import (
    DetectorConfig,
    QualityGate,
    FeedPolicy,
    LoadSettings,
    SignalRange,
)

REQUIRED_SETTINGS = {
    "input_path": "landing",
    "output_root": "store",
    "processing_date": "2024-11-04",
}


def test_overrides_take_precedence_unless_they_are_none(tmp_path):
    path = tmp_path / "load.json"
    path.write_text(json.dumps(REQUIRED_SETTINGS))
    settings = LoadSettings.from_file(
        str(path), processing_date="2024-11-05", input_path=None
    )
    assert settings == LoadSettings("landing", "store", date(2024, 11, 5))


def test_flat_keys_populate_nested_policy():
    overrides = {
        "signal_strength_max": -10,
        "invalid_rate_failure_threshold": 0.5,
        "anomaly_min_history": 3,
        "timezone": "Asia/Kolkata",
    }
    assert LoadSettings.from_mapping(
        REQUIRED_SETTINGS | overrides
    ).policy == FeedPolicy(
        SignalRange(high=-10),
        QualityGate(failure=0.5),
        DetectorConfig(min_history=3),
        "Asia/Kolkata",
    )


def test_example_file_matches_default_policy():
    example_path = Path(__file__).parents[1] / "settings.example.json"
    assert LoadSettings.from_file(str(example_path)).policy == FeedPolicy()


@pytest.mark.parametrize(
    ("key", "value"),
    [
        ("input_path", " "),
        ("output_root", None),
        ("processing_date", "04.11.2024"),
        ("signal_strength_min", -20),
        ("invalid_rate_warning_threshold", 0.02),
        ("invalid_rate_warning_threshold", -0.1),
        ("invalid_rate_failure_threshold", 1.5),
        ("anomaly_min_history", 0),
        ("anomaly_min_history", 29),
        ("anomaly_mad_threshold", 0),
        ("timezone", "Atlantis/Harbour"),
        ("anomaly_lookback", 14),
    ],
)
def test_invalid_or_unknown_settings_are_rejected(key, value):
    with pytest.raises(ValueError):
        LoadSettings.from_mapping(REQUIRED_SETTINGS | {key: value})
