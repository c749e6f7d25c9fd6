from __future__ import annotations

from math import inf, nan

import pytest

from tests.builders import DAY, MIDNIGHT, timestamp_at, bronze, day, epoch, reading
from tests.support import assert_same_rows, values
from towerlake.feeds import DATE_MISMATCH_RULE, DUPLICATE_RULE, TOWER_FEED, tower_feed
from towerlake.operators import validation
from towerlake.operators.quality import apply_quality_gate, rule_counts
from towerlake.operators.validation import (
    filter_invalid_rows,
    prefilter_invalid_rows,
    validate,
)
from towerlake.settings import QualityGate, FeedPolicy


def validate_rows(spark, *rows, feed=TOWER_FEED):
    return validate(bronze(spark, *rows), feed)


def test_valid_row_is_trimmed_and_gets_event_time_columns(spark):
    row = validate_rows(
        spark, reading(region=" North ", epoch_seconds=epoch(timestamp_at(minutes=45)))
    ).first()
    assert (row.region, row.quality_errors, row.quality_status) == (
        "North",
        [],
        "VALID",
    )
    assert row.event_timestamp_utc == timestamp_at(minutes=45)
    assert (row.event_hour_utc, row.event_date) == (MIDNIGHT, DAY)


def test_event_date_mismatch_is_only_a_warning(spark):
    row = validate_rows(
        spark, reading(epoch_seconds=epoch(timestamp_at(days=1)))
    ).first()
    assert (row.event_date, row.quality_errors) == (day(1), [])
    assert row.quality_warnings == [DATE_MISMATCH_RULE]
    assert row.quality_status == "VALID_WITH_WARNING"


@pytest.mark.parametrize(
    ("changes", "errors"),
    [
        ({"file_name_valid": False}, ["invalid_file_name"]),
        ({"corrupt_record": ""}, ["corrupt_csv_record"]),
        ({"tower_id": None}, ["tower_id_null"]),
        ({"region": "  "}, ["region_null_or_blank"]),
        ({"region": "\t"}, []),
        ({"epoch_seconds": None}, ["timestamp_null", "timestamp_unparseable"]),
        ({"epoch_seconds": epoch() * 1000}, ["timestamp_unparseable"]),
        ({"signal_strength": None}, ["signal_strength_null"]),
        ({"signal_strength": nan}, ["signal_strength_out_of_range"]),
        ({"signal_strength": -140.0, "data_volume_mb": 0.0}, []),
        ({"data_volume_mb": None}, ["data_volume_mb_null"]),
        ({"data_volume_mb": nan}, []),
        (
            {"data_volume_mb": -inf, "signal_strength": -19.9, "tower_id": 0},
            [
                "tower_id_non_positive",
                "signal_strength_out_of_range",
                "data_volume_mb_negative",
            ],
        ),
    ],
)
def test_reports_all_rule_violations_in_order(spark, changes, errors):
    row = validate_rows(spark, reading(**changes)).first()
    assert (row.quality_errors, row.quality_status) == (
        errors,
        "INVALID" if errors else "VALID",
    )


def test_policy_can_require_finite_volumes(spark):
    strict_feed = tower_feed(FeedPolicy(require_finite_volume=True))
    rows = [
        reading(run, data_volume_mb=volume)
        for run, volume in enumerate([nan, inf, 1.0])
    ]
    errors = values(validate_rows(spark, *rows, feed=strict_feed), "quality_errors")
    assert errors == [[], ["data_volume_mb_not_finite"], ["data_volume_mb_not_finite"]]


def test_flags_all_duplicates_within_a_run_but_not_across_runs(spark):
    validated_df = validate_rows(
        spark, reading(1), reading(1, region="North "), reading(2)
    )
    assert values(validated_df, "run_id", "quality_errors") == [
        ("run-1", [DUPLICATE_RULE]),
        ("run-1", [DUPLICATE_RULE]),
        ("run-2", []),
    ]


def test_duplicate_check_treats_null_keys_as_equal(spark):
    validated_df = validate_rows(
        spark, reading(region=None), reading(region=None), reading(region="")
    )
    assert values(validated_df, "region", "size(quality_errors)") == [
        (None, 2),
        (None, 2),
        ("", 1),
    ]


def test_duplicate_check_can_be_disabled(spark):
    validated_df = validate(
        bronze(spark, reading(), reading()), TOWER_FEED, check_duplicates=False
    )
    assert values(validated_df, "quality_status") == ["VALID", "VALID"]


@pytest.mark.parametrize(
    ("rows", "invalid", "warnings", "verdict"),
    [
        (1001, 1, 0, ("PASS", "INFO")),
        (1000, 1, 0, ("WARN", "WARNING")),
        (1000, 0, 1, ("WARN", "WARNING")),
        (1000, 10, 0, ("FAIL", "ERROR")),
        (0, 0, 0, ("FAIL", "ERROR")),
    ],
)
def test_quality_gate_thresholds_are_inclusive(spark, rows, invalid, warnings, verdict):
    counts_df = spark.sql(
        f"SELECT {rows} input_rows, {invalid} invalid_rows, {warnings} warning_rows"
    )
    assert values(
        apply_quality_gate(counts_df, QualityGate()), "status", "severity"
    ) == [verdict]


def test_violation_counts_include_passing_rules_and_single_rule_failures(spark):
    bronze_df = bronze(
        spark, reading(), reading(signal_strength=0.0), reading(tower_id=0)
    )
    counts_df = rule_counts(bronze_df, TOWER_FEED)
    assert counts_df.count() == 13
    violated_rules_df = counts_df.filter("failed_rows > 0")
    assert values(
        violated_rules_df, "rule_name", "failed_rows", "sole_reason_rows"
    ) == [
        (DUPLICATE_RULE, 2, 1),
        ("signal_strength_out_of_range", 1, 0),
        ("tower_id_non_positive", 1, 1),
    ]


@pytest.mark.parametrize(("words", "most_kept"), [(2**19, 5), (1, 100)])
def test_prefilter_retains_all_invalid_rows_with_few_false_positives(
    spark, monkeypatch, words, most_kept
):
    monkeypatch.setattr(validation, "_BITMAP_WORDS", words)
    base_rows = [reading(tower_id=tower_id) for tower_id in range(1, 501)]
    duplicate_rows = reading(tower_id=1, region=" North "), reading(
        tower_id=2, signal_strength=0.0
    )
    bronze_df = bronze(
        spark,
        *base_rows,
        *duplicate_rows,
        reading(2, tower_id=3),
        reading(tower_id=None),
    )
    candidates_df = prefilter_invalid_rows(bronze_df, TOWER_FEED)
    assert 5 <= candidates_df.count() <= most_kept
    select_exprs = (*bronze_df.columns, "array_join(quality_errors, ',') AS errors")
    actual_df, expected_df = (
        filter_invalid_rows(validate(df, TOWER_FEED))
        for df in (candidates_df, bronze_df)
    )
    assert_same_rows(
        actual_df.selectExpr(*select_exprs), expected_df.selectExpr(*select_exprs)
    )
