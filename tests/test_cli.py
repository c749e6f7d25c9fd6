from __future__ import annotations

import json

import pytest

from tests.builders import (
    DAY,
    timestamp_at,
    bronze,
    day,
    write_landing_file,
    csv_line,
    reading,
)
from tests.support import values
from towerlake.cli import EXIT_BAD_SETTINGS, EXIT_FAILED, main
from towerlake.layers import BRONZE, GOLD_DAILY, RUN_LOG, SILVER
from towerlake.streaming.landing import LANDED_BRONZE


@pytest.fixture
def run(store, tmp_path):
    """Return a CLI runner configured with the test's store and landing directory."""
    settings = {
        "input_path": str(tmp_path),
        "output_root": store.root,
        "processing_date": str(DAY),
    }
    config_path = tmp_path / "settings.json"
    config_path.write_text(json.dumps(settings))
    return lambda *args: main([*map(str, args), "--config", str(config_path)])


def test_invalid_settings_fail_before_command_runs(run, store):
    assert run("load", "--processing-date", "yesterday") == EXIT_BAD_SETTINGS
    assert main(["load", "--config", "absent.json"]) == EXIT_BAD_SETTINGS
    assert not store.files.exists(store.root)


def test_failed_load_and_retry_are_reported(run, store, tmp_path, capsys):
    assert run("preview", "gold-daily") == 0
    assert "no gold-daily dataset yet" in capsys.readouterr().out
    assert run("load", "--run-id", "too-early") == EXIT_FAILED
    write_landing_file(tmp_path, [csv_line(1), csv_line(0)])
    assert run("load", "--run-id", "nightly") == EXIT_FAILED
    write_landing_file(tmp_path, [csv_line(1), csv_line(2, volume=23.5)])
    assert run("load", "--run-id", "nightly", "--lock") == 0
    assert run("rescore", "--run-id", "nightly") == 0
    assert run("preview", "gold-daily", "--rows", 1) == 0
    assert "123.5" in capsys.readouterr().out

    for _ in range(2):
        assert run("alerts", "--since", DAY, "--outbox", tmp_path / "outbox") == 0
    payloads_df = store.spark.read.json(str(tmp_path / "outbox"))
    assert values(payloads_df, "status", "stage", "processing_date", "check_name") == [
        ("FAILED", "landing", str(DAY), None),
        ("FAILED", "silver", str(DAY), "row_quality_summary"),
        ("RECOVERED", "silver", str(DAY), "row_quality_summary"),
    ]

    attempts = values(store.read(RUN_LOG), "stage", "status")
    assert run("compact") == 0
    assert values(store.read(RUN_LOG), "stage", "status") == attempts
    assert len(store.read(RUN_LOG).inputFiles()) == len(
        store.partitions(RUN_LOG, "log_date")
    )


def test_backfill_loads_available_files_and_fails_on_missing_files(
    run, store, tmp_path, caplog
):
    for days in (-2, 0):
        write_landing_file(tmp_path, [csv_line(1, timestamp_at(days))], day(days))
    assert run("backfill", "--since", day(-2)) == EXIT_FAILED
    assert "Not loaded: readings_20241103.csv" in caplog.text
    assert values(store.read(GOLD_DAILY), "event_date") == [day(-2), day(0)]


def test_watch_ingests_files_from_all_subdirectories(run, store, tmp_path):
    for tower_id in (1, 2):
        write_landing_file(
            tmp_path / "feeds" / f"feed-{tower_id}", [csv_line(tower_id)]
        )
    assert run("watch", "--input-path", tmp_path / "feeds") == 0
    assert values(store.read(LANDED_BRONZE), "tower_id") == [1, 2]


def test_imported_bronze_history_can_be_corrected(run, spark, store, tmp_path):
    bronze(spark, reading(tower_id=1)).write.parquet(str(tmp_path / "history"))
    write_landing_file(tmp_path, [csv_line(2), csv_line(3, signal=-145)])
    steps = [
        (["adopt", tmp_path / "history"], 0, [1]),
        (["load", "--run-id", "weak"], EXIT_FAILED, [1]),
        (["merge", "--run-id", "weak"], 0, [1, 2]),
        (["widen-signal-range", "--low=-150", "--high=-20"], 0, [1, 2, 3]),
        (["roll-back"], 0, [1]),
        (["rebuild"], 0, [1]),
        (["repair-gold"], 0, [1]),
    ]
    for args, exit_code, tower_ids in steps:
        assert (run(*args), values(store.read(SILVER), "tower_id")) == (
            exit_code,
            tower_ids,
        ), args
        assert values(store.read(GOLD_DAILY), "record_count") == [len(tower_ids)]
    assert values(spark.read.parquet(store.location(BRONZE)), "tower_id") == [1, 2, 3]


def test_listed_query_runs_and_writes_output(spark, awkward_archive, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "\nrun_health: " in capsys.readouterr().out
    output_dir = str(tmp_path / "report")
    assert (
        main(
            [
                "query",
                "run_health",
                "--data-dir",
                awkward_archive,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert "FAILED" in values(spark.read.parquet(output_dir), "verdict")
