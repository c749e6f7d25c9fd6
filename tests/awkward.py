"""Generator for a small archive of edge cases: ties, nulls, duplicates and boundary values.

All data is synthetic, including the corrupt lines and truncated log messages. Finite measures are
multiples of 1/4, so their sums are exact in any engine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from itertools import product
from math import inf, nan
from pathlib import Path
from random import Random
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    Record,
    timestamp_at,
    day,
    epoch,
    gold_row,
    csv_line,
    reading,
    silver_row,
)
from towerlake.functions.times import FIRST_SECOND, LAST_SECOND
from towerlake.operators.health import ROW_QUALITY_CHECK, STAGES
from towerlake.sources.archive import SCHEMAS
from towerlake.sources.csv_format import HEADER, file_name

REGIONS = ("North", "north", "Nørd, Upper", "d'Azur 東", "\U0001d538", "Ａ")
RUN_IDS = ("001", "010", "1", "a/b=c %20", "zeta")

_BAD_LINES = (
    "",
    "   ",
    "\t",
    f"{csv_line()}\r{csv_line()}",
    csv_line(volume="12f"),
    csv_line(volume="0x1p3"),
    HEADER,
    ",,,,",
    "7",
    "1;North;1730678400;-80;5",
    csv_line(tower="12.0"),
    csv_line(tower=2**63),
    csv_line(signal="NaN"),
    csv_line(signal="weak"),
    csv_line(volume="1,5"),
    csv_line(volume="-Inf"),
    csv_line(volume="lots"),
    csv_line(region='""'),
    csv_line(region='"Nørd, Upper"', volume="1e2"),
    "1,North,soon,-80,5",
    '1,"Nørd, Upper",1730678400,-80',
)
_CALENDAR_ENDS = (FIRST_SECOND, LAST_SECOND)
_ARROW_TYPES = {"bigint": "int64", "date": "date32", "timestamp_ntz": "timestamp[us]"}


class EdgeCaseTables:
    """Seeded data generator. Each public method yields rows for the table of the same name."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.texts = [self._file_text() for _ in range(25)]

    def _any(self, *choices: Any) -> Any:
        return self.random.choice(choices)

    def _mostly(self, default: Any, *edge_cases: Any, odds: float = 0.1) -> Any:
        return self._any(*edge_cases) if self.random.random() < odds else default

    def _quarters(self, low: int, high: int) -> float:
        return self.random.randint(4 * low, 4 * high) / 4

    def _log_time(self) -> datetime:
        seconds = self._mostly(0, 0.000001, 59.5)
        return timestamp_at(
            self._any(0, 0, 1, 9),
            minutes=30 * self.random.randrange(8),
            seconds=seconds,
        )

    def _run(self) -> Record:
        return {
            "feed_id": self._any(1, 1, 1, *range(2, 12)),
            "run_id": self._any(*RUN_IDS),
        }

    def _twice_at_times(self, record: Record) -> list[Record]:
        return [record] * self._mostly(1, 2, 3)

    def _file_text(self) -> str:
        headers = (
            HEADER.upper(),
            f"{HEADER},,x, X",
            "region, tower_id,region",
            "",
            f" {HEADER}",
        )
        lines = [
            self._mostly(csv_line(self.random.randrange(1, 30)), *_BAD_LINES, odds=0.15)
            for _ in range(self.random.randrange(7))
        ]
        newline = self._any("\n", "\r\n")
        text = newline.join(
            [self._mostly(HEADER, *headers, odds=0.25), *lines]
        ) + self._any(newline, "")
        return self._mostly(text, "")

    def bronze_readings(self) -> Iterator[Record]:
        """Yield tied load times and a reused run ID. Only the latest run passes quality checks."""
        event_times = [
            epoch(timestamp_at(days, hours))
            for days in (-9, -8, -7)
            for hours in (0, 0.5, 1, 23.5)
        ]
        invalid_times = (
            None,
            -1,
            FIRST_SECOND - 1,
            LAST_SECOND + 1,
            epoch() * 1000,
            -(2**63),
        )
        loads = [("001", -8), ("010", -8), ("1", -9), ("a/b=c %20", -7), ("1", -6)]
        for (run_id, load_day), _ in product(loads, range(70)):
            yield reading(
                load_day,
                run_id=run_id,
                tower_id=self._mostly(self._any(1, 2, 2**40), None, 0, -1),
                region=self._mostly(
                    self._any(*REGIONS), None, "", "  ", " North ", "North\t"
                ),
                epoch_seconds=self._mostly(self._any(*event_times), *invalid_times),
                signal_strength=self._mostly(
                    -80.0, None, nan, -140.0, -20.0, -145.0, -10.0
                ),
                data_volume_mb=self._mostly(
                    self._quarters(0, 3), None, nan, inf, -inf, -0.0
                ),
                corrupt_record=self._mostly(None, "", "junk", odds=0.03),
                file_date=self._mostly(day(load_day - 1), None),
                file_name_valid=self._mostly(True, False, odds=0.03),
            )
        for (run_id, load_day), seconds in product(
            [loads[0], ("zeta", -5)], _CALENDAR_ENDS
        ):
            yield reading(
                load_day, run_id=run_id, epoch_seconds=seconds, data_volume_mb=-load_day
            )
            yield reading(
                load_day, run_id=run_id, epoch_seconds=seconds, tower_id=load_day + 7
            )
        yield reading(
            -8, run_id="001", epoch_seconds=epoch(timestamp_at(-2)), file_date=day(0)
        )
        for region, tower, seconds in product(REGIONS, range(1, 12), event_times[2:8]):
            signal = (
                -141.0
                if (region, tower) == ("North", 1) and seconds < event_times[5]
                else -80.0
            )
            key = {"region": region, "tower_id": tower, "epoch_seconds": seconds}
            volume = self._quarters(0, 1)
            yield reading(
                -5, run_id="zeta", signal_strength=signal, data_volume_mb=volume, **key
            )

    def deliveries(self) -> Iterator[Record]:
        name_overrides = {1: "readings_20241105.csv.tmp", 8: file_name(day(5))}
        header_overrides = {2: None, 9: HEADER.upper()}
        for delivery_id in range(1, 13):
            yield {
                "delivery_id": delivery_id,
                "file_name": name_overrides.get(
                    delivery_id, file_name(day(delivery_id % 3))
                ),
                "processing_date": day(delivery_id % 3),
                "run_id": f"0{delivery_id:03d}",
                "arrived_at": timestamp_at(days=3, hours=delivery_id // 2),
                "header_line": header_overrides.get(delivery_id, HEADER),
            }

    def delivery_lines(self) -> Iterator[Record]:
        """Yield the CSV lines of each delivery.

        Files 5 and 7 duplicate a valid and an invalid file, respectively. A later valid file has
        the same date as an invalid one.
        """

        def make_valid_lines(days: int, volume: float) -> list[str]:
            keys = product(range(1, 99), (timestamp_at(days), timestamp_at(days + 1)))
            return [
                csv_line(tower, event_time, volume=volume) for tower, event_time in keys
            ]

        valid_file = [
            *make_valid_lines(-8, 2.5),
            csv_line(1, timestamp_at(-9), signal=0),
        ]
        invalid_file = [*make_valid_lines(0, 4), *_BAD_LINES]
        contents = {
            1: valid_file,
            3: valid_file,
            4: invalid_file,
            5: valid_file,
            7: invalid_file,
            10: make_valid_lines(1, 1)[::3],
            99: invalid_file,
        }
        contents[12] = [*make_valid_lines(2, 9), *_BAD_LINES]
        for delivery_id, lines in contents.items():
            for line_index, text in reversed(list(enumerate(lines))):
                yield {
                    "line_id": line_index * 100 + delivery_id,
                    "delivery_id": delivery_id,
                    "line_text": text,
                }

    def redeliveries(self) -> Iterator[Record]:
        for delivery_id, run_id in enumerate(("1", "zeta", "1", "001", "010", "010")):
            yield {
                "delivery_id": delivery_id,
                "file_name": file_name(day(-8)),
                "processing_date": day(-8),
                "run_id": run_id,
                "arrived_at": timestamp_at(hours=delivery_id // 2),
                "header_line": HEADER,
            }

    def redelivery_lines(self) -> Iterator[Record]:
        """Yield the CSV lines of each redelivery.

        Only one of two invalid files is corrected. A duplicate and a header-only file follow.
        """
        invalid_file = [
            csv_line(1, timestamp_at(-30)),
            csv_line(2, timestamp_at(-8), volume=3),
            csv_line(0),
        ]
        contents = [
            invalid_file,
            [*invalid_file, csv_line(3, timestamp_at(-7))],
            [csv_line(1, timestamp_at(-8), volume=7)],
            [csv_line(5)],
            [csv_line(5)],
        ]
        for delivery_id, lines in enumerate(contents):
            for line_index, text in enumerate(lines):
                yield {
                    "line_id": line_index * 100 + delivery_id,
                    "delivery_id": delivery_id,
                    "line_text": text,
                }

    def silver_archive(self) -> Iterator[Record]:
        towers = [
            (region, n + index // 2)
            for index, region in enumerate(REGIONS)
            for n in (1, 9)
        ]
        for (region, tower), days, hours in product(
            towers, range(-12, 0), (0, 0.5, 1, 4, 22, 23)
        ):
            if days != -4 and self.random.random() < 0.85:
                yield silver_row(
                    timestamp_at(days, hours, seconds=self._mostly(0, 0.5, 0.000001)),
                    region=region,
                    tower_id=tower,
                    signal_strength=self._mostly(self._quarters(-81, -80), -120.0),
                    data_volume_mb=self._mostly(
                        self._quarters(4, 6), 0.0, 90.0, 90.0, nan, inf
                    ),
                )

    def _gold(self, hours_of_day: tuple[int, ...]) -> Iterator[Record]:
        days_with_rows = [-80, *range(-45, -36), *range(-33, 0)]
        for region, days, hours in product(REGIONS[1:], days_with_rows, hours_of_day):
            volume = self._mostly(self._quarters(9, 11), 0.0, 90.0, 90.0, nan, inf)
            if self.random.random() < 0.85:
                yield gold_row(
                    timestamp_at(days, hours),
                    (
                        self._any(volume, nan, inf, -inf)
                        if region == REGIONS[-1]
                        else volume
                    ),
                    self._mostly(self._quarters(-81, -80), -120.0),
                    self._mostly(self._any(3, 4), 0, 40),
                    self._mostly(2, 1, 3),
                    region,
                )

    def hourly_archive(self) -> Iterator[Record]:
        return self._gold((0, 1, 22, 23))

    def daily_archive(self) -> Iterator[Record]:
        return self._gold((0,))

    def service_tickets(self) -> Iterator[Record]:
        for index in range(120):
            start = timestamp_at(
                -self.random.randrange(30), self._any(0, 0.5, 1, 21, 23.99)
            )
            duration = timedelta(
                hours=self._mostly(self._any(0.5, 1, 2, 26), 0, -3, 300, odds=0.2)
            )
            yield {
                "ticket_id": -index,
                "region": self._mostly(self._any(*REGIONS), None, " north ", "NORTH"),
                "ticket_kind": self._any(
                    "OUTAGE", "DEGRADATION", "SURGE", "MAINTENANCE"
                ),
                "started_at": start,
                "ended_at": self._mostly(start + duration, None),
            }

    def landing_files(self) -> Iterator[Record]:
        invalid_names = (
            "readings_20240230.csv",
            "Readings_20241104.csv",
            "xreadings_20241104.csv",
        )
        for file_id in range(60):
            days = self.random.randrange(-1, 6)
            name = self._mostly(file_name(day(days)), *invalid_names)
            yield {
                "file_id": file_id,
                "feed_id": self.random.randrange(15),
                "source_path": f"in/{self._any('_a', '.b c', 'ø+%41', 'd=1')}/{file_id}/{name}",
                "modified_at": timestamp_at(
                    days + 1, 8, seconds=self._any(-60, 0, 0.5, 90_000.9)
                ),
                "file_text": self._any(*self.texts),
            }

    def manifest_events(self) -> Iterator[Record]:
        for _ in range(400):
            content = self._any(*self.texts[:15]).encode()
            status = self._any("RUNNING", "RUNNING", "SUCCESS", "FAILED")
            event = {
                "source_path": "in/file.csv",
                "source_sha256": hashlib.sha256(content).hexdigest(),
                "processing_date": day(self._any(0, 1, 1)),
                "status": self._mostly(status, "lost"),
                "event_timestamp_utc": self._log_time(),
            }
            yield from self._twice_at_times(self._run() | event)

    def run_log(self) -> Iterator[Record]:
        details = (
            '{"rows": 5, "published_rows": 7}',
            '{"rows": 5, "a',
            '{"a": {"rows": 3}}',
            None,
        )
        for _ in range(500):
            completed_at = self._log_time()
            attempt = {
                "feed_id": self._mostly(self._run()["feed_id"], 77, 78, 79),
                "stage": self._any(*STAGES, "silver", "all"),
                "status": self._any(
                    "SUCCESS", "SUCCESS", "SUCCESS", "FAILED", "SKIPPED"
                ),
                "started_timestamp_utc": completed_at
                - timedelta(minutes=self._any(-1, 0, 0.01, 60)),
                "completed_timestamp_utc": completed_at,
                "details_json": self._any(*details),
                "error_type": self._any(None, "OSError", "ValueError"),
                "error_message": self._any(None, "", 'a "quoted"\nline\\ 東 %s'),
            }
            yield from self._twice_at_times(self._run() | attempt)

    def quality_log(self) -> Iterator[Record]:
        for _ in range(500):
            counts = str(
                {"input_rows": self._any(0, 900), "invalid_rows": self._any(0, 2)}
            )
            check = {
                "stage": self._any("silver", "gold"),
                "check_name": self._any(
                    ROW_QUALITY_CHECK, "historical_anomaly_detection"
                ),
                "status": self._any(
                    "PASS", "PASS", "WARN", "FAIL", "INSUFFICIENT_HISTORY"
                ),
                "severity": "INFO",
                "observed_value": self._any(
                    counts, counts, counts[:-1], "{'input_rows': 1}", None
                ),
                "expected_value": self._any(None, "0", "1"),
                "check_timestamp_utc": self._log_time(),
            }
            yield from self._twice_at_times(self._run() | check)

    def events(self) -> Iterator[Record]:
        for index in range(200):
            yield {
                "event_id": index // 2,
                "ts": self._mostly(self._log_time(), None),
                "user_id": self._mostly(self.random.randrange(4), None),
                "event_type": self._mostly(
                    self._any("view", "View"), None, " ", " view"
                ),
                "value": self._mostly(self._quarters(0, 9), None, -1.0, nan),
            }


def write_table(output_dir: Path, table_name: str, records: Iterable[Record]) -> None:
    schema = pa.schema(
        {c: _ARROW_TYPES.get(dtype, dtype) for c, dtype in SCHEMAS[table_name].items()}
    )
    pq.write_table(
        pa.Table.from_pylist(list(records), schema),
        output_dir / f"{table_name}.parquet",
    )


def write_archive(output_dir: Path, seed: int = 0) -> str:
    """Write all tables as Parquet files to an existing directory."""
    tables = EdgeCaseTables(seed)
    for table_name in SCHEMAS:
        write_table(output_dir, table_name, getattr(tables, table_name)())
    return str(output_dir)
