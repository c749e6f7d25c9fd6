"""Tests for landing file validation, parsing and listing. Malformed lines are synthetic."""

from __future__ import annotations

import hashlib

import pytest
from pyarrow.fs import S3FileSystem

from tests.builders import (
    DAY,
    timestamp_at,
    day,
    write_landing_file,
    epoch,
    make_table_df,
    csv_line,
)
from tests.support import values
from towerlake.layers import PARSED_LINE_COLUMNS
from towerlake.operators.landing import count_corrupt_lines_by_cause
from towerlake.runtime import configured
from towerlake.sources.blobs import open_file_tree
from towerlake.sources.csv_format import HEADER, file_name
from towerlake.sources.deliveries import Delivery, inspect, read_bronze
from towerlake.sources.folders import list_files, read_files, with_header_lines
from towerlake.sources.unpack import unpack_files


def inspect_files(spark, *paths):
    return [
        inspect(spark, Delivery(str(path), DAY, "001", timestamp_at(1, 2)))
        for path in paths
    ]


def test_inspect_reports_each_landing_contract_violation(spark, tmp_path):
    (tmp_path / file_name(DAY)).touch()
    expected = {
        tmp_path / "absent" / file_name(DAY): "MISSING",
        write_landing_file(tmp_path, [csv_line()], day(1)): "BAD_NAME",
        tmp_path / file_name(DAY): "EMPTY",
        write_landing_file(
            tmp_path / "loud", [csv_line()], header=HEADER.upper()
        ): "BAD_HEADER",
        write_landing_file(
            tmp_path / "cr", [], header=f"{HEADER}\r{csv_line()}"
        ): "BAD_HEADER",
        write_landing_file(tmp_path / "crlf", [], header=f"{HEADER}\r"): None,
    }
    assert [source.problem for source in inspect_files(spark, *expected)] == list(
        expected.values()
    )


def test_directory_of_part_files_is_equivalent_to_single_file(spark, tmp_path):
    lines = [csv_line(tower_id) for tower_id in range(1, 13)]
    single_file = write_landing_file(tmp_path / "whole", lines)
    parts_dir = tmp_path / "[parts]" / file_name(DAY)
    parts_dir.mkdir(parents=True)
    for index, text in enumerate([HEADER, *lines]):
        (parts_dir / f"part-{index}").write_text(f"{text}\n")
    (parts_dir / "_SUCCESS").write_text("done")
    content = single_file.read_bytes()
    for source in inspect_files(spark, single_file, parts_dir):
        assert source.size_bytes == len(content)
        assert source.sha256 == hashlib.sha256(content).hexdigest()
        assert values(read_bronze(spark, [source]), "tower_id") == list(range(1, 13))


def test_malformed_lines_preserve_raw_text_and_parsed_fields(spark, tmp_path):
    too_few_fields = "3,North"
    too_many_fields = f"{csv_line(4)},extra"
    non_numeric = csv_line(5, signal="weak")
    lines = [
        csv_line(1, region='" a, b"', volume="1e1"),
        "",
        "  ",
        "2,,,,",
        too_few_fields,
        too_many_fields,
        non_numeric,
        HEADER,
    ]
    bronze_df = read_bronze(
        spark, inspect_files(spark, write_landing_file(tmp_path, lines))
    )
    assert values(bronze_df, *PARSED_LINE_COLUMNS) == [
        (None, "region", None, None, None, HEADER),
        (1, " a, b", epoch(), -80.0, 10.0, None),
        (2, None, None, None, None, None),
        (3, "North", None, None, None, too_few_fields),
        (4, "North", epoch(), -80.0, 100.0, too_many_fields),
        (5, "North", epoch(), None, 100.0, non_numeric),
    ]


CORRUPT_LINE_CAUSES = {
    "\t": "too_few_fields",
    f"{csv_line()}\r{csv_line()}": "too_many_fields",
    csv_line() + "," * 200_000: "too_many_fields",
    csv_line() + ',"x"' * 200_000: "too_many_fields",
    csv_line(tower="12.0"): "bad_tower_id",
    csv_line(tower=2**63): "bad_tower_id",
    "1,North,noon,-80,5": "bad_timestamp",
    csv_line(signal="-80d"): "bad_signal_strength",
    csv_line(volume="12f"): "bad_data_volume_mb",
    csv_line(volume="0x1p3"): "bad_data_volume_mb",
}


@pytest.mark.parametrize("end", ["", "\r"], ids=["LF", "CRLF"])
def test_all_readers_detect_same_corrupt_lines(spark, tmp_path, end):
    valid_lines = [
        csv_line(volume=".5E+1"),
        csv_line(signal="NaN", volume="-Inf"),
        csv_line(region='"a ""b"""'),
    ]
    lines = [text + end for text in (*CORRUPT_LINE_CAUSES, *valid_lines, " ")]
    path = write_landing_file(tmp_path, lines)
    root = tmp_path.as_uri()
    scanned_df = read_files(list_files(spark, root), root)
    for df in (read_bronze(spark, inspect_files(spark, path)), scanned_df):
        assert values(df, "corrupt_record") == [None] * 3 + sorted(CORRUPT_LINE_CAUSES)
        parsed = values(df.filter("corrupt_record IS NULL"), "region", "data_volume_mb")
        assert parsed == [("North", float("-inf")), ("North", 5.0), ('a "b"', 100.0)]
    line_rows = (
        {"line_id": n, "delivery_id": n, "line_text": text}
        for n, text in enumerate(lines)
    )
    causes_df = count_corrupt_lines_by_cause(
        make_table_df(spark, "delivery_lines", line_rows)
    )
    assert dict(values(causes_df, "example", "cause")) == CORRUPT_LINE_CAUSES
    assert values(causes_df, "line_count") == [1] * len(CORRUPT_LINE_CAUSES)


def test_only_first_header_is_skipped_across_file_splits(spark, tmp_path):
    sources = inspect_files(spark, write_landing_file(tmp_path, [HEADER] * 100))
    with configured(spark, "spark.sql.files.maxPartitionBytes", 500):
        bronze_df = read_bronze(spark, sources * 2)
        assert bronze_df.rdd.getNumPartitions() > 10
        assert values(bronze_df, "corrupt_record") == [HEADER] * 200


def test_file_access_uses_session_config(spark, tmp_path):
    path = write_landing_file(tmp_path, [csv_line()])
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.landing.link./in", tmp_path.as_uri())
    (source,) = inspect_files(session, f"viewfs://landing/in/{path.name}")
    assert (source.problem, source.size_bytes) == (None, path.stat().st_size)
    assert epoch(source.modified_at) == int(path.stat().st_mtime)
    assert read_bronze(session, [source]).count() == 1


def test_tasks_use_session_s3_endpoint_and_credentials(spark):
    # The endpoint and credentials are dummy values, and no request is sent.
    settings = {
        "fs.s3a.endpoint": "https://storage.invalid",
        "fs.s3a.endpoint.region": "eu-north-1",
        "fs.s3a.access.key": "everyone",
        "fs.s3a.secret.key": "made-up",
        "fs.s3a.bucket.feeds.access.key": "loader",
        "fs.s3a.bucket.other.secret.key": "unrelated",
    }
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    expected = S3FileSystem(
        endpoint_override="https://storage.invalid",
        region="eu-north-1",
        access_key="loader",
        secret_key="made-up",
    )
    assert open_file_tree(session, "s3a://feeds/in").locate("7/a.csv") == (
        expected,
        "feeds/in/7/a.csv",
    )


def test_bronze_rows_include_lineage_columns(spark, tmp_path):
    path = write_landing_file(tmp_path, [csv_line()])
    row = read_bronze(spark, inspect_files(spark, path)).first()
    assert (row.source_file, row.file_date, row.file_name_valid) == (
        str(path),
        DAY,
        True,
    )
    assert (row.processed_timestamp_utc, row.ingestion_date) == (
        timestamp_at(1, 2),
        day(1),
    )
    assert (row.job_name, row.run_id, row.stage_id) == ("tower_feed", "001", "bronze")


def test_listing_is_recursive_and_includes_empty_and_hidden_files(spark, tmp_path):
    text_by_path = {
        "top": "a\r\nb",
        "a/empty": "",
        "a/b/c/deep": "ø",
        "a/_work/x": "x",
        "a/.x": "x",
    }
    file_rows = (
        {"source_path": path, "file_text": text} for path, text in text_by_path.items()
    )
    root = tmp_path.as_uri()
    unpack_files(make_table_df(spark, "landing_files", file_rows), root)
    listing_df = with_header_lines(list_files(spark, root), root)
    assert values(listing_df, "source_path", "size_bytes", "header_line") == [
        ("a/.x", 1, "x"),
        ("a/_work/x", 1, "x"),
        ("a/b/c/deep", 2, "ø"),
        ("a/empty", 0, None),
        ("top", 4, "a"),
    ]


def test_unpack_rejects_path_traversal(spark, tmp_path):
    files_df = make_table_df(
        spark, "landing_files", [{"source_path": "../outside", "file_text": ""}]
    )
    with pytest.raises(Exception, match="leaves the landing folder"):
        unpack_files(files_df, (tmp_path / "landing").as_uri())
    assert not (tmp_path / "outside").exists()
