"""Tests that shards are ordered ranges of nearly equal size, regardless of key or size skew."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support import assert_same_rows, values
from towerlake.llm.sharding import ShardingConfig, assign_shards, write_shards
from towerlake.runtime import configured


def shard_by_text(docs: DataFrame, num_shards: int) -> DataFrame:
    return assign_shards(
        docs,
        F.col("text"),
        F.col("doc_id"),
        F.col("n_chars"),
        ShardingConfig(num_shards),
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Build documents where a third share a hot key, other keys occur twice, and later keys have larger rows."""
    rng = random.Random(6)
    texts = [f"key{n // 2:05}" for n in range(8_000)] + ["key02000"] * 4_000
    return make_documents(
        spark, texts, n_chars=[rng.randrange(1, 20 + int(t[3:])) for t in texts]
    )


def test_shards_are_ordered_contiguous_and_balanced(skewed):
    rows = shard_by_text(skewed, 12).orderBy("shard", "slot").collect()
    assert sorted(row.doc_id for row in rows) == list(range(12_000))
    assert [row.text for row in rows] == sorted(row.text for row in rows)
    shards = [
        list(shard_rows) for _, shard_rows in groupby(rows, lambda row: row.shard)
    ]
    assert [shard[0].shard for shard in shards] == list(range(12))
    assert all(
        [row.slot for row in shard] == list(range(len(shard))) for shard in shards
    )
    boundaries = list(accumulate(sum(row.n_chars for row in shard) for shard in shards))
    target_size = boundaries[-1] / 12
    assert all(
        abs(boundary - n * target_size) <= 0.005 * target_size
        for n, boundary in enumerate(boundaries, 1)
    )
    split_keys = {
        a[-1].text for a, b in zip(shards, shards[1:]) if a[-1].text == b[0].text
    }
    assert split_keys == {"key02000"}


def test_written_shards_are_sorted_and_independent_of_input_partitioning(
    spark, skewed, tmp_path
):
    write_shards(
        shard_by_text(skewed.repartition(7), 3),
        str(tmp_path / "out"),
        rows_per_file=2_000,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select(
            *skewed.columns, "shard", "slot"
        ),
        shard_by_text(skewed, 3),
    )
    for path in tmp_path.rglob("*.parquet"):
        slots = pq.ParquetFile(path).read()["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[0] + len(slots)))


def test_handles_nulls_duplicates_oversized_record_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS[:-1], "huge\x00"] * 3 + ["huge"]
    docs = make_documents(
        spark, texts, doc_id=[None] * 25, n_chars=[None, 0, 5] * 8 + [500]
    )
    sharded_df = shard_by_text(with_conflicting_columns(docs), 40)
    rows = values(sharded_df, "shard", "slot", "`odd.name`")
    assert len(rows) == 25 and all(0 <= shard < 40 for shard, *_ in rows)
    for _, shard_rows in groupby(rows, lambda row: row[0]):
        slots = [slot for _, slot, _ in shard_rows]
        assert slots == list(range(len(slots)))


def test_empty_input_returns_no_rows(spark):
    assert shard_by_text(make_documents(spark, []), 4).collect() == []


def test_large_shards_are_sorted_in_ranges_of_bounded_size(spark):
    config = ShardingConfig(1, ranges_per_shard=1, range_bytes=5_000)
    assert config.ranges_in(1e15) == config.most_ranges
    with configured(spark, "spark.sql.adaptive.enabled", False):
        sharded_df = assign_shards(
            spark.range(4_000), F.lit("hot"), F.col("id"), F.lit(100), config
        )
        slots, partition_ids = zip(*values(sharded_df, "slot", "spark_partition_id()"))
    assert list(slots) == list(range(4_000))
    assert max(Counter(partition_ids).values()) < 4_000 / 3
