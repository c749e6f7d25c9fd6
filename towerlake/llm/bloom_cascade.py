"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017).

The first level encodes the member keys. The second encodes the first level's false positives within
a known universe, the third encodes the members that pass the second, and so on until no false
positives remain. Levels are built and probed with built-in expressions, without any joins.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlake.runtime import materialise

_LATER_LEVEL_ERROR_RATE = 1 / 32

# Each level is a literal in the query plan. Its size grows linearly with the number of members,
# but only logarithmically with the size of the universe.
MAX_LEVEL_BYTES = 32 << 20


def _bit_index(key: Column, seed: int, probe: Column, num_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), probe, key), F.lit(num_words * 64))


@dataclass(frozen=True)
class _BloomFilter:
    seed: int
    probes: int
    words: list[int]

    def passes(self, key: Column) -> Column:
        # Spark constant-folds this into one array, avoiding a JVM call for each word's literal.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )

        def is_bit_set(probe: Column) -> Column:
            bit = _bit_index(key, self.seed, probe, len(self.words))
            return (
                F.getbit(
                    words[F.shiftright(bit, 6).cast("int")], (bit % 64).cast("int")
                )
                == 1
            )

        return F.forall(F.sequence(F.lit(1), F.lit(self.probes)), is_bit_set)


def _build_bloom_filter(
    keys_df: DataFrame, num_keys: int, error_rate: float, seed: int
) -> _BloomFilter:
    num_probes = max(round(-math.log2(error_rate)), 1)
    words = [0] * math.ceil(num_keys * num_probes / math.log(2) / 64)
    if len(words) * 8 > MAX_LEVEL_BYTES:
        raise ValueError(
            f"{num_keys} keys are too many for one cascade; build several for the list"
        )
    probe = F.explode(F.sequence(F.lit(1), F.lit(num_probes))).alias("probe")
    bitmap_df = (
        keys_df.select("key", probe)
        .select(_bit_index(F.col("key"), seed, F.col("probe"), len(words)).alias("bit"))
        .groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
    )
    for index, word in bitmap_df.collect():
        words[index] = word
    return _BloomFilter(seed, num_probes, words)


@dataclass(frozen=True)
class BloomCascade:
    levels: list[_BloomFilter]

    def contains(self, key: Column) -> Column:
        """Test a key for membership. The result is exact for members and keys in the universe."""
        level_results = [
            F.when(~level.passes(key), F.lit(depth % 2 == 1))
            for depth, level in enumerate(self.levels)
        ]
        return key.isNotNull() & F.coalesce(
            *level_results, F.lit(len(self.levels) % 2 == 1)
        )


def build_cascade(members_df: DataFrame, universe_df: DataFrame) -> BloomCascade:
    """Build a cascade from two single-column DataFrames of strings, ignoring nulls and duplicates.

    The universe is scanned but never shuffled: the first level is sized to yield fewer false
    positives than there are members, and only keys that pass it are kept for later levels.
    """
    members_df, universe_df = (
        df.toDF("key").dropna() for df in (members_df, universe_df)
    )
    num_keys = members_df.distinct().count()
    if not num_keys:
        return BloomCascade([])
    universe_size = universe_df.agg(F.approx_count_distinct("key")).first()[0]
    levels = [
        _build_bloom_filter(
            members_df, num_keys, num_keys / max(universe_size, num_keys) / 2, seed=0
        )
    ]
    positives_df = universe_df.filter(levels[0].passes(F.col("key"))).withColumn(
        "listed", F.lit(False)
    )
    labelled_df = positives_df.union(members_df.withColumn("listed", F.lit(True)))
    candidates_df = materialise(
        labelled_df.groupBy("key").agg(F.max("listed").alias("listed")), "cascade"
    )
    while True:
        false_positives_df = candidates_df.filter(
            F.col("listed") == (len(levels) % 2 == 0)
        )
        if not (num_keys := false_positives_df.count()):
            return BloomCascade(levels)
        levels.append(
            _build_bloom_filter(
                false_positives_df, num_keys, _LATER_LEVEL_ERROR_RATE, seed=len(levels)
            )
        )
        candidates_df = candidates_df.filter(levels[-1].passes(F.col("key")))
