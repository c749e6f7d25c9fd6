"""Range partitioning into balanced shards using sampled split points (after Harsh et al., 2019).

Keys are sampled in proportion to record size, and the sample quantiles split the key space into
ranges. Spark then computes the exact size of each range. A range is oversized if it is much larger
than the others or extends too far across a shard boundary; such ranges are resampled and split
again. A shard consists of consecutive whole ranges, so no task has to sort an entire shard.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerlake.llm.words import sanitize_text
from towerlake.runtime import create_local_dataframe, materialise

# A sort position is key + _KEY_START + tie-breaker; key + _KEY_END is the key's upper bound.
_KEY_START, _KEY_END = "\x00", "\x01"
_SAMPLES_PER_PART = 32
_MIN_PARTS = 32


@dataclass(frozen=True)
class ShardingConfig:
    """Shard count, balance tolerance and range sizing.

    Each shard boundary is within ``tolerance`` (a fraction of the shard size), or half the largest
    record, of its ideal position.

    A task sorts one range. Each shard has ``ranges_per_shard`` ranges, or more if they would exceed
    ``range_bytes``. ``most_ranges`` approximately caps the total, which bounds the number of
    samples and split points for any input.
    """

    shards: int
    tolerance: float = 0.005
    ranges_per_shard: int = 16
    range_bytes: int = 1 << 30
    most_ranges: int = 100_000

    def __post_init__(self) -> None:
        if min(self.shards, self.ranges_per_shard, self.range_bytes) < 1:
            raise ValueError(
                "There must be a shard or more, of a range or more, of a byte or more"
            )

    def ranges_in(self, shard_bytes: float) -> float:
        ranges_by_size = min(
            shard_bytes / self.range_bytes, self.most_ranges / self.shards
        )
        return max(self.ranges_per_shard, ranges_by_size)


def _extract_key(position: str) -> str:
    return position.rpartition(_KEY_START)[0]


def _range_index(position: Column | str, split_points: list[str]) -> Column:
    boundaries = np.array(split_points, dtype=object)

    def find_ranges(positions: pa.Array) -> pa.Array:
        return pa.array(
            boundaries.searchsorted(positions.to_numpy(zero_copy_only=False), "right")
        )

    return F.arrow_udf(find_ranges, "bigint")(position).alias("range")


def _plan_ranges(records: DataFrame, config: ShardingConfig) -> pd.DataFrame:
    """Assign each non-empty range a ``shard`` and a split count, ``parts`` (0 means no split)."""
    range_stats = records.groupBy("range").agg(
        F.sum("size").alias("bytes"),
        F.count("*").alias("rows"),
        F.max("size").alias("largest"),
        F.min("position").alias("low"),
        F.max("position").alias("high"),
    )
    ranges = range_stats.toArrow().to_pandas().sort_values("range")
    shard_bytes = ranges["bytes"].sum() / config.shards
    ranges_per_shard = config.ranges_in(shard_bytes)
    width = ranges["bytes"] / shard_bytes
    end = ranges["bytes"].cumsum() / shard_bytes
    midpoint = end - width / 2
    boundary_error = width / 2 - (midpoint - midpoint.round()).abs()
    ranges["one_key"] = ranges["low"].map(_extract_key) == ranges["high"].map(
        _extract_key
    )
    unavoidable_error = ranges["one_key"] * ranges["largest"].max() / 2 / shard_bytes
    is_oversized = (
        boundary_error > np.maximum(config.tolerance, unavoidable_error)
    ) | (width > np.maximum(2 / ranges_per_shard, 2 * unavoidable_error))
    n_parts = np.maximum(np.ceil(width * ranges_per_shard), _MIN_PARTS).astype(int)
    is_splittable = ranges["low"] != ranges["high"]
    return ranges.assign(
        shard=midpoint.astype(int), parts=n_parts * (is_oversized & is_splittable)
    )


def _choose_split_points(
    records: DataFrame, oversized: pd.DataFrame, seed: int
) -> set[str]:
    """Choose split points for oversized ranges, on key boundaries unless a range has one key."""
    plan = oversized.assign(
        step=oversized["bytes"] / oversized["parts"] / _SAMPLES_PER_PART
    )
    sampling_steps = create_local_dataframe(
        records.sparkSession,
        plan.to_dict("records"),
        {"range": "bigint", "step": "double"},
    )
    uniform_hash = F.pmod(F.xxhash64(F.lit(seed), "position"), F.lit(2**40)) / 2**40
    sampled = (
        records.join(F.broadcast(sampling_steps), "range")
        .where(uniform_hash < F.col("size") / F.col("step"))
        .groupBy("range", "position")
        .agg(F.sum(F.greatest("size", "step")).alias("weight"))
    )
    samples = dict(
        list(sampled.toArrow().to_pandas().sort_values("position").groupby("range"))
    )
    split_points = set()
    for range_plan in plan.itertuples():
        candidates = [range_plan.high]
        if (sample := samples.get(range_plan.range)) is not None:
            cum_weights = sample["weight"].cumsum().to_numpy()
            quantiles = (
                np.arange(1, range_plan.parts) / range_plan.parts * cum_weights[-1]
            )
            candidates.extend(
                sample["position"].iloc[cum_weights.searchsorted(quantiles)]
            )
        if range_plan.one_key:
            split_points.update(candidates)
            continue
        for key, occurrences in Counter(map(_extract_key, candidates)).items():
            split_points.update([key + _KEY_START, key + _KEY_END][:occurrences])
    return split_points


def assign_shards(
    df: DataFrame,
    key: Column,
    tie_breaker: Column,
    size: Column,
    config: ShardingConfig,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a gapless index within the shard, ordered by ``key`` as a string.

    Rows with the same key stay together unless that would unbalance the shards, in which case they
    are split by a hash of ``tie_breaker``. Rows equal in both get adjacent slots. A null key is
    treated as empty, and a size that is null or below 1 as 1. Shards may be empty if there are
    fewer records than shards or a record is larger than a shard. Existing ``shard`` and ``slot``
    columns are replaced. The result is independent of the input partitioning.
    """
    key_text = F.translate(
        sanitize_text(key.cast("string")), _KEY_START + _KEY_END, "\x02\x02"
    )
    position = F.concat(key_text, F.lit(_KEY_START), F.hex(F.xxhash64(tie_breaker)))
    weight = F.greatest(size.cast("bigint"), F.lit(1))
    records = materialise(
        df.select(position.alias("position"), weight.alias("size")), "keys"
    )
    split_points: list[str] = []
    for iteration in count():
        bucketed = records.select("*", _range_index("position", split_points))
        ranges = _plan_ranges(bucketed, config)
        if not ranges["parts"].any():
            break
        split_points = sorted(
            {
                *split_points,
                *_choose_split_points(bucketed, ranges[ranges["parts"] > 0], iteration),
            }
        )

    ranges["first_slot"] = ranges.groupby("shard")["rows"].cumsum() - ranges["rows"]
    range_assignments = create_local_dataframe(
        df.sparkSession,
        ranges.to_dict("records"),
        {"range": "bigint", "shard": "int", "first_slot": "bigint"},
    )
    rank_in_range = F.row_number().over(Window.partitionBy("range").orderBy("position"))
    slot = (F.col("first_slot") + rank_in_range - 1).alias("slot")
    data_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return (
        df.select(F.struct(df["*"]).alias("row"), position.alias("position"))
        .select("*", _range_index("position", split_points))
        .join(F.broadcast(range_assignments), "range")
        .select(
            *(F.col("row")[name].alias(name) for name in data_columns), "shard", slot
        )
    )


def write_shards(df: DataFrame, output_dir: str, rows_per_file: int = 100_000) -> None:
    """Write the result of ``assign_shards`` to ``shard=N/part=M`` partitions, ordered by slot."""
    with_part = df.withColumn("part", F.floor(F.col("slot") / rows_per_file))
    ordered = with_part.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(output_dir)
