"""Build training sequences using best-fit bin packing (Ding et al., 2024) with conflicts.

Only documents longer than a sequence are split. No sequence holds two chunks from the same source
or duplicate cluster, so a model never sees a text next to its duplicate. Chunks are hash-partitioned
into groups of bounded size, which evenly distributes a dominant source or heavily duplicated row.
Each group is packed in one task. Only lengths are shuffled, never the text itself.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlake.llm.tables import let, row_key
from towerlake.llm.words import (
    AT_WHITE_SPACE,
    apply_text_udf,
    split_words,
    split_on_whitespace,
)
from towerlake.runtime import to_ddl, materialise

_PLACEMENT_COLUMNS = ("sequence_id", "position", "offset")


@dataclass(frozen=True)
class PackingConfig:
    """Tokens per sequence (``capacity``) and target chunks per packing group (``group_pieces``)."""

    capacity: int = 1_024
    group_pieces: int = 4_000

    def __post_init__(self) -> None:
        if min(self.capacity, self.group_pieces) < 1:
            raise ValueError("Sequences and groups must have room for something")


@dataclass
class _Bin:
    number: int
    pieces: int = 0
    sources: int = 0
    clusters: int = 0


def _label_bitmasks(labels: pa.ChunkedArray) -> list[int]:
    """Map each distinct label to a unique bit. Nulls map to 0, so they never conflict."""
    indices = labels.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if index is None else 1 << index for index in indices]


def best_fit(
    lengths: list[int], source_masks: list[int], cluster_masks: list[int], capacity: int
) -> list[tuple[int, int, int]]:
    """Assign each chunk in order to the tightest non-conflicting bin; ties go to the oldest bin.

    Return the bin number, position within the bin and token offset of each chunk.
    """
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    placements = []
    for length, source_mask, cluster_mask in zip(
        lengths, source_masks, cluster_masks, strict=True
    ):
        for index in range(bisect_left(open_bins, (length, 0)), len(open_bins)):
            target_bin = bins[open_bins[index][1]]
            if not (
                target_bin.sources & source_mask or target_bin.clusters & cluster_mask
            ):
                remaining, _ = open_bins.pop(index)
                break
        else:
            remaining, target_bin = capacity, _Bin(len(bins))
            bins.append(target_bin)
        placements.append((target_bin.number, target_bin.pieces, capacity - remaining))
        target_bin.pieces += 1
        target_bin.sources |= source_mask
        target_bin.clusters |= cluster_mask
        if remaining > length:
            insort(open_bins, (remaining - length, target_bin.number))
    return placements


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(split_words(texts, AT_WHITE_SPACE).counts)


def _chunk_offsets(tokens: Column, chunk_size: int) -> Column:
    """Return the start offset of each chunk in a document. An empty document has one chunk."""
    return F.sequence(F.lit(0), F.greatest(tokens - 1, F.lit(0)), F.lit(chunk_size))


def _assign_groups(chunks: DataFrame, num_groups: int) -> DataFrame:
    """Assign a ``group`` by hash. Duplicates are spread round-robin and counted in ``copies``."""
    first_group = F.pmod(F.xxhash64(*chunks.columns), F.lit(num_groups))
    group_offsets = F.sequence(F.lit(0), F.least("count", F.lit(num_groups)) - 1)
    return (
        chunks.groupBy(*chunks.columns)
        .count()
        .withColumn("turn", F.explode(group_offsets))
        .select(
            *chunks.columns,
            ((first_group + F.col("turn")) % num_groups).alias("group"),
            F.expr(f"(count - turn + {num_groups - 1}) DIV {num_groups}").alias(
                "copies"
            ),
        )
    )


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    tokens: Column | None = None,
    cluster: Column | None = None,
) -> DataFrame:
    """Build a packing plan with one row per chunk from ``doc_id``, ``text`` and ``source``.

    ``tokens`` is the document length (default: word count) and ``cluster`` its duplicate cluster
    (default: text hash). A chunk covers ``length`` tokens from ``start`` in its document and is
    placed at ``offset`` and ``position`` in ``sequence_id``. Null sources and clusters never
    conflict. A document with no tokens yields one row with a null sequence. Duplicate rows are
    packed once per occurrence, ties are broken by ID, and other columns are ignored.
    """
    capacity = config.capacity
    tokens = apply_text_udf(docs, _count_words, "bigint") if tokens is None else tokens
    cluster = F.xxhash64("text") if cluster is None else cluster
    doc_lengths = docs.select(
        row_key().alias("key"),
        "source",
        cluster.alias("cluster"),
        F.greatest(tokens, F.lit(0)).cast("bigint").alias("tokens"),
    )
    starts = _chunk_offsets(F.col("tokens"), capacity)
    chunks = (
        materialise(doc_lengths, "lengths")
        .select(
            "key.*", "source", "cluster", "tokens", F.explode(starts).alias("start")
        )
        .withColumn(
            "length", F.least(F.col("tokens") - F.col("start"), F.lit(capacity))
        )
        .drop("tokens")
    )
    num_groups = math.ceil(max(chunks.count(), 1) / config.group_pieces)
    tie_breakers = [(name, "ascending") for name in chunks.columns]

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.take(np.repeat(np.arange(len(group)), group["copies"].to_numpy()))
        group = group.drop_columns(["group", "copies"]).sort_by(
            [("length", "descending"), *tie_breakers]
        )
        lengths = group["length"].to_numpy()
        non_empty = group.filter(lengths > 0)
        placements = np.zeros((len(group), 3), dtype=np.int64)
        if len(non_empty):
            masks = _label_bitmasks(non_empty["source"]), _label_bitmasks(
                non_empty["cluster"]
            )
            placements[: len(non_empty)] = best_fit(
                non_empty["length"].to_pylist(), *masks, capacity
            )
        placements[:, 0] = placements[:, 0] * num_groups + key[0].as_py()
        for name, values in zip(_PLACEMENT_COLUMNS, placements.T, strict=True):
            group = group.append_column(name, pa.array(values, mask=lengths == 0))
        return group

    schema = to_ddl(dict(chunks.dtypes) | dict.fromkeys(_PLACEMENT_COLUMNS, "bigint"))
    return (
        _assign_groups(chunks, num_groups)
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )


def packed_sequences(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build each sequence's ``doc_ids``, ``texts`` and ``n_tokens`` from a word-based plan.

    Texts are split before the shuffle. The chunk size is inferred from the plan's longest chunk.
    """
    chunk_size = plan.agg(F.max("length")).first()[0] or 1

    def split_into_chunks(words: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            text = F.concat_ws(" ", F.slice(words, start + 1, chunk_size))
            return F.struct(start.cast("bigint").alias("start"), text.alias("text"))

        return F.transform(_chunk_offsets(F.size(words), chunk_size), build_chunk)

    texts = (
        docs.select(
            row_key().alias("key"),
            F.inline(let(split_on_whitespace(F.col("text")), split_into_chunks)),
        )
        .groupBy("key", "start")
        .agg(F.first("text").alias("text"))
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("position", "doc_id", "text")))
    return (
        plan.filter("length > 0")
        .withColumn("key", F.struct("doc_id", "text_hash"))
        .join(texts, ["key", "start"])
        .groupBy("sequence_id")
        .agg(
            sorted_chunks["doc_id"].alias("doc_ids"),
            sorted_chunks["text"].alias("texts"),
            F.sum("length").alias("n_tokens"),
        )
    )
