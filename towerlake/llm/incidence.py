"""Build the document-by-shingle incidence matrix, pruned to the rows and columns that can match.

Each row is a distinct shingle set. A row with n shingles needs an overlap of at least ``percent`` %
of n to match, so rows with too many unshared shingles are pruned, as are columns that occur in only
one row. Shingles are compared by 64-bit hashes, and sets by 128-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlake.llm.tables import row_key
from towerlake.llm.words import (
    AT_WHITE_SPACE,
    to_list_array,
    distinct,
    map_text_batches,
    split_words,
    string_hashes,
    window_hashes,
)
from towerlake.operators.skew import KeySet
from towerlake.runtime import materialise, materialised


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` %. Each matrix block holds about ``block_entries`` entries or ``block_rows`` rows.
    These two limits bound task memory and do not affect the result.
    """

    width: int = 5
    percent: int = 80
    block_entries: int = 250_000
    block_rows: int = 1_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and percent must be from 1 to 100"
            )

    def least_overlap(self) -> Column:
        return F.expr(f"(size * {self.percent} + 99) DIV 100")

    def prefix_length(self) -> Column:
        """Return the number of a row's rarest shared columns to use for prefix filtering.

        Any matching row must contain at least one of these columns.
        """
        return F.col("n_columns") - self.least_overlap() + 1

    def links(self, overlap, size, other_size):
        """Check the Jaccard threshold on columns or arrays, using integer arithmetic."""
        return overlap * 100 >= (size + other_size - overlap) * self.percent


def shingle_sets(docs: DataFrame, width: int, column_share: float) -> DataFrame:
    """Return the fingerprint, size and sampled shingles of each document's shingle set.

    ``shingles`` holds only the hashes in the first ``column_share`` fraction of the hash space.
    """
    max_hash = np.uint64(min(int(column_share * 2**64), 2**64 - 1))

    def shingle_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = split_words(batch["text"], AT_WHITE_SPACE)
        token_hashes = string_hashes(tokens.vocabulary)[tokens.ids]
        sets = [
            distinct(window_hashes(doc_hashes, min(width, len(doc_hashes) or 1)))
            for doc_hashes in np.split(token_hashes, np.cumsum(tokens.counts)[:-1])
        ]
        sampled_sets = [
            shingles[: shingles.searchsorted(max_hash, "right")] for shingles in sets
        ]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "size": [len(shingles) for shingles in sets],
                "shingles": to_list_array(
                    np.fromiter(map(len, sampled_sets), int),
                    np.concatenate(sampled_sets).view(np.int64),
                ),
            }
        )

    texts_df = docs.select(row_key().alias("key"), "text")
    key_type = texts_df.schema["key"].dataType.simpleString()
    return map_text_batches(
        texts_df,
        shingle_batch,
        f"key {key_type}, fingerprint binary, size bigint, shingles array<bigint>",
    )


@materialised
def distinct_sets(
    docs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign a row ID to each distinct shingle set and flag match candidates with ``may_link``.

    Counting unshared shingles in a sample of the columns is enough to prune most rows. The rest
    are checked in full, so the sample fraction only affects shuffle volume.
    """
    sample_fraction = max(2 * (100 - similarity.percent), 5) / 100
    set_hash = F.xxhash64("fingerprint").alias("owner")
    unshared_counts_df = (
        shingle_sets(docs, similarity.width, sample_fraction)
        .select(set_hash, F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("own"))
    )
    max_overlap = F.col("size") - F.coalesce("own", F.lit(0))
    return (
        members.filter("size > 0")
        .groupBy("fingerprint", "size", set_hash)
        .agg(F.count("*").alias("copies"), F.min("rank").alias("rank"))
        .join(unshared_counts_df, "owner", "left")
        .withColumn("may_link", max_overlap >= similarity.least_overlap())
        .withColumn("row", F.monotonically_increasing_id())
        .drop("owner", "own")
    )


@materialised
def shared_columns(
    docs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Collect each set's shared shingles into ``columns``, ordered by ascending frequency.

    Sets with too few shared shingles to reach the minimum overlap are dropped.
    """
    candidate_docs_df = KeySet(sets.select("rank.key.text_hash")).having(
        docs, F.xxhash64("text")
    )
    entries_df = (
        shingle_sets(candidate_docs_df, similarity.width, column_share=1)
        .groupBy("fingerprint")
        .agg(F.first("shingles").alias("shingles"))
        .join(sets.select("fingerprint", "row"), "fingerprint")
    )
    entries_df = materialise(entries_df.select("row", "shingles"), "shingles").select(
        "row", F.explode("shingles").alias("shingle")
    )
    shingle_counts_df = materialise(
        entries_df.groupBy("shingle").count().filter("count > 1"), "columns"
    )
    shingles_by_frequency = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ]
    return (
        entries_df.join(shingle_counts_df, "shingle")
        .groupBy("row")
        .agg(shingles_by_frequency.alias("columns"))
        .join(sets, "row")
        .filter(F.size("columns") >= similarity.least_overlap())
    )
