"""Detect benchmark contamination in a training corpus with suffix arrays (after Lee et al., 2022).

Each task splits its documents into shards, builds a suffix array per shard and binary-searches it
for every benchmark suffix. Document text is never shuffled. The benchmark is sent to the tasks in
blocks of bounded size, with one pass over the corpus per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlake.llm.suffix_array import SuffixArraySearch
from towerlake.llm.tables import row_key
from towerlake.llm.words import (
    AT_PUNCTUATION,
    TokenizedTexts,
    to_list_array,
    map_text_batches,
    concat_ranges,
    sanitize_text,
    split_words,
)
from towerlake.operators.skew import KeySet
from towerlake.runtime import materialise

_PASSAGES_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for n-gram overlap detection.

    A word is a hit if it lies in a span that matches ``window`` consecutive words of a benchmark
    item, or all of a shorter item. A document is contaminated if at least ``percent`` % of its
    words are hits. ``shard_bytes`` (corpus) and ``block_bytes`` (benchmark) bound task memory and
    do not affect the result.
    """

    window: int = 13
    percent: int = 5
    shard_bytes: int = 4 << 20
    block_bytes: int = 8 << 20


def _insert_separators(
    tokens: TokenizedTexts, token_ids: np.ndarray, separators: np.ndarray | int
) -> np.ndarray:
    return np.insert(token_ids, np.cumsum(tokens.counts), separators)


def _text_indices(tokens: TokenizedTexts) -> np.ndarray:
    return np.repeat(np.arange(len(tokens.counts)), tokens.counts + 1)


def _match_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a mask of words covered by a match, given the match length starting at each word."""
    positions = np.arange(len(lengths))
    return np.maximum.accumulate(positions + lengths) > positions


def _locate_windows(windows: pd.DataFrame, suffix_array: np.ndarray) -> pd.DataFrame:
    """Find all occurrences of each window, deduplicating windows shared by several items."""
    low, high, length = (
        windows[["low", "high", "length"]].drop_duplicates().to_numpy().T
    )
    counts = high - low
    window_keys = {"low": np.repeat(low, counts), "length": np.repeat(length, counts)}
    return pd.DataFrame(window_keys | {"at": suffix_array[concat_ranges(low, counts)]})


def _full_match_lengths(
    corpus_tokens: np.ndarray,
    hit_mask: np.ndarray,
    query_tokens: np.ndarray,
    longest_matches: np.ndarray,
) -> np.ndarray:
    """Compute the match length at every hit word, even if another document has a longer match."""
    query_mask = _match_mask(longest_matches)
    separator = corpus_tokens.max() + 1
    passages = np.where(query_mask, query_tokens, separator)[
        query_mask | np.roll(query_mask, 1)
    ]
    search_mask = hit_mask | np.roll(hit_mask, 1)
    hit_tokens = np.append(np.where(hit_mask, corpus_tokens, -1)[search_mask], -1)
    search = SuffixArraySearch(
        np.append(passages, separator + 1), hit_tokens, longest_matches.max(initial=1)
    )
    lengths = np.zeros(len(corpus_tokens), dtype=np.int64)
    lengths[search_mask] = search.longest(longest_matches.max(initial=1))[0][:-1]
    return lengths


def _search_shard(
    docs: TokenizedTexts, items: TokenizedTexts, item_ids: pa.Array, window_size: int
) -> dict:
    """Return each document's word count, matched passages, matched item IDs and longest match."""
    corpus_tokens = _insert_separators(
        docs, docs.ids, len(docs.vocabulary) + np.arange(len(docs.counts))
    )
    vocab_mapping = (
        pc.index_in(items.vocabulary, docs.vocabulary).fill_null(-1).to_numpy()
    )
    query_tokens = _insert_separators(items, vocab_mapping[items.ids], -1)
    doc_indices = _text_indices(docs)
    item_indices = _text_indices(items)
    min_lengths = np.clip(items.counts, 1, window_size)[item_indices]

    search = SuffixArraySearch(corpus_tokens, query_tokens, items.counts.max(initial=1))
    longest_matches, (_, (low, high)) = search.longest()[0], search.longest(min_lengths)
    windows = pd.DataFrame(
        {"low": low, "high": high, "length": min_lengths, "item": item_indices}
    )
    windows = windows[longest_matches >= min_lengths].drop_duplicates()
    occurrences = _locate_windows(windows, search.order)
    window_lengths = np.zeros(len(corpus_tokens), dtype=np.int64)
    np.maximum.at(
        window_lengths, occurrences["at"].to_numpy(), occurrences["length"].to_numpy()
    )
    hit_mask = _match_mask(window_lengths)
    full_lengths = _full_match_lengths(
        corpus_tokens,
        hit_mask,
        query_tokens,
        longest_matches * (longest_matches >= window_size),
    )

    starts, ends = np.flatnonzero(np.diff(hit_mask, prepend=False)).reshape(-1, 2).T
    doc_offsets = np.cumsum(docs.counts + 1) - docs.counts - 1
    offsets = doc_offsets[doc_indices[starts]]
    passages = pa.StructArray.from_arrays(
        [starts - offsets, ends - offsets], ["start", "end"]
    )
    doc_windows = (
        occurrences.assign(doc=doc_indices[occurrences["at"]])
        .drop(columns="at")
        .drop_duplicates()
    )
    doc_items = (
        doc_windows.merge(windows)[["doc", "item"]].drop_duplicates().sort_values("doc")
    )

    def group_by_doc(parent_indices: np.ndarray, values: pa.Array) -> pa.Array:
        return to_list_array(
            np.bincount(parent_indices, minlength=len(docs.counts)), values
        )

    return {
        "n_words": docs.counts,
        "passages": group_by_doc(doc_indices[starts], passages),
        "item_ids": group_by_doc(
            doc_items["doc"].to_numpy(), item_ids.take(doc_items["item"].to_numpy())
        ),
        "longest_match": np.maximum.reduceat(
            np.where(full_lengths > window_size, full_lengths, window_lengths),
            doc_offsets,
        ),
    }


def _search_benchmark_block(
    texts_df: DataFrame, block: pa.Table, overlap: OverlapConfig
) -> DataFrame:
    items = split_words(block["text"].combine_chunks(), AT_PUNCTUATION)
    item_ids = block["item_id"].combine_chunks()

    def search_batch(shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        docs = split_words(shard["text"], AT_PUNCTUATION)
        matches = _search_shard(docs, items, item_ids, overlap.window)
        yield pa.record_batch({"key": shard["key"], **matches})

    return map_text_batches(
        texts_df,
        search_batch,
        f"key {texts_df.schema['key'].dataType.simpleString()}, n_words bigint, "
        f"passages {_PASSAGES_TYPE}, item_ids array<string>, longest_match bigint",
        overlap.shard_bytes,
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    texts_df = docs.select(row_key().alias("key"), "text")
    items_df = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    items_df = items_df.distinct()
    total_bytes = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / overlap.block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    block_results = (
        materialise(
            _search_benchmark_block(
                texts_df, items_df.where(block_id == block).toArrow(), overlap
            ),
            "matches",
        )
        for block in range(num_blocks)
    )
    hit_positions = F.transform(
        "passages", lambda span: F.sequence(span["start"], span["end"] - 1)
    )
    is_contaminated = F.expr(
        f"n_hit > 0 AND n_hit * 100 >= n_words * {overlap.percent}"
    )
    return (
        reduce(DataFrame.union, block_results)
        .groupBy("key", "n_words")
        .agg(
            *(
                F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(
                    name
                )
                for name in ("passages", "item_ids")
            ),
            F.max("longest_match").alias("longest_match"),
        )
        .withColumn("item_ids", F.array_compact("item_ids"))
        .withColumn(
            "n_hit", F.size(F.array_distinct(F.flatten(hit_positions))).cast("bigint")
        )
        .withColumn("contaminated", is_contaminated)
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Compare every document with every benchmark item (``item_id``, ``text``).

    Text is tokenized on non-alphanumeric ASCII characters, and A-Z is lowercased. The result has
    ``doc_id``, ``n_words``, ``passages`` (matched word ranges, end exclusive), ``item_ids`` (sorted
    strings), ``longest_match`` (in words, against a single item), ``n_hit`` and ``contaminated``.
    Null texts have no words. Items with a null ID still match but are omitted from ``item_ids``.
    Rows are deduplicated by ID and text, and other columns are ignored.
    """
    matches_df = _find_matches(docs, benchmark, overlap)
    return matches_df.select("key.doc_id", *matches_df.columns[1:])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving the input schema."""
    contaminated_keys_df = (
        _find_matches(docs, benchmark, overlap).where("contaminated").select("key")
    )
    return KeySet(materialise(contaminated_keys_df, "contaminated")).lacking(
        docs, row_key()
    )
