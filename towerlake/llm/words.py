"""Tokenization and array helpers for the text kernels that run inside Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Approximate bytes of text per kernel call, regardless of Spark's batch size.
SLICE_BYTES = 4 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return re.sub(separators, b" ", bytes(range(256)).lower())


AT_WHITE_SPACE = _build_translation_table(rb"[\x20\x09-\x0D]")
AT_PUNCTUATION = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
_AT_NON_LETTERS = _build_translation_table(rb"[\x00-\x60\x7B-\x7F]")


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, flattened and encoded as indices into ``vocabulary``.

    ``owners`` holds each word's text index, and ``counts`` the number of words in each text.
    """

    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array, translation: bytes) -> TokenizedTexts:
    """Tokenize non-null texts using one of the ``AT_`` translation tables."""
    normalised = [
        text.translate(translation)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    tokens = pc.ascii_split_whitespace(
        pa.array(normalised, pa.large_binary()).view(pa.large_string())
    )
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    text_ids = tokens.value_parent_indices().to_numpy()[is_word]
    counts = np.bincount(text_ids, minlength=len(texts))
    return TokenizedTexts(
        encoded.indices.to_numpy(), text_ids, counts, encoded.dictionary
    )


def letter_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase sequences of letters in any script."""
    normalised = pc.replace_substring_regex(texts, r"[^\pL\pM\x00-\x7F]", " ")
    return split_words(pc.utf8_lower(normalised), _AT_NON_LETTERS)


def string_hashes(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = values[:n_windows].astype(np.uint64)
    for offset in range(1, width):
        hashes *= _ODD_MULTIPLIER
        hashes += values[offset : offset + n_windows]
    return hashes


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(sorted_values), dtype=bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. For integers this is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all pairs."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    normalised = F.regexp_replace(text, r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(normalised, " "), "")


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for a kernel by replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def _iter_batch_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Split a batch into slices of about ``size`` bytes, keeping each text whole."""
    lengths = pc.binary_length(texts).to_numpy()
    byte_offsets = np.cumsum(lengths) - lengths
    boundaries = [
        *np.flatnonzero(run_starts(byte_offsets // size)).tolist(),
        len(texts),
    ]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def _limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap the Arrow batch size to avoid large JVM and Python buffers, unless it is already set."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONF, None) is None:
        conf.set(BATCH_BYTES_CONF, SLICE_BYTES)


def apply_text_udf(
    df: DataFrame,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF that returns one value per text."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[part]) for part in _iter_batch_slices(texts, size)]
        )

    _limit_arrow_batch_size(df)
    return F.arrow_udf(apply_in_slices, return_type)(sanitize_text(column))


def map_text_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Flat-map ``kernel`` over Arrow batches holding about ``size`` bytes of ``text`` each."""

    def apply_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _iter_batch_slices(batch["text"], size):
                yield from kernel(batch[part])

    _limit_arrow_batch_size(df)
    return df.withColumn("text", sanitize_text("text")).mapInArrow(
        apply_in_slices, schema
    )
