"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.runtime import create_local_dataframe

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = """
    cluster count first fingerprint group host kept key listed n_words path position range rank row
    rule score shard size slot spans start verdict odd.name
""".split()

EDGE_CASE_TEXTS = [None, "", " \t\n\r\x0b\x0c", "x", "x y", "É\u00a0é \u2003 😀"]
EDGE_CASE_TEXTS += ["a\x00b \x1c c\x85d", "7 8 9"]


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0. Unspecified columns are null."""
    records = [
        {"doc_id": index, "text": text}
        | {name: values[index] for name, values in columns.items()}
        for index, text in enumerate(texts)
    ]
    return create_local_dataframe(spark, records, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def random_words(rng: random.Random, length: int, vocabulary: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return words


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
