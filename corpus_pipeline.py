"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Stage outputs are checkpointed as Parquet,
so losing an executor recomputes at most part of one stage, and an interrupted job resumes after
the last completed stage. Every stage except the last preserves its input columns, including any
extra ones. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.llm.decontamination import drop_contaminated
from towerlake.llm.jaccard import SimilarityConfig, drop_near_duplicates
from towerlake.llm.language import filter_known_languages, train_language_model
from towerlake.llm.packing import pack_documents, packed_sequences
from towerlake.llm.personal_data import mask_personal_data
from towerlake.llm.tables import read_corpus_table
from towerlake.runtime import SESSION_SETTINGS, scratch_space, new_work_folder
from towerlake.sources.filesystem import FileSystem


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and keep texts in a known language.

    Null texts and texts without letters are dropped. Unlabelled documents are scored like the rest.
    """
    return filter_known_languages(docs, train_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of word 5-grams, keeping each cluster's lowest ID."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, percent=80))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents without words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and secrets, then recompute ``n_chars``. Null texts stay null."""
    return mask_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def plan_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a sequence and position. Documents without words get neither."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_text),
    ("pii", mask_people),
    ("best_fit_packing", plan_sequences),
]


def _read_or_build_table(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read a table, building it if missing. Writes are staged and renamed only when complete."""
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        with scratch_space(spark), fs.temporary(f"{path}-unfinished-") as staging_path:
            build().write.parquet(staging_path)
            fs.rename(staging_path, path)
    return spark.read.parquet(path)


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing plan.

    Each stage writes to its own subdirectory of ``output_dir``, which defaults to a new directory
    under the session's shared directory. Existing stage outputs are reused without validation.
    """
    output_dir = output_dir or new_work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = _read_or_build_table(
            spark, f"{output_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def write_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run all stages, then write the cleaned, packed texts to ``sequences`` in ``output_dir``."""
    plan_df, (last_cleaning_stage, _) = run(spark, sf_dir, output_dir), STAGES[-2]
    cleaned_df = spark.read.parquet(f"{output_dir}/{last_cleaning_stage}")
    return _read_or_build_table(
        spark, f"{output_dir}/sequences", partial(packed_sequences, cleaned_df, plan_df)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the results, or that of a stopped job"
    )
    arguments = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    write_sequences(session, arguments.data_dir, arguments.output)
