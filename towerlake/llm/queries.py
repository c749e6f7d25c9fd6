"""Queries that run each corpus operator on a full archive table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.functions.labels import join_labels
from towerlake.llm.decontamination import find_contamination
from towerlake.llm.jaccard import SimilarityConfig, similarity_classes
from towerlake.llm.language import identify_languages, train_language_model
from towerlake.llm.main_text import extract_main_text
from towerlake.llm.packing import pack_documents
from towerlake.llm.personal_data import RECOGNISERS, find_personal_data
from towerlake.llm.quality_rules import COUNT_COLUMNS, apply_quality_rules
from towerlake.llm.sharding import ShardingConfig, assign_shards
from towerlake.llm.tables import read_corpus_table
from towerlake.llm.toxicity import train_toxicity_model, score_toxicity
from towerlake.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_rule_table
from towerlake.operators.skew import KeySet

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Flag documents whose ID hashes to the given fold. Null IDs belong to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and list the violated rules for each document."""
    results = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    status_columns = "base_failed", "kept", join_labels("broken_rules")
    return results.select(
        "doc_id", *COUNT_COLUMNS[:5], *status_columns, *COUNT_COLUMNS[5:]
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-word sequences, separating duplicates and same-source documents."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, holding out 20% from training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 90% Jaccard similarity over three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return similarity_classes(docs, SimilarityConfig(width=3, percent=90))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, keeping identical texts adjacent."""
    text = F.coalesce("text", F.lit(""))
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    key = F.xxhash64("text_crc32", "size")
    sharded = assign_shards(
        records, key, F.col("doc_id"), F.col("size"), ShardingConfig(NUM_SHARDS)
    )
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by the longest matching rule or a blocked word in its host."""
    results = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )
    return results.select("page_id", "host", "path", "rule", "verdict", "blocked_word")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a SHA-256 digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = "kind", "start", "end"
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[f] for f in fields))
        )
        return F.array_join(parts, ",")

    base_kinds = [recogniser.kind for recogniser in RECOGNISERS if recogniser.base]
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 25% from training for evaluation.

    Documents labelled toxic are the positives. Other labels are used only to estimate the prior.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    positives = KeySet(labels.filter("toxic = 1").select("doc_id")).having(
        docs, F.col("doc_id")
    )
    scored = score_toxicity(
        docs, train_toxicity_model(positives, docs.filter(~held_out), prior)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's verbatim benchmark overlap, matched items and passage offsets."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    passages = F.transform(
        "passages", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        F.array_join(passages, ",").alias("passages"),
    )
