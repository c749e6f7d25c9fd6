"""Exact Jaccard self-join as a blocked sparse product of the document-by-shingle matrix.

``incidence`` builds the matrix and ``sparse_product`` accumulates the overlaps between its rows.
Identical shingle sets are deduplicated up front, and rows with the same size and shared columns are
multiplied only once. Both sides of skew-prone joins are materialised so that adaptive query
execution (AQE) can split hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlake.llm.incidence import (
    SimilarityConfig,
    distinct_sets,
    shared_columns,
    shingle_sets,
)
from towerlake.llm.sparse_product import find_links
from towerlake.llm.tables import row_key
from towerlake.operators.components import connected_components
from towerlake.operators.skew import KeySet
from towerlake.runtime import configured, materialise, materialised

# Every step materialises its output, so its shuffle files can be cleaned up.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@materialised
def _linked_sets(shared: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``component`` and matching document count (``links``) of each set with a match."""
    pattern = F.struct(F.xxhash64("columns"), F.hash("columns"), "size")
    shared = shared.withColumn("pattern", pattern)
    matrix_df = materialise(
        shared.groupBy("pattern", "size")
        .agg(
            F.min("row").alias("row"),
            F.sum("copies").alias("weight"),
            F.first("columns").alias("columns"),
        )
        .withColumn("n_columns", F.size("columns")),
        "rows",
    )
    edges_df = find_links(matrix_df, similarity)
    components_df = connected_components(
        edges_df.selectExpr("row AS source", "reached AS target")
    )
    matches_within_pattern = similarity.links(
        F.col("n_columns"), F.col("size"), F.col("size")
    )
    patterns_df = (
        matrix_df.join(
            edges_df.groupBy("row").agg(F.sum("links").alias("links")), "row", "left"
        )
        .join(components_df.withColumnRenamed("vertex", "row"), "row", "left")
        .select(
            "pattern",
            F.coalesce("component", "row").alias("component"),
            F.coalesce("links", F.lit(0)).alias("links"),
            F.when(matches_within_pattern, F.col("weight")).alias("alike"),
        )
    )
    num_links = F.col("links") + F.coalesce(F.col("alike") - F.col("copies"), F.lit(0))
    return (
        shared.join(materialise(patterns_df, "patterns"), "pattern")
        .select("fingerprint", "rank", "component", num_links.alias("links"))
        .filter("links > 0")
    )


@materialised
def _classes(
    docs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each ``fingerprint`` to its component's canonical key (``first``) and its ``n_links``."""
    with configured(docs.sparkSession, _SHUFFLE_CLEANUP_CONF, True):
        sets_df = distinct_sets(docs, members, similarity)
        matched_df = _linked_sets(
            shared_columns(docs, sets_df.filter("may_link"), similarity), similarity
        )
    canonical_df = materialise(
        matched_df.groupBy("component").agg(F.min("rank").alias("first")), "firsts"
    )
    matched_df = matched_df.drop("rank").join(canonical_df, "component")
    return sets_df.join(matched_df, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("first.key", "rank.key").alias("first"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map each ``key`` to ``size``, ``n_links`` and its component's canonical key (``first``)."""
    rank = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key").alias("rank")
    members_df = shingle_sets(docs, similarity.width, column_share=0)
    members_df = materialise(members_df.select(rank, "fingerprint", "size"), "members")
    return members_df.join(
        _classes(docs, members_df, similarity), "fingerprint", "left"
    ).select(
        "rank.key",
        "size",
        F.coalesce("first", "rank.key").alias("first"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Text is tokenized on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle
    width is a single shingle. ``component_id`` is the smallest ID in the connected component, and
    ``n_links`` counts the other rows that match directly, including exact duplicates. Null or blank
    texts never match. Null or duplicate IDs are processed normally, and other columns are ignored.
    """
    return _assign_components(docs, similarity).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ID in each component found by ``similarity_classes``.

    If several rows share that ID and text, keep the one whose JSON representation sorts first.
    """
    matched_df = _assign_components(docs, similarity).filter("n_links > 0")
    duplicates_df = materialise(
        matched_df.groupBy("key", (F.col("key") == F.col("first")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1"),
        "surplus",
    )
    unique_df = KeySet(duplicates_df.select("key")).lacking(docs, row_key())
    tied_keys_df = duplicates_df.filter("stays").select("key")
    if tied_keys_df.isEmpty():
        return unique_df
    row_struct = F.struct(docs["*"])
    canonical_row = F.min_by(row_struct, F.to_json(row_struct)).alias("row")
    deduplicated_df = (
        KeySet(tied_keys_df)
        .having(docs, row_key())
        .groupBy(row_key())
        .agg(canonical_row)
    )
    return unique_df.union(deduplicated_df.select("row.*"))
