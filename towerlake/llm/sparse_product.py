"""Multiply the shingle matrix by its transpose in tiles of bounded size.

Rows are partitioned into blocks, and each tile holds the pairwise overlaps of two blocks. Two
bounds prune most tiles. First, a row is compared with a block only if they share one of the row's
rarest columns; this prefix filter loses no links (Xiao et al., 2008). Second, rows very close to
the common core of a large group are guaranteed to link with each other and need no comparison.
Pair lists stay local to each task.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlake.llm.incidence import SimilarityConfig
from towerlake.llm.words import concat_ranges
from towerlake.operators.components import label_local_components
from towerlake.runtime import materialise, materialised

_NO_CLIQUE = -1

# Index each core by several columns so that rows missing its smallest ones can still match it.
_BUCKETS_PER_CORE = 16

# Tiles are multiplied in column panels. Panels above the product limit use dense multiplication.
_PANEL_COLUMNS = 2_048
_MAX_SPARSE_PRODUCTS = 500_000


def _with_cliques(
    rows: DataFrame, hot_keys: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign a ``clique`` id to rows that are guaranteed to link with each other.

    The core of a hot key is the set of columns present in most of its rows. Two rows containing a
    and b of the c core columns overlap in at least a + b - c. If each row passes the similarity
    threshold when this bound is applied to the row and itself, the pair passes it too.
    """
    cores = (
        rows.join(hot_keys, "home")
        .select("crowd", F.explode("columns").alias("column"))
        .groupBy("crowd", "column")
        .count()
        .where("2 * count > crowd.rows")
        .groupBy("crowd")
        .agg(F.sort_array(F.collect_list("column")).alias("core"))
        .withColumn("home", F.explode(F.slice("core", 1, _BUCKETS_PER_CORE)))
        .groupBy("home")
        .agg(
            F.max("crowd")["name"].alias("clique"),
            F.max_by("core", "crowd").alias("core"),
        )
    )
    min_overlap = 2 * F.size(F.array_intersect("columns", "core")) - F.size("core")
    is_near_core = similarity.links(
        min_overlap.cast("bigint"), F.col("size"), F.col("size")
    )
    clique = F.coalesce(F.when(is_near_core, F.col("clique")), F.lit(_NO_CLIQUE))
    with_core = rows.drop("clique").join(materialise(cores, "cores"), "home", "left")
    return with_core.withColumn("clique", clique).drop("core")


def _links_in_cliques(rows: DataFrame) -> DataFrame:
    members = rows.where(F.col("clique") != _NO_CLIQUE)
    cliques = members.groupBy("clique").agg(
        F.min("row").alias("reached"), F.sum("weight").alias("total")
    )
    return members.join(materialise(cliques, "cliques"), "clique").selectExpr(
        "row", "reached", "total - weight AS links"
    )


def _assign_blocks(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Hash-partition rows into blocks by ``home`` within each clique, splitting oversized ones."""
    max_entries = similarity.block_entries
    bucket_keys = ["clique", "bucket"]
    row_cost = F.greatest("n_columns", F.lit(max_entries // similarity.block_rows))
    n_buckets = 1 + 2 * (rows.agg(F.sum(row_cost)).first()[0] or 0) // max_entries
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("home"), F.lit(n_buckets)))
    splits = rows.groupBy(*bucket_keys).agg(
        F.ceil(F.sum(row_cost) / max_entries).alias("splits")
    )
    block_id = F.xxhash64(*bucket_keys, F.pmod(F.xxhash64("row"), "splits"))
    return rows.join(materialise(splits, "splits"), bucket_keys).withColumn(
        "block", block_id
    )


def _replicate_to_tiles(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replicate each row to the tiles where it could link to a row outside its clique.

    Uses positional filtering: the overlap of two rows cannot exceed the number of columns
    remaining in either (``left``), counting from their first shared column.
    """
    prefix = F.posexplode(F.slice("columns", 1, similarity.prefix_length())).alias(
        "at", "column"
    )
    probes = rows.select("*", prefix).withColumn("left", F.expr("n_columns - at"))
    prefix_index = probes.groupBy(
        "column", F.col("clique").alias("other_clique"), F.col("block").alias("other")
    ).agg(F.min("size").alias("smallest"), F.max("left").alias("most_left"))
    prefix_index = materialise(prefix_index, "reach")
    probe_keys = prefix_index.selectExpr("column", "other_clique AS clique").distinct()
    candidates = probe_keys.join(prefix_index, "column").where(
        f"clique = {_NO_CLIQUE} OR clique <> other_clique"
    )
    row_block_pairs = (
        probes.join(candidates, ["column", "clique"])
        .where(F.col("most_left") >= similarity.least_overlap())
        .where(
            similarity.links(
                F.least("left", "most_left"), F.col("size"), F.col("smallest")
            )
        )
        .select("row", "other")
        .distinct()
    )
    return rows.join(row_block_pairs, "row").select(
        F.least("block", "other").alias("top"),
        F.greatest("block", "other").alias("side"),
        *("block", "row", "size", "weight", "columns"),
    )


def _split_into_panels(
    rows: pa.ListArray, columns: np.ndarray, bounds: np.ndarray
) -> list[tuple]:
    """Sort a block's entries by column and split them into panels of (rows, columns)."""
    order = np.argsort(columns)
    row_indices, columns = rows.value_parent_indices().to_numpy()[order], columns[order]
    spans = pairwise(columns.searchsorted(bounds))
    return [
        (row_indices[start:stop], columns[start:stop] % _PANEL_COLUMNS)
        for start, stop in spans
    ]


def compute_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute ``left @ right.T`` for two binary matrices stored as per-row lists of column ids."""
    columns, unique_columns = pd.factorize(
        np.concatenate([left.flatten(), right.flatten()])
    )
    left_columns, right_columns = np.split(columns, [len(left.flatten())])
    bounds = np.arange(0, len(unique_columns) + _PANEL_COLUMNS, _PANEL_COLUMNS)
    product = np.zeros((len(left), len(right)), dtype=np.int64)
    panels = zip(
        _split_into_panels(left, left_columns, bounds),
        _split_into_panels(right, right_columns, bounds),
        strict=True,
    )
    for (left_rows, left_offsets), (right_rows, right_offsets) in panels:
        column_counts = np.bincount(right_offsets, minlength=_PANEL_COLUMNS)
        match_counts = column_counts[left_offsets]
        if match_counts.sum() <= _MAX_SPARSE_PRODUCTS:
            matches = right_rows[
                concat_ranges(
                    (np.cumsum(column_counts) - column_counts)[left_offsets],
                    match_counts,
                )
            ]
            np.add.at(
                product.ravel(),
                np.repeat(left_rows, match_counts) * len(right) + matches,
                1,
            )
        else:
            left_dense, right_dense = (
                np.zeros((len(b), _PANEL_COLUMNS), np.float32) for b in (left, right)
            )
            left_dense[left_rows, left_offsets] = right_dense[
                right_rows, right_offsets
            ] = 1
            product += (left_dense @ right_dense.T).astype(np.int64)
    return product


def _multiply_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def multiply_tile(blocks: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        left_rows, right_rows = (
            np.flatnonzero(pc.equal(tile["block"], block)) for block in blocks
        )
        row_ids, sizes, weights = (
            tile[name].to_numpy() for name in ("row", "size", "weight")
        )
        columns = tile["columns"].combine_chunks()
        overlap = compute_overlaps(columns.take(left_rows), columns.take(right_rows))
        is_linked = similarity.links(overlap, sizes[left_rows, None], sizes[right_rows])
        src, dst = np.nonzero(
            np.triu(is_linked, 1) if blocks[0] == blocks[1] else is_linked
        )
        src, dst = left_rows[src], right_rows[dst]
        links = np.zeros(len(row_ids), dtype=np.int64)
        np.add.at(links, src, weights[dst])
        np.add.at(links, dst, weights[src])
        root_ids = row_ids[label_local_components(src, dst, len(row_ids))]
        return pa.table({"row": row_ids, "reached": root_ids, "links": links}).filter(
            links > 0
        )

    schema = "row bigint, reached bigint, links bigint"
    return tiles.groupBy("top", "side").applyInArrow(multiply_tile, schema)


@materialised
def find_links(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Link similar rows, given their ``row`` id, ``size``, shared ``columns`` and ``weight``.

    Each linked row appears at least once in the result. Its ``links`` values sum to the total
    weight of its neighbours, and the (``row``, ``reached``) edges connect it to all of them.

    ``home`` is a row's blocking key: the smallest of its non-rare columns. Near-duplicates usually
    share it. A key with more rows than fit in a block is a hot key, summarised in ``crowd``.
    """
    frequent_columns = F.slice(
        "columns", similarity.prefix_length(), F.col("n_columns")
    )
    rows = rows.withColumns(
        {"home": F.array_min(frequent_columns), "clique": F.lit(_NO_CLIQUE)}
    )
    key_stats = F.struct(F.count("*").alias("rows"), F.min("row").alias("name")).alias(
        "crowd"
    )
    hot_keys = (
        rows.groupBy("home")
        .agg(key_stats)
        .where(F.col("crowd.rows") > similarity.block_rows)
    )
    hot_keys = materialise(hot_keys, "crowds")
    clique_links = None
    if not hot_keys.isEmpty():
        rows = materialise(_with_cliques(rows, hot_keys, similarity), "rows")
        clique_links = _links_in_cliques(rows)
    tile_links = _multiply_tiles(
        _replicate_to_tiles(_assign_blocks(rows, similarity), similarity), similarity
    )
    return tile_links if clique_links is None else tile_links.union(clique_links)
