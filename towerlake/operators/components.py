"""Connected components by randomised contraction (based on Bögeholz, Brand and Todor, 2020).

Each iteration maps every vertex to the vertex with the smallest hash that it is known to reach. The
graph shrinks by a constant fraction per iteration regardless of topology, so long chains converge
in a logarithmic number of iterations. Each task also resolves components locally within its
partition, which eliminates most of those iterations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlake.runtime import materialise


def label_local_components(
    left: np.ndarray, right: np.ndarray, num_vertices: int
) -> np.ndarray:
    """Label vertices 0, 1, ... of an in-memory graph with the smallest ID in their component."""
    root = np.arange(num_vertices)
    while ((left_roots := root[left]) != (right_roots := root[right])).any():
        np.minimum.at(
            root,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each edge endpoint to a representative vertex in the same component."""

    def contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            endpoints, vertices = pd.factorize(
                pd.concat([batch["source"], batch["target"]])
            )
            priority = np.empty(len(vertices), dtype=np.int64)
            priority[endpoints] = np.concatenate(
                [batch["source_hash"], batch["target_hash"]]
            )
            priority_order = np.argsort(priority)
            left, right = np.argsort(priority_order)[endpoints].reshape(2, -1)
            representatives = priority_order[
                label_local_components(left, right, len(vertices))
            ]
            yield pd.DataFrame(
                {
                    "vertex": vertices[priority_order],
                    "component": vertices[representatives],
                    "priority": priority[representatives],
                }
            )

    vertex_type = edges.schema["source"].dataType.simpleString()
    hashes = {
        f"{name}_hash": F.xxhash64(F.lit(seed), name) for name in ("source", "target")
    }
    return (
        edges.withColumns(hashes)
        .mapInPandas(
            contract, f"vertex {vertex_type}, component {vertex_type}, priority bigint"
        )
        .groupBy("vertex")
        .agg(F.min(F.struct("priority", "component"))["component"].alias("component"))
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.selectExpr(f"vertex AS {column}", "component AS moved_to")
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("moved_to", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``vertex``, ``component``) for the endpoints of ``source``-``target`` edges.

    The component ID is an arbitrary vertex in that component.
    """
    edges = materialise(
        edges.select("source", "target").where("source <> target"), "edges"
    )
    labels = None
    for seed in count():
        mapping = materialise(_choose_representatives(edges, seed), "moves")
        labels = mapping if labels is None else _relabel(labels, "component", mapping)
        contracted = _relabel(_relabel(edges, "source", mapping), "target", mapping)
        edges = materialise(contracted.where("source <> target").distinct(), "edges")
        if edges.isEmpty():
            return labels
        labels = materialise(labels, "labels")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
