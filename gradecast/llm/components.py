"""Connected components of an edge list, using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradecast.llm.corpus import Materializer

# Contract the graph until at most this many edges remain, then finish in a single task.
EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, materialize: Materializer, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, root) for each node in the non-null bigint edges (a, b). Connected nodes share a root.

    Each iteration draws a new random ordering and maps every node to the minimum of itself and its neighbours. This
    preserves connectivity and shrinks the graph by a constant factor, even for a path graph. An iteration takes one
    aggregation and two joins, so the neighbours of a high-degree node are never collected.
    """
    contraction_maps: list[DataFrame] = []
    edges_df = materialize(edges_df.select("a", "b"))
    while edges_df.count() > edges_per_task:
        contraction_df = materialize(
            _build_contraction_map(edges_df, seed=len(contraction_maps))
        )
        contraction_maps.append(contraction_df)
        for endpoint in ("a", "b"):
            edges_df = (
                edges_df.join(contraction_df, F.col(endpoint) == F.col("node"))
                .withColumn(endpoint, F.col("root"))
                .select("a", "b")
            )
        canonical_edges_df = edges_df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges_df = materialize(
            canonical_edges_df.filter(F.col("a") != F.col("b")).distinct()
        )
    roots_df = materialize(
        edges_df.coalesce(1).mapInArrow(
            _find_local_components, "node bigint, root bigint"
        )
    )
    for contraction_df in reversed(contraction_maps):
        joined_df = contraction_df.join(roots_df.toDF("root", "final"), "root", "left")
        roots_df = materialize(
            joined_df.select("node", F.coalesce("final", "root").alias("root"))
        )
    return roots_df


def _build_contraction_map(edges_df: DataFrame, seed: int) -> DataFrame:
    a, b = (
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("order"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    )
    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("first")
    )
    return endpoints_df.groupBy("node").agg(F.min("first")["node"].alias("root"))


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find in memory: attach each edge's larger root to its smaller and compress paths until convergence."""
    if not (edge_batches := list(batches)):
        return
    edges = pa.Table.from_batches(edge_batches)
    nodes, endpoint_indices = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoint_indices.reshape(2, -1)])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    yield pa.record_batch({"node": nodes, "root": nodes[parent]})
