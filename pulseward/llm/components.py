"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each task first runs a local union-find on bounded chunks of edges. Every subsequent step is a per-node minimum,
partially aggregated before the shuffle, followed by a join. No task needs to hold a whole component, and the number
of iterations grows only logarithmically with component size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.llm.frames import prepare_skew_join, materialize
from pulseward.session import broadcast_if_small

LINKS_AT_ONCE = 2**19


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must be materialized, with ``root`` smaller than ``node``. Component roots have no row in the output.
    """
    n_tasks = max(1, math.ceil(edges.count() / LINKS_AT_ONCE))
    edges = materialize(
        edges.coalesce(n_tasks).mapInArrow(_compress_paths, "node long, root long"),
        "components",
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_stars(_large_stars(edges)), "components")
    return edges


def with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component``, the smallest node connected to the row's ``node``."""
    joined = rows.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("component", F.coalesce("root", "node")).drop("root")


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        edge_buffer = np.hstack(
            (edge_buffer, [batch["node"].to_numpy(), batch["root"].to_numpy()])
        )
        if edge_buffer.shape[1] >= LINKS_AT_ONCE:
            yield _union_find(edge_buffer)
            edge_buffer = edge_buffer[:, :0]
    yield _union_find(edge_buffer)


def _union_find(edges: np.ndarray) -> pa.RecordBatch:
    """Run vectorized union-find with path compression, always attaching the larger root to the smaller."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while np.ptp(roots := parents[endpoints], axis=0).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    is_child = nodes[parents] != nodes
    return pa.record_batch({"node": nodes[is_child], "root": nodes[parents[is_child]]})


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_skew_join(edges.groupBy("node").agg(F.min("root").alias("smallest")))


def _large_stars(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    root_minimums = _min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(root_minimums, "root", "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_stars(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(
        new_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a child and a root."""
    by_endpoint = edges.unpivot([], ["node", "root"], "role", "end").groupBy("end")
    role_count = F.count_if(F.col("role") == "node") + F.bool_or(
        F.col("role") == "root"
    ).cast("int")
    return (
        by_endpoint.agg(role_count.alias("roles")).filter(F.col("roles") > 1).count()
        == 0
    )
