"""Connected components of a graph stored as an edge list DataFrame."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from trajkit.llm.steps import settle
from trajkit.operators.relational import explode_columns
from trajkit.operators.skew import salted_join
from trajkit.sources.scratch import release_materialized

LINKS_PER_TASK = 500_000


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node ``0 .. n_nodes - 1`` of an in-memory graph with the smallest node in its component."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        src, dst = root[src], root[dst]
        src, dst = src[src != dst], dst[src != dst]
    return root


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.concat_batches(batches)
    node_ids = pc.unique(pa.concat_arrays(edges.columns)).sort()
    root = local_connected_components(
        *(pc.index_in(column, node_ids).to_numpy() for column in edges.columns),
        len(node_ids),
    )
    return pa.record_batch([node_ids, node_ids.take(root)], edges.schema).filter(
        root != np.arange(len(node_ids))
    )


def _contract_edges(links: DataFrame, links_per_task: int) -> DataFrame:
    """Replace each chunk of materialised edges with star graphs, preserving connectivity without growing the edge count."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), links_per_task):
                buffer.append(batch.slice(start, links_per_task))
                if sum(map(len, buffer)) >= links_per_task:
                    yield _to_star_edges(buffer)
                    buffer = []
        if buffer:
            yield _to_star_edges(buffer)

    n_partitions = max(1, math.ceil(links.count() / links_per_task))
    return links.coalesce(n_partitions).mapInArrow(contract_partition, links.schema)


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.select(
        explode_columns(
            node=[col("node"), col("parent")], other=[col("parent"), col("node")]
        )
    )


def _has_converged(links: DataFrame) -> bool:
    """Check whether every component is a star, i.e. any node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return (
        node_stats.filter((col("least") < col("node")) & (col("degree") > 1)).count()
        == 0
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = links.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    joined = salted_join(links, min_neighbours, ["parent"], ["node"], "left")
    return joined.select("node", coalesce("least", "parent").alias("parent")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("parent").alias("least"))
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = salted_join(links, min_neighbours, ["node"], ["parent"])
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest reachable node) for every node connected to another.

    ``links`` is an edge list with two columns of the same orderable type. Edge direction, duplicates, self-loops and
    edges with a null endpoint are ignored. The algorithm alternates large-star and small-star steps (Kiveris et al.,
    2014) and in practice converges in a logarithmic number of steps. Before each step, every task contracts its
    ``links_per_task`` edges locally. Adjacency lists are never collected: minima are computed by aggregation, and
    joins are salted for high-degree nodes.
    """
    src_col, dst_col = links.columns
    oriented_edges = links.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    edges = settle(oriented_edges.filter(col("node") != col("parent")))
    step, next_step = _large_star, _small_star
    while True:
        star_edges = settle(_contract_edges(edges, links_per_task))
        release_materialized(edges)
        if _has_converged(star_edges):
            break
        edges = settle(step(star_edges))
        release_materialized(star_edges)
        step, next_step = next_step, step
    roots = star_edges.select(col("parent").alias("node"), "parent").distinct()
    return star_edges.union(roots).withColumnRenamed("parent", "component")
