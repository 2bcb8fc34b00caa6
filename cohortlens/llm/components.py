"""Distributed connected components using star contraction (Kiveris et al., 2014)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from cohortlens.llm.buffers import coalesce_batches
from cohortlens.llm.workers import map_batches
from cohortlens.operators.joins import join_lookup
from cohortlens.runtime.scratch import materialize

LINKS_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``links`` is an edge list with two long columns. Each iteration contracts edges locally within
    each task, then applies the large-star and small-star steps across tasks. No step collects all
    edges of a single node, and every iteration is materialised to shared storage.
    """
    node_cols = links.columns
    edges = links.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    while True:
        edges = materialize(edges.filter("node != root").distinct())
        coalesced = edges.coalesce(edges.count() // links_per_task + 1)
        contract = partial(_contract_edges, links_per_task=links_per_task)
        edges = materialize(map_batches(coalesced, contract, "node long, root long"))
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _contract_edges(
    batches: Iterator[pa.RecordBatch], links_per_task: int
) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, links_per_task):
        endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes[non_roots], "root": nodes[root[non_roots]]}
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    nodes = edges.select(posexplode(array("root", "node")).alias("hangs", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("hangs").alias("hangs"), count("*").alias("links")
    )
    return degrees.filter("hangs = 1 AND links > 1").count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    joined = join_lookup(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_lookup(edges, _min_neighbours(edges), ["node"])
    return joined.select(child.alias("node"), col("least").alias("root"))
