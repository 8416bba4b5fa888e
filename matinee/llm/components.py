"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each iteration first contracts the edges within each partition, which resolves most small components immediately.
Iteration stops when the edges form a star forest or are few enough to finish with a single-partition contraction.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import lookup_join
from matinee.sources.tables import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``id`` with the minimum id of its connected ``component``, given (``id``, ``other``) edges.

    The minimum node of each component is omitted from the result.
    """
    edges = links.select(
        F.greatest("id", "other").alias("id"), F.least("id", "other").alias("component")
    )
    edges = materialize(edges.filter("id <> component"))
    while (num_partitions := ceil(edges.count() / EDGES_PER_TASK)) > 1:
        edges = materialize(
            edges.repartitionByRange(num_partitions, "component", "id").mapInArrow(
                _contract_partition, edges.schema
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return materialize(edges.coalesce(1).mapInArrow(_contract_partition, edges.schema))


def local_connected_components(
    num_nodes: int, tails: np.ndarray, heads: np.ndarray
) -> np.ndarray:
    """Return the minimum node id in each node's component, for an in-memory graph with nodes numbered from 0."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[tails] != roots[heads]).any():
        tails = roots[tails[unmerged]]
        heads = roots[heads[unmerged]]
        np.minimum.at(roots, np.maximum(tails, heads), np.minimum(tails, heads))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if pairs := [np.stack([batch["id"], batch["component"]]) for batch in batches]:
        ids, (tails, heads) = np.unique(np.hstack(pairs), return_inverse=True)
        roots = ids[local_connected_components(len(ids), tails, heads)]
        yield pa.record_batch(
            {"id": ids[roots != ids], "component": roots[roots != ids]}
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in exactly one edge."""
    endpoints = edges.select("id", F.lit(True).alias("points")).union(
        edges.select("component", F.lit(False))
    )
    return (
        endpoints.groupBy("id")
        .agg((F.max("points") & (F.count("*") > 1)).alias("busy"))
        .filter("busy")
        .isEmpty()
    )


def _compute_parents(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("id").agg(F.min("component").alias("parent")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    with_parent = lookup_join(
        edges,
        _compute_parents(edges).withColumnRenamed("id", "component"),
        "component",
        "left",
    )
    return with_parent.select(
        "id", F.coalesce("parent", "component").alias("component")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum node among them."""
    parents = _compute_parents(edges)
    siblings = (
        lookup_join(edges, parents, "id")
        .filter("component <> parent")
        .select("component", "parent")
    )
    return parents.union(siblings).distinct().toDF("id", "component")
