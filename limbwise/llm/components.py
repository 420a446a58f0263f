"""Connected components of a graph, kept distributed regardless of component size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limbwise.llm.frames import get_num_partitions
from limbwise.operators.skew import join_lookup
from limbwise.storage.workspace import ScratchSpace

_EDGES_PER_TASK = 1_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map every ``node`` to the smallest node of its component, ``root``; roots have no row.

    ``input_edges`` has two non-null columns ``a`` and ``b``. Large-star and small-star steps
    (Kiveris et al., 2014) alternate until only stars remain, which takes a logarithmic number of
    iterations. Each iteration's output is persisted until the next is written, so losing an
    executor costs at most one iteration.
    """
    with ScratchSpace() as scratch:
        edges = scratch.stage(
            input_edges.filter(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
            .distinct()
        )
        while not _is_star_forest(edges):
            prev_edges, edges = edges, scratch.stage(_small_star(_large_star(edges)))
            scratch.discard(prev_edges)
        return scratch.keep(edges)


def contract_edges(edges: DataFrame, at_most: int) -> DataFrame:
    """Contract partitions of about a million edges into spanning stars to save later iterations."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            endpoints = (
                column.to_numpy() for column in pa.concat_batches(all_batches).columns
            )
            yield pa.record_batch(list(compute_spanning_stars(*endpoints)), ["a", "b"])

    num_partitions = get_num_partitions(
        edges.sparkSession, at_most // _EDGES_PER_TASK + 1
    )
    return edges.repartition(num_partitions).mapInArrow(
        contract_partition, "a long, b long"
    )


def compute_spanning_stars(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce one task's edges to fewer than one per node, preserving the connected components."""
    nodes, endpoints = np.unique(np.concatenate((a, b)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        endpoints = roots[endpoints]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_lookup(edges, _get_min_neighbours(edges), ["node"])
    return joined.select(node.alias("node"), F.col("lowest").alias("root")).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        (F.max("is_child") * F.count("*")).alias("child_degree")
    )
    return degrees.filter(F.col("child_degree") > 1).count() == 0
