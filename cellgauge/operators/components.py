"""Connected components of a graph of any size and diameter.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). Between iterations, each task runs union-find on its own partition,
which often eliminates most of the iterations.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.operators.windows import MergeableAggregate, with_group_aggregates
from cellgauge.workspace import truncate_lineage

NODES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, nodes_per_task: int = NODES_PER_TASK
) -> DataFrame:
    """Return `node` and `component` for every node that has an edge to another node.

    `edges` has two columns holding the endpoints in either order. Each component is identified by
    its smallest node. No task keeps more than about `nodes_per_task` nodes in memory.
    """
    parent_edges = _contract_local_components(
        edges.toDF("node", "parent"), nodes_per_task
    )
    while not _is_star_forest(parent_edges):
        parent_edges = _contract_local_components(
            _small_star(truncate_lineage(_large_star(parent_edges))), nodes_per_task
        )
    roots = parent_edges.select(F.col("parent").alias("node"), "parent").distinct()
    return parent_edges.union(roots).withColumnRenamed("parent", "component")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges,
        ["node"],
        "parent",
        smallest=MergeableAggregate(F.min, F.least("node", "parent")),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    symmetric_edges = _with_min_neighbour(edges.union(edges.select("parent", "node")))
    return (
        symmetric_edges.where(F.col("parent") > F.col("node"))
        .select("parent", "smallest")
        .toDF("node", "parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    reparented_edges = _with_min_neighbour(edges).select(
        F.explode(F.array("node", "parent")), "smallest"
    )
    return reparented_edges.toDF("node", "parent").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1, so that each parent identifies a component."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("edges"), F.bool_or(F.col("side") == 0).alias("has_parent")
    )
    return degrees.where(F.col("has_parent") & (F.col("edges") > 1)).isEmpty()


def _contract_local_components(edges: DataFrame, nodes_per_task: int) -> DataFrame:
    """Replace each partition's edges with edges from each node to the smallest node in its local component."""

    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parents = {}

        def find_root(node):
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        def flush() -> pd.DataFrame:
            star_edges = pd.DataFrame(
                [(node, find_root(node)) for node in parents],
                columns=["node", "parent"],
            )
            parents.clear()
            return star_edges

        for batch in batches:
            for endpoints in zip(batch["node"], batch["parent"]):
                smaller_root, larger_root = sorted(map(find_root, endpoints))
                if smaller_root != larger_root:
                    parents[larger_root] = smaller_root
                if len(parents) >= nodes_per_task:
                    yield flush()
        if parents:
            yield flush()

    return truncate_lineage(edges.mapInPandas(union_find, edges.schema))
