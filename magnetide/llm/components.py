"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    when,
)

from magnetide.llm.arrays import merge_labels
from magnetide.llm.frames import Columns, batch_by_size, join_lookup, map_batches
from magnetide.session import materialize

LINKS_PER_TASK = 1 << 18


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest reachable node id. Component roots are omitted.

    ``input_edges`` is a materialized table with two id columns. Each task first contracts its own edges into stars.
    The number of iterations after that is logarithmic in the longest path. A node's neighbours are never collected:
    they are only aggregated, and joined with ``join_lookup``, which splits skewed keys.
    """
    partitioned = input_edges.coalesce(
        max(1, math.ceil(input_edges.count() / LINKS_PER_TASK))
    )
    edges = _orient_edges(
        materialize(_contract_locally(partitioned, LINKS_PER_TASK), "edges")
    )
    while True:
        nodes = materialize(_compute_degrees(edges), "nodes")
        chained, forked = nodes.agg(
            bool_or("is_parent"), bool_or(col("parents") > 1)
        ).first()
        if not chained and not forked:
            return nodes.select("node", col("least").alias("component"))
        edges = materialize(
            _contract(edges, nodes, chained=chained, forked=forked), "edges"
        )


def replace_with_components(
    df: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    """Replace each node id in ``column`` with its component id, using a materialized (node, component) table."""
    joined = join_lookup(df, components.toDF(column, "_component"), column, how="left")
    return joined.withColumn(column, coalesce("_component", column)).select(*df.columns)


def _contract_locally(edges: DataFrame, batch_size: int) -> DataFrame:
    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch_group in batch_by_size(batches, len, batch_size):
            nodes, endpoints = np.unique(
                pa.Table.from_batches(batch_group).columns, return_inverse=True
            )
            yield nodes, nodes[
                merge_labels(np.arange(len(nodes)), *endpoints.reshape(2, -1))
            ]

    return map_batches(edges, contract_partition, "node bigint, parent bigint")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from the larger ``node`` to the smaller ``parent``, dropping self-loops and duplicates."""
    endpoints = edges.toDF("a", "b").filter("a != b")
    return endpoints.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    ).distinct()


def _compute_degrees(edges: DataFrame) -> DataFrame:
    """Return each non-root node's parent count, smallest parent (``least``) and whether it is itself a parent."""
    endpoints = edges.unionByName(
        edges.select(col("parent").alias("node")), allowMissingColumns=True
    )
    degrees = endpoints.groupBy("node").agg(
        count("parent").alias("parents"),
        F.min("parent").alias("least"),
        bool_or(isnull("parent")).alias("is_parent"),
    )
    return degrees.filter("parents > 0")


def _contract(
    edges: DataFrame, nodes: DataFrame, *, chained: bool, forked: bool
) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, then link each node's parents to the smallest of them."""
    min_parents = nodes.select("node", "least")
    if chained:
        with_grandparents = join_lookup(
            edges, min_parents.toDF("parent", "least"), "parent", how="left"
        )
        edges = _orient_edges(
            with_grandparents.select("node", coalesce("least", "parent"))
        )
    if chained and forked:
        edges = materialize(edges, "edges")
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("least")), "nodes"
        )
    if forked:
        source_node = when(col("parent") == col("least"), col("node")).otherwise(
            col("parent")
        )
        edges = _orient_edges(
            join_lookup(edges, min_parents, "node").select(source_node, "least")
        )
    return edges
