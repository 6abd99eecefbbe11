"""Group near-duplicate embeddings using an epsilon grid order join (Böhm et al., 2001).

Unit vectors with a cosine similarity of at least ``t`` lie within ``epsilon = sqrt(2 - 2t)`` of each other, and
projection never increases that distance. Vectors are sorted by their cell in a grid of that width on the leading
principal axes. Intervals of the sorted order are joined recursively, pruning pairs whose bounding boxes are more
than epsilon apart: Spark recurses down to block pairs, and each task continues within a pair. The result is exact.

Pruning depends on how much of the variance the leading axes explain. If they explain little, the cost approaches
that of comparing all blocks within a label, but vector pairs are still only counted and never materialized.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from magnetide.llm.arrays import (
    to_list_array,
    as_one_list,
    changes,
    flatten,
    merge_labels,
)
from magnetide.llm.components import connected_components, replace_with_components
from magnetide.llm.frames import (
    Columns,
    fingerprint,
    join_lookup,
    map_batches,
    map_groups,
)
from magnetide.llm.vectors import VectorTable, as_matrix, rescale_rows, normalize_rows
from magnetide.session import materialize

# The branching factor for intervals of blocks, and the maximum number of vectors in a leaf interval.
_BRANCHES = 32
_LEAF_SIZE = 256

# Added to epsilon so that rounding error never prunes a pair that is exactly at the threshold.
_TOLERANCE = 1e-6


def embedding_duplicate_groups(
    embeddings: DataFrame,
    *,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str | None = None,
    grid_axes: int = 16,
    axis_sample: int = 4096,
    block_size: int = 2048,
) -> DataFrame:
    """Group duplicates by linking vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per id with ``n_links`` (the number of other vectors linked directly), ``component_id`` (the
    minimum id in its connected component) and ``kept`` (whether that is its own id). With ``label``, only vectors
    with the same label are compared, and those with a null label get no links. Neither do vectors that are null or
    zero, contain a null or non-finite value, or differ from the most common length. Rows with a null id are dropped,
    duplicate ids are resolved by keeping the minimum row, and other columns are ignored.

    Args:
        grid_axes: The number of principal axes that the grid spans.
        axis_sample: The maximum sample size for estimating the axes. The axes affect performance but not the result.
        block_size: The maximum number of vectors per block. A task holds two blocks at a time.
    """
    if not -1 < threshold <= 1:
        raise ValueError("The threshold must be above -1 and at most 1.")
    table = VectorTable.of(embeddings, id_column, vector, label)
    rows = table.rows if label else table.rows.withColumn("label", lit(""))
    is_comparable = table.is_usable() & col("label").isNotNull()
    rows = rows.withColumn(
        "key",
        when(is_comparable, fingerprint("label", "vector")).otherwise(
            fingerprint("id")
        ),
    )
    distinct_vectors = (
        rows.filter(is_comparable)
        .groupBy("key", "label")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    distinct_vectors = materialize(distinct_vectors, "distinct-vectors")

    grid = _Grid(
        _principal_axes(table, grid_axes, axis_sample),
        math.sqrt(2 - 2 * threshold) + _TOLERANCE,
    )
    blocks = materialize(_blocks(distinct_vectors, grid, block_size), "vector-blocks")
    links = materialize(
        _join_blocks(blocks, grid, threshold, block_size), "vector-links"
    )
    components = connected_components(links.select("id", "linked_to"))

    groups = distinct_vectors.join(
        links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
    ).select(
        "key",
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        col("id").alias("component_id"),
    )
    groups = materialize(
        replace_with_components(groups, "component_id", components), "vector-groups"
    )
    component = coalesce("component_id", "id")
    return join_lookup(rows.select("id", "key"), groups, "key", how="left").select(
        col("id").alias(id_column),
        zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        (col("id") == component).alias("kept"),
    )


class _Grid(NamedTuple):
    axes: np.ndarray
    epsilon: float

    def project(self, matrix: np.ndarray) -> np.ndarray:
        return normalize_rows(matrix) @ self.axes


def _principal_axes(table: VectorTable, num_axes: int, sample_size: int) -> np.ndarray:
    """Return the principal axes of the unit vectors as orthonormal columns, in order of descending variance."""
    if not table.count:
        return np.empty((0, 0))
    sample = normalize_rows(as_matrix(table.sample(sample_size).toArrow()["vector"]))
    centred = sample - sample.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :num_axes]


def _blocks(distinct_vectors: DataFrame, grid: _Grid, block_size: int) -> DataFrame:
    """Sort each label's vectors in grid order and split them into blocks, one row per block with its bounding box."""

    @arrow_udf("array<int>")
    def grid_cell(vectors: pa.Array) -> pa.Array:
        cells = np.floor(grid.project(as_matrix(vectors)) / grid.epsilon).astype(
            np.int32
        )
        return to_list_array(cells.ravel(), np.full(len(cells), cells.shape[1]))

    def split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        block_index = 0
        for batch in batches:
            label_starts = np.flatnonzero(
                changes(batch["label"].to_numpy(zero_copy_only=False))
            )
            for label_rows in np.split(np.arange(len(batch)), label_starts[1:]):
                for block_rows in np.array_split(
                    label_rows, math.ceil(len(label_rows) / block_size)
                ):
                    block = batch.slice(block_rows[0], len(block_rows))
                    points = grid.project(as_matrix(block["vector"]))
                    box = points.min(axis=0), points.max(axis=0)
                    arrays = (
                        *box,
                        block["id"],
                        block["copies"],
                        block["vector"].flatten(),
                    )
                    yield block["label"][:1], [partition_id], [block_index], [
                        len(block)
                    ], *map(as_one_list, arrays)
                    block_index += 1

    sorted_vectors = distinct_vectors.withColumn("cell", grid_cell("vector")).orderBy(
        "label", "cell", "id"
    )
    schema = (
        "label string, part bigint, number bigint, size int, low array<double>, high array<double>, "
        f"ids array<bigint>, copies array<bigint>, vectors {dict(distinct_vectors.dtypes)['vector']}"
    )
    return map_batches(
        sorted_vectors.select("label", "id", "copies", "vector"),
        split_into_blocks,
        schema,
    )


def _find_candidate_block_pairs(
    boxes: DataFrame, last_position: int, grid: _Grid
) -> DataFrame:
    """Split interval pairs recursively to find the ``label`` and positions ``a <= b`` of blocks that may be linked."""
    span = 1
    while span <= last_position:
        span *= _BRANCHES
    pairs = boxes.select(
        "label", lit(0).cast("long").alias("a"), lit(0).cast("long").alias("b")
    ).distinct()
    low, high = col("low"), col("high")
    axes = range(max(1, grid.axes.shape[1]))
    box = array(
        *(
            struct(F.min(low[axis]).alias("low"), F.max(high[axis]).alias("high"))
            for axis in axes
        )
    )
    gaps = zip_with(
        "box_a",
        "box_b",
        lambda a, b: greatest(a.low - b.high, b.low - a.high, lit(0.0)),
    )
    within_epsilon = (
        aggregate(gaps, lit(0.0), lambda acc, gap: acc + gap * gap) <= grid.epsilon**2
    )
    while span > 1:
        span //= _BRANCHES
        intervals = boxes.groupBy("label", expr(f"position DIV {span}").alias("number"))
        intervals = intervals.agg(box, expr(f"number DIV {_BRANCHES}"))
        for side in "ab":
            pairs = pairs.join(
                intervals.toDF("label", f"inner_{side}", f"box_{side}", side),
                ["label", side],
            )
        pairs = pairs.filter(expr("inner_a <= inner_b") & within_epsilon).selectExpr(
            "label", "inner_a AS a", "inner_b AS b"
        )
    return pairs


def _join_blocks(
    blocks: DataFrame, grid: _Grid, threshold: float, block_size: int
) -> DataFrame:
    """Return each linked vector's link count and minimum reachable id within each candidate block pair."""
    extents = blocks.select(
        F.max("part") + 1, F.max("number") + 1, F.max("size")
    ).first()
    num_partitions, stride, largest_size = (extent or 1 for extent in extents)
    # Small partitions or batches produce small blocks. Coalesce adjacent ones by giving them the same position.
    blocks_per_position = block_size // largest_size
    blocks = blocks.withColumn("order", col("part") * stride + col("number"))
    blocks = blocks.withColumn("position", expr(f"order DIV {blocks_per_position}"))
    pairs = _find_candidate_block_pairs(
        blocks.select("label", "position", "low", "high"),
        (num_partitions * stride - 1) // blocks_per_position,
        grid,
    )
    pair_positions = pairs.withColumn(
        "position", explode(array_distinct(array("a", "b")))
    )
    block_data = blocks.select("label", "position", "order", "ids", "copies", "vectors")

    def join_block_pair(pair: pa.Table) -> Columns:
        pair = pair.sort_by("order")
        (ids, sizes), (copies, _), (values, _) = (
            flatten(pair[name]) for name in ("ids", "copies", "vectors")
        )
        size_a, size_b = (
            sizes[pair["position"].to_numpy() == pair[side].to_numpy()].sum()
            for side in "ab"
        )
        matrix = values.astype(np.float64).reshape(len(ids), -1)
        link_counts, labels = _count_links(
            matrix,
            copies,
            range(size_a),
            range(len(ids) - size_b, len(ids)),
            grid,
            threshold,
        )
        return (
            ids[link_counts > 0],
            link_counts[link_counts > 0],
            _min_ids_by_label(ids, labels)[link_counts > 0],
        )

    paired_blocks = pair_positions.join(block_data, ["label", "position"])
    return map_groups(
        paired_blocks,
        ["label", "a", "b"],
        join_block_pair,
        "id bigint, links bigint, linked_to bigint",
    )


def _count_links(
    matrix: np.ndarray,
    copies: np.ndarray,
    left_rows: range,
    right_rows: range,
    grid: _Grid,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's link count and component label, for links between two row intervals or within one."""
    matrix = rescale_rows(matrix)
    squared_norms = np.einsum("ij,ij->i", matrix, matrix)
    link_counts = np.zeros(len(matrix), np.int64)
    labels = np.arange(len(matrix))
    for left_leaf, right_leaf in find_close_intervals(
        grid.project(matrix), left_rows, right_rows, grid.epsilon
    ):
        a = slice(left_leaf.start, left_leaf.stop)
        b = slice(right_leaf.start, right_leaf.stop)
        is_linked = (
            matrix[a]
            @ matrix[b].T
            / np.sqrt(np.outer(squared_norms[a], squared_norms[b]))
            >= threshold
        )
        is_linked = np.triu(is_linked, 1) if a == b else is_linked
        if is_linked.any():
            link_counts[a] += is_linked @ copies[b]
            link_counts[b] += copies[a] @ is_linked
            left, right = np.nonzero(is_linked)
            labels = merge_labels(labels, a.start + left, b.start + right)
    return link_counts, labels


def find_close_intervals(
    points: np.ndarray, a: range, b: range, epsilon: float
) -> Iterator[tuple[range, range]]:
    """Recursively bisect two equal or disjoint row intervals, yielding leaf pairs that may be within ``epsilon``."""
    points_a = points[a.start : a.stop]
    points_b = points[b.start : b.stop]
    gaps = np.maximum(
        points_a.min(axis=0) - points_b.max(axis=0),
        points_b.min(axis=0) - points_a.max(axis=0),
    )
    if np.linalg.norm(np.maximum(gaps, 0)) > epsilon:
        return
    if max(len(a), len(b)) <= _LEAF_SIZE:
        yield a, b
        return
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    lower = longer[: len(longer) // 2]
    upper = longer[len(longer) // 2 :]
    for pair in (
        [(lower, lower), (lower, upper), (upper, upper)]
        if a == b
        else [(lower, shorter), (upper, shorter)]
    ):
        yield from find_close_intervals(points, *pair, epsilon)


def _min_ids_by_label(ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    return min_ids[labels]
