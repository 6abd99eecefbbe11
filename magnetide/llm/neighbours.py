"""Approximate nearest neighbour search by inner product, using balanced posting lists (Chen et al., 2021).

Only centroids are held in memory. Each vector is assigned to the posting list of its nearest centroid, and boundary
vectors are replicated to several lists. A query probes the lists whose centroid distance is within a given ratio of
the nearest. Vectors are augmented with an extra coordinate that equalizes their norms, which reduces maximum inner
product search to Euclidean nearest neighbour search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    count,
    explode,
    expr,
    hypot,
    lit,
    posexplode,
)

from magnetide.llm.arrays import to_list_array, changes, flatten, positions_in_runs
from magnetide.llm.centroids import CentroidGraph, fit_balanced_centroids
from magnetide.llm.frames import (
    Columns,
    explode_salts,
    map_batches,
    map_cogroups,
    salt_for_key,
    num_salts,
)
from magnetide.llm.vectors import VectorTable, as_matrix, normalize_rows
from magnetide.operators.rows import repartition_for_parallelism
from magnetide.session import create_local_dataframe, materialize

NEIGHBOURS_SCHEMA = "query_id bigint, rank int, id bigint, score double"
_CANDIDATES_SCHEMA = "query_id bigint, ids array<bigint>, scores array<double>"
_SEARCH_WIDTH = 16
_SCORES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for a vector index.

    Attributes:
        list_size: Target number of vectors per centroid, until the ``max_lists`` cap on centroids is reached.
        sample_bytes: Size of the sample used to fit the centroids. There is at most one centroid per eight
            sampled vectors, so this also bounds the broadcast size. All vectors are indexed regardless.
        replicas: Maximum number of posting lists per vector.
        closure: A vector is replicated to lists whose squared distance is at most this multiple of the minimum.
        page_size: Longer lists are split into pages of about this size. A query scans every page.
    """

    list_size: int = 128
    max_lists: int = 1 << 14
    sample_bytes: int = 32 << 20
    replicas: int = 4
    closure: float = 1.15
    page_size: int = 1024


class _Router(NamedTuple):
    """Routes vectors and queries to posting lists. ``scale`` is the maximum norm of the indexed vectors."""

    graph: CentroidGraph
    scale: float

    def lists_of_vectors(
        self, matrix: np.ndarray, settings: IndexSettings
    ) -> pa.ListArray:
        """Return each vector's posting lists, nearest first, pruning centroids occluded by one already selected."""
        lists, distances = self.graph.nearest(
            _vector_points(matrix, self.scale), _SEARCH_WIDTH
        )
        eligible = distances <= settings.closure * distances[:, :1]
        selected = np.zeros(lists.shape, bool)
        for _ in range(settings.replicas):
            rows = np.flatnonzero(eligible.any(axis=1))
            nearest = eligible.argmax(axis=1)
            selected[rows, nearest[rows]], eligible[rows, nearest[rows]] = True, False
            row, col = np.nonzero(eligible)
            deltas = (
                self.graph.centroids[lists[row, col]]
                - self.graph.centroids[lists[row, nearest[row]]]
            )
            centroid_distances = np.square(deltas).sum(axis=1)
            eligible[row, col] = (
                centroid_distances > distances[row, col] - distances[row, nearest[row]]
            )
        return to_list_array(lists[selected].astype(np.int32), selected.sum(axis=1))

    def lists_of_queries(
        self,
        matrix: np.ndarray,
        ratio: float,
        primary_sizes: np.ndarray,
        min_count: int,
    ) -> pa.ListArray:
        """Return each query's lists within ``ratio``, adding the next nearest to guarantee ``min_count`` vectors."""
        points = _query_points(matrix)
        pending = np.arange(len(matrix))
        width = 2 * _SEARCH_WIDTH
        queries, list_ids = [], []
        while len(pending):
            lists, distances = self.graph.nearest(points[pending], width)
            preceding_counts = (
                np.cumsum(primary_sizes[lists], axis=1) - primary_sizes[lists]
            )
            selected = (distances <= ratio * distances[:, :1]) | (
                preceding_counts < min_count
            )
            # Retry with a wider search if even the furthest list found was selected.
            done = ~selected[:, -1] | (width >= len(primary_sizes))
            row, col = np.nonzero(selected & done[:, None])
            queries.append(pending[row])
            list_ids.append(lists[row, col])
            pending, width = pending[~done], 4 * width
        queries = np.concatenate(queries)
        list_ids = np.concatenate(list_ids).astype(np.int32)
        return to_list_array(
            list_ids[np.argsort(queries, kind="stable")],
            np.bincount(queries, minlength=len(matrix)),
        )


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index of materialized ``postings`` (``id``, ``vector``, ``lists``), routed by a centroid graph."""

    table: VectorTable
    postings: DataFrame
    router: Broadcast
    settings: IndexSettings

    @classmethod
    def build(
        cls, table: VectorTable, settings: IndexSettings = IndexSettings()
    ) -> "VectorIndex":
        """Index every valid vector in ``table``, which must contain at least one."""
        norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
        scale = table.usable().agg(F.max(norm)).first()[0]
        sample_size = max(1, settings.sample_bytes // (4 * table.dimension))
        batches = table.sample(sample_size).toArrow().to_batches()
        points = np.concatenate(
            [
                _vector_points(as_matrix(batch["vector"]), scale)
                for batch in batches
                if len(batch)
            ]
        )
        num_lists = min(
            math.ceil(table.count / settings.list_size),
            settings.max_lists,
            math.ceil(len(points) / 8),
        )
        graph = CentroidGraph.build(fit_balanced_centroids(points, num_lists))
        router = table.rows.sparkSession.sparkContext.broadcast((tuple(graph), scale))

        @arrow_udf("array<int>")
        def route_vectors(vectors: pa.Array) -> pa.Array:
            return _load_router(router).lists_of_vectors(as_matrix(vectors), settings)

        postings = table.usable().select(
            "id", "vector", route_vectors("vector").alias("lists")
        )
        return cls(table, materialize(postings, "postings"), router, settings)

    def ratio_for(self, queries: pa.Table, k: int, recall: float) -> float:
        """Return the minimum distance ratio that achieves ``recall`` on a small sample of queries."""
        ground_truth = broadcast(
            exact_neighbours(self.table, queries, k).select("query_id", "id")
        )
        matches = (
            self.postings.join(ground_truth, "id").select("query_id", "lists").toArrow()
        )
        if not matches.num_rows:
            return 1.0
        graph = _load_router(self.router).graph
        points = _query_points(as_matrix(queries["vector"]))
        order = np.argsort(queries["id"].to_numpy())
        query_idx = order[
            np.searchsorted(
                queries["id"].to_numpy(), matches["query_id"].to_numpy(), sorter=order
            )
        ]
        lists, counts = flatten(matches["lists"])
        distances = np.square(
            points[np.repeat(query_idx, counts)] - graph.centroids[lists]
        ).sum(axis=1)
        min_distances = np.maximum(
            graph.nearest(points, 2 * _SEARCH_WIDTH)[1][query_idx, 0], 1e-12
        )
        required_ratios = (
            np.minimum.reduceat(distances, np.cumsum(counts) - counts) / min_distances
        )
        return max(
            1.0, float(np.quantile(required_ratios, recall, method="higher"))
        ) * (1 + 1e-5)

    def search(self, queries: DataFrame, k: int, ratio: float) -> DataFrame:
        """Return the top ``k`` vectors for each query (``id``, ``vector``) from the lists selected by ``ratio``."""
        router = self.router
        page_size = self.settings.page_size
        entries = self.postings.select(
            "id", "vector", posexplode("lists").alias("place", "list")
        )
        sizes = entries.groupBy("list").agg(
            count("*").alias("held"), expr("count_if(place = 0) AS own")
        )
        sizes = materialize(sizes, "list-sizes")
        primary_sizes = np.zeros(len(_load_router(router).graph.centroids), np.int64)
        for list_id, primary_size in sizes.select("list", "own").collect():
            primary_sizes[list_id] = primary_size

        @arrow_udf("array<int>")
        def route_queries(vectors: pa.Array) -> pa.Array:
            return _load_router(router).lists_of_queries(
                as_matrix(vectors), ratio, primary_sizes, k + 1
            )

        routed = repartition_for_parallelism(
            queries.select("id", "vector"), "id"
        ).withColumn("lists", route_queries("vector"))
        routed = materialize(routed, "routes")
        probes = routed.select("id", "vector", explode("lists").alias("list"))
        query_splits = probes.groupBy("list").agg(
            num_salts(count("*"), page_size).alias("parties")
        )
        tiles = query_splits.join(
            sizes.select("list", num_salts(F.col("held"), page_size).alias("pages")),
            "list",
        )
        # Safe to broadcast: one row per list, so at most ``max_lists`` rows.
        tiles = broadcast(materialize(tiles, "tiles"))
        build = entries.join(tiles, "list").select(
            "list",
            salt_for_key("id", "pages").alias("page"),
            explode_salts("parties").alias("party"),
            "id",
            "vector",
        )
        probe = probes.join(tiles, "list").select(
            "list",
            explode_salts("pages").alias("page"),
            salt_for_key("id", "parties").alias("party"),
            "id",
            "vector",
        )
        candidates = map_cogroups(
            probe,
            build,
            ["list", "page", "party"],
            lambda q, v: _scan(q, v, k),
            _CANDIDATES_SCHEMA,
        )
        return _merge_top_k(candidates, k)


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    recall: float = 0.96,
    id_column: str = "vec_id",
    vector: str = "embedding",
    settings: IndexSettings = IndexSettings(),
    tuning_queries: int = 256,
) -> DataFrame:
    """Find the approximate top ``k`` vectors by inner product for each query, excluding the query's own id.

    Returns ``query_id``, 1-based ``rank``, the vector's id and ``score``, the exact inner product in double precision.
    Ties are broken by lowest id. A query gets fewer than ``k`` rows only if there are not enough vectors.

    A vector or query is skipped if it is null or zero, contains a null or non-finite value, has a null id, or does
    not match the most common dimension of the indexed vectors. Duplicate ids resolve to the minimum row, and other
    columns are ignored.

    Args:
        recall: Target fraction of true neighbours to find. The distance ratio is tuned to reach it by a brute-force
            search of at most ``tuning_queries`` queries against all vectors.
    """
    table, query_table = (
        VectorTable.of(df, id_column, vector) for df in (embeddings, queries)
    )
    query_table = query_table._replace(dimension=table.dimension)
    tuning_sample = query_table.sample(tuning_queries).toArrow()
    if tuning_sample.num_rows:
        index = VectorIndex.build(table, settings)
        neighbours = index.search(
            query_table.usable(), k, index.ratio_for(tuning_sample, k, recall)
        )
    else:
        neighbours = create_local_dataframe(
            embeddings.sparkSession, [], NEIGHBOURS_SCHEMA
        )
    return neighbours.withColumnRenamed("id", id_column)


def exact_neighbours(table: VectorTable, queries: pa.Table, k: int) -> DataFrame:
    """Return the exact nearest neighbours for a small set of queries, using one full scan of the vectors."""
    candidates = map_batches(
        table.usable(),
        lambda batches: (_scan(queries, batch, k) for batch in batches),
        _CANDIDATES_SCHEMA,
    )
    return _merge_top_k(candidates, k)


def _load_router(router: Broadcast) -> _Router:
    graph, scale = router.value
    return _Router(CentroidGraph(*graph), scale)


def _vector_points(matrix: np.ndarray, scale: float) -> np.ndarray:
    scaled = matrix / scale
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    ).astype(np.float32)


def _query_points(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([normalize_rows(matrix), np.zeros(len(matrix))]).astype(
        np.float32
    )


def _scan(queries: pa.Table, vectors: pa.Table | pa.RecordBatch, k: int) -> Columns:
    """Return one row per query with the ids and scores of its top ``k`` vectors."""
    query_ids = queries["id"].to_numpy()
    ids = vectors["id"].to_numpy()
    query_matrix = as_matrix(queries["vector"])
    vector_matrix = as_matrix(vectors["vector"])
    # Matmul can round identical vectors differently, so use it only to shortlist, then rescore by summing in order.
    tolerance = (
        1e-12
        * np.abs(query_matrix).sum(axis=1, keepdims=True)
        * np.abs(vector_matrix).max()
    )
    results = []
    step = max(1, _SCORES_PER_BATCH // len(vector_matrix))
    kth = -min(k + 1, len(vector_matrix))
    for start in range(0, len(query_matrix), step):
        approx_scores = query_matrix[start : start + step] @ vector_matrix.T
        cutoff = np.partition(approx_scores, kth)[:, kth, None]
        query_idx, vector_idx = np.nonzero(
            approx_scores >= cutoff - tolerance[start : start + step]
        )
        not_self = query_ids[start + query_idx] != ids[vector_idx]
        query_idx, vector_idx = start + query_idx[not_self], vector_idx[not_self]
        scores = sum(
            q[query_idx] * v[vector_idx]
            for q, v in zip(query_matrix.T, vector_matrix.T, strict=True)
        )
        results.append(_select_top_k(query_ids[query_idx], ids[vector_idx], scores, k))
    result_query_ids, ids, scores = map(np.concatenate, zip(*results, strict=True))
    run_starts = np.flatnonzero(changes(result_query_ids))
    counts = np.diff(run_starts, append=len(result_query_ids))
    return (
        result_query_ids[run_starts],
        to_list_array(ids, counts),
        to_list_array(scores, counts),
    )


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the top ``k`` distinct ids per query, sorted by query id and then by descending score."""
    order = np.lexsort((ids, -scores, query_ids))
    order = order[changes(query_ids[order], ids[order])]
    order = order[positions_in_runs(query_ids[order]) < k]
    return query_ids[order], ids[order], scores[order]


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Rank each query's top ``k`` with a streaming merge, so memory does not grow with the number of pages scanned."""

    def add_rank(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> Columns:
        return query_ids, positions_in_runs(query_ids) + 1, ids, scores

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for batch in batches:
            (ids, counts), (scores, _) = flatten(batch["ids"]), flatten(batch["scores"])
            incoming = np.repeat(batch["query_id"].to_numpy(), counts), ids, scores
            top_k = _select_top_k(*map(np.append, pending, incoming), k)
            is_last_query = top_k[0] == top_k[0][-1]
            pending = [column[is_last_query] for column in top_k]
            yield add_rank(*(column[~is_last_query] for column in top_k))
        yield add_rank(*pending)

    return map_batches(
        candidates.repartition("query_id").sortWithinPartitions("query_id"),
        merge_batches,
        NEIGHBOURS_SCHEMA,
    )
