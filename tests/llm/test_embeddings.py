import numpy as np
import pytest

from magnetide.llm.centroids import CentroidGraph, fit_balanced_centroids
from magnetide.llm.embedding_dedup import (
    find_close_intervals,
    embedding_duplicate_groups,
)
from magnetide.llm.neighbours import IndexSettings, VectorIndex, nearest_neighbours
from magnetide.llm.vectors import VectorTable
from tests.llm.corpora import reference_connected_components
from tests.support import make_df, collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<float>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [float("inf"), 1.0],
    [1.0, 0.0, 0.0],
]


def create_embeddings_df(spark, matrix: np.ndarray, labels: np.ndarray):
    return make_df(
        spark,
        SCHEMA,
        zip(range(len(matrix)), matrix.tolist(), labels.tolist(), strict=True),
    ).repartition(3)


@pytest.mark.parametrize("block_size", [16, 2048])
def test_duplicate_groups_match_brute_force(spark, block_size):
    rng = np.random.default_rng(12)
    matrix = rng.normal(size=(2400, 5)) * [3, 2, 1, 1, 0.5]
    matrix[:800] = matrix[0] + rng.normal(size=(800, 5)) * 0.25
    matrix[800:900] = matrix[800]
    matrix = rng.permutation(matrix).astype(np.float32).astype(float)
    labels = (rng.random(len(matrix)) < 0.2).astype(int)
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels == labels[:, None])
        & ~np.eye(len(matrix), dtype=bool)
    )
    component_ids = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    actual = embedding_duplicate_groups(
        create_embeddings_df(spark, matrix, labels),
        label="label",
        block_size=block_size,
    )
    assert collect_sorted_rows(actual) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(matrix))
    ]


def test_distant_intervals_are_pruned():
    points = np.linspace(0, 100, 1 << 14)[:, None]
    interval_pairs = list(
        find_close_intervals(
            points, range(len(points)), range(len(points)), epsilon=0.2
        )
    )
    assert len(interval_pairs) == 64 + 63


def test_invalid_vectors_are_not_marked_as_duplicates(spark):
    rows = [(n, vector, 1) for n, vector in enumerate(INVALID_EMBEDDINGS * 2)]
    rows += [
        (20, [1.0, 0.0], 1),
        (20, [1.0, 0.0], 1),
        (21, [3e38, 1.0], 1),
        (22, [1e-44, 0.0], 1),
    ]
    rows += [(23, [1.0, 0.0], None), (24, [1.0, 0.0], None), (None, [1.0, 0.0], 1)]
    embeddings = make_df(spark, SCHEMA, rows).selectExpr(
        "*", "0 AS id", "'x' AS vector", "1 AS kept"
    )
    singletons = [(n, 0, n, True) for n in (*range(14), 23, 24)]
    expected = sorted(
        [*singletons, (20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    )
    assert (
        collect_sorted_rows(embedding_duplicate_groups(embeddings, label="label"))
        == expected
    )
    assert embedding_duplicate_groups(embeddings.limit(0)).collect() == []


@pytest.mark.parametrize("clustered", [False, True])
def test_nearest_neighbours_meet_recall_target_with_exact_scores(spark, clustered):
    rng = np.random.default_rng(13)
    matrix = rng.normal(size=(8000, 24))
    if clustered:
        matrix = 0.4 * matrix + rng.normal(size=(300, 24))[rng.integers(0, 300, 8000)]
        matrix *= rng.lognormal(0, 0.3, (8000, 1))
    matrix = matrix.astype(np.float32).astype(float)
    embeddings = create_embeddings_df(spark, matrix, np.zeros(len(matrix), int))
    queries = embeddings.filter("vec_id % 10 = 0")
    settings = IndexSettings(list_size=64, page_size=100)
    actual = np.array(
        collect_sorted_rows(
            nearest_neighbours(embeddings, queries, k=20, settings=settings)
        )
    ).reshape(800, 20, 4)
    scores = matrix[::10] @ matrix.T
    scores[np.arange(800), np.arange(0, 8000, 10)] = -np.inf
    assert (actual[:, :, 1] == np.arange(1, 21)).all() and (
        np.diff(actual[:, :, 3]) < 0
    ).all()
    np.testing.assert_allclose(
        actual[:, :, 3],
        np.take_along_axis(scores, actual[:, :, 2].astype(int), 1),
        rtol=1e-12,
    )
    assert (actual[:, :, 3] >= np.sort(scores)[:, -20, None] - 1e-9).mean() >= 0.93


def test_posting_lists_are_balanced_and_boundary_vectors_replicated(spark):
    matrix = np.random.default_rng(14).normal(size=(4000, 16))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    index = VectorIndex.build(
        VectorTable.of(
            create_embeddings_df(spark, matrix, np.zeros(4000, int)),
            "vec_id",
            "embedding",
        )
    )
    assignments = [row.lists for row in index.postings.collect()]
    assert len(assignments) == 4000 and {len(list_ids) for list_ids in assignments} == {
        1,
        2,
        3,
        4,
    }
    sizes = np.bincount([list_ids[0] for list_ids in assignments])
    assert sizes.max() < 1.5 * sizes.mean()


def test_centroid_graph_finds_nearest_centroids():
    points = np.random.default_rng(15).normal(size=(9000, 12)).astype(np.float32)
    graph = CentroidGraph.build(fit_balanced_centroids(points, 1000))
    expected = (
        np.square(points[:300, None] - graph.centroids).sum(axis=2).argmin(axis=1)
    )
    assert (graph.nearest(points[:300], 16)[0][:, 0] == expected).mean() > 0.97


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    matrix = np.random.default_rng(16).normal(size=(900, 7)) * 0.1
    matrix[::3] = np.linspace(0.3, 1.7, 7)
    embeddings = create_embeddings_df(spark, matrix, np.zeros(900, int))
    queries = embeddings.filter("vec_id IN (3, 600)")
    settings = IndexSettings(list_size=32, page_size=37)
    actual = collect_sorted_rows(
        nearest_neighbours(embeddings, queries, k=3, settings=settings),
        "query_id",
        "rank",
        "vec_id",
    )
    assert actual == [
        (3, 1, 0),
        (3, 2, 6),
        (3, 3, 9),
        (600, 1, 0),
        (600, 2, 3),
        (600, 3, 6),
    ]


def test_invalid_vectors_are_excluded_from_search(spark):
    rows = [(n, vector, 0) for n, vector in enumerate(INVALID_EMBEDDINGS)]
    rows += [
        (10, [1.0, 0.0], None),
        (10, [1.0, 0.0], 0),
        (11, [-2.0, 1.0], 0),
        (None, [5.0, 5.0], 0),
    ]
    embeddings = make_df(spark, SCHEMA, rows).selectExpr("*", "0 AS id", "1 AS score")
    assert collect_sorted_rows(nearest_neighbours(embeddings, embeddings)) == [
        (10, 1, 11, -2.0),
        (11, 1, 10, -2.0),
    ]
    single_vector = embeddings.filter("vec_id = 11")
    assert nearest_neighbours(single_vector, single_vector).collect() == []
    assert nearest_neighbours(embeddings.limit(0), embeddings).collect() == []
