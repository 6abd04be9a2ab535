"""Test the posting-list index against brute-force nearest-neighbor search."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from epitally.llm import jobs
from epitally.llm.centroid_graph import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from epitally.llm.vector_search import IndexSettings, PostingIndex


def embeddings(spark, vectors, ids=None):
    table = pa.table(
        {
            "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
    )
    extra_columns = dict.fromkeys(
        ["list", "score", "rank", "query_id", "copy"], lit("extra")
    )
    return spark.createDataFrame(table).coalesce(3).withColumns(extra_columns)


def brute_force_search(matrix, query_ids, k):
    rows = []
    for query_id in query_ids:
        distances = np.sqrt(((matrix - matrix[query_id]) ** 2).sum(axis=1))
        neighbor_ids = [
            i for i in np.argsort(distances, kind="stable") if i != query_id
        ]
        rows += [
            (query_id, rank, i, distances[i])
            for rank, i in enumerate(neighbor_ids[:k], 1)
        ]
    return rows


def recall(actual, expected):
    true_pairs = {(query_id, neighbor_id) for query_id, _, neighbor_id, _ in expected}
    return len(true_pairs & {(row.query_id, row.vec_id) for row in actual}) / len(
        true_pairs
    )


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(0)
    centres = rng.normal(scale=5, size=(30, 12))
    return centres[rng.integers(30, size=3000)] + rng.normal(size=(3000, 12))


def test_clusters_are_balanced_and_graph_finds_nearest_centroid(clustered):
    graph = CentroidGraph.over(fit_balanced_centroids(clustered, 150))
    assignments = squared_distances(clustered, graph.centroids).argmin(axis=1)
    assert np.bincount(assignments).max() <= 3 * len(clustered) / 150
    assert (graph.nearest(clustered)[0][:, 0] == assignments).mean() > 0.99
    assert graph.within_ratio(clustered[:50], 1.2, at_least=1).mean() < 0.1
    assert graph.within_ratio(graph.centroids, 1e150, at_least=1).all()


def test_full_recall_is_exact_with_ties_and_tiled_posting_lists(spark, clustered):
    matrix = clustered.copy()
    matrix[::3] = matrix[0]
    vectors_df = embeddings(spark, matrix.tolist())
    index = PostingIndex(vectors_df, 5, IndexSettings(sample_size=500, tile_rows=20))
    assert (
        index.postings.count()
        > index.postings.select("vec_id").distinct().count()
        == 2006
    )
    actual = index.search(vectors_df.filter("vec_id % 20 = 0"), recall=1).collect()
    assert sorted(actual) == brute_force_search(matrix, range(0, 3000, 20), 5)


def test_recall_holds_for_queries_outside_calibration_sample(spark):
    matrix = np.random.default_rng(1).normal(size=(4000, 24))
    vectors_df = embeddings(spark, matrix.tolist())
    actual = (
        PostingIndex(vectors_df, 10)
        .search(vectors_df.filter("vec_id % 10 = 0"), measured=60)
        .collect()
    )
    assert recall(actual, brute_force_search(matrix, range(0, 4000, 10), 10)) >= 0.9


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [1, -math.inf],
        [1, 2, 3],
        [2, 2],
    ]
    ids = [0, 1, 1, 2, *range(3, 10), None]
    vectors_df = embeddings(spark, [[1, 0], [4, 4], [4, 4], [1, 0], *invalid], ids)
    assert sorted(PostingIndex(vectors_df, 10).search(vectors_df).collect()) == [
        *((0, 1, 2, 0), (0, 2, 1, 5)),
        *((1, 1, 0, 5), (1, 2, 2, 5)),
        *((2, 1, 0, 0), (2, 2, 1, 5)),
    ]


@pytest.mark.parametrize(
    "held, asked", [([], []), ([[1.0]], [[1.0]]), ([[1.0], [2.0]], [])]
)
def test_returns_no_rows_without_neighbors_or_queries(spark, held, asked):
    assert (
        PostingIndex(embeddings(spark, held), 3)
        .search(embeddings(spark, asked))
        .collect()
        == []
    )


def test_job_meets_recall_target_with_exact_scores(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    actual = jobs.nearest_vectors(spark, str(data_root / "sf0.1")).collect()
    expected = brute_force_search(matrix, range(0, len(matrix), 100), 10)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(matrix[row.query_id], matrix[row.vec_id]), 1e-14
        )
