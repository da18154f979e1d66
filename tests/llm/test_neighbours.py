"""Compare approximate nearest neighbours from the k-means tree against brute-force search."""

import math
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col

from statlake.llm import neighbours
from statlake.llm.neighbours import KMeansTree, find_neighbours, nearest_neighbours
from tests.llm.texts import table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(rows, vectors: np.ndarray, query_ids) -> float:
    """Return recall@5, asserting that ranks are complete and scores are exact and sorted."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert sorted(row[:2] for row in rows) == [
        (q, rank) for q in query_ids for rank in range(1, 6)
    ]
    hits = 0
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -np.inf
        matches = sorted(row for row in rows if row.query_id == query_id)
        scores = [row.score for row in matches]
        ids = [row.vec_id for row in matches]
        assert scores == pytest.approx(
            sorted(similarities[ids], reverse=True), abs=1e-12
        )
        hits += len(set(ids) & set(np.argsort(-similarities)[:5]))
    return hits / len(rows)


def test_tree_visits_each_leaf_once_and_does_not_split_identical_points():
    points = np.random.default_rng(0).normal(size=(500, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = KMeansTree.fit(points, branching=4, leaf_size=10)
    assert sorted(tree.best_bins(points[0])) == list(range(len(tree.leaf_numbers)))
    assert np.bincount(tree.file(points)).max() <= 10
    assert (
        len(KMeansTree.fit(points[[0] * 99], branching=4, leaf_size=10).leaf_numbers)
        == 1
    )


@pytest.mark.parametrize("spread, most_visited", [(0.2, 0.2), (9.0, 0.9)])
def test_leaf_visits_increase_until_target_recall_is_reached(
    spark, many_partitions, monkeypatch, spread, most_visited
):
    original_calibrate = neighbours._calibrate_visits
    visited_fractions = []

    def record_visited_fraction(index, tree, *args):
        visits = original_calibrate(index, tree, *args)
        visited_fractions.append(visits / len(tree.leaf_numbers))
        return visits

    monkeypatch.setattr(neighbours, "_calibrate_visits", record_visited_fraction)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 16))[rng.integers(30, size=4000)]
    vectors += spread * rng.normal(size=vectors.shape)
    actual_df = find_neighbours(
        table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA),
        col("vec_id") % 10 == 0,
        branching=8,
        leaf_size=20,
        max_sample=1000,
        max_probes=100,
        cell_rows=60,
    )
    assert compute_recall(actual_df.collect(), vectors, range(0, 4000, 10)) >= 0.93
    assert visited_fractions[0] <= most_visited


def test_comparisons_per_query_stay_bounded_as_clustered_data_grows(spark, monkeypatch):
    original_search = neighbours._search
    comparisons = []

    def record_comparisons(queries, tree, index, sizes, k, visits, cell_rows):
        visited = (
            list(islice(tree.best_bins(query), visits)) for query in vectors[::50]
        )
        comparisons.append(np.mean([sizes[leaves].sum() for leaves in visited]))
        return original_search(queries, tree, index, sizes, k, visits, cell_rows)

    monkeypatch.setattr(neighbours, "_search", record_comparisons)
    rng = np.random.default_rng(3)
    for n_rows in (2_000, 32_000):
        vectors = np.repeat(rng.normal(size=(n_rows // 20, 16)), 20, axis=0)
        vectors += 0.02 * rng.normal(size=vectors.shape)
        embeddings = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
        is_query = col("vec_id") % (n_rows // 100) == 0
        actual_df = find_neighbours(
            embeddings, is_query, branching=8, leaf_size=20, max_sample=500
        )
        assert (
            compute_recall(
                actual_df.collect(), vectors, range(0, n_rows, n_rows // 100)
            )
            >= 0.9
        )
    assert comparisons[1] < 2 * comparisons[0] < 400


def test_reaches_target_recall_on_generated_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = sorted(spark.read.parquet(f"{data_dir}/embeddings.parquet").collect())
    vectors = np.array([row.embedding for row in rows])
    actual = nearest_neighbours(spark, data_dir).collect()
    assert compute_recall(actual, vectors, range(0, len(rows), 50)) >= 0.95


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark, small_batches):
    vectors = np.random.default_rng(2).normal(size=(300, 5))
    vectors[::3] = vectors[0]
    embeddings = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    actual_df = find_neighbours(
        embeddings, col("vec_id").isin(6, 297), leaf_size=20, cell_rows=25
    )
    assert [row.vec_id for row in sorted(actual_df.collect())] == [
        0,
        3,
        9,
        12,
        15,
        0,
        3,
        6,
        9,
        12,
    ]


def test_ignores_invalid_vectors(spark):
    rows = [
        *[
            (0, [1.0, 0.0]),
            (1, [1e200, 1e200]),
            (1, [1e200, 1e200]),
            (2, [-1e-200, 0.0]),
        ],
        *[
            (3, None),
            (4, [0.0, 0.0]),
            (5, [1.0, None]),
            (6, [math.nan, 1.0]),
            (7, [math.inf, 1.0]),
        ],
        *[(8, []), (9, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])],
    ]
    is_query = ~col("vec_id").isin(1, 2)
    actual_df = find_neighbours(table(spark, rows, VECTORS_SCHEMA), is_query)
    assert sorted(actual_df.collect()) == [
        (0, 1, 1, pytest.approx(math.sqrt(0.5))),
        (0, 2, 2, -1.0),
    ]
    for subset in (rows[:1], rows[1:], []):
        empty_df = find_neighbours(table(spark, subset, VECTORS_SCHEMA), is_query)
        assert empty_df.collect() == [] and empty_df.dtypes == actual_df.dtypes


def test_searches_vectors_of_different_dimensions_separately(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 0.0]),
        (2, [0.0, 1.0]),
        (3, [1.0] * 3),
        (4, [-1.0] * 3),
    ]
    actual_df = find_neighbours(
        table(spark, rows, VECTORS_SCHEMA), col("vec_id").isin(0, 3), k=1
    )
    assert sorted(actual_df.collect()) == [
        (0, 1, 1, 1.0),
        (3, 1, 4, pytest.approx(-1.0)),
    ]
